"""Principal component analysis of standardized numeric columns with Spark ML.

The covariance is computed distributed by ``pyspark.ml.feature.PCA``; only the small
d x d decomposition runs on the driver. Signs are fixed so that each component's
largest-magnitude loading is positive (the first feature on ties), which makes the
axes reproducible. Scores are plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.columns import q


@dataclass
class PCAState:
    features: list[str]
    loadings: np.ndarray  # d x k, unit columns
    ratios: list[float]  # explained variance ratio per component

    def scores(self, names=("PC1", "PC2")):
        """Score columns ``x . loading_j`` over the (already standardized) features."""
        out = []
        for j, name in enumerate(names):
            terms = [q(f).cast("double") * F.lit(float(self.loadings[i, j])) for i, f in enumerate(self.features)]
            expr = terms[0]
            for t in terms[1:]:
                expr = expr + t
            out.append(expr.alias(name))
        return out


def fix_signs(loadings: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry (first on ties) is positive."""
    out = loadings.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def fit_pca(df: DataFrame, features, k: int = 2) -> PCAState:
    """Principal axes of the given standardized columns."""
    features = list(features)
    k_eff = min(k, len(features))
    vec = df.select(array_to_vector(F.array(*[q(f).cast("double") for f in features])).alias("v"))
    model = PCA(k=k_eff, inputCol="v", outputCol="p").fit(vec)
    load = model.pc.toArray()
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    if k_eff < k:
        load = np.hstack([load, np.zeros((len(features), k - k_eff))])
        ratios += [0.0] * (k - k_eff)
    return PCAState(features, fix_signs(load), ratios)


def top_features(state: PCAState, n: int = 10) -> list[tuple[int, str, float]]:
    """(rank, feature, |PC1| + |PC2|) for the n largest scores, ties by feature name."""
    score = np.abs(state.loadings[:, 0]) + np.abs(state.loadings[:, 1])
    ranked = sorted(zip(state.features, score.tolist()), key=lambda t: (-t[1], t[0]))[:n]
    return [(i + 1, f, s) for i, (f, s) in enumerate(ranked)]
