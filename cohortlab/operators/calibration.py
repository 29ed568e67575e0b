"""Calibration of scores: the never-falling curve that comes closest to the observed outcomes.

The curve is a staircase. Neighbouring scores are pooled into one step while the earlier one has the
higher share of positives. Pooling inside a range of scores is never undone by what lies outside it, so
buckets of scores are pooled side by side first, and then the few steps that are left of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.columns import q
from cohortlab.operators.ranking import bucket_count, label_counts
from cohortlab.session import ship_code

#: buckets whose steps are pooled together in the next pass
FAN_IN = 64


def pool_steps(steps: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring steps (low, high, rows, positives) until the share of positives rises from each to the next."""
    steps = steps.sort_values("low")
    pooled: list[list] = []
    for low, high, rows, positives in zip(*(steps[c].tolist() for c in ("low", "high", "rows", "positives"))):
        while pooled and pooled[-1][3] * rows >= positives * pooled[-1][2]:  # shares compared in whole numbers
            low, _, more, more_positives = pooled.pop()
            rows, positives = rows + more, positives + more_positives
        pooled.append([low, high, rows, positives])
    keys = {c: steps[c].iloc[0] for c in ("curve", "b")}
    return pd.DataFrame(pooled, columns=["low", "high", "rows", "positives"]).assign(**keys)


def fit_curves(df: DataFrame, label: str, score: str, group: str, buckets: int | None = None) -> DataFrame:
    """The calibration curve of each group: one row per step (curve, low, high, rows, positives, calibrated).

    ``curve`` is the group's value as text. Rows with a null group, label or score are left out. Of n rows with labels 0 and 1, a
    curve has fewer than 3 n^(2/3) steps, since their shares of positives all differ.
    """
    ship_code()
    buckets = buckets or bucket_count(df)
    named = df.select(q(group).cast("string").alias("curve"), q(label).alias("_label"), q(score).alias("_score")).where("curve IS NOT NULL")
    counts = label_counts(named, "_label", "_score", ["curve"], buckets)
    steps = counts.select("curve", "b", F.col("s").alias("low"), F.col("s").alias("high"), (F.col("pos") + F.col("neg")).alias("rows"), F.col("pos").alias("positives"))
    while True:
        steps = steps.groupBy("curve", "b").applyInPandas(pool_steps, "curve string, b int, low double, high double, rows long, positives long")
        if buckets <= 1:
            return steps.drop("b").withColumn("calibrated", F.col("positives") / F.col("rows"))
        buckets = -(-buckets // FAN_IN)
        steps = steps.withColumn("b", F.floor(F.col("b") / FAN_IN).cast("int"))


def calibrate(df: DataFrame, curves: DataFrame, score: str, group: str) -> DataFrame:
    """``df`` with ``calibrated``: the height of its group's curve at its score.

    A score between two steps takes the lower one, and one below the first step takes the first. It is null for a null
    score and for a group without a curve. The curves are sent to every task; :func:`fit_curves` states their bound.
    """
    ship_code()
    table = curves.select("curve", "low", "calibrated").toPandas().sort_values(["curve", "low"])
    steps = {name: (part["low"].to_numpy(), part["calibrated"].to_numpy()) for name, part in table.groupby("curve")}
    shared = df.sparkSession.sparkContext.broadcast(steps)

    @F.pandas_udf("double")
    def height(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for names, scores in batches:
            out = np.full(len(scores), np.nan)
            values = scores.to_numpy(float)
            for name, rows in names.reset_index(drop=True).groupby(names.to_numpy()).groups.items():
                if name in shared.value:
                    low, calibrated = shared.value[name]
                    out[rows] = calibrated[np.maximum(np.searchsorted(low, values[rows], side="right") - 1, 0)]
            yield pd.Series(out).where(~np.isnan(values), None)

    return df.withColumn("calibrated", F.nanvl(height(q(group).cast("string"), q(score).cast("double")), F.lit(None).cast("double")))
