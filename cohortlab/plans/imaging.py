"""Imaging features across patients: which ones to keep, and how to free them from their scanners' marks."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.columns import numeric_columns, q
from cohortlab.operators.ranking import label_counts, labels_below
from cohortlab.plans.cohort import COMPOSITE_KEY, clean_tables, feature_columns, join_composite
from cohortlab.session import cut_lineage

#: rank correlation beyond which two features say the same
REDUNDANT = 0.9


def imaging_cohort(raw: dict[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """Keys and imaging features of the patients whose three raw sources agree after cleaning, and the features' names."""
    s = clean_tables(raw, skip_zero_iqr=True)
    cohort = join_composite(s["clinical"], s["ct"], s["pet"])
    candidates = set(feature_columns(cohort)) - set(s["clinical"].columns)
    features = [c for c in numeric_columns(cohort) if c in candidates]
    return cut_lineage(cohort.select(*COMPOSITE_KEY, *[q(c) for c in features]), "imaging_cohort"), features


def rank_features(df: DataFrame, features: list[str], label: str, key: str) -> tuple[dict[str, float | None], dict[tuple[str, str], float]]:
    """AUC of each feature against a 0/1 label (None if there is one label), and the Spearman correlation of each pair.

    ``key`` is unique. Equal values share their mean rank; a constant feature's correlations are 0. Only these figures reach
    the driver.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("feature"), q(c).cast("double").alias("value")) for i, c in enumerate(features)])
    long = df.select(q(key).alias("_key"), q(label).alias("_label"), F.explode(cells).alias("c")).select("_key", "_label", "c.*")
    ranked = cut_lineage(labels_below(label_counts(long, "_label", "value", ["feature"], written=True), ["feature"]), "feature_ranks")
    sums = ranked.groupBy("feature").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("area"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    aucs = dict.fromkeys(features) | {features[r["feature"]]: r["area"] / r["p"] / r["n"] for r in sums.collect() if r["p"] and r["n"]}

    places = ranked.select(F.col("feature"), F.col("s").alias("value"), (F.col("pos_below") + F.col("neg_below") + (F.col("pos") + F.col("neg") + 1) / 2).alias("place"))
    # A key's ranks are brought together first: grouped where the join leaves them, each task would hold a wide row for almost every key.
    placed = long.join(places, ["feature", "value"]).select("_key", "feature", "place").repartition("_key")
    by_key = placed.groupBy("_key").agg(*[F.max(F.when(F.col("feature") == i, F.col("place"))).alias(f"f{i}") for i in range(len(features))])
    names = [f"f{i}" for i in range(len(features))]
    # The correlation reads its input several times, each time with the join and the grouping behind it.
    vectors = cut_lineage(VectorAssembler(inputCols=names, outputCol="places", handleInvalid="skip").transform(by_key).select("places"), "feature_places")
    if vectors.limit(2).count() < 2:
        return aucs, {(a, b): 0.0 for a in features for b in features}
    table = Correlation.corr(vectors, "places").first()[0].toArray()
    return aucs, {(a, b): float(table[i, j]) if table[i, j] == table[i, j] else 0.0 for i, a in enumerate(features) for j, b in enumerate(features)}


def choose_features(aucs: dict[str, float | None], correlation: dict[tuple[str, str], float], limit: float = REDUNDANT) -> list[tuple]:
    """(feature, auc, rank, kept, redundant_with), best first: a feature goes if it says the same as a better one that stays."""
    distance = {f: -1.0 if auc is None else round(abs(auc - 0.5), 12) for f, auc in aucs.items()}
    kept, rows = [], []
    for rank, f in enumerate(sorted(aucs, key=lambda f: (-distance[f], f)), 1):
        same = next((k for k in kept if abs(correlation[f, k]) > limit), None)
        if same is None:
            kept.append(f)
        rows.append((f, aucs[f], rank, same is None, same))
    return rows


def select_features(raw: dict[str, DataFrame]) -> DataFrame:
    """Each imaging feature's power to tell outcomes apart, and whether it is kept beside better ones."""
    cohort, features = imaging_cohort(raw)
    rows = choose_features(*rank_features(cohort, features, "Outcome", "PatientID"))
    return cohort.sparkSession.createDataFrame(rows, "feature string, auc double, rank int, kept boolean, redundant_with string")


def harmonize(df: DataFrame, features: list[str], center: str, label: str) -> DataFrame:
    """``df`` with ``features`` freed from shifts and scales of their centres, but not from the effect of the label.

    A feature is fitted as a level of each centre plus one effect of the label. Every centre then gets the mean level, and its
    residuals the spread of all. A centre without spread keeps none. Rows without a centre are left out. All
    fits come from one aggregate per centre; only the effects and two figures per feature reach the driver.
    """
    rows = df.where(q(center).isNotNull())
    x = q(label).cast("double")
    moments = [F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.var_pop(x).alias("xx")]
    for i, f in enumerate(features):
        y = q(f).cast("double")
        moments += [F.avg(y).alias(f"y{i}"), F.var_pop(y).alias(f"yy{i}"), F.covar_pop(x, y).alias(f"xy{i}")]
    centers = cut_lineage(rows.groupBy(q(center).alias("_center")).agg(*moments), "center_moments")
    numbers = range(len(features))
    n = F.col("n")
    fit = centers.agg(F.sum(n * F.col("xx")).alias("xx"), *[F.sum(n * F.col(f"xy{i}")).alias(f"xy{i}") for i in numbers]).first()
    effect = [(fit[f"xy{i}"] or 0.0) / fit["xx"] if fit["xx"] else 0.0 for i in numbers]

    def level(i: int) -> F.Column:
        return F.col(f"y{i}") - effect[i] * F.col("x")

    def spread(i: int) -> F.Column:
        """Variance of a centre's residuals; 0 where only rounding is left of it."""
        v = F.col(f"yy{i}") - 2 * effect[i] * F.col(f"xy{i}") + effect[i] ** 2 * F.col("xx")
        return F.when(v > 1e-12 * F.col(f"yy{i}"), v).otherwise(0.0)

    overall = centers.agg(*[F.struct((F.sum(n * level(i)) / F.sum(n)).alias("level"), (F.sum(n * spread(i)) / F.sum(n)).alias("spread")).alias(f"o{i}") for i in numbers]).first()
    marks = centers.select("_center", *[c for i in numbers for c in (
        level(i).alias(f"_level{i}"), F.when(spread(i) > 0, F.sqrt(F.lit(overall[f"o{i}"]["spread"]) / spread(i))).otherwise(0.0).alias(f"_scale{i}"))])
    adjusted = {
        f: F.lit(overall[f"o{i}"]["level"]) + effect[i] * x + (q(f) - F.col(f"_level{i}") - effect[i] * x) * F.col(f"_scale{i}") for i, f in enumerate(features)}
    return rows.join(marks, q(center) == F.col("_center")).select(*[adjusted[c].alias(c) if c in adjusted else q(c) for c in df.columns])


def harmonize_centers(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys and harmonized imaging features of the patients whose three raw sources agree after cleaning."""
    cohort, features = imaging_cohort(raw)
    return harmonize(cohort, features, "CenterID", "Outcome")
