"""Where each score stands among the scores of its group, without a task that holds a whole group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.columns import q, valid_number
from cohortlab.operators.quantiles import approx_quantiles
from cohortlab.session import cut_lineage

#: distinct scores that one window partition ranks, about
BUCKET_SCORES = 100_000


def bucket_count(df: DataFrame) -> int:
    """Buckets that keep each one near BUCKET_SCORES, however many rows ``df`` has."""
    return max(8, math.ceil(df.count() / BUCKET_SCORES))


def with_score_bucket(per_score: DataFrame, score: str, buckets: int, out: str = "b") -> DataFrame:
    """Add the score's bucket: boundaries are sketch quantiles of the (distinct) scores, and
    Spark ML's ``Bucketizer`` finds each row's bucket by binary search."""
    from pyspark.ml.feature import Bucketizer

    qs = approx_quantiles(per_score, [score], [i / buckets for i in range(1, buckets)], rank_error=0.5 / buckets)
    bounds = sorted({float(v) for v in qs[score] if v is not None})
    splits = [float("-inf"), *(bounds or [0.0]), float("inf")]
    b = Bucketizer(splits=splits, inputCol=score, outputCol=out, handleInvalid="keep")
    return b.transform(per_score).withColumn(out, F.col(out).cast("int"))


def label_counts(df: DataFrame, label: str, score: str, group_cols: list[str], buckets: int | None = None, written: bool = False) -> DataFrame:
    """One row per group and distinct score ``s``: its bucket ``b``, and the rows with label 1 (``pos``) and 0 (``neg``).

    Rows with a null label or a null or NaN score are left out. With ``written`` the counts become a checkpoint before
    anything reads them. That pays where counting anew costs more than reading them, as it does for rows exploded from columns.
    """
    rows = df.select(*group_cols, valid_number(df, score).alias("s"), q(label).alias("y")).where("s IS NOT NULL AND y IS NOT NULL")
    counts = rows.groupBy(*group_cols, "s").agg(F.count(F.when(F.col("y") == 1, 1)).alias("pos"), F.count(F.when(F.col("y") == 0, 1)).alias("neg"))
    return with_score_bucket(cut_lineage(counts, "label_counts") if written else counts, "s", buckets or bucket_count(df))


def labels_below(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """``counts`` with ``pos_below`` and ``neg_below``: the group's rows of each label with a lower score.

    Running sums are taken over buckets and then within each bucket.
    """
    kinds = ("pos", "neg")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)

    def running(df: DataFrame, keys: list[str], order: str, names: dict[str, str]) -> DataFrame:
        window = before.partitionBy(*keys).orderBy(order) if keys else before.orderBy(order)
        return df.select("*", *[F.coalesce(F.sum(c).over(window), F.lit(0)).alias(n) for c, n in names.items()])

    per_bucket = counts.groupBy(*group_cols, "b").agg(*[F.sum(k).alias(f"_{k}") for k in kinds])
    buckets = running(per_bucket, group_cols, "b", {f"_{k}": f"_{k}_b" for k in kinds}).drop("_pos", "_neg")
    buckets = buckets.toDF(*[f"_g{i}" for i in range(len(group_cols))], "_b", "_pos_b", "_neg_b")
    same = F.col("b") == F.col("_b")
    for i, g in enumerate(group_cols):
        same = same & q(g).eqNullSafe(F.col(f"_g{i}"))
    within = running(counts, [*group_cols, "b"], "s", {k: f"_{k}_s" for k in kinds})
    return within.join(buckets, same).select(*counts.columns, *[(F.col(f"_{k}_b") + F.col(f"_{k}_s")).alias(f"{k}_below") for k in kinds])
