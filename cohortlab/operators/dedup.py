"""Duplicate handling: keep-first de-duplication, duplicate groups and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.columns import q


def keep_first(df: DataFrame, keys=None, order_by=None) -> DataFrame:
    """Keep the first row per key (smallest ``order_by``), or one copy per whole row.

    Null keys form one group. With a key, ``row_number() == 1`` lets Spark insert a
    partial group limit before the shuffle, so even a very large key group sends at
    most one row per map partition. Without a key, identical rows collapse in a
    hash aggregate with map-side combining.
    """
    if not keys:
        return df.distinct()
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by or [])
    if not order:
        raise ValueError("keep_first with a key needs an order_by column that says which row is first")
    rest = [c for c in df.columns if c not in set(keys) | set(order)]
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(*[q(o).asc_nulls_last() for o in order], *[q(c) for c in rest])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def duplicate_groups(df: DataFrame, subset=None) -> DataFrame:
    """Every row whose ``subset`` values (default: the whole row) occur more than once,
    with a ``copies`` column giving its group size.

    The group sizes come from a hash aggregate that is joined back to the rows, so a very
    large group is counted with map-side combining and split by skew-join handling.
    """
    subset = list(subset) if subset else list(df.columns)
    key = F.struct(*[q(c) for c in subset])
    keyed = df.withColumn("_k", key)
    sizes = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return keyed.join(sizes, on="_k", how="inner").drop("_k")


def duplicate_count(df: DataFrame, subset=None) -> tuple[int, int]:
    """(rows, rows beyond the first of their group) for ``subset`` or the whole row.

    Null keys form one group, so this is ``rows - distinct groups``.
    """
    subset = list(subset) if subset else list(df.columns)
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[q(c) for c in subset])).alias("groups"),
    ).first()
    return int(row["rows"]), int(row["rows"] - row["groups"])
