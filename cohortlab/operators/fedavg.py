"""Federated averaging of client parameter tensors as Spark aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fedavg(
    params: DataFrame,
    group_cols=("run_id", "round"),
    name_col: str = "name",
    values_col: str = "values",
    n_col: str = "n",
    weighted: bool = False,
) -> DataFrame:
    """Element-wise average of client tensors per group and tensor name.

    ``params`` has one row per client, group and tensor: (group..., name, n, values).
    Unweighted, every client counts once; weighted, each counts by its row count ``n``.
    Elements are exploded and averaged with partial aggregation, so the number of
    clients is not limited by one task's memory; only a single tensor is re-assembled
    per output row. Returns (group..., name, values, clients, total_n).
    """
    g = list(group_cols)
    ex = params.select(*g, F.col(name_col).alias("name"), F.col(n_col).cast("double").alias("_n"),
                       F.posexplode(F.col(values_col)).alias("pos", "v"))
    if weighted:
        val = F.sum(F.col("v") * F.col("_n")) / F.sum("_n")
    else:
        val = F.avg("v")
    per_elem = ex.groupBy(*g, "name", "pos").agg(
        val.alias("v"), F.count(F.lit(1)).alias("clients"), F.sum("_n").alias("total_n")
    )
    return per_elem.groupBy(*g, "name").agg(
        F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("_pv"),
        F.max("clients").cast("int").alias("clients"),
        F.max("total_n").cast("long").alias("total_n"),
    ).select(*g, "name", F.transform("_pv", lambda x: x["v"]).alias("values"), "clients", "total_n")
