"""The joined cohort stream gives the batch result for any arrival order and across restarts."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.jobs import streams
from cohortlab.sources.io import SOURCE_TABLES
from cohortlab.streaming.cohort import join_records, joined_cohort, stream_joined_cohort
from cohortlab.streaming.sinks import latest_version, read_target, upsert_version


def _deliver(df, folder, name, condition):
    """Add the chosen rows to a watched folder as one file."""
    df.where(condition).coalesce(1).write.parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(f"{folder}-{name}"):
        if f.endswith(".parquet"):
            os.replace(f"{folder}-{name}/{f}", f"{folder}/{name}.parquet")


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("order", [("clinical", "ct", "pet"), ("pet", "clinical", "ct")])
def test_any_arrival_order_and_restarts_give_the_batch_result(spark, small_dir, scratch, order):
    raw = {s: spark.read.parquet(f"{small_dir}/{SOURCE_TABLES[s]}.parquet") for s in order}
    ids = {"clinical": "intake_id", "ct": "scan_id", "pet": "scan_id"}
    paths = {s: f"{scratch}/{s}" for s in ("clinical", "ct", "pet")}
    for s in order:  # a file of no rows, so that the folders exist and have a schema
        _deliver(raw[s], paths[s], "none", F.lit(False))
    for step, remainder in enumerate((2, 0, 1)):  # later ids first, so that first records change
        for s in order:
            _deliver(raw[s], paths[s], f"part{step}", (F.col(ids[s]) % 3 == remainder) | (F.col(ids[s]) % 7 == 0))
            if s == order[step]:  # stop and restart between files
                stream_joined_cohort(spark, paths, f"{scratch}/cohort", f"{scratch}/checkpoint", max_files_per_trigger=2)
    stream_joined_cohort(spark, paths, f"{scratch}/cohort", f"{scratch}/checkpoint")
    got = joined_cohort(spark, f"{scratch}/cohort")
    assert _rows(got) == _rows(join_records(raw))


def test_joined_stream_equals_plain_merges(spark, odd_dir):
    got = streams.stream_join_sources(spark, odd_dir).toPandas()
    first = {}
    for source, table in SOURCE_TABLES.items():
        df = pd.read_parquet(f"{odd_dir}/{table}.parquet")
        df["PatientID"] = df["PatientID"].astype(str).str.strip()
        df["CenterID"] = df["CenterID"].str.strip().str.title()
        df["Outcome"] = df["Outcome"].clip(0, 1)
        order = "intake_id" if source == "clinical" else "scan_id"
        first[source] = df.sort_values(order).drop_duplicates("PatientID")[["PatientID", "CenterID", "Outcome", order]]
    keys = ["PatientID", "CenterID", "Outcome"]
    want = first["clinical"].merge(first["ct"], on=keys).merge(first["pet"], on=keys)
    columns = ["PatientID", "intake_id", "scan_id_x", "scan_id_y"]
    assert sorted(map(tuple, got[columns].to_numpy().tolist())) == sorted(map(tuple, want[columns].to_numpy().tolist()))


def test_upsert_rewrites_only_the_buckets_it_touches(spark, scratch):
    target = f"{scratch}/t"
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit("a").alias("v"))
    upsert_version(rows, target, "k", buckets=8)
    updates = spark.createDataFrame([(5, "b", False), (6, None, True), (None, "null key", False)], "k long, v string, gone boolean")
    for _ in range(2):  # the second merge changes nothing
        upsert_version(updates, target, "k", gone="gone")
        got = {r.k: r.v for r in read_target(spark, target).collect()}
        assert got == {k: "b" if k == 5 else "a" for k in range(200) if k != 6} | {None: "null key"}
    assert latest_version(spark, target) == 2
    assert len([d for d in os.listdir(f"{target}/rows/v=000000000001") if d.startswith("_bucket=")]) <= 3
    upsert_version(read_target(spark, target).withColumn("gone", F.lit(True)), target, "k", gone="gone")
    assert read_target(spark, target).count() == 0 and read_target(spark, target).columns == ["k", "v"]
