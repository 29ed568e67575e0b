"""Streams survive restarts and match their batch forms; CSV folders round-trip."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.history import early_stop_summary
from cohortlab.sources.io import csv_reread, csv_scan, csv_sink, infer_text_types
from cohortlab.streaming.intake import first_intake, patients, repaired_records, stream_clean_intake, upsert_patients
from cohortlab.streaming.rounds import run_summaries, stream_round_monitor


def _write_parts(df, folder, parts):
    """Write ``df`` as several parquet files, one per slice of ``parts`` predicates."""
    for i, cond in enumerate(parts):
        df.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        for f in os.listdir(f"{folder}/part{i}"):
            if f.endswith(".parquet"):
                os.replace(f"{folder}/part{i}/{f}", f"{folder}/file{i}.parquet")


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: str(t[key]))


def test_intake_stream_restart_equals_batch(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/clinical_intake.parquet")
    src = f"{scratch}/src"
    os.makedirs(src)
    # late rows and replays arrive in later files
    _write_parts(raw, src, [F.col("intake_id") % 3 == 0, F.col("intake_id") % 3 == 1])
    target, ckpt = f"{scratch}/patients", f"{scratch}/ckpt"
    stream_clean_intake(spark, src, target, ckpt, max_files_per_trigger=1)
    _write_parts(raw, f"{scratch}/more", [F.col("intake_id") % 3 == 2, F.col("intake_id") % 3 == 0])
    for f in os.listdir(f"{scratch}/more"):
        if f.endswith(".parquet"):
            os.replace(f"{scratch}/more/{f}", f"{src}/late-{f}")
    stream_clean_intake(spark, src, target, ckpt, max_files_per_trigger=1)  # restart from the checkpoint
    got = patients(spark, target)
    exp = first_intake(repaired_records(raw))
    assert got.count() == exp.count() == raw.select(F.trim("PatientID")).distinct().count()
    assert _rows(got.select(*exp.columns), 0) == _rows(exp, 0)


def test_upsert_is_idempotent_and_prefers_earlier(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/clinical_intake.parquet")
    early = raw.filter(F.col("intake_id") >= 200)
    early.write.parquet(f"{scratch}/early")
    stream_clean_intake(spark, f"{scratch}/early", f"{scratch}/t", f"{scratch}/c")
    batch = raw.filter(F.col("intake_id") < 200)
    once = upsert_patients(spark, f"{scratch}/t", batch)
    twice = upsert_patients(spark, f"{scratch}/t", batch)
    exp = first_intake(repaired_records(raw))
    assert _rows(once.select(*exp.columns), 0) == _rows(exp, 0)
    assert _rows(twice.select(*exp.columns), 0) == _rows(exp, 0)


def test_round_monitor_equals_batch(spark, small_dir, scratch):
    log = spark.read.parquet(f"{small_dir}/round_log.parquet")
    src = f"{scratch}/log"
    os.makedirs(src)
    _write_parts(log, src, [F.col("round") <= 2, F.col("round") > 2, F.col("round") == 3])  # repeats
    stream_round_monitor(spark, src, f"{scratch}/s", f"{scratch}/c", max_files_per_trigger=1)
    got = run_summaries(spark, f"{scratch}/s")
    exp = early_stop_summary(log)
    assert _rows(got.select(*exp.columns), 0) == _rows(exp, 0)


def test_csv_round_trip_keeps_values_and_nulls(spark, scratch):
    # made-up text cells with quotes, commas, padding and missing tokens
    rows = [(1, 'a "quoted", text', 1.5), (2, "  padded  ", None), (3, None, -0.25)]
    df = spark.createDataFrame(rows, "id long, s string, x double")
    path = csv_sink(df, f"{scratch}/out")
    back = csv_reread(spark, path, "id long, s string, x double")
    assert sorted(map(tuple, back.collect()), key=lambda t: t[0]) == rows


def test_csv_scan_infers_after_tokens(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as fh:
        fh.write("a,b,c,d\n1,2.5,x,NA\nNA, 3 ,1e3,\n4,,y,nan\n")
    df = csv_scan(spark, f"{scratch}/t.csv")
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "string", "d": "double"}
    assert [r["b"] for r in df.collect() if r["a"] is None] == [3.0]
    types = {c: t for c, t, _ in infer_text_types(spark.read.option("header", True).csv(f"{scratch}/t.csv"))}
    assert types["a"] == "long" and types["d"] == "double"
