"""Jobs on inputs with gaps: models without labels, unknown classes, null labels, many runs, mixed updates."""

import pytest
from pyspark.sql import functions as F

from cohortlab.jobs import evaluation
from cohortlab.operators.history import compare_runs
from cohortlab.streaming.intake import first_intake, patients, repaired_records, stream_clean_intake, upsert_patients


def test_accuracy_of_a_model_without_labelled_classes_is_null(spark, small_dir, scratch):
    rows = spark.read.parquet(f"{small_dir}/scored_rows.parquet")
    model = rows.agg(F.min("model")).first()[0]
    gone = rows.withColumn("true_class", F.when(F.col("model") != model, F.col("true_class")))
    gone.write.parquet(f"{scratch}/scored_rows.parquet")
    found = {r.model: r.class_acc for r in evaluation.accuracy(spark, scratch).collect()}
    assert found.pop(model) is None and all(v is not None for v in found.values())


def test_cross_entropy_names_a_class_without_a_logit(spark, small_dir, scratch):
    rows = spark.read.parquet(f"{small_dir}/scored_rows.parquet").limit(20)
    rows.withColumn("true_class", F.lit("Unheard of")).write.parquet(f"{scratch}/scored_rows.parquet")
    with pytest.raises(Exception, match="Unheard of"):
        evaluation.cross_entropy(spark, scratch).collect()


def test_more_than_26_runs_get_two_letters(spark):
    log = spark.createDataFrame([(i, 1, 0.5, 0.1) for i in range(28)], "run_id long, round int, global_acc double, global_loss double")
    found = compare_runs(log, list(range(28)))
    assert found.columns[-4:] == ["acc_aa", "loss_aa", "acc_ab", "loss_ab"] and found.first()["acc_ab"] == 0.5


def test_stream_resumed_after_a_merge_keeps_every_patient(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/clinical_intake.parquet")
    part = F.crc32("PatientID") % 3
    source, target, state = (f"{scratch}/{x}" for x in ("source", "target", "state"))
    late = F.col("intake_id") >= 100
    raw.where((part == 0) & late).write.parquet(source)
    stream_clean_intake(spark, source, target, state)
    upsert_patients(spark, target, raw.where((part == 1) | ((part == 2) & ~late)))
    upsert_patients(spark, target, raw.where((part == 0) & ~late))  # earlier intakes of streamed patients
    raw.where((part == 2) & late).write.mode("append").parquet(source)
    stream_clean_intake(spark, source, target, state)
    expected = first_intake(repaired_records(raw))
    found = patients(spark, target).select(*expected.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
