"""Jobs that join the cleaned cohort sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.columns import align_columns as align
from cohortlab.operators.encode import OneHot
from cohortlab.operators.joins import attach_label as attach
from cohortlab.plans import clean, repeats
from cohortlab.plans.attrition import REASONS, compare_rule_sets, traced_patients
from cohortlab.plans.cohort import (
    build_cohort as build,
    clean_tables,
    cleaned_sources,
    join_composite,
    join_patient,
    safe_merge,
)
from cohortlab.sources.io import SOURCE_TABLES, read_table


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose cleaned clinical, CT and PET rows agree on centre and outcome."""
    s = cleaned_sources(spark, data_dir)
    j = join_composite(s["clinical"], s["ct"], s["pet"])
    return j.select("PatientID", "CenterID", "Outcome", "intake_id", "scan_id_x", "scan_id_y")


def join_entity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sources joined on patient id alone, each source's centre and label kept."""
    s = cleaned_sources(spark, data_dir)
    j = join_patient([s["clinical"], s["ct"], s["pet"]])
    return j.select("PatientID", "CenterID_x", "CenterID_y", "CenterID", "Outcome_x", "Outcome_y", "Outcome")


def join_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sources safe-merged on the composite key (or patient id), one row per key."""
    raw = {s: read_table(spark, data_dir, t) for s, t in SOURCE_TABLES.items()}
    merged, keys = safe_merge(raw)
    return merged.select("PatientID", "CenterID", "Outcome", "intake_id", "scan_id_CT", "scan_id_PT",
                         F.array(*[F.lit(k) for k in keys]).alias("keys"))


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned CT rows with the clinical outcome restored by a left join on patient id."""
    s = clean_tables({source: read_table(spark, data_dir, SOURCE_TABLES[source]) for source in ("clinical", "ct")})
    ct = s["ct"].drop("Outcome")
    return attach(ct, s["clinical"]).select("PatientID", "scan_id", "Outcome")


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the repaired test split conformed to the training split's columns.

    Gender is one-hot encoded on each split separately, so the indicator sets can differ;
    the test table takes the training order, drops its extra columns and gets absent
    ones as 0.
    """
    rep = clean.repair_clinical(read_table(spark, data_dir, "clinical_intake"))
    train = rep.filter(F.col("split") == "train")
    test = rep.filter(F.col("split") == "test")
    tr = OneHot.fit(train, ["Gender"]).transform(train)
    te = OneHot.fit(test, ["Gender"]).transform(test)
    aligned = align(te, tr.columns)
    have = set(te.columns)
    rows = [(i + 1, c, "test" if c in have else "added") for i, c in enumerate(aligned.columns)]
    return spark.createDataFrame(rows, "position int, column string, source string")


def build_cohort(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """One split of the three sources joined on patient, centre and outcome."""
    return build(spark, data_dir, split)


def cohort_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per centre after cleaning and joining the three sources, with the centre's
    outcome rate and the means of its imputed clinical measurements."""
    s = cleaned_sources(spark, data_dir)
    j = join_composite(s["clinical"], s["ct"], s["pet"]).filter(F.col("CenterID").isNotNull())
    return j.groupBy(F.col("CenterID").alias("center")).agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg(F.col("Outcome").cast("double")).alias("outcome_rate"),
        F.avg("Age").alias("mean_age"),
        F.avg("Weight").alias("mean_weight"),
        F.avg("Performance_status").alias("mean_performance_status"),
        F.avg("Tobacco").alias("tobacco_rate"),
    ).orderBy("center")


def cohort_attrition(spark: SparkSession, data_dir: str, skip_zero_iqr: bool = True) -> DataFrame:
    """Patients per clinical centre and how many of them the cleaned, joined cohort loses, by the first reason that applies."""
    patients, _ = traced_patients(spark, data_dir, skip_zero_iqr)
    counts = [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS]
    return patients.groupBy(F.col("CenterID").alias("center")).agg(F.count(F.lit(1)).alias("patients"), *counts)


def compare_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the cohort three sets of cleaning rules keep: first row per patient, first row per key, or all rows."""
    return compare_rule_sets({s: read_table(spark, data_dir, t) for s, t in SOURCE_TABLES.items()})


def repeat_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each patient's second record or scan agrees with the first, per source and measurement."""
    return repeats.repeat_agreement({s: read_table(spark, data_dir, t) for s, t in SOURCE_TABLES.items()})
