"""Jobs that run the streaming pipelines over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import new_work_dir
from cohortlab.sources.io import SOURCE_TABLES
from cohortlab.streaming.cohort import joined_cohort, stream_joined_cohort
from cohortlab.streaming.intake import patients, stream_clean_intake as run_intake
from cohortlab.streaming.rounds import run_summaries, stream_round_monitor as run_monitor


def stream_clean_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clinical intakes into a per-patient table of first repaired intakes."""
    work = new_work_dir(spark, "intake_stream")
    run_intake(spark, f"{data_dir.rstrip('/')}/clinical_intake.parquet", f"{work}/patients", f"{work}/checkpoint")
    return patients(spark, f"{work}/patients")


def stream_round_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the round log into per-run early-stopping summaries."""
    work = new_work_dir(spark, "round_monitor")
    run_monitor(spark, f"{data_dir.rstrip('/')}/round_log.parquet", f"{work}/summary", f"{work}/checkpoint")
    return run_summaries(spark, f"{work}/summary")


def stream_join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream clinical intakes, CT and PET scans into the table of patients whose three sources agree."""
    work = new_work_dir(spark, "joined_stream")
    paths = {source: f"{data_dir.rstrip('/')}/{table}.parquet" for source, table in SOURCE_TABLES.items()}
    stream_joined_cohort(spark, paths, f"{work}/cohort", f"{work}/checkpoint")
    return joined_cohort(spark, f"{work}/cohort")
