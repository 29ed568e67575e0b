"""Incremental patient records: the first repaired intake per patient, kept current by a
stream and by batch merges into the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.dedup import keep_first
from cohortlab.plans.clean import CLINICAL, repair_rows
from cohortlab.streaming.sinks import parquet_stream, read_target, upsert_version

# The repaired patient record (the repaired clinical columns that carry values).
PATIENT_RECORD = [
    "PatientID", "CenterID", "Gender", "Tobacco", "Alcohol", "Performance_status", "Surgery", "Chemotherapy",
    "Age", "Weight", "Outcome", "split", "intake_id", "recorded_at",
]
KEY = "PatientID"
ORDER = "intake_id"


def repaired_records(raw: DataFrame) -> DataFrame:
    """Row-level repair of raw intakes, projected onto the patient record columns."""
    rep = repair_rows(raw, CLINICAL)
    return rep.select(*[c for c in PATIENT_RECORD if c in rep.columns])


def first_intake(records: DataFrame) -> DataFrame:
    """Per patient, the record with the smallest intake id (batch form)."""
    return keep_first(records, [KEY], [ORDER])


def _earliest_agg(records: DataFrame) -> DataFrame:
    rest = [c for c in records.columns if c not in (KEY, ORDER)]
    return records.groupBy(KEY).agg(F.min(F.struct(ORDER, *rest)).alias("r")).select(
        KEY, *[F.col(f"r.{c}").alias(c) for c in [ORDER, *rest]]
    ).select(*records.columns)


def stream_clean_intake(
    spark: SparkSession,
    source: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run (or resume) the stream that keeps one repaired record per patient.

    The streaming aggregate holds each patient's smallest-intake record in the state
    store; every micro-batch upserts the patients it changed into ``target_dir`` as a new
    version. The checkpoint makes a restart continue where the last run stopped.
    Returns the started query (already finished when ``available_now``).
    """
    records = repaired_records(parquet_stream(spark, source, max_files_per_trigger))
    earliest = _earliest_agg(records)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_version(batch, target_dir, KEY, ORDER)

    w = earliest.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def patients(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current patient table."""
    return read_target(spark, target_dir)


def upsert_patients(spark: SparkSession, target_dir: str, batch_raw: DataFrame) -> DataFrame:
    """Merge a batch of raw intakes into the patient table in place, as a new version.

    A new patient is inserted with its earliest repaired batch intake; an existing one
    keeps its row unless the batch holds a smaller intake id. Merging the same batch again
    changes nothing.
    """
    incoming = first_intake(repaired_records(batch_raw))
    current = patients(spark, target_dir)
    if current is not None:
        known = current.select(KEY, F.col(ORDER).alias("_known"))
        incoming = incoming.join(known, KEY, "left").where(F.col("_known").isNull() | (F.col(ORDER) < F.col("_known"))).select(*incoming.columns)
    upsert_version(incoming, target_dir, KEY, ORDER)
    return patients(spark, target_dir)
