"""A joined cohort kept current while clinical intakes, CT and PET scans arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.clean import SPECS, repair_rows
from cohortlab.streaming.sinks import parquet_stream, read_target, upsert_version

KEY = "PatientID"
AGREE = ("CenterID", "Outcome")
#: columns that the feeds reserve but never fill
RESERVED = ("Notes", "qc_reserved")


def _patient_states(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each patient's first record of every source, as one struct a source (null while there is none).

    ``feeds`` has repaired rows by source. A struct begins with the id that orders its source, so the smallest struct is
    the first record. In a stream this is the state kept per patient, and an update holds all three.
    """
    order = {s: SPECS[s].order_column for s in feeds}
    records = {s: F.struct(order[s], *[c for c in df.columns if c not in (KEY, order[s])]) for s, df in feeds.items()}
    types = {s: df.select(records[s].alias("r")).schema["r"].dataType for s, df in feeds.items()}
    rows = [df.select(KEY, *[(records[s] if s == source else F.lit(None).cast(types[s])).alias(s) for s in feeds]) for source, df in feeds.items()]
    union = rows[0]
    for more in rows[1:]:
        union = union.unionByName(more)
    return union.groupBy(KEY).agg(*[F.min(s).alias(s) for s in feeds])


def _joined(states: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """One row per patient state: the joined columns, and ``gone`` where the sources are not all there or disagree."""
    agree = F.lit(True)
    for c in AGREE:
        for s in ("ct", "pet"):
            agree = agree & F.col("clinical")[c].eqNullSafe(F.col(s)[c])
    complete = F.col("clinical").isNotNull() & F.col("ct").isNotNull() & F.col("pet").isNotNull()
    out = [F.col(KEY) if c == KEY else F.col("clinical")[c].alias(c) for c in columns["clinical"]]
    for source, other, suffix in (("ct", "pet", "_x"), ("pet", "ct", "_y")):
        own = [c for c in columns[source] if c not in (KEY, *AGREE, "split")]
        out += [F.col(source)[c].alias(c + suffix if c in columns[other] else c) for c in own]
    return states.select(*out, (~(complete & agree)).alias("gone"))


def join_records(feeds: dict[str, DataFrame]) -> DataFrame:
    """Batch form: the joined cohort of raw clinical, CT and PET rows."""
    repaired = {s: repair_rows(df, SPECS[s]).drop(*RESERVED) for s, df in feeds.items()}
    return _joined(_patient_states(repaired), {s: df.columns for s, df in repaired.items()}).where("not gone").drop("gone")


def stream_joined_cohort(
    spark: SparkSession,
    sources: dict[str, str],
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run (or resume) the stream that joins the three feeds into a table of patients whose sources agree.

    ``sources`` has the path of each feed (clinical, ct, pet). The state store keeps each patient's first record of each
    source for good, so no row comes too late. Every micro-batch upserts the patients it touched: a
    joined row appears, changes or goes as their first records do, and only the buckets of these patients are
    rewritten. The checkpoint makes a restart continue where the last run stopped.
    """
    feeds = {s: repair_rows(parquet_stream(spark, path, max_files_per_trigger), SPECS[s]).drop(*RESERVED) for s, path in sources.items()}
    columns = {s: df.columns for s, df in feeds.items()}

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_version(_joined(batch, columns), target_dir, KEY, gone="gone")

    w = _patient_states(feeds).writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def joined_cohort(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current joined table."""
    return read_target(spark, target_dir)
