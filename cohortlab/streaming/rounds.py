"""Live early-stopping summaries of federated runs from a stream of round-log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.history import summarize_runs
from cohortlab.streaming.sinks import parquet_stream, read_target, upsert_version


def stream_round_monitor(
    spark: SparkSession,
    source: str,
    target_dir: str,
    checkpoint_dir: str,
    patience: int = 3,
    min_delta: float = 1e-6,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run (or resume) the stream keeping each run's stop summary current.

    The state store holds each run's set of distinct (round, loss, accuracy) entries, so
    repeated rows count once and late rows are placed by round; every micro-batch
    recomputes the summaries of the runs it touched and upserts them into ``target_dir``.
    """
    log = parquet_stream(spark, source, max_files_per_trigger)
    per_run = log.groupBy("run_id").agg(
        F.collect_set(F.struct(F.col("round").cast("int").alias("round"), F.col("global_loss").alias("loss"),
                               F.col("global_acc").alias("acc"))).alias("h")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        summary = summarize_runs(batch.withColumn("h", F.sort_array("h")), "run_id", patience, min_delta)
        upsert_version(summary, target_dir, "run_id")

    w = per_run.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def run_summaries(spark: SparkSession, target_dir: str) -> DataFrame:
    return read_target(spark, target_dir)
