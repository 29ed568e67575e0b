"""Training histories: de-duplicated round logs, patience-based stop summaries, run comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def early_stop_expr(h: Column, patience: int = 3, min_delta: float = 1e-6) -> Column:
    """Fold a round-sorted array of struct(round, loss, acc) into the stop summary.

    A round improves if ``loss + min_delta < best`` (the first non-null loss always
    does; a null loss never does). The stop round is the first round that ends
    ``patience`` consecutive non-improving rounds, else the last round.
    """
    init = F.struct(
        F.lit(None).cast("double").alias("best"),
        F.lit(None).cast("int").alias("best_round"),
        F.lit(None).cast("double").alias("best_acc"),
        F.lit(0).alias("wait"),
        F.lit(None).cast("int").alias("stop"),
    )

    def step(acc, x):
        stopped = acc["stop"].isNotNull()
        improves = (~stopped) & x["loss"].isNotNull() & (
            acc["best"].isNull() | (x["loss"] + F.lit(min_delta) < acc["best"])
        )
        wait = F.when(stopped, acc["wait"]).when(improves, F.lit(0)).otherwise(acc["wait"] + 1)
        stop = F.when(stopped, acc["stop"]).when(
            (~improves) & (acc["wait"] + 1 >= F.lit(patience)), x["round"]
        )
        return F.struct(
            F.when(improves, x["loss"]).otherwise(acc["best"]).alias("best"),
            F.when(improves, x["round"]).otherwise(acc["best_round"]).alias("best_round"),
            F.when(improves, x["acc"]).otherwise(acc["best_acc"]).alias("best_acc"),
            wait.alias("wait"),
            stop.cast("int").alias("stop"),
        )

    return F.aggregate(h, init, step)


def dedupe_log(df: DataFrame) -> DataFrame:
    """Rows identical in every column count once (a hash aggregate with map-side combining)."""
    return df.distinct()


def early_stop_summary(
    df: DataFrame,
    run_col: str = "run_id",
    round_col: str = "round",
    loss_col: str = "global_loss",
    acc_col: str = "global_acc",
    patience: int = 3,
    min_delta: float = 1e-6,
) -> DataFrame:
    """Per run: best round, stop round, best loss, accuracy at the best round, rounds logged.

    Repeated identical rows count once and rounds are taken in round order, whatever the
    order the rows were logged in. A run's rounds are bounded by its training schedule,
    so one array per run is small.
    """
    per_run = df.groupBy(run_col).agg(
        F.sort_array(
            F.collect_set(F.struct(F.col(round_col).cast("int").alias("round"), F.col(loss_col).alias("loss"), F.col(acc_col).alias("acc")))
        ).alias("h")
    )
    return summarize_runs(per_run, run_col, patience, min_delta)


def summarize_runs(per_run: DataFrame, run_col: str, patience: int, min_delta: float) -> DataFrame:
    """Apply :func:`early_stop_expr` to a table of (run, sorted history array)."""
    s = early_stop_expr(F.col("h"), patience, min_delta)
    return per_run.select(
        F.col(run_col),
        s["best_round"].alias("best_round"),
        F.coalesce(s["stop"], F.element_at(F.col("h"), -1)["round"]).cast("int").alias("stop_round"),
        s["best"].alias("best_loss"),
        s["best_acc"].alias("best_acc"),
        F.size(F.array_distinct(F.transform(F.col("h"), lambda x: x["round"]))).cast("int").alias("rounds"),
    )


def compare_runs(df: DataFrame, runs, run_col="run_id", round_col="round", acc_col="global_acc", loss_col="global_loss") -> DataFrame:
    """Line up accuracy and loss of the given runs by round, 1..longest last round.

    ``runs`` is a list of run ids (or None for a missing run); run i gives columns
    ``acc_<letter>`` and ``loss_<letter>`` (a, b, ..., z, aa, ...), null where it has no such round.
    """
    spark = df.sparkSession
    single = "abcdefghijklmnopqrstuvwxyz"
    letters = [x + y for x in ["", *single] for y in single]
    chosen = [r for r in runs if r is not None]
    log = dedupe_log(df.select(run_col, round_col, acc_col, loss_col))
    if chosen:
        last = log.filter(F.col(run_col).isin(chosen)).agg(F.max(round_col)).first()[0] or 0
    else:
        last = 0
    out = spark.range(1, int(last) + 1).select(F.col("id").cast("int").alias("round"))
    for i, r in enumerate(runs):
        a, lo = f"acc_{letters[i]}", f"loss_{letters[i]}"
        if r is None:
            out = out.withColumn(a, F.lit(None).cast("double")).withColumn(lo, F.lit(None).cast("double"))
            continue
        part = log.filter(F.col(run_col) == F.lit(r)).select(
            F.col(round_col).cast("int").alias("round"), F.col(acc_col).alias(a), F.col(loss_col).alias(lo)
        )
        out = out.join(part, on="round", how="left")
    return out.orderBy("round")
