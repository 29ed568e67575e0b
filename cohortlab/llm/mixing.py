"""Mixing the sources of a corpus to target shares of its words.

Each source gets a target number of words. The rates at which its documents are taken are, of all
rates that reach the target, those closest to taking every document once (by relative entropy):
exp(tilt * size), and at most ``MOST_COPIES``. The tilt solves a convex problem, the dual, by
Newton steps whose sums Spark takes over the counts of documents by source and size. The rates are then
rounded into whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tasks import written

#: no document is taken more often
MOST_COPIES = 3
#: documents of one source and size are ranked in parts of about so many
PART_ROWS = 256
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: float = MOST_COPIES) -> dict[str | None, float]:
    """Share out all words by weight; a target stops at ``most`` times its source, and the others take the rest.

    Sources without a positive weight get nothing. If all weighted sources are full, the rest stays unused.
    """
    left, targets = float(sum(sizes.values())), dict.fromkeys(sizes, 0.0)
    open_ = {s: weights.get(s, 0) for s in sizes if weights.get(s, 0) > 0}
    while open_:
        share = left / sum(open_.values())
        full = [s for s, w in open_.items() if share * w > most * sizes[s]]
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else share * open_[s]
        if not full:
            break
        for s in full:
            left -= targets[s]
            del open_[s]
    return targets


def _per_source(spark: SparkSession, values: Mapping[str | None, tuple], columns: str) -> DataFrame:
    return spark.createDataFrame([(s, *v) for s, v in values.items()], f"_source string, {columns}")


def _with_source(df: DataFrame, values: DataFrame) -> DataFrame:
    """Join values by source; a null source is one of its own."""
    return df.join(values, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _rate(most: float = MOST_COPIES) -> F.Column:
    return F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))


def solve_tilts(classes: DataFrame, sizes: Mapping[str | None, int], targets: Mapping[str | None, float]) -> dict[str | None, float]:
    """The tilt of each source at which its expected words meet its target, to one part in a billion.

    ``classes`` has source, size and n, the number of documents. A step that leaves the interval known to hold
    the solution, as it can where many rates are at their limit, is replaced by halving that interval.
    """
    tilts = {s: math.inf if targets[s] >= MOST_COPIES * n else -math.inf if targets[s] <= 0 else 0.0 for s, n in sizes.items()}
    bounds = {s: (-math.inf, math.inf) for s, t in tilts.items() if math.isfinite(t)}
    words = F.col("n") * F.col("size") * _rate()
    while bounds:
        state = _per_source(classes.sparkSession, {s: (tilts[s],) for s in bounds}, "tilt double")
        sums = _with_source(classes, state).where("tilt is not null").groupBy("source").agg(
            F.sum(words), F.sum(F.when(_rate() < MOST_COPIES, words * F.col("size"))), F.max("size"))
        for source, reached, slope, longest in sums.collect():
            tilt, excess = tilts[source], reached - targets[source]
            low, high = bounds[source]
            low, high = (low, tilt) if excess > 0 else (tilt, high)
            if abs(excess) <= 1e-9 * targets[source] or high - low <= 1e-15 * abs(tilt):
                del bounds[source]
                continue
            step = tilt - excess / slope if slope else math.nan
            if not low < step < high:
                step = (low + high) / 2 if math.isfinite(high - low) else tilt * 2 - math.copysign(1 / longest, excess)
            tilts[source], bounds[source] = step, (low, high)
    return tilts


def _round(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the classes of one source, from long to short; each takes over what the ones before missed."""
    group = group.sort_values("size", ascending=False)
    missing, copies = 0.0, []
    for size, n, rate in zip(group["size"].tolist(), group["n"].tolist(), group["rate"].tolist()):
        missing += n * rate * size
        copies.append(min(MOST_COPIES * n, max(0, round(missing / size))))
        missing -= copies[-1] * size
    return group.assign(copies=copies)[["source", "size", "n", "copies"]]


def mix_documents(docs: DataFrame, weights: Mapping[str | None, float]) -> DataFrame:
    """doc_id, source, size, source_size, target and copies: how often the mix takes each document.

    ``docs`` needs doc_id, source and text; ``weights`` has the weight of each source (None: that of rows
    without one), and a source that it does not name is left out. ``size`` counts the words that white space separates;
    null, empty and blank texts have none and are not taken. Repeated rows are documents of their own. The choice
    within a source and size follows a hash of doc_id, so that reruns agree. The sources, which the caller lists,
    are all that reaches the driver; sizes are rounded in one task a source, which holds a row for each
    distinct size, fewer than the square root of twice the source's words.
    """
    spark = docs.sparkSession
    sized = written(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    classes = written(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "size_counts")
    sizes = {s: int(n) for s, n in classes.groupBy("source").agg(F.sum(F.col("n") * F.col("size"))).collect()}
    targets = source_targets(sizes, weights)
    classes = classes.where("size > 0")
    tilts = _per_source(spark, {s: (t,) for s, t in solve_tilts(classes, sizes, targets).items()}, "tilt double")
    rated = _with_source(classes, tilts).withColumn("rate", _rate())
    rounded = written(rated.groupBy("source").applyInPandas(_round, "source string, size long, n long, copies long"), "copies")

    order = F.xxhash64("doc_id")
    chosen = sized.join(rounded.withColumnsRenamed({"source": "_source", "size": "_size"}), F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
    # of the n documents of a class, copies mod n are taken once more; parts of large classes start at an offset of their own
    parts = F.expr(f"(n - 1) div {PART_ROWS} + 1")
    chosen = chosen.withColumns({"_order": order, "_part": F.pmod(order, parts), "_more": F.col("copies") % F.col("n")})
    offset = F.when(parts > 1, F.pmod(F.xxhash64("_part", "size"), "n")).otherwise(0)
    ranked = chosen.selectExpr("*", "row_number() over (partition by source, size, _part order by _order, doc_id) _rank").withColumn("_offset", offset)
    copies = F.expr("copies div n + (_rank * _more + _offset) div n - ((_rank - 1) * _more + _offset) div n")
    result = ranked.select("doc_id", "source", "size", F.coalesce(copies, F.lit(0)).alias("copies"))
    return _with_source(result, _per_source(spark, {s: (n, targets[s]) for s, n in sizes.items()}, "source_size long, target double"))


def cycled_weights(sources: Iterable[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights that repeat over the sources in the order of their code points, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when the sources weigh 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    weights = cycled_weights(r[0] for r in docs.select("source").distinct().collect())
    return mix_documents(docs, weights).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
