"""Exact top-k inner products: vectors in buckets of similar length, pruned before they are multiplied.

Vectors are grouped by length. The bucket of the longest gives each query a first k-th best score.
For every bucket that score sets the least cosine a vector needs. When it is high, one coordinate of
the query rules out most vectors; when it is low, only those too short are left out. What remains
is multiplied out, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.session import ship_code

#: vectors and queries that a task holds at once
BUCKET_VECTORS = 20_000
QUERY_BLOCK = 4_000
#: least cosine from which a coordinate prunes more than lengths do
COORDINATE_COSINE = 0.6


def scaled_vectors(table: DataFrame, scale: float = 1024.0) -> DataFrame:
    """(vec_id, v): components times ``scale``, rounded down; vectors with null or non-finite ones go."""
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(wrong, F.lit(True))
    return table.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("v"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as integers; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    count, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    out = np.zeros((len(count), width), np.int64)
    out[np.arange(width) < count[:, None]] = flat
    return out


def _survivors(q: np.ndarray, least: float, units: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Places of vectors, longest first, that may reach a product of ``least`` with ``q``."""
    length = float(np.sqrt(q @ q))
    if least <= 0 or not length:
        return np.arange(len(norms))
    needed = least / length * (1 - 1e-9)
    long = int(np.searchsorted(-norms, -needed, side="right"))
    if not long:
        return np.arange(0)
    cosine = needed / norms[0]
    if cosine < COORDINATE_COSINE:
        return np.arange(long)
    focus = int(np.abs(q).argmax())
    own = q[focus] / length
    spread = np.sqrt(max((1 - cosine**2) * (1 - own**2), 0)) + 1e-9
    return np.flatnonzero(np.abs(units[:long, focus] - own * cosine) <= spread) if abs(own) <= cosine else np.arange(long)


def _search(vectors: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """The ``k`` best of each (bucket, block) group for each of its queries."""
    def kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, rows = left.column("vec_id").to_numpy(), _matrix(left.column("v"), width)
        own, asked, least = right.column("vec_id").to_numpy(), _matrix(right.column("v"), width), right.column("least").to_numpy()
        out: list[tuple[np.ndarray, ...]] = []
        if len(ids) and len(own):
            norms = np.sqrt((rows.astype(float) ** 2).sum(axis=1))
            order = np.argsort(-norms, kind="stable")
            ids, rows, norms = ids[order], rows[order], norms[order]
            units = rows / np.maximum(norms, 1e-9)[:, None]
            if norms[0] * np.sqrt((asked.astype(float) ** 2).sum(axis=1).max()) < 2**52:
                rows, asked = rows.astype(float), asked.astype(float)  # products stay exact
            for i, q in enumerate(asked):
                at = _survivors(q.astype(float), least[i], units, norms)
                at = at[ids[at] != own[i]]
                score = (rows[at] @ q).astype(np.int64)
                best = np.lexsort((ids[at], -score))[:k]
                out.append((np.full(len(best), own[i]), ids[at][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    ship_code()
    keys = ("bucket", "part", "block")
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(kernel, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of every query with other ids.

    Both tables have vec_id and v (integers); ids should be unique. Ties go to the smaller id. A query
    gets fewer rows where fewer vectors exist; empty tables give none. Shorter vectors count as padded by zeros.
    """
    columns = ["query_id", "rank", "vec_id", "score"]
    queries = queries.select(F.col("vec_id").alias("vec_id"), F.col("v").alias("v"))  # often the same table
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x.cast("double"))
    sized = vectors.withColumn("norm", norm)
    facts = sized.agg(F.count("*"), F.max(F.size("v"))).first()
    total, width = facts[0], facts[1] or 0
    width = max(width, queries.agg(F.max(F.size("v"))).first()[0] or 0)
    buckets = max(1, min(-(-total // BUCKET_VECTORS), 1_000))
    cuts = sized.approxQuantile("norm", [i / buckets for i in range(1, buckets)], 0.1 / buckets) if buckets > 1 else []
    sized = sized.withColumn("bucket", F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c >= F.col("norm"))) if cuts else F.lit(0))
    # many vectors of one length share a bucket, which is then dealt out in parts
    counts = {r["bucket"]: -(-r["count"] // (2 * BUCKET_VECTORS)) for r in sized.groupBy("bucket").count().collect()}
    if not counts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    parts = F.create_map(*(F.lit(x) for b, n in counts.items() for x in (b, n)))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    sized = sized.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("bucket")]).cast("int")).drop("norm")
    dealt = sized.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    places = [F.struct(F.lit(b).alias("bucket"), F.lit(p).alias("part")) for b, n in sorted(counts.items()) for p in range(n)]
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def spread(rows: DataFrame, where: list) -> DataFrame:
        return rows.withColumn("at", F.explode(F.array(*where))).select("vec_id", "v", "least", "block", "at.bucket", "at.part")

    first = min(counts)
    start = _search(dealt.where((F.col("bucket") == first) & (F.col("part") == 0)), spread(asked.withColumn("least", F.lit(0.0)), places[:1]), k, width)
    least = start.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(0).cast("double").alias("least"))
    asked = asked.join(least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").fillna(0.0, ["least"])
    return _best(_search(dealt, spread(asked, places), k, width), k).select(*columns)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = scaled_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
