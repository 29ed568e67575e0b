"""How quality filters interact: what each removes first, again or alone, in every order.

A document fails some of five filters, so it survives those of the 32 subsets of filters that hold
none of them. These subsets are the bits of one 32-bit word, and counting each bit over all words gives
the survivors of every subset. Every figure of the report follows from these counts, whatever the order
in which the filters run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tasks import map_arrow, written
from cohortlab.llm.words import class_table, blocks, words

#: A: under 100 words, B: under 80 % distinct words, C: over 10 % capitals, D: holds a sign of markup or code,
#: E: same text as an earlier document
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
MARKUP = class_table("#$%&*|", False)
CAPITALS = class_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ", False)

#: for each set of failed filters, the word of the subsets that a document survives
SURVIVED = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def bit_counts(values: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``values`` have each bit set, by adders that save their carries.

    Three words of one weight become a word of sums and one of carries, which weigh twice as much, until at
    most two words of each weight are left to count bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(values):
        carries = [values[:0]]
        while len(values) > 2:
            k = len(values) // 3
            a, b, c = values[:k], values[k : 2 * k], values[2 * k : 3 * k]
            carries.append((a & b) | ((a ^ b) & c))
            values = np.concatenate((a ^ b ^ c, values[3 * k :]))
        counts += weight * (values[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        values, weight = np.concatenate(carries), weight * 2
    return counts


def text_failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The failed ones of filters A to D for each text of a block, as bits."""
    def per_row(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])

    found = words(data, offsets, lower=False)
    count = np.diff(found.first)
    order = np.lexsort((found.hash, found.row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(found.hash[order]) != 0) | (np.diff(found.row[order]) != 0)
    distinct = np.bincount(found.row[order][new], minlength=len(count))
    length = per_row((data & 0xC0) != 0x80)
    failed = (count < 100, 100 * distinct < 80 * count, 100 * per_row(CAPITALS[data]) > 10 * length, per_row(MARKUP[data]) > 0)
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, lang and failed: the filters that each document fails, as bits in the order of ``FILTERS``.

    ``docs`` needs doc_id, lang and text. A null text counts as an empty one. A text repeats another if a row
    with a smaller doc_id has the same; rows without a doc_id neither repeat nor are repeated.
    """
    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, data, offsets in blocks(batch.column("text").cast(pa.string())):
            part = batch.slice(row, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), part.column("digest"), pa.array(text_failures(data, offsets))], names)

    names = ["doc_id", "lang", "digest", "failed"]
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text", digest)
    rows = written(map_arrow(rows, kernel, "doc_id long, lang string, digest binary, failed int"), "failed_filters")
    # joined by doc_id as well, so that the copies of one text spread over all tasks
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "lang", F.col("failed").bitwiseOR(repeats).alias("failed"))


def subset_survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """part, documents, good and toxic: survivors of every subset of filters, per language.

    Each of the last three is an array with a count for each subset, numbered by its bits: of all documents, of those
    with label quality 1 and of those with toxic 1. Repeated labels of a document count once. The part of
    documents without a language is the empty text.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed.join(marks, "doc_id", "left").select(
        F.coalesce("lang", F.lit("")).alias("part"), "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = batch.column("part").dictionary_encode()
        code = parts.indices.to_numpy()
        order = np.argsort(code, kind="stable")
        edges = np.searchsorted(code[order], np.arange(len(parts.dictionary) + 1))
        survived = SURVIVED[batch.column("failed").to_numpy()][order]
        marked = [np.ones(len(code), bool), *(batch.column(c).to_numpy(zero_copy_only=False)[order] for c in ("good", "toxic"))]
        counts = [[bit_counts(survived[a:b][m[a:b]]) for a, b in zip(edges[:-1], edges[1:])] for m in marked]
        yield pa.RecordBatch.from_arrays([parts.dictionary, *(pa.array(c, pa.list_(pa.int64())) for c in counts)], ["part", "documents", "good", "toxic"])

    counted = map_arrow(rows, kernel, "part string, documents array<long>, good array<long>, toxic array<long>")
    return counted.groupBy("part").agg(*[F.array(*[F.sum(F.col(c)[i]) for i in range(SUBSETS)]).alias(c) for c in ("documents", "good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each of the 120 orders, per language.

    ``docs`` needs doc_id, lang and text, ``labels`` doc_id, quality and toxic. One row for each part, filter_order
    and step, zeros included: kept, removed, redundant (failed by this filter but removed before), unique_fails (failed by
    this filter alone), good_lost and toxic_lost (removed here, with that label), and shapley, what the filter removes
    summed over all orders. No documents give no rows.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = [(o, k + 1, FILTERS.index(o[k]), sum(1 << FILTERS.index(f) for f in o[:k])) for o in orders for k in range(len(FILTERS))]
    order, step, which, before = (np.array(column) for column in zip(*steps))
    bit = 1 << which
    after = before | bit
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            n, good, toxic = (np.array(row[c]) for c in ("documents", "good", "toxic"))
            removed = n[before] - n[after]
            shapley = np.array([removed[which == f].sum() for f in range(len(FILTERS))])[which]
            alone = n[(SUBSETS - 1) ^ bit] - n[SUBSETS - 1]
            figures = [n[after], removed, n[0] - n[bit] - removed, alone, good[before] - good[after], toxic[before] - toxic[after], shapley]
            yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(steps)), pa.array(order), pa.array(step, pa.int32()), *map(pa.array, figures)], names)

    figures = ", ".join(f"{name} long" for name in names[3:])
    return map_arrow(subset_survivors(failed_filters(docs), labels), kernel, f"part string, filter_order string, step int, {figures}")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents of a folder."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
