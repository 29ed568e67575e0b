"""Benchmark passages in training documents: find them, name their items, cut them out.

Each task indexes the documents it holds (a shard) and looks up every phrase of the benchmark in
that index. A word that occurs nowhere in the benchmark cannot be part of a match, and neither can
a stretch of benchmark words shorter than the shortest phrase; both become separators before the index
is built, which keeps it a small part of the text without losing a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.fm_index import FMIndex
from cohortlab.llm.tasks import map_arrow, set_aside, written
from cohortlab.llm.words import ALNUM, Words, blocks, words

PHRASE_WORDS = 10
#: characters of benchmark text sent to the tasks at once; a larger benchmark takes several passes
PASS_CHARS = 16_000_000
#: bytes of text in one shard index, a row at least
SHARD_BYTES = 2 << 20


@dataclass
class Phrases:
    """Distinct phrases of a set of benchmark items, as symbols of their own vocabulary."""

    vocabulary: np.ndarray  # ascending word hashes; a word's symbol is its place + 2, 1 separates
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # phrases, offsets of their items, items
    shortest: int


def phrases_of(items: list[tuple[int, str]], size: int = PHRASE_WORDS) -> Phrases:
    """All runs of ``size`` words of each item; a shorter item is one phrase, an empty one none."""
    column = pa.array([t or "" for _, t in items], pa.string())
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    seen = []
    for first, data, offsets in blocks(column):
        w = words(data, offsets, ALNUM)
        seen.append(w.hash)
        for i in range(len(offsets) - 1):
            h = w.hash[w.first[i] : w.first[i + 1]]
            k = min(size, len(h))
            if k:
                runs = np.lib.stride_tricks.sliding_window_view(h, k)
                found.setdefault(k, []).append((runs, items[first + i][0]))
    vocabulary = np.unique(np.concatenate(seen)) if seen else np.zeros(0, np.uint64)
    by_length = []
    for k, runs in found.items():
        rows = np.searchsorted(vocabulary, np.concatenate([r for r, _ in runs])) + 2
        owners = np.repeat(np.array([i for _, i in runs], np.int64), [len(r) for r, _ in runs])
        distinct, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack((which.ravel(), owners)), axis=0)
        by_length.append((distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]))
    return Phrases(vocabulary, by_length, min(found, default=0))


def _expand(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range, its index repeated and the places it covers."""
    which = np.repeat(np.arange(len(count)), count)
    return which, np.repeat(start, count) + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)


def search_shard(w: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard lie in an occurrence of a phrase, and the distinct (row, item) hits."""
    hit = np.zeros(len(w.hash) + 1, np.int64)
    none = np.zeros((0, 2), np.int64)
    if not len(w.hash) or not phrases.shortest:
        return hit[:-1] > 0, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, w.hash), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == w.hash
    # stretches of benchmark words within a row
    opens = known.copy()
    opens[1:] &= ~known[:-1] | (w.row[1:] != w.row[:-1])
    start = np.flatnonzero(opens)
    if not len(start):
        return hit[:-1] > 0, none
    length = np.add.reduceat(known.astype(np.int64), start)
    long = length >= phrases.shortest
    start, length = start[long], length[long]
    if not len(start):
        return hit[:-1] > 0, none
    place = np.full(int((length + 1).sum()), -1, np.int64)  # word of each indexed symbol
    which, word = _expand(start, length)
    place[np.arange(len(word)) + which] = word
    index = FMIndex(np.where(place < 0, 1, at[place] + 2))
    hits = []
    for runs, edges, owners in phrases.by_length:
        low, high = index.search(runs)
        phrase, rows = _expand(low, high - low)
        first = place[index.locate(rows)]
        np.add.at(hit, first, 1)
        np.add.at(hit, first + runs.shape[1], -1)
        pairs = np.unique(np.column_stack((w.row[first], phrase)), axis=0) if len(first) else none
        k, owner = _expand(edges[pairs[:, 1]], edges[pairs[:, 1] + 1] - edges[pairs[:, 1]])
        hits.append(np.column_stack((pairs[k, 0], owners[owner])))
    return np.cumsum(hit[:-1]) > 0, np.unique(np.concatenate(hits), axis=0)


def _without(text: str, hits: np.ndarray) -> str:
    """``text`` with each stretch of hit words (given by number) cut out, from its first word to its last."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    w = words(data, np.array([0, len(data)]), ALNUM)
    hit = np.zeros(len(w.hash) + 2, bool)
    hit[hits + 1] = True
    first, last = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:]) - 1
    keep = np.ones(len(data), bool)
    for a, b in zip(first, last):
        keep[w.start[a] : w.start[b] + w.length[b]] = False
    return data[keep].tobytes().decode("utf-8")


def find_passages(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS, cut: bool = False) -> DataFrame:
    """``docs`` with n_words, n_hit and item_ids: words, words inside benchmark phrases, items found.

    ``docs`` needs text, ``benchmark`` item_id and text; columns of docs with the three new names are
    replaced. Null and empty texts have no words; an empty benchmark hits nothing. With ``cut``, the
    passages are also removed from text; texts without a hit stay as they are. Repeated item ids
    count once per document.

    A benchmark beyond ``PASS_CHARS`` is searched in several passes, with the table written between
    them, so that what tasks receive stays bounded.
    """
    docs, given = set_aside(docs.drop("n_words", "n_hit", "item_ids"), "text")
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-size // PASS_CHARS))
    parts = F.pmod(F.hash("item_id", "text"), F.lit(passes))
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "_hits": F.expr("cast(array() as array<int>)"), "item_ids": F.expr("cast(array() as array<bigint>)")})
    for k in range(passes):
        rows = benchmark.where(parts == k).where("item_id is not null").select(F.col("item_id").cast("long"), "text").collect()
        out = _search(out, phrases_of([(r[0], r[1]) for r in rows], phrase_words))
        if k < passes - 1:
            out = written(out, "passages")
    out = out.withColumn("n_hit", F.size("_hits").cast("long"))
    if cut:
        out = _cut(out)
    return out.select(*given, "n_words", "n_hit", "item_ids")


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Add one pass's hit word numbers and items to each row."""
    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, data, offsets in blocks(batch.column("text").cast(pa.string()), SHARD_BYTES):
            part = batch.slice(row, len(offsets) - 1)
            w = words(data, offsets, ALNUM)
            hit, pairs = search_shard(w, phrases)
            where = np.flatnonzero(hit)
            number = where - w.first[w.row[where]]
            numbers = _merged(part.column("_hits"), w.row[where], number, part.num_rows)
            items = _merged(part.column("item_ids"), pairs[:, 0], pairs[:, 1], part.num_rows)
            new = {"n_words": pa.array(np.diff(w.first)), "_hits": numbers.cast(pa.list_(pa.int32())), "item_ids": items}
            yield pa.RecordBatch.from_arrays([new.get(n, part.column(i)) for i, n in enumerate(part.schema.names)], part.schema.names)

    return map_arrow(docs, kernel, docs.schema)


def _merged(lists: pa.Array, row: np.ndarray, value: np.ndarray, n: int) -> pa.Array:
    """Each row's distinct values, those of ``lists`` and the new ones, ascending."""
    old_row = np.repeat(np.arange(n), lists.value_lengths().to_numpy(zero_copy_only=False))
    pairs = np.column_stack((np.concatenate((old_row, row)), np.concatenate((lists.flatten().to_numpy(), value))))
    pairs = np.unique(pairs, axis=0) if len(pairs) else pairs.reshape(0, 2)
    edges = np.searchsorted(pairs[:, 0], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(pairs[:, 1], pa.int64()))


def _cut(docs: DataFrame) -> DataFrame:
    """Remove the hit words of each row, and what stands between them, from its text."""
    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, hits = batch.column("text"), batch.column("_hits")
        out = texts.to_pylist()
        for i in np.flatnonzero(hits.value_lengths().to_numpy(zero_copy_only=False) > 0).tolist():
            out[i] = _without(out[i], hits[i].values.to_numpy())
        names = batch.schema.names
        yield pa.RecordBatch.from_arrays([pa.array(out, texts.type) if n == "text" else batch.column(k) for k, n in enumerate(names)], names)

    return map_arrow(docs, kernel, docs.schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark phrases, and which items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
