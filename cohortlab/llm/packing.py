"""Packing tokenized documents into fixed-length training sequences with next to no padding.

Tokenizing is spread over the documents. How pieces combine is decided on the number of pieces of
each length alone, a table of at most ``sequence_length`` rows: sums of one, two and three lengths
that exactly fill a gap are looked up first, under the numbers still available, and what has no
exact complement is filled best-fit. Each recipe of lengths applies to many sequences at once, so the
plan stays small whatever the corpus holds, and pieces find their place by their rank among pieces
of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.byte_bpe import piece_cache
from cohortlab.llm.tasks import map_arrow, tokenizer_file, written
from cohortlab.llm.words import blocks

SEQUENCE_LENGTH = 2048
TOKENIZER = "byte_bpe_50k.json"
#: id that ends every document
END_ID = 0

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, sequence_length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Token ids of every document with an end id, cut into pieces of at most ``sequence_length``.

    Only longer documents are cut; the remainder comes first, so all later pieces are full. A null
    or empty text gives one piece that holds the end id alone. ``docs`` needs doc_id and text and
    may hold other columns; repeated rows are packed as often as they occur. The result has one row
    per piece with a checksum of its ids, the ids themselves if ``with_ids``, and the task it came from.
    """
    schema = _PIECES + (", ids array<int>" if with_ids else "")

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cache = piece_cache(tokenizer_path)
        part = TaskContext.get().partitionId()
        doc_ids = batch.column("doc_id")
        for row, data, offsets in blocks(batch.column("text")):
            ids, edges = cache.encode(data, offsets)
            lengths = np.diff(edges) + 1
            ids = np.insert(ids, edges[1:], END_ID).astype("<u4")
            begin = np.concatenate(([0], np.cumsum(lengths)))[:-1]
            pieces = -(-lengths // sequence_length)
            which = np.repeat(np.arange(len(lengths)), pieces)
            number = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = lengths - (pieces - 1) * sequence_length
            start = np.where(number == 0, 0, head[which] + (number - 1) * sequence_length)
            size = np.where(number == 0, head[which], sequence_length)
            at = begin[which] + start
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), size.tolist())]
            columns = [doc_ids.slice(row, len(lengths)).take(pa.array(which)), pa.array(number, pa.int32()), pa.array(start), pa.array(size), pa.array(crc, pa.int64()), pa.array(np.full(len(which), part, np.int32))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), kernel, schema)


def _exact(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``; largest first, or None."""
    if left[gap]:
        return [gap]
    a = np.arange((gap + 1) // 2, gap)
    pairs = a[(left[a] > 0) & (left[gap - a] > (a == gap - a))]
    if len(pairs):
        return [int(pairs[-1]), gap - int(pairs[-1])]
    for first in range(gap - 2, -(-gap // 3) - 1, -1):
        if left[first]:
            rest = gap - first
            b = np.arange(-(-rest // 2), min(first, rest - 1) + 1)
            c = rest - b
            ok = b[(left[b] > (b == first)) & (left[c] > (c == b).astype(int) + (c == first))]
            if len(ok):
                return [first, int(ok[-1]), rest - int(ok[-1])]
    return None


def plan_recipes(counts: dict[int, int], sequence_length: int = SEQUENCE_LENGTH) -> list[tuple[list[int], int]]:
    """(lengths, number of sequences) recipes that use up ``counts`` pieces of each length.

    The longest length left opens a sequence. Its gap is closed exactly if one to three lengths
    allow it; else the largest length that fits is taken and the smaller gap is tried again. A
    recipe repeats as long as all its lengths last.
    """
    left = np.zeros(sequence_length + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    recipes = []
    for opening in range(sequence_length, 0, -1):
        while left[opening]:
            recipe, rest = [opening], left.copy()
            rest[opening] -= 1
            gap = sequence_length - opening
            while gap:
                more = _exact(rest, gap)
                if more is None:
                    fits = np.flatnonzero(rest[1 : gap + 1])
                    if not len(fits):
                        break
                    more = [int(fits[-1]) + 1]
                for x in more:
                    rest[x] -= 1
                    gap -= x
                recipe += more
            lengths, uses = np.unique(recipe, return_counts=True)
            times = int((left[lengths] // uses).min())
            left[lengths] -= uses * times
            recipes.append((recipe, times))
    return recipes


def recipe_slots(recipes: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where pieces go by rank among their length.

    The ``times`` pieces of a row from its first rank on go to consecutive sequences.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for recipe, times in recipes:
        offset = 0
        for length in recipe:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every row of ``pieces`` (with length and part) its sequence_id and offset.

    ``pieces`` must be a written table: its rows are read twice.
    """
    by_part = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = recipe_slots(plan_recipes(counts, sequence_length))
    lengths, ranks = slots[:, 0], slots[:, 1]
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    starts = by_part.select("length", "part", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("_within", within).join(starts, ["length", "part"]).withColumn("_rank", F.col("_before") + F.col("_within") - 1)
    ranked = ranked.drop("_within", "_before", "part")
    order = np.lexsort((ranks, lengths))
    keys = (lengths * (1 << 48) + ranks)[order]
    table = slots[order]

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
        at = np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1
        sequence = table[at, 2] + rank - table[at, 1]
        keep = [n for n in batch.schema.names if n != "_rank"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), pa.array(sequence), pa.array(table[at, 3])], [*keep, "sequence_id", "offset"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank"]
    return map_arrow(ranked, kernel, ", ".join([*kept, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, sequence_length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and pack all pieces; one row per piece with its sequence and offset.

    An empty table gives no rows. A null doc_id stays null; its pieces are packed like any others.
    Places are found without the ids, which join them at the end and so are shuffled once and never sorted.
    """
    pieces = tokenize_pieces(docs, tokenizer_file(tokenizer_dir, TOKENIZER), sequence_length, with_ids)
    if not with_ids:
        return pack_pieces(written(pieces, "pieces"), sequence_length)
    pieces = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = pack_pieces(pieces.drop("ids"), sequence_length)
    columns = [c for c in placed.columns if c != "_row"]
    return pieces.select("_row", "ids").join(placed.hint("shuffle_hash"), "_row").select(*columns, "ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in 2048-token sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    names = [c.split()[0] for c in _PLACED.split(", ")]
    return pack_documents(docs).select(*names)
