"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal), at least
``POWER`` * q words long, that no neighbouring word extends. Scale b finds the periods from b to
2b - 1: a run that long holds two aligned blocks of b words in a row that both occur again q words
later. The summed squared differences between a block's word numbers and the words at each later
place are zero exactly where the block occurs again; one convolution by a number-theoretic
transform gives them for all distances at once. Each distance that two neighbouring blocks share is
then compared word by word, which finds where the run starts and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tasks import map_arrow
from cohortlab.llm.words import Words, blocks, words

#: a run repeats its period at least so many times, and has at least so many words
POWER = 4
LEAST_WORDS = 6
#: 15 * 2**27 + 1, a prime whose products fit 64 bits; 31 generates its multiplicative group
PRIME = np.uint64(2013265921)
GENERATOR = 31
#: numbers transformed at once
CELLS = 1 << 18


class _Roots:
    """Powers of the roots of unity, by their order; negative orders have the inverse roots."""

    table: dict[int, np.ndarray] = {}


def _root_powers(order: int) -> np.ndarray:
    """The first half of the powers of a root of unity of the given order."""
    if order not in _Roots.table:
        p = int(PRIME)
        root = pow(GENERATOR, (p - 1) // abs(order), p)
        root = pow(root, -1, p) if order < 0 else root
        out = np.ones(1, np.uint64)
        while len(out) < abs(order) // 2:
            out = np.concatenate((out, out * np.uint64(pow(root, len(out), p)) % PRIME))
        _Roots.table[order] = out
    return _Roots.table[order]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, its places in bit-reversed order."""
    shape, half = rows.shape, rows.shape[1] // 2
    while half:
        pairs = rows.reshape(-1, 2, half)
        a, b = pairs[:, 0], pairs[:, 1]
        rows = np.stack(((a + b) % PRIME, (a + PRIME - b) * _root_powers(2 * half) % PRIME), axis=1)
        half //= 2
    return rows.reshape(shape)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """Undo :func:`transform`."""
    shape, half = rows.shape, 1
    while half < shape[1]:
        pairs = rows.reshape(-1, 2, half)
        a, b = pairs[:, 0], pairs[:, 1] * _root_powers(-2 * half) % PRIME
        rows = np.stack(((a + b) % PRIME, (a + PRIME - b) % PRIME), axis=1)
        half *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, int(PRIME))) % PRIME


def recurrences(numbers: np.ndarray, start: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) wherever a block of ``b`` words occurs again b to 2b - 1 words later."""
    padded = np.concatenate((numbers, np.zeros(3 * b, np.uint64)))  # word numbers begin at 1
    found = []
    step = max(1, CELLS // (4 * b))
    for k in range(0, len(start), step):
        at = start[k : k + step]
        window = np.zeros((len(at), 4 * b), np.uint64)
        window[:, : 3 * b] = padded[at[:, None] + np.arange(3 * b)]
        block = np.zeros_like(window)
        block[:, :b] = window[:, b - 1 :: -1] if b > 1 else window[:, :1]
        products = inverse_transform(transform(block) * transform(window) % PRIME)[:, 2 * b - 1 : 3 * b - 1]
        squares = np.cumsum(window * window % PRIME, axis=1)
        later = squares[:, 2 * b - 1 : 3 * b - 1] - squares[:, b - 1 : 2 * b - 1]
        row, place = np.nonzero((squares[:, b - 1 : b] + later) % PRIME == 2 * products % PRIME)
        found.append((at[row], place + b))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _number_words(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 1 that only equal words of the same row share, and how far on each word comes again."""
    order = np.lexsort((found.hash, found.row))
    h, row = found.hash[order], found.row[order]
    new = np.ones(len(order), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    numbers = np.empty(len(order), np.uint64)
    numbers[order] = np.cumsum(new)
    gap = np.full(len(order), len(order), np.int64)
    gap[order[:-1]] = np.where(new[1:], len(order), np.diff(order))
    return numbers, gap


def find_in_words(found: Words) -> np.ndarray:
    """(start, end, period) of every run of a block's words, by start and period; places count over the block."""
    n = len(found.hash)
    runs = np.zeros((0, 3), np.int64)
    if not n:
        return runs
    numbers, gap = _number_words(found)
    longest = int(np.diff(found.first).max())
    reach = np.zeros(n, np.int64)  # the furthest end of a run that starts here or before
    b = 1
    while POWER * b <= longest:
        # a block can only occur again if each of its words does, and its periods are new only outside of shorter ones
        start = np.flatnonzero(gap < 2 * b) * b
        start = start[reach[start] < start + 3 * b]
        if len(start):
            at, distance = recurrences(numbers, start, b)
            inside = reach[at] >= at + distance + b
            new = _extended(numbers, at[~inside], distance[~inside], b)
            if len(new):
                runs = np.concatenate((runs, new))
                np.maximum.at(reach, new[:, 0], new[:, 1])
                reach = np.maximum.accumulate(reach)
        gap = gap[: len(gap) // 2 * 2].reshape(-1, 2).max(axis=1)
        b *= 2
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(numbers: np.ndarray, at: np.ndarray, distance: np.ndarray, b: int) -> np.ndarray:
    """The runs around neighbouring blocks that occur again at the same distance."""
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(distance) != 0) | (np.diff(at) != b)
    edges = np.flatnonzero(new)
    several = np.diff(edges) > 1
    out = []
    for first, last, q in zip(at[edges[:-1][several]].tolist(), at[edges[1:][several] - 1].tolist(), distance[edges[:-1][several]].tolist()):
        low, high = max(0, first - b), min(len(numbers) - q, last + 2 * b)
        equal = np.zeros(high - low + 2, np.int8)
        equal[1:-1] = numbers[low:high] == numbers[low + q : high + q]
        change = np.diff(equal)
        begin, end = np.flatnonzero(change > 0) + low, np.flatnonzero(change < 0) + low + q
        out += [(s, e, q) for s, e in zip(begin.tolist(), end.tolist()) if e - s >= POWER * q]
    return np.unique(np.array(out, np.int64).reshape(-1, 3), axis=0)


def _collapsed(data: np.ndarray, offsets: np.ndarray, found: Words, runs: np.ndarray) -> pa.Array:
    """Each row's words without the repeats of its runs, joined by single spaces."""
    depth = np.zeros(len(found.hash) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    row, begin, end = found.row[kept], found.start[kept], found.start[kept] + found.length[kept]
    gaps = end[:-1][row[1:] == row[:-1]]  # white space follows every word but a row's last
    edge = np.zeros(len(data) + 1, np.int8)
    edge[begin] += 1
    edge[end] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8) > 0
    keep[gaps] = True
    out = data.copy()
    out[gaps] = ord(" ")
    ends = np.concatenate(([0], np.cumsum(keep)))[offsets]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out[keep]))


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with runs and collapsed: the runs of each text, and its words without their repeats.

    ``docs`` needs text; columns named runs or collapsed are replaced. A run has start (a word's
    number, from 0), length and period, in words that white space separates; runs are sorted by start,
    then period. ``collapsed`` has the words joined by single spaces, and of every run only the first
    period, less what other runs leave out. Null, empty and blank texts have no runs and collapse to an
    empty text. Rows are independent: repeated rows get equal results.
    """
    given = docs.drop("runs", "collapsed")
    names = given.columns
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, data, offsets in blocks(batch.column("text").cast(pa.string())):
            part = batch.slice(row, len(offsets) - 1)
            w = words(data, offsets, lower=False)
            runs = find_in_words(w)
            owner = w.row[runs[:, 0]]
            values = (runs[:, 0] - w.first[owner], runs[:, 1] - runs[:, 0], runs[:, 2])
            items = pa.StructArray.from_arrays([pa.array(v) for v in values], fields=list(run))
            edges = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            columns = [part.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(edges, items), _collapsed(data, offsets, w, runs)], [*names, "runs", "collapsed"])

    schema = given.selectExpr("*", "cast(null as array<struct<start:bigint,length:bigint,period:bigint>>) runs", "cast(null as string) collapsed").schema
    return map_arrow(given, kernel, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = find_runs(docs.select("doc_id", "text"))
    return found.withColumn("top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
