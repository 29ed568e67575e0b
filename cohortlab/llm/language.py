"""Language of whole texts, by which languages' frequent letter groups they contain.

Every language's frequent four-byte groups go into one Bloom filter whose cells hold one bit per
language: reading a group's cells and combining them with AND names all languages that have it. A
text's hits per language, less those that the filter gives by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tasks import map_arrow
from cohortlab.llm.words import blocks, mix

#: least share of a language's groups that one group must have; so a language has at most 1 / share groups
LEAST_SHARE = 1e-5
#: a group also belongs to a language that uses it this often, relative to the language that uses it most
LEAST_RATIO = 0.2
CELLS = 1 << 20
HASHES = 3
UNKNOWN = "und"

_FOLD = np.full(256, 32, np.uint8)  # letters in lower case, UTF-8 bytes as they are, the rest as spaces
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def groups(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte groups of a block's rows with at most one space at a stretch, and their rows."""
    folded = _FOLD[data]
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    edges = np.concatenate(([0], np.cumsum(keep)))[offsets]
    folded = folded[keep].astype(np.uint32)
    if len(folded) < 4:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    value = folded[:-3] | folded[1:-2] << np.uint32(8) | folded[2:-1] << np.uint32(16) | folded[3:] << np.uint32(24)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
    inside = row[:-3] == row[3:]
    return value[inside], row[:-3][inside]


@dataclass
class LanguageFilter:
    """Languages, most frequent first, and the Bloom filter of their groups, 64 languages a column."""

    languages: list[str]
    masks: np.ndarray  # (columns, cells)
    chance: np.ndarray  # share of unknown groups that each language hits by chance

    def cells(self, grams: np.ndarray) -> list[np.ndarray]:
        h = mix(grams.astype(np.uint64) + np.uint64(1))
        return [((h >> np.uint64(21 * k)) % np.uint64(CELLS)).astype(np.int64) for k in range(HASHES)]

    def hits(self, grams: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
        """Hits of each row and language, corrected for those by chance."""
        cells = self.cells(grams)
        total = np.bincount(row, minlength=n_rows)
        out = np.zeros((n_rows, len(self.languages)))
        for column, masks in enumerate(self.masks):
            both = masks[cells[0]]
            for c in cells[1:]:
                both &= masks[c]
            for i in range(64 * column, min(64 * (column + 1), len(self.languages))):
                found = np.bincount(row[(both >> np.uint64(i % 64)) & np.uint64(1) == 1], minlength=n_rows)
                out[:, i] = np.maximum(found - self.chance[i] * total, 0) / max(1 - self.chance[i], 1e-9)
        return out


def fit_languages(labelled: DataFrame) -> LanguageFilter:
    """Learn the groups of each language from text and lang of all rows; rows without either are left out."""
    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names, code = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
        for first, data, offsets in blocks(batch.column("text"), 2 << 20):
            value, row = groups(data, offsets)
            key, count = np.unique(code[first + row].astype(np.uint64) << np.uint64(32) | value, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names[(key >> np.uint64(32)).astype(np.int64)].tolist(), pa.string()), pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(count)], ["lang", "gram", "n"])

    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    counts = map_arrow(rows, kernel, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))  # one row per language
    shares = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= LEAST_SHARE)
    found = shares.select("lang", "gram", "share", "total").toPandas()
    languages = found.groupby("lang")["total"].first().sort_values(ascending=False, kind="stable").index.tolist()
    masks = np.zeros((max(1, -(-len(languages) // 64)), CELLS), np.uint64)
    learned = LanguageFilter(languages, masks, np.zeros(len(languages)))
    found["ratio"] = found["share"] / found.groupby("gram")["share"].transform("max")
    for i, lang in enumerate(languages):
        grams = found[(found["lang"] == lang) & (found["ratio"] >= LEAST_RATIO)]["gram"].to_numpy()
        for cells in learned.cells(grams):
            masks[i // 64][cells] |= np.uint64(1) << np.uint64(i % 64)
        learned.chance[i] = ((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() ** HASHES
    return learned


def predict_languages(docs: DataFrame, learned: LanguageFilter) -> DataFrame:
    """``docs`` with lang_pred and lang_score, from text alone; columns of those names are replaced.

    The score is the winner's share of its own hits and the runner-up's. A null text, one without a letter, and any text
    when no language was learned get ``und`` and 0. Ties go to the more frequent language.
    """
    docs = docs.drop("lang_pred", "lang_score")

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names = np.array(learned.languages or [UNKNOWN], dtype=object)
        for first, data, offsets in blocks(batch.column("text").cast(pa.string())):
            part = batch.slice(first, len(offsets) - 1)
            value, row = groups(data, offsets)
            hits = learned.hits(value, row, part.num_rows) if learned.languages else np.zeros((part.num_rows, 1))
            ranked = np.sort(np.pad(hits, ((0, 0), (1, 0))), axis=1)
            score = ranked[:, -1] / np.maximum(ranked[:, -1] + ranked[:, -2], 1e-9)
            best = names[hits.argmax(axis=1)].tolist()
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(best, pa.string()), pa.array(score)], [*part.schema.names, "lang_pred", "lang_score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    out = map_arrow(docs, kernel, f"{fields}, lang_pred string, lang_score double")
    plain = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return out.withColumns({"lang_pred": F.when(plain, F.col("lang_pred")).otherwise(UNKNOWN), "lang_score": F.when(plain, F.col("lang_score")).otherwise(0.0)})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    learned = fit_languages(docs.where(~held_out))
    found = predict_languages(docs.select("doc_id", "text"), learned)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
