"""Toxicity of whole texts: boosted trees over a few dense features, calibrated to probabilities.

A lexicon of words and word beginnings is learned from labelled texts. Features measure how densely
a text uses it, how close its terms stand to second-person words, and how much the text shouts,
punctuates and disguises words. Spark's gradient-boosted trees learn from them on labelled rows that did
not feed the lexicon, and isotonic regression on a third part turns their output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tasks import map_arrow, set_aside, written
from cohortlab.llm.words import ALNUM, Words, blocks, span_hashes, words

#: labelled rows used to fit, chosen by a hash of their id; more labels do not change the cost
FIT_ROWS = 40_000
#: terms of the lexicon, and documents of the fitting sample that must hold a term
LEXICON_TERMS = 5_000
TERM_DOCUMENTS = 3
PREFIX_BYTES = (4, 5)
NEAR_WORDS = 6
SECOND_PERSON = "you your yours du dich dir dein deine ihr euch sie tu te toi vous votre ton ta tes usted ustedes ti tus su".split()
FEATURES = ("hits", "hit_density", "weight", "top_weight", "near_you", "capitals", "punctuation", "disguised", "log_words")


def _terms(data: np.ndarray, w: Words) -> list[np.ndarray]:
    """Hashes of every word and of its beginnings, each kind apart from the others."""
    begins = [span_hashes(data, w.start, w.start + np.minimum(w.length, k), True) + np.uint64(k) for k in PREFIX_BYTES]
    return [w.hash, *(np.where(w.length >= k, b, w.hash) for k, b in zip(PREFIX_BYTES, begins))]


def learn_lexicon(labelled: DataFrame, n_toxic: int, n_clean: int) -> dict[int, float]:
    """Log-odds of the terms that mark toxic texts, from (text, toxic); at most ``LEXICON_TERMS``."""
    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        toxic = batch.column("toxic").to_numpy()
        for first, data, offsets in blocks(batch.column("text")):
            w = words(data, offsets, ALNUM)
            term, row = np.concatenate(_terms(data, w)), np.tile(w.row, 1 + len(PREFIX_BYTES))
            order = np.lexsort((term, row))
            term, row = term[order], row[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
            term, mark = term[new], toxic[first + row[new]]
            distinct, which = np.unique(term, return_inverse=True)
            marked = np.bincount(which, mark, len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(marked), pa.array(np.bincount(which, minlength=len(distinct)) - marked)], ["term", "toxic", "clean"])

    counts = map_arrow(labelled.select("text", "toxic"), kernel, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    odds = F.log((F.col("t") + 0.5) / (n_toxic + 1)) - F.log((F.col("c") + 0.5) / (n_clean + 1))
    best = counts.where(F.col("t") >= TERM_DOCUMENTS).withColumn("odds", odds).where("odds > 1.5")
    return {r["term"]: r["odds"] for r in best.orderBy(F.desc(F.col("odds") * F.sqrt("t")), "term").limit(LEXICON_TERMS).collect()}


def _row_sums(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each row are marked."""
    return np.diff(np.concatenate(([0], np.cumsum(marked)))[offsets])


def text_features(docs: DataFrame, lexicon: dict[int, float]) -> DataFrame:
    """``docs`` with ``features``: the values that FEATURES names, all 0 for null and empty texts."""
    docs = docs.drop("features")
    keys = np.array(sorted(lexicon), np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((keys, np.array([lexicon[k] for k in keys.tolist()])))
    you = "\n".join(SECOND_PERSON).encode()

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, odds = shared.value
        buffer = np.frombuffer(you, np.uint8)
        second = words(buffer, np.array([0, len(buffer)]), ALNUM).hash
        for first, data, offsets in blocks(batch.column("text").cast(pa.string())):
            part = batch.slice(first, len(offsets) - 1)
            n = part.num_rows
            w = words(data, offsets, ALNUM)
            weight = np.zeros(len(w.hash))
            if len(keys):
                for term in _terms(data, w):
                    signed = term.view(np.int64)
                    at = np.minimum(np.searchsorted(keys, signed), len(keys) - 1)
                    weight = np.maximum(weight, np.where(keys[at] == signed, odds[at], 0.0))
            hit = np.flatnonzero(weight > 0)
            spoken = np.flatnonzero(np.isin(w.hash, second))
            near = np.zeros(len(hit), bool)
            if len(spoken):
                at = np.searchsorted(spoken, hit)
                for side in (spoken[np.maximum(at - 1, 0)], spoken[np.minimum(at, len(spoken) - 1)]):
                    near |= (np.abs(side - hit) <= NEAR_WORDS) & (w.row[side] == w.row[hit])
            count = np.diff(w.first)
            top = np.zeros(n)
            np.maximum.at(top, w.row[hit], weight[hit])
            size, letters = np.maximum(np.diff(offsets), 1), ALNUM[data]
            mark = (data > 32) & ~letters
            inner = np.zeros(len(data), bool)
            if len(data) > 2:  # a sign or digit between letters
                letter = letters & ~((data >= 48) & (data <= 57))
                inner[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & (data[1:-1] > 32)
            hits = np.bincount(w.row[hit], minlength=n)
            columns = [
                hits, hits / np.maximum(count, 1), np.bincount(w.row[hit], weight[hit], n), top, np.bincount(w.row[hit], near, n),
                _row_sums((data >= 65) & (data <= 90), offsets) / size, _row_sums(mark, offsets) / size, _row_sums(inner, offsets) / np.maximum(count, 1), np.log1p(count),
            ]
            flat = np.column_stack(columns).astype(float).ravel()
            values = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(FEATURES), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, "features"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_arrow(docs, kernel, f"{fields}, features array<double>").withColumn("features", array_to_vector("features"))


class ToxicityModel:
    """A learned lexicon, boosted trees and their calibration; a constant where labels lack a class."""

    def __init__(self, lexicon: dict[int, float], trees: Model | None, scale: Model | None, rate: float):
        self.lexicon, self.trees, self.scale, self.rate = lexicon, trees, scale, rate

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with toxicity, 0 to 1, from text alone; a column of that name is replaced."""
        docs = docs.drop("toxicity")
        if self.trees is None:
            return docs.withColumn("toxicity", F.lit(self.rate))
        renamed, given = set_aside(docs, "text")
        raw = _raw(self.trees, text_features(renamed, self.lexicon))
        score = self.scale.transform(raw).withColumn("toxicity", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)))
        return score.select(*given, "toxicity")


def _raw(trees: Model, featured: DataFrame) -> DataFrame:
    return trees.transform(featured).withColumn("raw", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on at most ``fit_rows`` labelled documents.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1; others are left out).
    Repeated labels of a document count by their largest value.
    """
    order = F.xxhash64("doc_id")
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    sample = marked.orderBy(order, "doc_id").limit(fit_rows).withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10)))
    rows = written(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled")  # fit_rows ids at most
    count = {(r["_part"], r["toxic"]): r["n"] for r in rows.groupBy((F.col("_part") < 4).alias("_part"), "toxic").agg(F.count("*").alias("n")).collect()}
    total = sum(count.values())
    rate = (count.get((True, 1), 0) + count.get((False, 1), 0) + 0.5) / (total + 5)
    if min(count.get((part, toxic), 0) for part in (True, False) for toxic in (0, 1)) < 2:
        return ToxicityModel({}, None, None, min(rate, 0.49))
    lexicon = learn_lexicon(rows.where("_part < 4"), count[True, 1], count[True, 0])
    featured = text_features(rows.where("_part >= 4"), lexicon).select("features", F.col("toxic").cast("double").alias("label"), "_part")
    featured = written(featured, "text_features")
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(featured.where("_part < 8"))
    calibration = featured.where("_part >= 8") if featured.where("_part >= 8").select("label").distinct().count() == 2 else featured
    scale = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(_raw(trees, calibration).select("raw", "label"))
    return ToxicityModel(lexicon, trees, scale, rate)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = model.score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
