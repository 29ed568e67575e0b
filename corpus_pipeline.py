"""A pipeline that turns raw documents into packed training sequences.

Toxic documents go, one document of each group of near duplicates stays, benchmark passages are cut
out, secrets are replaced, and what is left is packed into token sequences. Each stage reads what
the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontaminate, near_duplicates, packing, secrets, toxicity
from cohortlab.llm.tasks import set_aside, written


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars as its texts now have it."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, by a model of all labelled ones."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    renamed, given = set_aside(docs, "doc_id", "text")
    return model.score(renamed).where("toxicity < 0.5").select(*given)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    return near_duplicates.first_of_each_group(docs).select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that repeat ten words of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    renamed, given = set_aside(docs, "text")
    return _recounted(decontaminate.find_passages(renamed, benchmark, cut=True).select(*given))


def replace_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with keys, passwords and random strings replaced by a placeholder."""
    return _recounted(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in 2048-token sequences, with its ids."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
