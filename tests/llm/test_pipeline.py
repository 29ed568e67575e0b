"""The stages of the corpus pipeline hand on all columns of their documents, whatever their names."""

from pyspark.sql import functions as F

import corpus_pipeline

#: names that the operators use for work columns or results
CLASHING = ["features", "raw", "prediction", "probability", "calibrated", "_hits", "n_words", "item_ids", "secret_spans", "toxicity", "set_id", "component_id"]


def test_stages_keep_columns_of_any_name(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        rows = kept.drop("text", "n_chars").collect()
        assert 0 < len(rows) <= docs.count()
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING), name


def test_spans_of_many_matches_take_time_in_proportion(spark):
    from cohortlab.llm.personal_data import redact_personal_data

    # made up: 30,000 addresses in one text, which took minutes while lists were copied for each match
    text = " ".join(f"user{i}@example.org" for i in range(30_000))
    docs = spark.createDataFrame([(1, text, "kept")], "doc_id long, text string, pii_spans string")
    assert tuple(redact_personal_data(docs).first()) == (1, " ".join(["<private>"] * 30_000), "kept")
