"""Jobs that repair, de-duplicate, impute and validate the raw cohort feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.text import (
    MISSING_TOKENS,
    canonical_category as canonical_expr,
    clip_unit,
    coerce_numeric as coerce_expr,
    map_with_default as map_expr,
    strip_text,
    title_case as title_expr,
)
from cohortlab.operators.columns import empty_columns, missing_cell, normalized_names, q
from cohortlab.operators.dedup import duplicate_count as dup_count, duplicate_groups, keep_first
from cohortlab.plans import clean
from cohortlab.plans.validate import quarantine
from cohortlab.session import new_work_dir
from cohortlab.sources.io import SOURCE_TABLES, infer_text_types, load_split as load_split_tables, read_table


def _raw(spark, d, source):
    return read_table(spark, d, SOURCE_TABLES[source])


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original and normalized name of every CT column, in schema order."""
    df = _raw(spark, data_dir, "ct")
    pairs = normalized_names(df.columns)
    return _rows(spark, [(i + 1, o, n) for i, (o, n) in enumerate(pairs)], "position int, original string, normalized string")


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of each raw source hold no value at all."""
    rows = []
    for source in ("clinical", "ct", "pet"):
        df = _raw(spark, data_dir, source)
        empt = set(empty_columns(df))
        rows += [(source, c, c in empt) for c in df.columns]
    return _rows(spark, rows, "source string, column string, dropped boolean")


def strip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids as given and with surrounding white space removed."""
    df = _raw(spark, data_dir, "clinical")
    return df.select("intake_id", F.col("PatientID").alias("raw"), strip_text("PatientID").alias("patient_id"))


def canonical_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical gender of every distinct raw gender text, with its row count."""
    df = _raw(spark, data_dir, "clinical")
    return df.groupBy(F.col("Gender").alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw", canonical_expr(F.col("raw")).alias("gender"), "rows"
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-cased centre of every distinct raw centre text in clinical and CT."""
    cli = _raw(spark, data_dir, "clinical").select(F.col("CenterID").alias("raw"))
    ct = _raw(spark, data_dir, "ct").select(F.col("CenterID").alias("raw"))
    return cli.unionAll(ct).groupBy("raw").agg(F.count(F.lit(1)).alias("rows")).select(
        "raw", title_expr(F.col("raw")).alias("center"), "rows"
    )


def _stack(df: DataFrame, columns, value_type="string") -> DataFrame:
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast(value_type).alias("raw")) for c in columns])).alias("e")
    ).select("e.column", "e.raw")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed value of every distinct raw text of the numeric-text columns."""
    cli = _stack(_raw(spark, data_dir, "clinical"), ["Age", "Weight", "Performance_status", "Tobacco", "Alcohol"])
    ct = _stack(_raw(spark, data_dir, "ct"), ["level_total"])
    return cli.unionAll(ct).groupBy("column", "raw").agg(F.count(F.lit(1)).alias("rows")).select(
        "column", "raw", coerce_expr(F.col("raw")).alias("value"), "rows"
    )


def clip_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flag's distinct parsed values before and after clamping into [0, 1]."""
    df = _raw(spark, data_dir, "clinical")
    flags = ["Tobacco", "Alcohol", "Surgery", "Chemotherapy", "Outcome"]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    parsed = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), coerce_expr(q(c), types[c]).alias("before")) for c in flags])).alias("e")
    ).select("e.column", "e.before")
    return parsed.groupBy("column", "before").agg(F.count(F.lit(1)).alias("rows")).select(
        "column", "before", clip_unit(F.col("before")).cast("double").alias("after"), "rows"
    )


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing tokens found per source and text column, with the cells they null."""
    parts = []
    for source in ("clinical", "ct", "pet"):
        df = _raw(spark, data_dir, source)
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        st = _stack(df, text).filter(F.col("raw").isin(list(MISSING_TOKENS)))
        parts.append(st.select(F.lit(source).alias("source"), "column", F.col("raw").alias("token")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out.groupBy("source", "column", "token").agg(F.count(F.lit(1)).alias("rows"))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired clinical flags with missing Tobacco and Alcohol set to 0."""
    rep = clean.repair_clinical(_raw(spark, data_dir, "clinical"))
    return rep.select(
        "intake_id",
        F.coalesce("Tobacco", F.lit(0.0)).alias("Tobacco"),
        F.coalesce("Alcohol", F.lit(0.0)).alias("Alcohol"),
        (F.col("Tobacco").isNull().cast("int") + F.col("Alcohol").isNull().cast("int")).alias("filled"),
    )


def map_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code of every distinct canonical gender (M 0, F 1, others 0)."""
    df = _raw(spark, data_dir, "clinical")
    g = df.select(canonical_expr("Gender").alias("gender"))
    return g.groupBy("gender").agg(F.count(F.lit(1)).alias("rows")).select("gender", map_expr("gender").alias("code"), "rows")


def repair_clinical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw clinical table, structurally repaired."""
    return clean.repair_clinical(_raw(spark, data_dir, "clinical"))


def repair_imaging(spark: SparkSession, data_dir: str, source: str = "ct") -> DataFrame:
    """The raw table of one imaging source (``ct`` or ``pet``), structurally repaired."""
    return clean.repair_imaging(_raw(spark, data_dir, source), source)


def _deduped(spark, data_dir, source):
    spec = clean.SPECS[source]
    rep = clean.repair(_raw(spark, data_dir, source), spec)
    return keep_first(rep, [spec.id_column], [spec.order_column]), spec


def impute_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value and filled cells of every imputed column of each cleaned source."""
    rows = []
    for source in ("clinical", "ct", "pet"):
        dd, spec = _deduped(spark, data_dir, source)
        _, rep = clean.impute_by_source(dd, spec)
        rows += [(source, c, None if v is None else float(v), int(n)) for c, v, n in rep.rows]
    return _rows(spark, rows, "source string, column string, fill_value double, filled bigint")


def clean_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end cleaning audit per source; the cleaned tables are written to a work folder."""
    out_dir = new_work_dir(spark, "clean_sources")
    rows = []
    for source in ("clinical", "ct", "pet"):
        res = clean.clean_source(_raw(spark, data_dir, source), clean.SPECS[source])
        res.table.write.mode("overwrite").parquet(f"{out_dir}/{source}")
        rows.append((source, res.rows_in, res.duplicates_removed, res.outliers_removed, res.rows_out,
                     res.columns_out, res.missing_cells))
        res.release()
    return _rows(spark, rows, "source string, rows_in bigint, duplicates_removed bigint, outliers_removed bigint, "
                              "rows_out bigint, columns_out int, missing_cells bigint")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by keep-first de-duplication per patient ('key') and per whole row ('row')."""
    rep = clean.repair_clinical(_raw(spark, data_dir, "clinical"))
    by_key = keep_first(rep, ["PatientID"], ["intake_id"]).select(F.lit("key").alias("mode"), "intake_id", "PatientID")
    by_row = keep_first(rep).select(F.lit("row").alias("mode"), "intake_id", "PatientID")
    return by_key.unionByName(by_row)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw clinical row that repeats, on the whole row and on the trimmed patient id."""
    raw = _raw(spark, data_dir, "clinical")
    rows = duplicate_groups(raw).select(F.lit("row").alias("subset"), "intake_id", "PatientID", "copies")
    keyed = raw.withColumn("_pid", strip_text("PatientID"))
    pats = duplicate_groups(keyed, ["_pid"]).select(F.lit("patient").alias("subset"), "intake_id", "PatientID", "copies")
    return rows.unionByName(pats)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first per whole row and per trimmed patient id, for each raw source."""
    out = []
    for source in ("clinical", "ct", "pet"):
        raw = _raw(spark, data_dir, source)
        n, d_row = dup_count(raw)
        _, d_key = dup_count(raw.withColumn("_pid", strip_text("PatientID")), ["_pid"])
        out += [(source, "row", n, d_row), (source, "key", n, d_key)]
    return _rows(spark, out, "source string, mode string, rows bigint, duplicates bigint")


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned clinical patients inside the IQR fences of age, weight and status."""
    dd, spec = _deduped(spark, data_dir, "clinical")
    imputed, _ = clean.impute_by_source(dd, spec)
    kept, _ = clean.remove_outliers(imputed, spec.present(imputed, spec.outlier_columns))
    return kept


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw clinical rows that break a validation rule, with the sorted rule names."""
    out_dir = new_work_dir(spark, "quarantine")
    _valid, bad = quarantine(_raw(spark, data_dir, "clinical"), out_dir)
    return bad.select("intake_id", "PatientID", "reasons")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type a headed-file reader would give each raw clinical column."""
    types = infer_text_types(_raw(spark, data_dir, "clinical"))
    return _rows(spark, types, "column string, inferred_type string, remaining bigint")


def load_split(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Raw rows of one split per source; any split other than train or test is refused."""
    tables = load_split_tables(spark, data_dir, split)
    rows = [(s, t.count()) for s, t in tables.items()]
    return _rows(spark, rows, "source string, rows bigint")
