"""Jobs that profile tables: shapes, missing values, summary statistics, IQR fences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.columns import missing_cell, numeric_columns, q, text_columns, valid_number
from cohortlab.operators.dedup import keep_first
from cohortlab.operators.impute import MedianImputer, ModeImputer, missing_counts
from cohortlab.operators.outliers import (
    approx_iqr_bounds as approx_fences,
    boxplot_whiskers,
    cap_outliers as cap,
    iqr_bounds as fences_of,
    outlier_counts as count_outliers,
    outlying_columns,
)
from cohortlab.operators.quantiles import exact_quantiles
from cohortlab.plans import clean
from cohortlab.plans.profile import profile
from cohortlab.sources.io import read_table

BLOOD_FEATURES = [
    "Age", "BMI", "Cholesterol", "BloodPressure", "HeartRate", "Hemoglobin", "Glucose", "SmokingStatus",
    "PhysicalActivity", "FamilyHistory", "LDL", "HDL", "Triglycerides", "CRP", "WhiteBloodCellCount",
    "Platelets", "VitaminD", "Calcium", "KidneyFunction", "LiverEnzymes",
]


def blood_features(df: DataFrame) -> list[str]:
    """The blood panel's numeric feature columns (every numeric column but the sample id)."""
    return numeric_columns(df, exclude=("sample_id",))


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and column types of each stored source table."""
    out = []
    for t in ("clinical_intake", "ct_features", "pet_features", "blood_panel"):
        df = read_table(spark, data_dir, t)
        n = df.count()
        for i, f in enumerate(df.schema.fields):
            out.append((t, n, len(df.columns), i + 1, f.name, f.dataType.simpleString()))
    return _rows(spark, out, "table string, rows bigint, columns int, position int, column string, type string")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric blood-panel column."""
    df = read_table(spark, data_dir, "blood_panel")
    cols = numeric_columns(df)
    return describe(df, cols)


def describe(df: DataFrame, cols) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        v = valid_number(df, c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    counts = {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75], counts=counts)
    out = []
    for i, c in enumerate(cols):
        n = counts[c]
        out.append((c, n, row[f"a{i}"], row[f"s{i}"] if n >= 2 else None, row[f"lo{i}"], *qs[c], row[f"hi{i}"]))
    return df.sparkSession.createDataFrame(
        out, "column string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
    )


def _unpivot_counts(df: DataFrame, cols, group=None) -> DataFrame:
    g = [group] if group else []
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.when(missing_cell(df, c), 1)).alias(f"m{i}") for i, c in enumerate(cols)]
    wide = df.groupBy(*[q(x).alias(x) for x in g]).agg(*aggs)
    return wide.select(
        *g, "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])).alias("e"),
    ).select(*g, F.col("_rows").alias("rows"), "e.column", "e.missing")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per repaired clinical column with their percentage, most missing first."""
    rep = clean.repair_clinical(read_table(spark, data_dir, "clinical_intake"), drop_empty=False)
    long = _unpivot_counts(rep, rep.columns)
    pct = F.bround(F.lit(100.0) * F.col("missing") / F.col("rows"), 2)
    rank = F.row_number().over(Window.orderBy(F.desc("missing"), "column"))
    return long.select("column", "missing", pct.alias("pct"), rank.cast("int").alias("rank"))


def missing_profile_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value shares per centre and column of the repaired clinical rows."""
    rep = clean.repair_clinical(read_table(spark, data_dir, "clinical_intake"))
    cols = [c for c in rep.columns if c != "CenterID"]
    long = _unpivot_counts(rep, cols, group="CenterID")
    return long.select(F.col("CenterID").alias("center"), "column", "rows", "missing",
                       F.bround(F.lit(100.0) * F.col("missing") / F.col("rows"), 2).alias("pct"))


def _imputed_sources(spark, data_dir):
    for source in ("clinical", "ct", "pet"):
        spec = clean.SPECS[source]
        rep = clean.repair(read_table(spark, data_dir, {"clinical": "clinical_intake", "ct": "ct_features", "pet": "pet_features"}[source]), spec)
        dd = keep_first(rep, [spec.id_column], [spec.order_column])
        imputed, _ = clean.impute_by_source(dd, spec)
        yield source, imputed


def residual_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells left per column after repair, de-duplication and imputation."""
    out = []
    for source, imputed in _imputed_sources(spark, data_dir):
        _, miss = missing_counts(imputed, imputed.columns)
        total = sum(miss.values())
        out += [(source, c, m, m > 0, total) for c, m in miss.items()]
    return _rows(spark, out, "source string, column string, missing bigint, any_missing boolean, total bigint")


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated clinical patients per centre, ordered by centre."""
    rep = clean.repair_clinical(read_table(spark, data_dir, "clinical_intake"))
    dd = keep_first(rep, ["PatientID"], ["intake_id"])
    return dd.filter(F.col("CenterID").isNotNull()).groupBy(F.col("CenterID").alias("center")).agg(
        F.count(F.lit(1)).alias("rows")).orderBy("center")


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences of every numeric blood-panel column."""
    df = read_table(spark, data_dir, "blood_panel")
    f = fences_of(df, numeric_columns(df))
    return _rows(spark, [(c, x.p25, x.p75, x.iqr, x.lower, x.upper) for c, x in f.items()],
                 "column string, p25 double, p75 double, iqr double, lower double, upper double")


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences and the number of values strictly outside them, per numeric blood-panel column."""
    df = read_table(spark, data_dir, "blood_panel")
    f = fences_of(df, numeric_columns(df))
    n = count_outliers(df, f)
    return _rows(spark, [(c, x.lower, x.upper, n[c]) for c, x in f.items()],
                 "column string, lower double, upper double, outliers bigint")


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and flier counts behind a box plot of each numeric column."""
    df = read_table(spark, data_dir, "blood_panel")
    cols = numeric_columns(df)
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    from cohortlab.operators.outliers import Fence
    f = {c: Fence(qs[c][0], qs[c][2]) for c in cols}
    wh = boxplot_whiskers(df, f)
    return _rows(spark, [(c, qs[c][0], qs[c][1], qs[c][2], *wh[c]) for c in cols],
                 "column string, p25 double, p50 double, p75 double, whisker_low double, whisker_high double, fliers bigint")


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based fences of the CT and PET feature columns, with bounded rank error."""
    out = []
    for source, table in (("ct", "ct_features"), ("pet", "pet_features")):
        df = read_table(spark, data_dir, table)
        cand = [c for c in numeric_columns(df, exclude=("scan_id", "Outcome")) if df.schema[c].dataType.simpleString() == "double"]
        empty = set(c for c in cand if c in _all_missing(df, cand))
        cols = [c for c in cand if c not in empty]
        f = approx_fences(df, cols, rank_error=0.01)
        out += [(source, c, x.p25, x.p75, x.lower, x.upper) for c, x in f.items()]
    return _rows(spark, out, "source string, column string, p25 double, p75 double, lower double, upper double")


def _all_missing(df, cols):
    n, miss = missing_counts(df, cols)
    return [c for c in cols if miss[c] == n]


def rows_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood-panel rows with a missing cell and how many cells they miss."""
    df = read_table(spark, data_dir, "blood_panel")
    n = None
    for c in df.columns:
        term = missing_cell(df, c).cast("int")
        n = term if n is None else n + term
    return df.select("sample_id", n.alias("n_missing")).filter(F.col("n_missing") > 0)


def missing_columns_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of each incomplete blood-panel row's missing columns, in schema order."""
    df = read_table(spark, data_dir, "blood_panel")
    names = F.array_compact(F.array(*[F.when(missing_cell(df, c), F.lit(c)) for c in df.columns]))
    return df.select("sample_id", names.alias("missing_columns")).filter(F.size("missing_columns") > 0)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood-panel rows with a value outside its column's fences, and which columns."""
    df = read_table(spark, data_dir, "blood_panel")
    f = fences_of(df, numeric_columns(df))
    return df.select("sample_id", outlying_columns(df, f).alias("columns")).filter(F.size("columns") > 0)


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood-panel features clamped into their own IQR fences."""
    df = read_table(spark, data_dir, "blood_panel")
    f = fences_of(df, blood_features(df))
    return cap(df, f)


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n raw clinical rows in intake order."""
    return read_table(spark, data_dir, "clinical_intake").orderBy("intake_id").limit(n)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood-panel features with gaps filled by the table's exact medians."""
    df = read_table(spark, data_dir, "blood_panel")
    feats = blood_features(df)
    imp = MedianImputer.fit(df, feats)
    return imp.transform(df.select("sample_id", *feats))


def impute_median_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test blood-panel cells filled with training medians, one row per test row and feature."""
    df = read_table(spark, data_dir, "blood_panel")
    feats = blood_features(df)
    imp = MedianImputer.fit(df.filter(F.col("split") == "train"), feats)
    test = df.filter(F.col("split") == "test")
    kept = [c for c in feats if imp.medians[c] is not None]
    entries = [
        F.struct(F.lit(c).alias("column"), F.coalesce(valid_number(test, c), F.lit(float(imp.medians[c]))).alias("value"),
                 missing_cell(test, c).alias("filled"))
        for c in kept
    ]
    return test.select("sample_id", F.explode(F.array(*entries)).alias("e")).select("sample_id", "e.column", "e.value", "e.filled")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode fill value and filled cells of each repaired clinical text column."""
    rep = clean.repair_clinical(read_table(spark, data_dir, "clinical_intake"), drop_empty=False)
    cols = text_columns(rep, exclude=("PatientID",))
    m = ModeImputer.fit(rep, cols)
    return _rows(spark, [(c, m.modes[c], m.missing[c]) for c in cols], "column string, fill_value string, filled bigint")


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the blood panel: type, missing share, statistics, fences, outliers."""
    return profile(read_table(spark, data_dir, "blood_panel")).columns
