"""One-call table profile: shape, duplicates, per-column statistics, imputed and capped copies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.columns import is_numeric_type, missing_cell, numeric_columns, text_columns, valid_number
from cohortlab.operators.dedup import duplicate_count
from cohortlab.operators.impute import MedianImputer, ModeImputer
from cohortlab.operators.outliers import Fence, cap_outliers, outlier_counts
from cohortlab.operators.quantiles import exact_quantiles

PROFILE_SCHEMA = (
    "column string, type string, missing bigint, missing_pct double, count bigint, mean double, std double, "
    "min double, p25 double, p50 double, p75 double, max double, lower double, upper double, outliers bigint"
)


@dataclass
class ProfileReport:
    rows: int
    n_columns: int
    duplicate_rows: int
    columns: DataFrame  # one row per column
    imputed: DataFrame  # numeric gaps median-filled, text gaps mode-filled
    capped: DataFrame  # numeric values clamped into their fences


def profile(df: DataFrame, id_columns=()) -> ProfileReport:
    """Profile every column of ``df`` in a few aggregates.

    Missing means null or NaN. Numeric columns get count, mean, sample std, min,
    exact interpolated quartiles, max, 1.5-IQR fences and the number of values
    strictly outside them; other columns get nulls there.
    """
    spark = df.sparkSession
    cols = df.columns
    num = numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(missing_cell(df, c), 1)).alias(f"m{i}"))
        if c in num:
            v = valid_number(df, c)
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                     F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    n_rows = int(row["_rows"])
    counts = {c: int(row[f"n{cols.index(c)}"]) for c in num}
    qs = exact_quantiles(df, num, [0.25, 0.5, 0.75], counts=counts)
    fences = {c: Fence(qs[c][0], qs[c][2]) for c in num}
    outl = outlier_counts(df, fences)
    out = []
    for i, f in enumerate(df.schema.fields):
        c = f.name
        miss = int(row[f"m{i}"])
        pct = round(100.0 * miss / n_rows, 2) if n_rows else None
        if is_numeric_type(f.dataType):
            n = counts[c]
            fe = fences[c]
            out.append((c, f.dataType.simpleString(), miss, pct, n, row[f"a{i}"], row[f"s{i}"] if n >= 2 else None,
                        row[f"lo{i}"], *qs[c], row[f"hi{i}"], fe.lower, fe.upper, outl[c]))
        else:
            out.append((c, f.dataType.simpleString(), miss, pct, None, None, None, None, None, None, None, None,
                        None, None, None))
    columns = spark.createDataFrame(out, PROFILE_SCHEMA)
    columns = columns.withColumn("missing_pct", F.bround(F.lit(100.0) * F.col("missing") / F.lit(max(n_rows, 1)), 2))
    _, dups = duplicate_count(df)
    feats = [c for c in num if c not in set(id_columns)]
    med = MedianImputer(medians={c: qs[c][1] for c in feats})
    imputed = ModeImputer.fit(df, text_columns(df)).transform(med.transform(df))
    capped = cap_outliers(df, {c: fences[c] for c in feats})
    return ProfileReport(n_rows, len(cols), dups, columns, imputed, capped)
