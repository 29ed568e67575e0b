"""Imputation: exact-median and mode fills, fitted in one pass and applied lazily."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.columns import missing_cell, q, text_columns, valid_number
from cohortlab.operators.quantiles import exact_medians


def missing_counts(df: DataFrame, columns) -> tuple[int, dict[str, int]]:
    """Row count and missing (null or NaN) cells per column, in one aggregate."""
    columns = list(columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(missing_cell(df, c), 1)).alias(f"m{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs).first()
    return int(row["_rows"]), {c: int(row[f"m{i}"]) for i, c in enumerate(columns)}


@dataclass
class MedianImputer:
    """Exact column medians learned on one table and applied to any table."""

    medians: dict[str, float | None] = field(default_factory=dict)
    missing: dict[str, int] = field(default_factory=dict)
    rows: int = 0

    @classmethod
    def fit(cls, df: DataFrame, columns, counted: tuple[int, dict[str, int]] | None = None) -> "MedianImputer":
        """Fit on ``df``; ``counted`` is an already computed ``missing_counts`` result
        covering ``columns``, which saves its pass over the table."""
        columns = list(columns)
        rows, missing = counted if counted is not None else missing_counts(df, columns)
        missing = {c: missing[c] for c in columns}
        counts = {c: rows - missing[c] for c in columns}
        return cls(exact_medians(df, columns, counts=counts), missing, rows)

    @property
    def empty_columns(self) -> list[str]:
        """Columns that had no value in the fitting table."""
        return [c for c, m in self.medians.items() if m is None]

    def transform(self, df: DataFrame, drop_empty: bool = False) -> DataFrame:
        """Fill nulls (and NaN) with the fitted medians; other columns pass through.

        With ``drop_empty`` a column that had no fitting values is dropped, otherwise it
        stays as it is.
        """
        out = []
        for c in df.columns:
            if c in self.medians:
                m = self.medians[c]
                if m is None:
                    if not drop_empty:
                        out.append(q(c))
                    continue
                filled = F.coalesce(valid_number(df, c), F.lit(float(m)))
                out.append(filled.alias(c))
            else:
                out.append(q(c))
        return df.select(*out)


def impute_median(df: DataFrame, columns) -> tuple[DataFrame, MedianImputer]:
    """Fill each column's gaps with that same table's exact median."""
    imp = MedianImputer.fit(df, columns)
    return imp.transform(df), imp


@dataclass
class ModeImputer:
    """Most frequent value per text column, smallest by code point on ties."""

    modes: dict[str, str] = field(default_factory=dict)
    missing: dict[str, int] = field(default_factory=dict)
    default: str = "Unknown"

    @classmethod
    def fit(cls, df: DataFrame, columns=None, default: str = "Unknown") -> "ModeImputer":
        columns = list(columns) if columns is not None else text_columns(df)
        if not columns:
            return cls({}, {}, default)
        # One long (column, value) stream, counted per pair with map-side combining.
        stacked = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast("string").alias("value")) for c in columns])
            ).alias("e")
        ).select("e.column", "e.value")
        counts = stacked.groupBy("column", "value").count()
        per_col = counts.groupBy("column").agg(
            F.min_by("value", F.when(F.col("value").isNotNull(), F.struct((-F.col("count")).alias("k"), F.col("value")))).alias("mode"),
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("missing"),
        )
        res = {r["column"]: (r["mode"], int(r["missing"])) for r in per_col.collect()}
        modes = {c: (res[c][0] if res.get(c) and res[c][0] is not None else default) for c in columns}
        missing = {c: res.get(c, (None, 0))[1] for c in columns}
        return cls(modes, missing, default)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.coalesce(q(c), F.lit(self.modes[c])).alias(c) if c in self.modes else q(c) for c in df.columns]
        )
