"""Standardization and feature assembly."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.columns import q, valid_number


@dataclass
class Standardizer:
    """Per-column mean and population standard deviation (0 replaced by 1)."""

    columns: list[str] = field(default_factory=list)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns) -> "Standardizer":
        columns = list(columns)
        aggs = []
        for i, c in enumerate(columns):
            v = valid_number(df, c)
            aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
        row = df.agg(*aggs).first() if columns else None
        means, stds = {}, {}
        for i, c in enumerate(columns):
            m, s = row[f"m{i}"], row[f"s{i}"]
            means[c] = 0.0 if m is None else float(m)
            stds[c] = 1.0 if (s is None or s == 0.0) else float(s)
        return cls(columns, means, stds)

    def column(self, c: str):
        return (q(c).cast("double") - F.lit(self.means[c])) / F.lit(self.stds[c])

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column by its z-score."""
        fitted = set(self.columns)
        return df.select(*[self.column(c).alias(c) if c in fitted else q(c) for c in df.columns])

    def vector(self, names=None):
        """Array column of the z-scores in ``names`` order (default: fitted order)."""
        names = names or self.columns
        return F.array(*[self.column(c) for c in names])


def assemble_features(df: DataFrame, columns, keep=(), out: str = "features", check: bool = True) -> DataFrame:
    """Pack ordered numeric columns into one ``array<double>`` per row.

    With ``check`` a null (or NaN) value fails the job with the column's name, since a
    network cannot take a missing input.
    """
    cols = list(columns)
    vals = []
    for c in cols:
        v = valid_number(df, c)
        if check:
            v = F.when(v.isNull(), F.raise_error(F.lit(f"missing value in feature column {c!r}"))).otherwise(v)
        vals.append(v)
    return df.select(*[q(k) for k in keep], F.array(*vals).cast("array<double>").alias(out))
