"""Tukey (1.5 IQR) fences from exact interpolated quartiles, and what uses them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.columns import q, valid_number
from cohortlab.operators.quantiles import approx_quantiles, exact_quantiles


@dataclass(frozen=True)
class Fence:
    p25: float | None
    p75: float | None
    k: float = 1.5

    @property
    def iqr(self):
        return None if self.p25 is None else self.p75 - self.p25

    @property
    def lower(self):
        return None if self.p25 is None else self.p25 - self.k * self.iqr

    @property
    def upper(self):
        return None if self.p25 is None else self.p75 + self.k * self.iqr


def iqr_bounds(df: DataFrame, columns, k: float = 1.5) -> dict[str, Fence]:
    """Fences per column from exact quartiles; an all-missing column gets null fences."""
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    return {c: Fence(v[0], v[1], k) for c, v in qs.items()}


def approx_iqr_bounds(df: DataFrame, columns, rank_error: float = 0.01, k: float = 1.5) -> dict[str, Fence]:
    """Fences from sketch quartiles whose ranks are within ``rank_error * n`` of exact."""
    qs = approx_quantiles(df, columns, [0.25, 0.75], rank_error)
    return {c: Fence(v[0], v[1], k) for c, v in qs.items()}


def outside(df: DataFrame, column: str, fence: Fence):
    """True where the value lies strictly outside the fence; null and NaN give false."""
    if fence.p25 is None:
        return F.lit(False)
    v = valid_number(df, column)
    return F.coalesce((v < F.lit(fence.lower)) | (v > F.lit(fence.upper)), F.lit(False))


def outlier_counts(df: DataFrame, fences: dict[str, Fence]) -> dict[str, int]:
    """Values strictly outside each column's fences, in one aggregate."""
    cols = list(fences)
    if not cols:
        return {}
    row = df.agg(*[F.count(F.when(outside(df, c, fences[c]), 1)).alias(f"o{i}") for i, c in enumerate(cols)]).first()
    return {c: int(row[f"o{i}"]) for i, c in enumerate(cols)}


def boxplot_whiskers(df: DataFrame, fences: dict[str, Fence]) -> dict[str, tuple]:
    """(whisker_low, whisker_high, fliers) per column: the most extreme values inside the
    fences and the count of values outside them."""
    cols = list(fences)
    aggs = []
    for i, c in enumerate(cols):
        f = fences[c]
        v = valid_number(df, c)
        if f.p25 is None:
            aggs += [F.lit(None).cast("double").alias(f"l{i}"), F.lit(None).cast("double").alias(f"h{i}")]
        else:
            aggs += [
                F.min(F.when(v >= F.lit(f.lower), v)).alias(f"l{i}"),
                F.max(F.when(v <= F.lit(f.upper), v)).alias(f"h{i}"),
            ]
        aggs.append(F.count(F.when(outside(df, c, f), 1)).alias(f"o{i}"))
    row = df.agg(*aggs).first()
    return {c: (row[f"l{i}"], row[f"h{i}"], int(row[f"o{i}"])) for i, c in enumerate(cols)}


def outlying_columns(df: DataFrame, fences: dict[str, Fence]):
    """Array of the names of a row's outlying columns, in the order of ``fences``."""
    return F.array_compact(F.array(*[F.when(outside(df, c, f), F.lit(c)) for c, f in fences.items()]))


def outlying(df: DataFrame, fences: dict[str, Fence], skip_zero_iqr: bool = False):
    """True where any value lies strictly outside its column's fences; nulls never do.

    With ``skip_zero_iqr`` a column whose quartiles are equal has no outliers; otherwise
    all its values but that one lie outside.
    """
    cond = F.lit(False)
    for c, f in fences.items():
        if not (skip_zero_iqr and f.iqr == 0):
            cond = cond | outside(df, c, f)
    return cond


def remove_outliers(df: DataFrame, columns, fences: dict[str, Fence] | None = None, skip_zero_iqr: bool = False):
    """Drop rows with a value strictly outside its column's fences; nulls never remove.

    All fences are fitted on the same input. Returns (kept rows, fences).
    """
    fences = fences or iqr_bounds(df, columns)
    return df.filter(~outlying(df, fences, skip_zero_iqr)), fences


def cap_outliers(df: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Clamp each value into its column's fences; null and NaN stay null."""
    out = []
    for c in df.columns:
        if c in fences and fences[c].p25 is not None:
            f = fences[c]
            v = valid_number(df, c)
            out.append(
                F.when(v < F.lit(f.lower), F.lit(f.lower)).when(v > F.lit(f.upper), F.lit(f.upper)).otherwise(v).alias(c)
            )
        elif c in fences:
            out.append(valid_number(df, c).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)
