"""Schema-level helpers: column roles, type selection, name normalization, empty columns."""

from __future__ import annotations

import functools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME_WS = re.compile(r"^\s+|\s+$")
FIRST_ROWS = 1_000  # rows looked at before the whole table is


@functools.lru_cache(maxsize=8192)
def q(name: str) -> Column:
    """Column reference that tolerates dots and spaces in the name.

    A reference is an unresolved, immutable expression that belongs to no DataFrame, so
    one object per name is reused: building it costs several JVM round trips, and wide
    tables build thousands of expressions from the same names.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of numeric (not boolean) columns, in schema order, minus ``exclude``."""
    ex = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in ex]


def text_columns(df: DataFrame, exclude=()) -> list[str]:
    ex = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in ex]


def select_by_type(df: DataFrame, numeric: bool = True, columns=None) -> DataFrame:
    """Keep the numeric (or the non-numeric) columns; ``columns`` reuses a fitted list."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_numeric_type(f.dataType) == numeric]
    return df.select(*[q(c) for c in columns])


def missing_cell(df: DataFrame, name: str) -> Column:
    """True where the cell is null, or NaN for floating columns."""
    return _missing_cell(name, is_float_type(df.schema[name].dataType))


@functools.lru_cache(maxsize=8192)
def _missing_cell(name: str, floating: bool) -> Column:
    c = q(name)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def valid_number(df: DataFrame, name: str) -> Column:
    """The cell as a double, null where it is null or NaN."""
    return _valid_number(name, is_float_type(df.schema[name].dataType))


@functools.lru_cache(maxsize=8192)
def _valid_number(name: str, floating: bool) -> Column:
    c = q(name).cast("double")
    return F.when(~F.isnan(c), c) if floating else c


def normalize_name(name: str) -> str:
    """Trim, then turn every space and every hyphen into an underscore."""
    return name.strip().replace(" ", "_").replace("-", "_")


def normalized_names(columns) -> list[tuple[str, str]]:
    """(original, normalized) pairs; raises if two normalized names collide ignoring case."""
    pairs = [(c, normalize_name(c)) for c in columns]
    seen: dict[str, str] = {}
    for orig, new in pairs:
        key = new.lower()
        if key in seen:
            raise ValueError(
                f"column names {seen[key]!r} and {orig!r} both normalize to {new!r} (ignoring case)"
            )
        seen[key] = orig
    return pairs


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name; data values are untouched."""
    return df.toDF(*[n for _, n in normalized_names(df.columns)])


def empty_columns(df: DataFrame) -> list[str]:
    """Columns in which every cell is null (or NaN).

    The first rows settle most columns; only those without a value there are counted over the whole table.
    """
    def without_value(rows: DataFrame, columns: list[str]) -> list[str]:
        counts = rows.agg(*[F.count(F.when(~missing_cell(df, c), 1)) for c in columns]).first()
        return [c for c, n in zip(columns, counts) if n == 0]

    left = without_value(df.limit(FIRST_ROWS), df.columns)
    return without_value(df.select(*[q(c) for c in left]), left) if left else []


def drop_empty_columns(df: DataFrame, columns=None) -> DataFrame:
    """Drop every column with no value; ``columns`` gives an already-fitted list."""
    empties = empty_columns(df) if columns is None else list(columns)
    keep = [c for c in df.columns if c not in set(empties)]
    return df.select(*[q(c) for c in keep])


def align_columns(df: DataFrame, columns, fill=0) -> DataFrame:
    """Conform ``df`` to ``columns``: that order, extra columns dropped, absent ones added as ``fill``.

    Existing nulls stay null.
    """
    have = set(df.columns)
    return df.select(*[q(c) if c in have else F.lit(fill).alias(c) for c in columns])
