"""Categorical encoders: one-hot indicators and label codes, fitted once and applied lazily.

``OneHot`` and ``LabelCodes`` serve models, whose columns and classes are few enough to name in a
plan. ``indicator_rows`` and ``code_table`` do the same work for any number of distinct values:
their levels stay in Spark tables and are joined.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.columns import q, text_columns
from cohortlab.session import cut_lineage

#: indicator columns of one source column, or classes of one model, that a plan can name
MAX_LEVELS = 10_000


@dataclass
class OneHot:
    """Indicator columns ``column_level`` for every sorted level but the first.

    Levels are the distinct non-null values of the fitting table in code-point order.
    A null, or a level not seen while fitting, gives all zeros.
    """

    levels: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns=None, max_levels: int = MAX_LEVELS) -> "OneHot":
        columns = list(columns) if columns is not None else text_columns(df)
        if not columns:
            return cls({})
        stacked = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast("string").alias("value")) for c in columns])).alias("e")
        ).select("e.column", "e.value").filter(F.col("value").isNotNull())
        per_col = stacked.groupBy("column", "value").agg(F.lit(1).alias("_one")).groupBy("column").agg(
            F.count(F.lit(1)).alias("k")
        )
        too_many = per_col.filter(F.col("k") > max_levels).collect()
        if too_many:
            raise ValueError(f"too many levels for columns, use indicator_rows: {[(r['column'], r['k']) for r in too_many]}")
        levels = {c: [] for c in columns}
        for r in stacked.distinct().collect():
            levels[r["column"]].append(r["value"])
        return cls({c: sorted(v) for c, v in levels.items()})

    def names(self) -> list[str]:
        return [f"{c}_{lv}" for c, lvls in self.levels.items() for lv in lvls[1:]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns by their indicators, placed after the other columns."""
        keep = [q(c) for c in df.columns if c not in self.levels]
        ind = []
        for c, lvls in self.levels.items():
            for lv in lvls[1:]:
                x = q(c) if c in df.columns else F.lit(None).cast("string")
                ind.append(F.coalesce((x == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{c}_{lv}"))
        return df.select(*keep, *ind)


@dataclass
class LabelCodes:
    """Label <-> 0-based code table of a model's classes."""

    labels: list[str]

    @classmethod
    def fit_sorted(cls, df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> "LabelCodes":
        """Codes in code-point order of the distinct non-null labels."""
        vals = df.select(q(column)).filter(q(column).isNotNull()).distinct().limit(max_levels + 1).collect()
        if len(vals) > max_levels:
            raise ValueError(f"more than {max_levels} classes in {column!r}, use code_table")
        return cls(sorted(r[0] for r in vals))

    def code_of(self, c, strict: bool = True):
        """Code column for label column ``c``; an unknown non-null label fails the job when strict."""
        x = q(c) if isinstance(c, str) else c
        m = F.create_map(*[v for i, lab in enumerate(self.labels) for v in (F.lit(lab), F.lit(i))])
        code = F.try_element_at(m, x)
        if strict:
            code = F.when(x.isNull(), F.lit(None).cast("int")).when(
                code.isNull(), F.raise_error(F.concat(F.lit("label not seen in training: "), x.cast("string")))
            ).otherwise(code)
        return code.cast("int")

    def label_of(self, code):
        """Label column for a 0-based code column."""
        c = q(code) if isinstance(code, str) else code
        arr = F.array(*[F.lit(v) for v in self.labels])
        return F.when((c >= 0) & (c < len(self.labels)), F.element_at(arr, (c + 1).cast("int")))


def code_table(df: DataFrame, column: str, first_along: str | None = None) -> DataFrame:
    """(label, code): codes 0, 1, ... of the distinct non-null labels, in code-point order.

    With ``first_along`` the codes follow the labels' first appearance along that column, ties in
    code-point order, and its value there is returned as ``first_<first_along>``. Labels are sorted by
    range over all tasks, and only the number of labels in each range passes through the driver.
    """
    labelled = df.where(q(column).isNotNull())
    if first_along:
        first = f"first_{first_along}"
        firsts = labelled.groupBy(q(column).alias("label")).agg(F.min(q(first_along)).alias(first))
        ordered = firsts.orderBy(q(first).asc_nulls_last(), "label")
    else:
        ordered = labelled.select(q(column).alias("label")).distinct().orderBy("label")
    # Places are written down before they are counted, so that a lost executor cannot change them.
    placed = cut_lineage(ordered.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_place")))
    ranges = placed.groupBy("_range").agg(F.count("*").alias("n"), F.min("_place").alias("low")).orderBy("_range").collect()
    shifts, before = [], 0
    for r in ranges:
        shifts.append((r["_range"], before - r["low"]))
        before += r["n"]
    shift = df.sparkSession.createDataFrame(shifts, "_range int, _shift long")
    code = (F.col("_place") + F.col("_shift")).cast("int").alias("code")
    return placed.join(F.broadcast(shift), "_range").select("label", code, *([q(first)] if first_along else []))


def with_codes(df: DataFrame, column: str, codes: DataFrame, out: str = "code") -> DataFrame:
    """``df`` with the code of each label as ``out``; null stays null, and a label without a code fails the job."""
    table = codes.select(F.col("label").alias("_label"), F.col("code").alias("_code"))
    unknown = F.raise_error(F.concat(F.lit("label not seen in training: "), q(column).cast("string"))).cast("int")
    code = F.when(q(column).isNotNull() & F.col("_code").isNull(), unknown).otherwise(F.col("_code"))
    return df.join(table, q(column) == F.col("_label"), "left").withColumn(out, code).drop("_label", "_code")


def indicator_rows(df: DataFrame, fitted_on: DataFrame, key: str, column: str) -> DataFrame:
    """The sparse form of one-hot columns: (key, level) for each row whose indicator is 1.

    Levels are the distinct non-null values of ``fitted_on`` but the first in code-point order. Rows
    that hold a null, the first level or an unseen one have all zeros, so no row here.
    """
    levels = fitted_on.select(q(column).cast("string").alias("level")).where("level IS NOT NULL").distinct()
    first = levels.agg(F.min("level").alias("_first"))
    kept = levels.join(F.broadcast(first), F.col("level") > F.col("_first")).select("level")
    return df.select(q(key), q(column).cast("string").alias("level")).join(kept, "level", "left_semi")


def distinct_labels(df: DataFrame, column: str) -> DataFrame:
    """Each distinct non-null label with its row count and the number of labels."""
    counts = df.filter(q(column).isNotNull()).groupBy(q(column).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("n_classes", F.count(F.lit(1)).over(Window.partitionBy()).cast("int"))
