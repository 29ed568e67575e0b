"""How far a patient's second record agrees with the first, measurement by measurement."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.columns import numeric_columns, q
from cohortlab.plans import clean


def first_two(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key with two different ``order`` values or more: ``first`` and ``second``, the rows of the two smallest.

    Rows that repeat an ``order`` value count once. Rows with a null key or order are left out.
    """
    rows = df.where(q(key).isNotNull() & q(order).isNotNull())
    ranked = rows.withColumn("_place", F.dense_rank().over(Window.partitionBy(q(key)).orderBy(q(order)))).where("_place <= 2")
    row = F.struct(*[q(c) for c in df.columns])
    pair = [F.first(F.when(F.col("_place") == i, row), ignorenulls=True).alias(n) for i, n in ((1, "first"), (2, "second"))]
    return ranked.groupBy(q(key)).agg(*pair).where("second IS NOT NULL").select("first", "second")


def agreement(pairs: DataFrame, columns: list[str]) -> DataFrame:
    """For each column of the ``first`` and ``second`` rows: pairs, changed, mean_change and concordance, in one pass.

    Only pairs with both values count. Concordance is Lin's coefficient: 1 for equal values, lower for scatter and for a
    shift alike. It is null with fewer than two pairs or if all values are equal.
    """

    def report(name: str) -> F.Column:
        a, b = (F.col(side).getField(name).cast("double") for side in ("first", "second"))
        both = a.isNotNull() & b.isNotNull()
        x, y = F.when(both, a), F.when(both, b)
        shift = F.avg(x) - F.avg(y)
        varied = (F.count(x) > 1) & (F.min(F.least(x, y)) < F.max(F.greatest(x, y)))
        return F.struct(
            F.lit(name).alias("column"), F.count(x).alias("pairs"), F.count(F.when(x != y, 1)).alias("changed"), F.avg(y - x).alias("mean_change"),
            F.when(varied, 2 * F.covar_pop(x, y) / (F.var_pop(x) + F.var_pop(y) + shift * shift)).alias("concordance"),
        )

    return pairs.agg(F.array(*[report(c) for c in columns]).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def repeat_agreement(raw: dict[str, DataFrame]) -> DataFrame:
    """:func:`agreement` of every numeric measurement of the given raw sources ({clinical, ct, pet}), after structural repair."""
    reports = []
    for source, df in raw.items():
        spec = clean.SPECS[source]
        repaired = clean.repair(df, spec)
        columns = numeric_columns(repaired, exclude=[spec.id_column, spec.order_column])
        pairs = first_two(repaired.select(spec.id_column, spec.order_column, *[q(c) for c in columns]), spec.id_column, spec.order_column)
        reports.append(agreement(pairs, columns).select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, reports)
