"""Equi-joins of the cohort sources with data-frame style name handling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.columns import q


def merge(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "inner",
    suffixes=("_x", "_y"),
    null_safe: bool = True,
) -> DataFrame:
    """Join on same-named keys; clashing non-key names get ``suffixes`` (left, right).

    Output columns are the left table's columns in their order (keys in place), then the
    right table's non-key columns. Keys come from the left side (from the right for rows
    only it has). With ``null_safe`` a null key matches a null key, as in data-frame
    merges; set it to False to keep null keys out of the join. Spark chooses the
    physical join (broadcast for a side that its size estimate shows to be small, else
    sort-merge), and adaptive execution splits skewed key partitions.
    """
    on = [on] if isinstance(on, str) else list(on)
    lcols = [c for c in left.columns if c not in on]
    rcols = [c for c in right.columns if c not in on]
    clash = set(lcols) & set(rcols)
    lsuf, rsuf = suffixes
    lname = {c: (c + lsuf if c in clash else c) for c in lcols}
    rname = {c: (c + rsuf if c in clash else c) for c in rcols}
    L = left.select(*[q(k).alias(f"__lk{i}") for i, k in enumerate(on)], *[q(c).alias(lname[c]) for c in lcols])
    R = right.select(*[q(k).alias(f"__rk{i}") for i, k in enumerate(on)], *[q(c).alias(rname[c]) for c in rcols])
    conds = [
        (F.col(f"__lk{i}").eqNullSafe(F.col(f"__rk{i}")) if null_safe else F.col(f"__lk{i}") == F.col(f"__rk{i}"))
        for i in range(len(on))
    ]
    j = L.join(R, reduce(lambda a, b: a & b, conds), how)
    keys = {
        k: (F.coalesce(F.col(f"__lk{i}"), F.col(f"__rk{i}")) if how in ("right", "outer", "full") else F.col(f"__lk{i}")).alias(k)
        for i, k in enumerate(on)
    }
    out = [keys[c] if c in keys else F.col(lname[c]) for c in left.columns]
    return j.select(*out, *[F.col(rname[c]) for c in rcols])


def merge_chain(tables, on, how: str = "inner", suffixes=("_x", "_y"), null_safe: bool = True) -> DataFrame:
    """Join tables left to right; suffixes apply per step, so a name in all three of
    three tables ends as ``c_x``, ``c_y`` and ``c``."""
    return reduce(lambda a, b: merge(a, b, on, how, suffixes, null_safe), tables)


def composite_keys(tables, preferred=("PatientID", "CenterID", "Outcome"), fallback=("PatientID",)) -> list[str]:
    """The preferred composite key when every table has all of it, else the fallback."""
    if all(all(k in t.columns for k in preferred) for t in tables):
        return list(preferred)
    return list(fallback)


def join_safe(base: DataFrame, others: dict[str, DataFrame], keys, null_safe: bool = True) -> DataFrame:
    """Inner-join ``base`` with each of ``others`` ({suffix: table}) on ``keys``.

    ``base`` names are kept; a non-key name of another table that also occurs in any
    other input gets that table's suffix.
    """
    keys = list(keys)
    all_tables = [base, *others.values()]
    out = base
    for suffix, t in others.items():
        elsewhere = set()
        for u in all_tables:
            if u is not t:
                elsewhere |= set(u.columns)
        renamed = t.select(*[q(c).alias(c + suffix if (c not in keys and c in elsewhere) else c) for c in t.columns])
        out = merge(out, renamed, keys, "inner", ("", suffix), null_safe)
    return out


def attach_label(rows: DataFrame, labels: DataFrame, key: str = "PatientID", label: str = "Outcome") -> DataFrame:
    """Left-join a label column onto ``rows`` from a table with one row per ``key``."""
    lab = labels.select(q(key), q(label))
    base = rows.drop(label) if label in rows.columns else rows
    return base.join(lab, on=key, how="left")
