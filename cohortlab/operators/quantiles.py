"""Exact and approximate quantiles over many columns, distributed.

Exact quantiles use linear interpolation at position ``(n - 1) * q`` of the sorted
non-missing values, the rule of the usual data-frame libraries. Spark's ``percentile``
aggregate is exact but merges every distinct value of a column into one buffer, so it
does not survive very large tables. Here each needed rank is found by selection
instead:

1. one aggregate counts the values of every column; a column with at most
   ``max_window`` values is finished by Spark's exact ``percentile`` in one more
   aggregate, whose buffer is then bounded;
2. for larger columns, while a rank's candidate window holds more than ``max_window`` values, a
   ``percentile_approx`` sketches of groups of partitions bracket the rank and one counting pass
   gives the number of values below the bracket and inside it (each pass shrinks the window
   more than a hundredfold);
3. one final pass keeps only the values inside the small windows, counts repeats of a value, and
   picks the exact ranks from running counts of the distinct values.

Only the counts, the quantiles of each group and the picked values reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.columns import valid_number

DEFAULT_MAX_WINDOW = 50_000
SKETCH_GROUPS = 32  # groups of partitions whose sketches are merged apart
POINTS = 500  # quantiles taken from the sketch of each group


@dataclass
class _Target:
    column: str
    rank: int  # 0-based rank among the column's sorted values
    lo: float | None = None  # inclusive lower bound of the window, None = unbounded
    hi: float | None = None  # inclusive upper bound, None = unbounded
    below: int = 0  # values strictly below ``lo``
    inside: int = 0  # values within [lo, hi]
    value: float | None = None
    done: bool = False


def _in_window(v, t: _Target):
    cond = v.isNotNull()
    if t.lo is not None:
        cond = cond & (v >= F.lit(t.lo))
    if t.hi is not None:
        cond = cond & (v <= F.lit(t.hi))
    return cond


def column_counts(df: DataFrame, columns) -> dict[str, int]:
    """Non-missing (non-null, non-NaN) values per column, in one aggregate."""
    if not columns:
        return {}
    row = df.agg(*[F.count(valid_number(df, c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}


def sketch_points(df: DataFrame, windows, accuracy: int) -> list:
    """For each group of partitions, how many values lie in each window, and POINTS + 1 evenly spaced quantiles of them.

    ``windows`` are (column, lo, hi). Partitions are dealt out over SKETCH_GROUPS groups, so that no task merges the
    sketches of the whole table.
    """
    steps = F.array(*[F.lit(i / POINTS) for i in range(POINTS + 1)])
    values, aggs = [], []
    for i, (c, lo, hi) in enumerate(windows):
        v = valid_number(df, c)
        values.append(F.when(_in_window(v, _Target(c, 0, lo, hi)), v).alias(f"v{i}"))
        aggs += [F.count(f"v{i}").alias(f"n{i}"), F.percentile_approx(f"v{i}", steps, accuracy).alias(f"p{i}")]
    dealt = df.select((F.spark_partition_id() % SKETCH_GROUPS).alias("_group"), *values)
    return dealt.groupBy("_group").agg(*aggs).drop("_group").collect()


def _bracket(counts: list[int], points: list, rank: int, accuracy: int) -> tuple[float | None, float | None]:
    """Values around the one of a 0-based rank, from each group's count and quantiles; None where no point is far enough."""
    value = np.concatenate([np.asarray(p[1:], np.float64) for p in points])
    weight = np.repeat(np.asarray(counts) / POINTS, POINTS)
    order = np.argsort(value, kind="stable")
    value, weight = value[order], weight[order]
    upto = np.cumsum(weight)
    # a group's count of values below a point is off by one step and the sketch's own error at most
    slack = sum(counts) * (1 / POINTS + 1 / accuracy) + len(counts)
    low = np.searchsorted(upto - weight, rank - slack, side="right") - 1
    high = np.searchsorted(upto, rank + 1 + slack)
    return (float(value[low]) if low >= 0 else None), (float(value[high]) if high < len(value) else None)


def _refine(df: DataFrame, targets: list[_Target], accuracy: int) -> None:
    """One bracketing round for every target whose window is still too large."""
    vals = {t.column: valid_number(df, t.column) for t in targets}
    windows = list(dict.fromkeys((t.column, t.lo, t.hi) for t in targets))  # the ranks of one window share a sketch
    groups = sketch_points(df, windows, accuracy)
    proposals = []
    for t in targets:
        i = windows.index((t.column, t.lo, t.hi))
        filled = [g for g in groups if g[f"n{i}"]]
        lo, hi = _bracket([g[f"n{i}"] for g in filled], [g[f"p{i}"] for g in filled], t.rank - t.below, accuracy) if filled else (None, None)
        proposals.append(_Target(t.column, t.rank, t.lo if lo is None else lo, t.hi if hi is None else hi))
    cnt = []
    for i, p in enumerate(proposals):
        v = vals[p.column]
        below = v < F.lit(p.lo) if p.lo is not None else F.lit(False)
        cnt.append(F.count(F.when(v.isNotNull() & below, 1)).alias(f"b{i}"))
        cnt.append(F.count(F.when(_in_window(v, p), 1)).alias(f"w{i}"))
    row = df.agg(*cnt).first()
    for i, (t, p) in enumerate(zip(targets, proposals)):
        below, inside = int(row[f"b{i}"]), int(row[f"w{i}"])
        if not below <= t.rank < below + inside:
            continue
        if p.lo is not None and p.lo == p.hi:
            t.lo, t.hi, t.below, t.inside = p.lo, p.hi, below, inside
            t.value, t.done = float(p.lo), True
        elif inside < t.inside:
            t.lo, t.hi, t.below, t.inside = p.lo, p.hi, below, inside


def _select(df: DataFrame, targets: list[_Target]) -> None:
    """Pick each remaining target's value from its (small) window in one pass."""
    groups: dict[tuple, list[_Target]] = {}
    for t in targets:
        groups.setdefault((t.column, t.lo, t.hi, t.below), []).append(t)
    keys = list(groups)
    entries = []
    for gid, (column, lo, hi, _below) in enumerate(keys):
        v = valid_number(df, column)
        probe = _Target(column, 0, lo, hi)
        entries.append(F.when(_in_window(v, probe), F.struct(F.lit(gid).alias("g"), v.alias("v"))))
    wanted = sorted({(gid, t.rank - keys[gid][3] + 1) for gid, k in enumerate(keys) for t in groups[k]})
    exploded = df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.g", "e.v")
    # repeats of a value are counted first, so a window ranks distinct values only
    counted = exploded.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    ranked = counted.withColumn("last", F.sum("n").over(Window.partitionBy("g").orderBy("v")))
    want = F.array(*[F.struct(F.lit(gid).alias("g"), F.lit(rn).alias("rn")) for gid, rn in wanted])
    hits = F.filter(want, lambda w: (w["g"] == F.col("g")) & (w["rn"] <= F.col("last")) & (w["rn"] > F.col("last") - F.col("n")))
    picked = {(r["g"], rn): r["v"] for r in ranked.select("g", "v", hits["rn"].alias("rns")).where(F.size("rns") > 0).collect() for rn in r["rns"]}
    for gid, k in enumerate(keys):
        for t in groups[k]:
            t.value = picked.get((gid, t.rank - k[3] + 1))
            t.done = True


def exact_quantiles(
    df: DataFrame,
    columns,
    probs,
    counts: dict[str, int] | None = None,
    max_window: int = DEFAULT_MAX_WINDOW,
    accuracy: int = 1_000,
) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles ``probs`` of every column, ignoring nulls and NaN.

    Returns ``{column: [value per prob]}``; an all-missing column gives ``None`` values.

    Merging sketches takes long for their size, so their ``accuracy`` is kept low: 1,000 still
    narrows some 8 million values to the default window in one pass.
    """
    columns = list(columns)
    probs = list(probs)
    counts = counts if counts is not None else column_counts(df, columns)
    targets: dict[tuple[str, int], _Target] = {}
    for c in columns:
        n = counts[c]
        if n == 0:
            continue
        for p in probs:
            pos = (n - 1) * p
            for r in {math.floor(pos), math.ceil(pos)}:
                targets.setdefault((c, r), _Target(c, r, inside=n))
    small = [c for c in columns if 0 < counts[c] <= max_window]
    if small:
        parr = F.array(*[F.lit(float(p)) for p in probs])
        row = df.agg(*[F.percentile(valid_number(df, c), parr).alias(f"s{i}") for i, c in enumerate(small)]).first()
        direct = {c: [float(v) for v in row[f"s{i}"]] for i, c in enumerate(small)}
    else:
        direct = {}
    pending = [t for t in targets.values() if t.column not in direct]
    rounds = 0
    while True:
        big = [t for t in pending if not t.done and t.inside > max_window]
        if not big:
            break
        before = sum(t.inside for t in big)
        _refine(df, big, accuracy)
        rounds += 1
        if sum(t.inside for t in big if not t.done) >= before:
            if accuracy >= 10_000_000:
                break  # the window is made of ties the sketch cannot split; select directly
            accuracy *= 10  # sharpen the bracket
        if rounds > 40:
            raise RuntimeError("exact quantile selection did not converge")
    rest = [t for t in pending if not t.done]
    if rest:
        _select(df, rest)
    out: dict[str, list[float | None]] = {}
    for c in columns:
        if c in direct:
            out[c] = direct[c]
            continue
        n = counts[c]
        vals = []
        for p in probs:
            if n == 0:
                vals.append(None)
                continue
            pos = (n - 1) * p
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            a = targets[(c, lo_r)].value
            b = targets[(c, hi_r)].value
            vals.append(a if lo_r == hi_r else a + (b - a) * (pos - lo_r))
        out[c] = vals
    return out


def exact_medians(df: DataFrame, columns, counts=None) -> dict[str, float | None]:
    """Exact median per column (mean of the two middle values for even counts)."""
    qs = exact_quantiles(df, columns, [0.5], counts=counts)
    return {c: v[0] for c, v in qs.items()}


def approx_quantiles(df: DataFrame, columns, probs, rank_error: float = 0.01) -> dict[str, list[float | None]]:
    """Quantiles whose rank lies within ``rank_error * n`` of the exact rank.

    One ``percentile_approx`` sketch per column in a single aggregate; each result is a
    value that occurs in the column.
    """
    columns = list(columns)
    accuracy = max(100, int(math.ceil(4.0 / rank_error)))
    arr = F.array(*[F.lit(float(p)) for p in probs])
    row = df.agg(
        *[F.percentile_approx(valid_number(df, c), arr, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
    ).first()
    return {c: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs)) for i, c in enumerate(columns)}
