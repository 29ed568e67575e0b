"""Penalized logistic regression, fitted for every left-out group at once.

A model that leaves out one group (a hospital, say) is trained on the rows of all others. All these
models are fitted in the same passes over the table: each pass gives every model's loss, gradient and
Hessian at its current weights, and a Newton step on the driver, on arrays whose size depends on the numbers
of groups and features alone, gives its next ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.columns import q, valid_number
from cohortlab.session import ship_code

PENALTY = 0.005  # times the sum of squared weights, added to the mean log loss
DIGIT_BITS = 11  # of a number's 64 bits, decided by each pass of the median search
_SIGN = np.uint64(1 << 63)


@dataclass
class LogisticModels:
    """Models of standardized features, one per entry of ``left_out`` (None: nothing was left out)."""

    features: list[str]
    left_out: list[str | None]
    rows: np.ndarray  # training rows of each model
    fills: np.ndarray  # training medians, models x features
    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray  # intercept first
    two_labels: np.ndarray  # whether the training rows had both labels; if not, the weights say nothing


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["x"].to_numpy()).astype(np.float64)


def _standardized(x: np.ndarray, fill: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """Rows with a leading 1, gaps filled and scaled as one model has it."""
    z = (np.where(np.isnan(x), fill, x) - mean) / deviation
    return np.column_stack((np.ones(len(z)), z))


def _bits(x: np.ndarray) -> np.ndarray:
    """Doubles as unsigned integers of the same order."""
    b = (x + 0.0).view(np.uint64)
    return np.where(b & _SIGN, ~b, b | _SIGN)


def medians_without(rows: DataFrame, columns: list[int], groups: list[str], left_out: list[str | None]) -> np.ndarray:
    """Exact medians of features ``columns`` over all rows outside each left-out group; NaN where there are none.

    ``rows`` has g (group) and x (features, NaN for gaps). The middle values are found digit by digit, most significant bits
    first: a pass counts, per group, the values that share the digits found so far by their next digit.
    """
    ship_code()
    ranks: dict[tuple[int, int, int], int | None] = {}  # (model, column, 0 or 1 for the two middle values): rank among those with its digits
    digits = dict.fromkeys([(m, c, k) for m in range(len(left_out)) for c in columns for k in (0, 1)], 0)
    shift = 64
    while shift:
        step = min(DIGIT_BITS, shift)
        shift -= step
        open_ = {c: np.unique([d for (_, i, _), d in digits.items() if i == c]).astype(np.uint64) for c in columns}
        first = shift + step == 64

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                x, g = _matrix(pdf), pdf["g"].to_numpy()
                for c in columns:
                    there = ~np.isnan(x[:, c])
                    value = _bits(x[there, c]) >> np.uint64(shift)
                    keep = np.ones(len(value), bool) if first else np.isin(value >> np.uint64(step), open_[c])
                    found = pd.DataFrame({"g": g[there][keep], "v": value[keep].astype(np.int64)})
                    yield found.groupby(["g", "v"]).size().rename("n").reset_index().assign(c=c)[["c", "g", "v", "n"]]

        # a value's top digits fill the sign bit only when all 64 bits are kept, and then they wrap to the same bits
        counts = rows.mapInPandas(count, "c int, g string, v long, n long").groupBy("c", "g", "v").agg(F.sum("n").alias("n")).toPandas()
        for c in columns:
            part = counts[counts["c"] == c]
            values, at = np.unique(part["v"].to_numpy().astype(np.uint64), return_inverse=True)
            table = np.zeros((len(groups), len(values)), np.int64)
            np.add.at(table, (np.searchsorted(groups, part["g"].to_numpy().astype(str)) if len(part) else np.zeros(0, int), at), part["n"].to_numpy())
            for m, out in enumerate(left_out):
                n = table.sum(axis=0) - (table[groups.index(out)] if out is not None else 0)
                for k in (0, 1):
                    if first:
                        total = int(n.sum())
                        ranks[m, c, k] = (total - 1 + k) // 2 if total else None
                    rank = ranks[m, c, k]
                    if rank is None:
                        continue
                    mine = np.where((values >> np.uint64(step) == np.uint64(digits[m, c, k])) | first, n, 0)
                    place = int(np.searchsorted(np.cumsum(mine), rank, side="right"))
                    ranks[m, c, k] = rank - int(mine[:place].sum())
                    digits[m, c, k] = int(values[place])
    out = np.full((len(left_out), len(columns), 2), np.nan)
    for (m, c, k), d in digits.items():
        if ranks[m, c, k] is not None:
            b = np.array([d], np.uint64)
            out[m, columns.index(c), k] = np.where(b & _SIGN, b ^ _SIGN, ~b).view(np.float64)[0]
    return out.mean(axis=2)


def _scaling(df: DataFrame, features: list[str], label: str, left_out, groups, rows: DataFrame):
    """Per model: training rows, both labels there, fills, means and population deviations (0 counts as 1)."""
    moments = []
    for i, c in enumerate(features):
        v = valid_number(df, c)
        moments += [f(v).alias(f"{name}{i}") for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_pop), ("low", F.min), ("high", F.max))]
    stats = df.groupBy("_g").agg(F.count(F.lit(1)).alias("rows"), F.sum(q(label)).alias("ones"), *moments).toPandas().set_index("_g").loc[groups]
    n, mean, var, low, high = (stats[[f"{name}{i}" for i in range(len(features))]].to_numpy(np.float64) for name in ("n", "mean", "var", "low", "high"))
    rows_of, ones = stats["rows"].to_numpy(np.int64), stats["ones"].to_numpy(np.float64)
    gaps = [i for i in range(len(features)) if (n[:, i] < rows_of).any()]
    fills = np.zeros((len(left_out), len(features)))
    if gaps:
        fills[:, gaps] = np.nan_to_num(medians_without(rows, gaps, groups, left_out))
    out = []
    for m, gone in enumerate(left_out):
        use = np.array([g != gone for g in groups])
        total = int(rows_of[use].sum())
        # the filled gaps are one more group of equal values
        missing = total - n[use].sum(axis=0)
        count = np.vstack((n[use], missing))
        center = np.vstack((np.nan_to_num(mean[use]), fills[m]))
        spread = np.vstack((np.nan_to_num(var[use]), np.zeros(len(features))))
        middle = (count * center).sum(axis=0) / max(total, 1)
        variance = (count * (spread + (center - middle) ** 2)).sum(axis=0) / max(total, 1)
        least = np.fmin(np.fmin.reduce(low[use], axis=0, initial=np.nan), np.where(missing > 0, fills[m], np.nan))
        most = np.fmax(np.fmax.reduce(high[use], axis=0, initial=np.nan), np.where(missing > 0, fills[m], np.nan))
        same = ~(least < most)  # exact, where rounding would leave a constant a tiny variance
        out.append((total, 0 < ones[use].sum() < total, np.where(same, np.nan_to_num(least), middle), np.where(same, 1.0, np.sqrt(variance))))
    counts, both, means, deviations = (np.array(v) for v in zip(*out))
    return counts, both, fills, means, deviations


def fit_logistic(df: DataFrame, features: list[str], label: str, leave_out: str | None = None, penalty: float = PENALTY, tolerance: float = 1e-9) -> LogisticModels:
    """Minimize mean log loss + ``penalty`` * the sum of squared weights (the intercept is free), to the optimum.

    With ``leave_out``, a column without nulls, one model is fitted for each of its values, on the rows that have another; otherwise one
    model on all rows. Gaps take the training median; features are scaled by training mean and population deviation.
    A step that does not lower a model's loss is halved until it does.
    """
    ship_code()
    df = df.withColumn("_g", (q(leave_out) if leave_out else F.lit("")).cast("string"))
    rows = df.select(F.col("_g").alias("g"), q(label).cast("double").alias("y"), F.array(*[F.coalesce(valid_number(df, c), F.lit(float("nan"))) for c in features]).alias("x"))
    groups = sorted(r[0] for r in df.select("_g").distinct().collect())
    left_out = list(groups) if leave_out else [None]
    if not groups:
        none = np.zeros((0, len(features)))
        return LogisticModels(features, [], np.zeros(0, int), none, none, none, np.zeros((0, len(features) + 1)), np.zeros(0, bool))
    counts, both, fills, means, deviations = _scaling(df, features, label, left_out, groups, rows)
    size = len(features) + 1
    lower = np.tril_indices(size)
    shrink = np.full(size, 2 * penalty)
    shrink[0] = 0.0
    best = np.zeros((len(left_out), size))
    best_loss, step = np.full(len(left_out), np.inf), np.zeros_like(best)
    active = [m for m in range(len(left_out)) if both[m]]
    trial = best.copy()
    while active:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(active), 1 + size + len(lower[0])))
            for pdf in batches:
                x, y, g = _matrix(pdf), pdf["y"].to_numpy(), pdf["g"].to_numpy()
                for k, m in enumerate(active):
                    use = g != left_out[m]
                    z = _standardized(x[use], fills[m], means[m], deviations[m])
                    t = z @ trial[m]
                    p = 1.0 / (1.0 + np.exp(-np.clip(t, -700, 700)))
                    total[k, 0] += (np.logaddexp(0.0, t) - y[use] * t).sum()
                    total[k, 1 : size + 1] += z.T @ (p - y[use])
                    total[k, size + 1 :] += (z.T @ (z * (p * (1 - p))[:, None]))[lower]
            yield pd.DataFrame({"m": np.repeat(active, total.shape[1]), "k": np.tile(np.arange(total.shape[1]), len(active)), "v": total.ravel()})

        got = rows.mapInPandas(sums, "m int, k int, v double").groupBy("m", "k").agg(F.sum("v").alias("v")).toPandas().sort_values(["m", "k"])
        for m, values in zip(list(active), got["v"].to_numpy().reshape(len(active), -1)):
            values = values / counts[m]
            loss = values[0] + penalty * (trial[m, 1:] ** 2).sum()
            if loss > best_loss[m] + 1e-14:
                step[m] /= 2
            else:
                best[m], best_loss[m] = trial[m], loss
                hessian = np.zeros((size, size))
                hessian[lower] = values[size + 1 :]
                hessian += np.tril(hessian, -1).T + np.diag(shrink)
                step[m] = -np.linalg.solve(hessian, values[1 : size + 1] + shrink * trial[m])
            trial[m] = best[m] + step[m]
            if np.abs(step[m]).max() < tolerance:
                active.remove(m)
    return LogisticModels(features, left_out, counts, fills, means, deviations, best, both)


def score_left_out(df: DataFrame, models: LogisticModels, group: str, label: str) -> DataFrame:
    """(group, label, prob, loss) of every row under the model that did without its group; null where that model saw one label only."""
    ship_code()
    x = F.array(*[F.coalesce(valid_number(df, c), F.lit(float("nan"))) for c in models.features])
    place = {g: m for m, g in enumerate(models.left_out)}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for g, part in pdf.groupby("g"):
                m = place[g]
                t = _standardized(_matrix(part), models.fills[m], models.means[m], models.deviations[m]) @ models.weights[m]
                t = t if models.two_labels[m] else np.full(len(t), np.nan)
                y = part["y"].to_numpy()
                out = pd.DataFrame({"g": g, "y": y, "prob": 1.0 / (1.0 + np.exp(-np.clip(t, -700, 700))), "loss": np.logaddexp(0.0, t) - y * t})
                yield out

    scored = df.select(q(group).alias("g"), q(label).cast("double").alias("y"), x.alias("x")).mapInPandas(score, "g string, y double, prob double, loss double")
    return scored.select(F.col("g").alias(group), F.col("y").cast("int").alias(label), F.nanvl("prob", F.lit(None).cast("double")).alias("prob"), F.nanvl("loss", F.lit(None).cast("double")).alias("loss"))
