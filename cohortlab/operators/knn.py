"""Exact k-nearest-neighbour search and neighbour votes.

Fitted rows of a proven small size are sent to every executor once, and each query row is
compared where it lies. Larger tables are cut into cells of rows that lie together. A query
first searches its own cell, whose k-th distance then rules out the cells that cannot hold a
nearer row. Cells are compared in parts of bounded size, so equal rows cannot fill one task.

Within a task the fitted rows are cut further, into leaves. Distances to a leaf come from one
matrix product in single precision; rows that it cannot rule out, its rounding error included,
are measured again in double precision, so that the result is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import cut_lineage, ship_code

SENT_NUMBERS = 4_000_000  # feature values sent to every executor at most (32 MB)
BLOCK_ROWS = (8_000, 200_000)  # least and most rows of either side that a task compares, unless given
MAX_CELLS = 1_024
SAMPLE_ROWS = 20_000  # fitted rows from which the cells are learned
DIST_DECIMALS = 9  # distances are ranked after rounding, so float noise does not break ties
_LEAF_ROWS = 512
_CHUNK = 2_048  # query rows compared at once with one leaf
_PAIRS = 2_000_000  # possible neighbours kept until they are measured
_SLACK = 1e-7  # groups this close to a query's bound are still searched, whatever the float noise

_FOUND = "qid long, tid long, tl long, r double, d double"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _cut_apart(x: np.ndarray, most: int) -> tuple[list[np.ndarray], list[tuple[int, int, float]]]:
    """Up to ``most`` groups of rows that lie together, and the cuts that made them.

    A cut (group, column, value) moves the group's rows above the value into a new group. The
    largest group is cut next, near the mean of its most spread column. Equal rows stay together.
    """
    groups, cuts = [np.arange(len(x))], []
    waiting = [(-len(x), 0)]
    while waiting and len(groups) < most:
        group = heapq.heappop(waiting)[1]
        rows = groups[group]
        part = x[rows]
        wide = int(np.abs(part - part.mean(axis=0)).mean(axis=0).argmax())
        column = part[:, wide]
        lower = column[column < column.max()]
        if not len(lower):
            continue
        value = float(min(np.clip(column.mean(), *np.quantile(column, [0.25, 0.75])), lower.max()))
        cuts.append((group, wide, value))
        groups[group] = rows[column <= value]
        groups.append(rows[~(column <= value)])
        for g in (group, len(groups) - 1):
            heapq.heappush(waiting, (-len(groups[g]), g))
    return groups, cuts


def _group_of(x: np.ndarray, cuts) -> np.ndarray:
    """The group of each row by the cuts of :func:`_cut_apart`."""
    group = np.zeros(len(x), np.int32)
    for new, (old, column, value) in enumerate(cuts, start=1):
        group[(group == old) & ~(x[:, column] <= value)] = new
    return group


def _gaps(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each box, given by its least and greatest values, to each row; a box's distances lie together."""
    out = np.empty((len(low), len(x)))
    columns = np.ascontiguousarray(x.T)
    gap = np.empty_like(columns)
    for i in range(len(low)):
        np.maximum(columns, low[i, :, None], out=gap)
        np.minimum(gap, high[i, :, None], out=gap)
        np.subtract(columns, gap, out=gap)
        np.einsum("ji,ji->i", gap, gap, out=out[i])
    return out


class _Fitted:
    """Fitted rows in leaves, of which a query skips those too far away."""

    def __init__(self, ids, x, labels, k: int):
        order = np.argsort(ids, kind="stable")
        # Ties go to smaller ids, so of equal rows only the first k can be neighbours.
        order = order[pd.DataFrame(x[order]).groupby(list(range(x.shape[1])), sort=False, dropna=False).cumcount().to_numpy() < k]
        self.ids, self.x, self.labels = ids[order], x[order], labels[order]
        self.k = min(k, len(order))
        self.leaves = _cut_apart(self.x, math.ceil(len(order) / _LEAF_ROWS))[0]
        self.low = np.stack([self.x[rows].min(axis=0) for rows in self.leaves])
        self.high = np.stack([self.x[rows].max(axis=0) for rows in self.leaves])
        self.centers = (self.low + self.high) / 2
        self.factors, self.radii = [], []
        for rows, center in zip(self.leaves, self.centers):
            t = self.x[rows] - center
            norms = np.einsum("ij,ij->i", t, t)
            self.factors.append(np.column_stack([-2 * t, norms]).astype(np.float32))
            self.radii.append(math.sqrt(norms.max()))

    def nearest(self, query_ids, query_x, bounds=None) -> pd.DataFrame:
        """The k nearest rows of every query row by rounded distance, ties to the smaller id.

        Rows farther than a query's bound may be left out.
        """
        bounds = np.full(len(query_ids), np.inf) if bounds is None else bounds
        found = []
        for start in range(0, len(query_ids), _CHUNK):
            row, place, exact = self._search(query_x[start:start + _CHUNK], bounds[start:start + _CHUNK])
            found.append((row + start, place, exact))
        row, place, exact = (np.concatenate(v) for v in zip(*found))
        return pd.DataFrame({"qid": query_ids[row], "tid": self.ids[place], "tl": self.labels[place],
                             "r": np.round(exact, DIST_DECIMALS), "d": exact})

    def _search(self, x, bounds):
        best = np.repeat(np.square(bounds + 10.0 ** -DIST_DECIMALS)[:, None], self.k, axis=1)  # squared, never too small
        limit = best[:, 0].copy()
        gaps = _gaps(x, self.low, self.high) * (1 - _SLACK) - _SLACK ** 2
        own = gaps.argmin(axis=0)
        error = 2 * (x.shape[1] + 8) * np.finfo(np.float32).eps
        kept, pairs = [], 0
        # All products go to the same memory, which saves taking new pages for each.
        near, moved = np.empty(x.shape), np.ones((len(x), x.shape[1] + 1), np.float32)
        room = np.empty(len(x) * max(map(len, self.leaves)), np.float32)
        # The nearest leaf comes first, since its distances rule out most others.
        for leaf, at_home in [(i, True) for i in range(len(self.leaves))] + [(i, False) for i in range(len(self.leaves))]:
            rows = np.nonzero((gaps[leaf] <= limit) & ((own == leaf) == at_home))[0]
            if not len(rows):
                continue
            q = np.take(x, rows, axis=0, out=near[:len(rows)], mode="clip")
            q -= self.centers[leaf]
            norms = np.einsum("ij,ij->i", q, q)
            reach = np.sqrt(norms) + self.radii[leaf]
            slack = error * reach ** 2 + 4 * 10.0 ** -DIST_DECIMALS * reach + 10.0 ** (-2 * DIST_DECIMALS)
            moved[:len(q), :-1] = q
            shape = len(self.leaves[leaf]), len(q)
            about = np.matmul(self.factors[leaf], moved[:len(q)].T, out=room[:shape[0] * shape[1]].reshape(shape))
            most = limit[rows] - norms + slack
            if at_home and len(about) > self.k:  # a query without a bound would find the whole leaf
                most = np.minimum(most, np.partition(about, self.k - 1, axis=0)[self.k - 1] + 2 * slack)
            most = np.nextafter(most.astype(np.float32), np.float32(np.inf))  # compared in single precision, never too small
            hit = np.nonzero(about.min(axis=0) <= most)[0]
            if not len(hit):
                continue
            about = np.take(about, hit, axis=1)
            j, i = np.divmod(np.flatnonzero(about <= most[hit]), len(hit))
            order = np.argsort(i, kind="stable")
            i, j = i[order], j[order]
            square = about[j, i].astype(np.float64)
            kept.append((rows[hit[i]], self.leaves[leaf][j], square + (norms - slack)[hit[i]]))
            # Only what was found can lower a bound, so the rest of the leaf is not sorted.
            found, count = rows[hit], np.bincount(i)
            place = np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)
            nearer = np.full((len(found), self.k + count.max()), np.inf)
            nearer[:, :self.k] = best[found]
            nearer[i, self.k + place] = square + (norms + slack)[hit[i]]
            nearer.partition(self.k - 1, axis=1)
            best[found] = nearer[:, :self.k]
            limit[found] = nearer[:, self.k - 1]
            pairs += len(i)
            if pairs > _PAIRS:
                kept = [self._measured(x, kept, limit)]
                pairs = len(kept[0][0])
        row, place, squares = self._measured(x, kept, limit) if kept else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return row, place, np.sqrt(squares)

    def _measured(self, x, kept, limit):
        """The k nearest of the kept pairs (query row, fitted row, least square) with their exact squares."""
        row, place, least = (np.concatenate(v) for v in zip(*kept))
        near = least <= limit[row]
        row, place = row[near], place[near]
        squares = np.empty(len(row))
        for i in range(0, len(row), 100_000):
            diff = x[row[i:i + 100_000]] - self.x[place[i:i + 100_000]]
            squares[i:i + 100_000] = np.einsum("ij,ij->i", diff, diff)
        order = np.lexsort((place, np.round(np.sqrt(squares), DIST_DECIMALS), row))
        row, place, squares = row[order], place[order], squares[order]
        first = np.searchsorted(row, row)
        keep = np.arange(len(row)) - first < self.k
        return row[keep], place[keep], squares[keep]


def _search_sent(train: DataFrame, query: DataFrame, k: int, n_query: int, query_rows: int) -> DataFrame:
    """Neighbours from fitted rows that every executor holds; each query row moves once."""
    rows = train.toPandas()
    sent = train.sparkSession.sparkContext.broadcast(
        _Fitted(rows["tid"].to_numpy(), _matrix(rows["tx"]), rows["tl"].astype("Int64").to_numpy(), k)
    )

    def search(batches):
        for batch in batches:
            if len(batch):
                yield sent.value.nearest(batch["qid"].to_numpy(), _matrix(batch["qx"]))

    # Comparing costs far more than moving a row, so the queries are dealt out evenly.
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(n_query / query_rows))
    return query.repartition(tasks).mapInPandas(search, schema=_FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("qid").orderBy("r", "tid")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)


def _search_visits(cells: DataFrame, sizes: dict[int, int], visits: DataFrame, k: int, train_rows: int, query_rows: int) -> DataFrame:
    """Each visiting query's nearest rows in every part of the cell it visits.

    Cells are split by their own rows and by their visitors, so a task compares one bounded
    block of each, and a cell is copied only as often as its visitors need.
    """
    visitors = visits.groupBy("cell").count().collect()
    counts = [(c, math.ceil(sizes[c] / train_rows), math.ceil(n / query_rows)) for c, n in visitors]
    # Blocks take long to compare for their size, so they are spread over more tasks than their bytes ask for.
    tasks = min(2_000, max(1, 3 * sum(t * v for _, t, v in counts)))

    def dealt(rows, key, own, other):
        parts = F.broadcast(rows.sparkSession.createDataFrame(counts, "cell int, train_parts int, query_parts int"))
        part = F.pmod(F.xxhash64(key), F.col(f"{own}_parts")).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1))
        blocks = rows.join(parts, "cell").withColumn(own, part).withColumn(other, copies).drop("train_parts", "query_parts")
        return blocks.repartition(tasks, "cell", "train", "query").groupBy("cell", "train", "query")

    def compare(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if q.empty or t.empty:
            return pd.DataFrame({"qid": [], "tid": [], "tl": [], "r": [], "d": []})
        fitted = _Fitted(t["tid"].to_numpy(), _matrix(t["tx"]), t["tl"].astype("Int64").to_numpy(), k)
        return fitted.nearest(q["qid"].to_numpy(), _matrix(q["qx"]), q["bound"].fillna(np.inf).to_numpy(np.float64))

    return dealt(visits, "qid", "query", "train").cogroup(dealt(cells, "tid", "train", "query")).applyInPandas(compare, schema=_FOUND)


def _search_cells(train: DataFrame, query: DataFrame, k: int, n_train: int, train_rows: int, query_rows: int) -> DataFrame:
    """Neighbours by cells, for fitted rows too many to send."""
    picked = _matrix(train.orderBy(F.xxhash64("tid"), "tid").select("tx").limit(SAMPLE_ROWS).toPandas()["tx"])
    cuts = _cut_apart(picked, min(MAX_CELLS, math.ceil(n_train / train_rows)))[1]

    def with_cell(column):
        def assign(batches):
            for batch in batches:
                if len(batch):
                    yield batch.assign(cell=_group_of(_matrix(batch[column]), cuts))
        return assign

    cells = cut_lineage(train.mapInPandas(with_cell("tx"), schema="tid long, tx array<double>, tl long, cell int"))
    columns = range(picked.shape[1])
    facts = cells.groupBy("cell").agg(
        F.count("*").alias("n"),
        F.array(*[F.min(F.get("tx", F.lit(j))) for j in columns]).alias("low"),
        F.array(*[F.max(F.get("tx", F.lit(j))) for j in columns]).alias("high"),
    ).collect()
    sizes = {r["cell"]: r["n"] for r in facts}
    filled = np.array([r["cell"] for r in facts], np.int32)
    low, high = (np.array([r[side] for r in facts], np.float64) for side in ("low", "high"))

    homes = cut_lineage(query.mapInPandas(with_cell("qx"), schema="qid long, qx array<double>, cell int"))
    unbounded = homes.withColumn("bound", F.lit(None).cast("double"))
    at_home = cut_lineage(_best(_search_visits(cells, sizes, unbounded, k, train_rows, query_rows), k))
    bounds = at_home.groupBy("qid").agg(F.when(F.count("*") == k, F.max("r")).alias("bound"))

    def other_cells(batches):
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                part = batch.iloc[start:start + _CHUNK]
                bound = part["bound"].fillna(np.inf).to_numpy(np.float64)
                gaps = np.sqrt(_gaps(_matrix(part["qx"]), low, high).T)
                near = gaps * (1 - _SLACK) - _SLACK <= bound[:, None]
                row, cell = np.nonzero(near & (filled != part["cell"].to_numpy()[:, None]))
                yield pd.DataFrame({"qid": part["qid"].to_numpy()[row], "qx": part["qx"].to_numpy()[row],
                                    "cell": filled[cell], "bound": bound[row]})

    visits = homes.join(bounds, "qid", "left").mapInPandas(other_cells, schema="qid long, qx array<double>, cell int, bound double")
    elsewhere = _search_visits(cells, sizes, cut_lineage(visits), k, train_rows, query_rows)
    return _best(at_home.drop("rank").unionByName(elsewhere), k)


def _block_rows(n_train: int, n_query: int, parallelism: int) -> int:
    """Rows of a block, so that every core gets several pairs of blocks and rows are copied no more than that needs."""
    least, most = BLOCK_ROWS
    return min(most, max(least, math.isqrt(n_train * n_query // (8 * parallelism))))


def knn_join(
    train: DataFrame,
    query: DataFrame,
    k: int,
    train_id: str = "id",
    query_id: str = "id",
    features: str = "features",
    label: str | None = None,
    train_block_rows: int | None = None,
    query_block_rows: int | None = None,
    sent_numbers: int = SENT_NUMBERS,
) -> DataFrame:
    """For each query row, its k nearest training rows by exact Euclidean distance.

    Returns (query_id, train_id, rank, distance), plus the training row's ``label`` when
    one is named; ranks run 1..k by distance (rounded to ``DIST_DECIMALS`` places), ties
    to the smaller training id. The distance returned is not rounded, so that only equal
    rows have 0. If k exceeds the training rows, all are returned. Ids must be unique.

    Training rows of up to ``sent_numbers`` feature values are sent to every executor;
    more are searched by cells, with the same result.
    """
    ship_code()
    lab = F.col(label).cast("long") if label else F.lit(None).cast("long")
    t = train.select(F.col(train_id).cast("long").alias("tid"), F.col(features).cast("array<double>").alias("tx"), lab.alias("tl"))
    qy = query.select(F.col(query_id).cast("long").alias("qid"), F.col(features).cast("array<double>").alias("qx"))
    size = t.agg(F.count("*").alias("rows"), F.sum(F.size("tx")).alias("numbers")).first()
    if not size["rows"]:
        found = t.where("false").select(F.lit(0).cast("long").alias("qid"), "tid", "tl", F.lit(0.0).alias("r"), F.lit(0.0).alias("d"))
    else:
        n_query = qy.count()
        rows = _block_rows(size["rows"], n_query, t.sparkSession.sparkContext.defaultParallelism)
        if size["numbers"] <= sent_numbers:
            found = _search_sent(t, qy, k, n_query, query_block_rows or rows)
        else:
            found = _search_cells(t, qy, k, size["rows"], train_block_rows or rows, query_block_rows or rows).drop("rank")
    cols = [F.col("qid").alias("query_id"), F.col("tid").alias("train_id"), F.col("rank").cast("int").alias("rank"),
            F.col("d").alias("distance")]
    if label:
        cols.append(F.col("tl").alias("label"))
    return _best(found, k).select(*cols)


def neighbour_votes(neighbours: DataFrame, n_classes: int, weights: str = "uniform") -> DataFrame:
    """Votes of each query's neighbours (which carry an integer ``label`` 0..K-1).

    Uniform: one vote each. Distance: weight 1/d, and when any neighbour has d = 0 only
    those vote, weight 1 each. The largest total wins, ties to the smallest label. A
    query has at most k neighbours, so its list is small. Returns (query_id, pred, score,
    shares) where score is the winning total and shares[c] the vote share of class c
    (uniform votes).
    """
    nb = neighbours.groupBy("query_id").agg(F.collect_list(F.struct("distance", "label")).alias("nb"))
    classes = F.sequence(F.lit(0), F.lit(n_classes - 1))
    has_zero = F.exists("nb", lambda x: x["distance"] == 0)
    if weights == "uniform":
        def total(c):
            return F.aggregate("nb", F.lit(0.0), lambda acc, x: acc + F.when(x["label"] == c, 1.0).otherwise(0.0))
    else:
        def weight(x):
            return F.when(has_zero, F.when(x["distance"] == 0, 1.0).otherwise(0.0)).otherwise(1.0 / x["distance"])

        def total(c):
            return F.aggregate("nb", F.lit(0.0), lambda acc, x: acc + F.when(x["label"] == c, weight(x)).otherwise(0.0))
    counts = F.transform(classes, lambda c: F.aggregate("nb", F.lit(0.0), lambda acc, x: acc + F.when(x["label"] == c, 1.0).otherwise(0.0)))
    totals = F.transform(classes, total)
    best = F.array_max(F.col("_t"))
    out = nb.select("query_id", totals.alias("_t"), counts.alias("_c"), F.size("nb").alias("_n"))
    return out.select(
        "query_id",
        (F.array_position(F.col("_t"), best) - 1).cast("int").alias("pred"),
        best.alias("score"),
        F.transform("_c", lambda v: v / F.col("_n")).alias("shares"),
    )
