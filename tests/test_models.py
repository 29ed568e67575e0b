"""kNN against brute force, PCA against NumPy, the network kernel against finite differences,
and FedAvg against NumPy."""

import time
import weakref

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import knn as K
from cohortlab.operators.fedavg import fedavg
from cohortlab.operators.pca import fit_pca


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(5)
    tr = np.round(rng.normal(size=(120, 3)), 1)  # rounded values give distance ties
    tr[10] = tr[11]  # an exact duplicate
    q = np.round(rng.normal(size=(30, 3)), 1)
    q[0] = tr[10]  # a zero distance
    lab = rng.integers(0, 3, size=120)
    train = spark.createDataFrame([(i, tr[i].tolist(), int(lab[i])) for i in range(120)], "id long, features array<double>, code int")
    query = spark.createDataFrame([(100 + j, q[j].tolist()) for j in range(30)], "id long, features array<double>")
    return tr, q, lab, train, query


def _brute(tr, q, k):
    out = {}
    for j in range(len(q)):
        d = np.round(np.sqrt(((tr - q[j]) ** 2).sum(axis=1)), 9)
        order = sorted(range(len(tr)), key=lambda i: (d[i], i))[:k]
        out[100 + j] = [(i, d[i]) for i in order]
    return out


@pytest.mark.parametrize("sent", [K.SENT_NUMBERS, 0])
@pytest.mark.parametrize("blocks", [(10_000, 10_000), (17, 4), (17, 10_000), (10_000, 4)])
def test_knn_join_equals_brute_force(points, blocks, sent):
    tr, q, _, train, query = points
    got = K.knn_join(train, query, 7, train_block_rows=blocks[0], query_block_rows=blocks[1], sent_numbers=sent).collect()
    exp = _brute(tr, q, 7)
    for qid, nb in exp.items():
        mine = sorted([r for r in got if r["query_id"] == qid], key=lambda r: r["rank"])
        assert [r["train_id"] for r in mine] == [i for i, _ in nb]
        assert np.allclose([r["distance"] for r in mine], [d for _, d in nb])


def test_k_above_training_size(points, spark):
    _, _, _, train, query = points
    got = K.knn_join(train.limit(3), query.limit(2), 5)
    assert got.count() == 6


def test_queries_skip_far_cells_and_equal_rows_are_split(spark):
    # Four far clusters, and one vector that a third of the rows share.
    rng = np.random.default_rng(8)
    near = np.repeat(np.eye(4) * 100, 50, axis=0) + rng.normal(size=(200, 4))
    rows = np.concatenate([near, np.tile([50.0, 50, 0, 0], (100, 1))])
    asked = rows[::15]
    schema = "id long, features array<double>"
    train = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], schema)
    query = spark.createDataFrame([(100 + i, r.tolist()) for i, r in enumerate(asked)], schema)
    visited = []
    search = K._search_visits

    def counted(cells, sizes, visits, *rest):
        visited.append((visits.count(), len(sizes)))
        return search(cells, sizes, visits, *rest)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(K, "_search_visits", counted)
        got = K.knn_join(train, query, 7, train_block_rows=20, sent_numbers=0).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.train_id)
    assert found == {i: [t for t, _ in near] for i, near in _brute(rows, asked, 7).items()}
    (home, cells), (elsewhere, _) = visited
    assert home == len(asked) and elsewhere < len(asked) * (cells - 1) / 2


def test_search_costs_less_than_measuring_every_pair():
    rng = np.random.default_rng(9)
    rows, asked = rng.normal(size=(40_000, 20)) + 1000, rng.normal(size=(2_000, 20)) + 1000
    rows[5:60] = asked[0]  # equal rows, of which the smallest ids come first
    start = time.process_time()
    got = K._Fitted(np.arange(len(rows)), rows, np.zeros(len(rows), int), 7).nearest(np.arange(len(asked)), asked)
    taken = time.process_time() - start
    start = time.process_time()
    plain = np.stack([np.sqrt(((rows - a) ** 2).sum(axis=1)) for a in asked[:100]])
    every_pair = (time.process_time() - start) * len(asked) / len(plain)
    order = np.argsort(np.round(plain, K.DIST_DECIMALS), axis=1, kind="stable")[:, :7]
    assert (got["tid"].to_numpy().reshape(-1, 7)[:100] == order).all()
    assert taken < every_pair / 3


def test_queries_without_a_bound_measure_few_rows(monkeypatch):
    rng = np.random.default_rng(4)
    rows, asked = rng.normal(size=(6_000, 8)), rng.normal(size=(300, 8))
    kept, measured = [], K._Fitted._measured
    monkeypatch.setattr(K._Fitted, "_measured", lambda self, x, pairs, limit: kept.extend(len(p[0]) for p in pairs) or measured(self, x, pairs, limit))
    got = K._Fitted(np.arange(len(rows)), rows, np.zeros(len(rows), int), 5).nearest(np.arange(len(asked)), asked)
    plain = np.sqrt(((rows - asked[:, None]) ** 2).sum(axis=2))
    assert (got["tid"].to_numpy().reshape(-1, 5) == np.argsort(plain, axis=1)[:, :5]).all()
    assert sum(kept) < 60 * len(asked)  # not the whole leaf that a query starts from


def test_votes(points):
    tr, q, lab, train, query = points
    nb = K.knn_join(train, query, 7, label="code")
    wv = {r["query_id"]: r for r in K.neighbour_votes(nb, 3, "distance").collect()}
    mv = {r["query_id"]: r for r in K.neighbour_votes(K.knn_join(train, query, 5, label="code"), 3).collect()}
    for qid, near in _brute(tr, q, 7).items():
        d0 = [i for i, d in near if d == 0]
        w = {}
        for i, d in near:
            if d0 and d != 0:
                continue
            w[lab[i]] = w.get(lab[i], 0.0) + (1.0 if d0 else 1.0 / d)
        best = max(w.values())
        assert wv[qid]["pred"] == min(c for c, v in w.items() if np.isclose(v, best))
        votes = {}
        for i, _ in near[:5]:
            votes[lab[i]] = votes.get(lab[i], 0) + 1
        top = max(votes.values())
        assert mv[qid]["pred"] == min(c for c, v in votes.items() if v == top) and mv[qid]["score"] == top
        assert sum(mv[qid]["shares"]) == pytest.approx(1.0)


def test_pca_matches_eigh(spark):
    rng = np.random.default_rng(2)
    z = rng.normal(size=(500, 1))
    x = np.hstack([z + 0.1 * rng.normal(size=(500, 1)), 2 * z + 0.3 * rng.normal(size=(500, 1)), rng.normal(size=(500, 2))])
    x = (x - x.mean(0)) / x.std(0)
    df = spark.createDataFrame(pd.DataFrame(x, columns=list("abcd")))
    st = fit_pca(df, list("abcd"), 2)
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    assert np.allclose(st.ratios, vals[order][:2] / vals.sum(), atol=1e-9)
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(st.loadings[:, j], v, atol=1e-6)


def test_fedavg_matches_numpy(spark):
    rows = [(1, 1, "c1", 10, "w", [1.0, 2.0]), (1, 1, "c2", 30, "w", [3.0, 6.0]), (1, 1, "c3", 60, "w", [0.0, 1.0])]
    df = spark.createDataFrame(rows, "run_id long, round int, client string, n long, name string, values array<double>")
    u = fedavg(df, weighted=False).first()
    w = fedavg(df, weighted=True).first()
    arr = np.array([r[5] for r in rows])
    n = np.array([r[3] for r in rows], dtype=float)
    assert np.allclose(u["values"], arr.mean(0)) and u["clients"] == 3
    assert np.allclose(w["values"], (arr * n[:, None]).sum(0) / n.sum()) and w["total_n"] == 100
    eq = df.withColumn("n", F.lit(5))
    assert np.allclose(fedavg(eq, weighted=True).first()["values"], fedavg(eq, weighted=False).first()["values"])


@pytest.mark.parametrize("blocks", [(17, 10_000), (10_000, 4), (17, 4)])
def test_knn_join_block_pairs_meet_across_partitions(spark, points, blocks):
    # Without adaptive coalescing every block key keeps its own shuffle partition, so the two
    # sides of each block pair must hash their keys alike to meet.
    tr, q, _, train, query = points
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = K.knn_join(train, query, 7, train_block_rows=blocks[0], query_block_rows=blocks[1], sent_numbers=0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    exp = _brute(tr, q, 7)
    assert len(got) == 7 * len(exp)
    for qid, nb in exp.items():
        mine = sorted([r for r in got if r["query_id"] == qid], key=lambda r: r["rank"])
        assert [r["train_id"] for r in mine] == [i for i, _ in nb]


def test_a_tiny_distance_is_no_exact_match(spark):
    train = spark.createDataFrame([(1, [1e-12], 0), (2, [1.0], 1), (3, [2.0], 1)], "id long, features array<double>, code long")
    query = spark.createDataFrame([(9, [0.0]), (8, [1e-12])], "id long, features array<double>")
    near = K.knn_join(train, query, 3, label="code")
    assert {r.distance for r in near.where("query_id = 9").collect()} == {1e-12, 1.0, 2.0}
    scores = {r.query_id: r.score for r in K.neighbour_votes(near, 2, "distance").collect()}
    assert scores[9] == pytest.approx(1e12)  # a weight of 1 / distance, not the single vote of an equal row
    assert scores[8] == 1
