"""Metrics against known answers and brute-force computations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import metrics as M

# Three-class confusion counts of a saved prediction file (true class by predicted class).
CONFUSION = {
    ("At Risk", "At Risk"): 52, ("At Risk", "Disease"): 5, ("At Risk", "Healthy"): 10,
    ("Disease", "At Risk"): 6, ("Disease", "Disease"): 49, ("Disease", "Healthy"): 12,
    ("Healthy", "At Risk"): 14, ("Healthy", "Disease"): 19, ("Healthy", "Healthy"): 33,
}


@pytest.fixture(scope="module")
def three_class(spark):
    rows = [(t, p) for (t, p), n in CONFUSION.items() for _ in range(n)]
    return spark.createDataFrame(rows, "true_class string, pred_class string")


def test_confusion_and_accuracy(three_class):
    got = {(r["true_class"], r["pred_class"]): r["count"] for r in M.confusion_matrix(three_class, "true_class", "pred_class").collect()}
    assert got == CONFUSION
    acc = M.accuracy(three_class, "true_class", "pred_class").first()["accuracy"]
    assert acc == pytest.approx(0.67)


def test_classification_report_known_answers(three_class):
    rep = {r["entry"]: r for r in M.classification_report(three_class, "true_class", "pred_class").collect()}
    assert rep["At Risk"]["precision"] == pytest.approx(0.722222, abs=1e-6)
    assert rep["Disease"]["recall"] == pytest.approx(0.731343, abs=1e-6)
    assert rep["Healthy"]["f1"] == pytest.approx(0.545455, abs=1e-6)
    assert rep["macro avg"]["precision"] == pytest.approx(0.664485, abs=1e-6)
    assert rep["macro avg"]["f1"] == pytest.approx(0.664552, abs=1e-6)
    assert rep["weighted avg"]["precision"] == pytest.approx(0.664807, abs=1e-6)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.665147, abs=1e-6)
    assert rep["accuracy"]["f1"] == pytest.approx(0.67) and rep["accuracy"]["support"] == 200
    w = M.weighted_prf(three_class, "true_class", "pred_class").first()
    assert w["recall"] == pytest.approx(0.67)


def test_class_never_predicted_scores_zero(spark):
    df = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "t string, p string")
    pc = {r["cls"]: r for r in M.per_class_scores(df, "t", "p").collect()}
    assert pc["b"]["precision"] == 0.0 and pc["b"]["f1"] == 0.0


def _brute_auc(y, s):
    pos = [v for v, t in zip(s, y) if t == 1]
    neg = [v for v, t in zip(s, y) if t == 0]
    if not pos or not neg:
        return None
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scores(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in ("m1", "m2", "m3"):
        n = 400
        y = rng.integers(0, 2, size=n)
        s = np.clip(np.round(rng.normal(0.5 + 0.2 * (y - 0.5), 0.25, size=n), 2), 0, 1)  # many ties, exact 0 and 1
        for yi, si in zip(y, s):
            rows.append((g, int(yi) if g != "m3" else 1, float(si)))
    rows.append(("m1", 1, None))
    return rows, spark.createDataFrame(rows, "model string, y int, prob double")


def test_roc_auc_exact_matches_pairs(scores):
    rows, df = scores
    got = {r["model"]: r for r in M.roc_auc(df, "y", "prob", "model", buckets=16).collect()}
    for g in ("m1", "m2", "m3"):
        sub = [(y, s) for m, y, s in rows if m == g and s is not None]
        exp = _brute_auc([y for y, _ in sub], [s for _, s in sub])
        if exp is None:
            assert got[g]["auc"] is None
        else:
            assert got[g]["auc"] == pytest.approx(exp, abs=1e-12)
        assert got[g]["positives"] == sum(y for y, _ in sub)


def test_approx_auc_within_bound(scores):
    rows, df = scores
    exact = {r["model"]: r["auc"] for r in M.roc_auc(df, "y", "prob", "model").collect()}
    approx = {r["model"]: r["auc"] for r in M.approx_roc_auc(df, "y", "prob", "model", max_error=0.005).collect()}
    for g, v in exact.items():
        if v is None:
            assert approx[g] is None
        else:
            assert abs(approx[g] - v) <= 0.005


def test_log_loss_floors_logs(spark):
    rows = [(1, 1.0), (0, 0.0), (1, 0.0), (0, 0.3), (1, None)]
    df = spark.createDataFrame(rows, "y int, p double")
    got = M.log_loss(df, "y", "p").first()
    terms = [0.0, 0.0, 100.0, -math.log(0.7)]
    assert got["rows"] == 4 and got["loss"] == pytest.approx(np.mean(terms))


def test_cross_entropy_and_logit_bce(spark):
    rows = [([1.0, 2.0, 0.5], 1), ([3.0, 3.0, -1.0], 1), ([0.0, 0.0, 0.0], 2)]
    df = spark.createDataFrame(rows, "l array<double>, t int")
    got = M.cross_entropy(df, "l", F.col("t")).first()
    losses = [np.log(np.exp(l).sum()) - l[t] for l, t in ((np.array(a), t) for a, t in rows)]
    assert got["loss"] == pytest.approx(np.mean(losses))
    assert got["accuracy"] == pytest.approx(1 / 3)  # ties go to the lower position
    z = spark.createDataFrame([(0.3, 1), (-2.0, 0), (40.0, 0)], "z double, y int")
    ev = M.evaluate_logits(z, "y", "z", t=0.5).first()
    exp = np.mean([np.log1p(np.exp(-0.3)), np.log1p(np.exp(-2.0)), 40.0 + np.log1p(np.exp(-40.0))])
    assert ev["loss"] == pytest.approx(exp) and ev["accuracy"] == pytest.approx(1 / 3)
    empty = M.evaluate_logits(z.limit(0), "y", "z").collect()
    assert empty == [] or (empty[0]["loss"] == 0.0 and empty[0]["accuracy"] == 0.0)
