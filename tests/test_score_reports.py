"""Calibration and AUC comparison against plain versions, on rows made up for the tests."""

import os

import numpy as np
import pytest

from cohortlab.operators.calibration import calibrate, fit_curves
from cohortlab.operators.metrics import approx_roc_auc, compare_aucs, roc_auc


@pytest.fixture(scope="module")
def scored(spark):
    draw = np.random.default_rng(3)
    rows = [(m, float(p), int(draw.random() < p**power)) for m, power in (("a", 1), ("b", 3)) for p in draw.integers(0, 60, 400) / 60]
    rows += [("a", None, 1), ("one label", 0.5, 1), ("one label", 0.7, 1), (None, 0.5, 1)]
    return spark.createDataFrame(rows, "model string, prob double, y int").cache()


def staircase(p, y):
    """Least-squares fit that never falls: the largest, over starts, of the smallest mean over ends."""
    values = np.unique(p)
    n, hits = (np.array([f(p == v) for v in values]) for f in (np.sum, lambda at: y[at].sum()))
    mean = lambda a, b: hits[a : b + 1].sum() / n[a : b + 1].sum()
    return {v: max(min(mean(a, b) for b in range(i, len(values))) for a in range(i + 1)) for i, v in enumerate(values)}


@pytest.mark.parametrize("buckets", [1, 7, 70])
def test_calibration_equals_the_best_staircase(scored, buckets):
    curves = fit_curves(scored, "y", "prob", "model", buckets)
    found = calibrate(scored, curves, "prob", "model").collect()
    assert len(found) == scored.count()
    for model in ("a", "b", "one label"):
        rows = [r for r in found if r.model == model and r.prob is not None]
        expected = staircase(np.array([r.prob for r in rows]), np.array([r.y for r in rows]))
        assert all(r.calibrated == pytest.approx(expected[r.prob], abs=1e-12) for r in rows)
    assert all(r.calibrated is None for r in found if r.prob is None or r.model is None)


def test_calibrating_again_changes_nothing(scored):
    once = calibrate(scored, fit_curves(scored, "y", "prob", "model"), "prob", "model").select("model", "y", "calibrated")
    first = once.withColumnRenamed("calibrated", "prob")
    again = calibrate(first, fit_curves(first, "y", "prob", "model"), "prob", "model")
    assert all(r.prob == r.calibrated for r in again.collect())


def test_new_scores_take_the_step_below(spark, scored, scratch):
    path = os.path.join(scratch, "curves")
    fit_curves(scored, "y", "prob", "model").write.parquet(path)
    steps = spark.read.parquet(path).where("curve = 'b'").orderBy("low").collect()
    new = spark.createDataFrame([("b", -1.0), ("b", 2.0), ("unknown", 0.5)], "model string, prob double")
    assert [r.calibrated for r in calibrate(new, spark.read.parquet(path), "prob", "model").collect()] == [steps[0].calibrated, steps[-1].calibrated, None]


def test_no_rows(scored):
    none = scored.limit(0)
    assert calibrate(none, fit_curves(none, "y", "prob", "model"), "prob", "model").count() == 0
    assert compare_aucs(none, "y", "prob", "model").count() == 0


def test_auc_comparison_laws(scored):
    key = lambda df: {(r.model_a, r.model_b): r for r in compare_aucs(df, "y", "prob", "model").collect()}
    plain, bent, swapped = key(scored), key(scored.selectExpr("model", "exp(3 * prob) AS prob", "y")), key(scored.selectExpr("model", "prob", "1 - y AS y"))
    assert plain == bent and len(plain) == 3
    for pair, r in plain.items():
        if "one label" in pair:
            assert r.std_error is None and r.difference is None
        else:
            assert swapped[pair].auc_a == pytest.approx(1 - r.auc_a) and swapped[pair].std_error == pytest.approx(r.std_error)


def test_buckets_do_not_change_the_auc(scored):
    one, many = ({r.model: r for r in roc_auc(scored, "y", "prob", "model", b).collect()} for b in (1, 50))
    assert one.keys() == many.keys()
    assert all(one[m].auc == pytest.approx(many[m].auc) if one[m].auc is not None else many[m].auc is None for m in one)


def test_only_loose_groups_are_computed_exactly(scored):
    exact = {r.model: r.auc for r in roc_auc(scored, "y", "prob", "model").collect()}
    close = {r.model: r.auc for r in approx_roc_auc(scored, "y", "prob", "model", max_error=1e-9, buckets=4).collect()}
    assert close == pytest.approx(exact)
