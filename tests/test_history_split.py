"""Stop summaries, run comparison, seeded splits and batches."""

import math

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.history import compare_runs, early_stop_summary

# Per-round losses of two saved federated histories (unweighted run 1, weighted run 2).
UNWEIGHTED = [0.6690, 0.6292, 0.5714, 0.5234, 0.5040, 0.4999, 0.5069, 0.5235, 0.5513]
WEIGHTED = [0.6769, 0.6526, 0.6109, 0.5626, 0.5183, 0.5009, 0.5080, 0.5192, 0.5424]


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for run, losses, w in ((1, UNWEIGHTED, False), (2, WEIGHTED, True)):
        for r, lo in enumerate(losses, start=1):
            rows.append((run, r, 0.5 + r / 100, lo, w))
    rows.append(rows[3])  # a row delivered twice
    rows = rows[::-1]  # late rows: logging order does not matter
    rows.append((3, 1, 0.5, None, False))  # a null loss never improves
    rows.append((3, 2, 0.6, 0.7, False))
    return spark.createDataFrame(rows, "run_id long, round int, global_acc double, global_loss double, weighted boolean")


def test_known_stop_rounds(log):
    got = {r["run_id"]: r for r in early_stop_summary(log, patience=3, min_delta=1e-6).collect()}
    for run in (1, 2):
        assert got[run]["best_round"] == 6 and got[run]["stop_round"] == 9 and got[run]["rounds"] == 9
    assert got[1]["best_loss"] == pytest.approx(0.4999)
    assert got[1]["best_acc"] == pytest.approx(0.56)
    assert got[3]["best_round"] == 2 and got[3]["stop_round"] == 2


def test_gain_below_min_delta_does_not_improve(spark):
    df = spark.createDataFrame([(1, 1, 0.5, 1.0), (1, 2, 0.5, 1.0 - 1e-7), (1, 3, 0.5, 0.9)],
                               "run_id long, round int, global_acc double, global_loss double")
    r = early_stop_summary(df, patience=1, min_delta=1e-6).first()
    assert r["best_round"] == 1 and r["stop_round"] == 2


def test_compare_runs_unequal_lengths(log):
    got = compare_runs(log, [3, 1]).collect()
    assert [r["round"] for r in got] == list(range(1, 10))
    assert got[5]["loss_b"] == pytest.approx(0.4999) and got[5]["loss_a"] is None


@pytest.fixture(scope="module")
def cohort(spark):
    rows = [(f"P{i}", 1 if i % 3 == 0 else 0) for i in range(1001)]
    return spark.createDataFrame(rows, "PatientID string, Outcome long")
