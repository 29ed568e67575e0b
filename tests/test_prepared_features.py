"""Rows prepared for models: the split into training, validation and test rows, on rows made up for the tests."""

import numpy as np
import pytest

from cohortlab.plans import cohort


def test_split_is_ranked_once_and_scaled_on_training_rows(spark, monkeypatch):
    # made up: gaps in every column but the key, a text level that only test rows have, and a column that they lack
    train = [(None if i == 7 else f"p{i}", None if i == 5 else "A", i % 2, None if i == 3 else float(i), i * 2.0, [None, "x", "y"][i % 3]) for i in range(21)]
    test = [("t1", "A", 1, None, "z"), ("t2", None, 0, 4.0, "y")]
    keys = cohort.COMPOSITE_KEY
    tables = {
        "train": spark.createDataFrame(train, "PatientID string, CenterID string, Outcome int, Age double, dose double, site string"),
        "test": spark.createDataFrame(test, "PatientID string, CenterID string, Outcome int, Age double, site string"),
    }
    monkeypatch.setattr(cohort, "safe_merge_split", lambda _spark, _dir, split: (tables[split], keys))
    out, state = cohort.prepare_train_val_test(spark, "")
    assert "Window" not in out._jdf.queryExecution().executedPlan().toString()

    rows = {(r.part, r.PatientID): r for r in out.collect()}
    assert {p for part, p in rows if part != "test"} == {r[0] for r in train} and len(rows) == 23
    assert sorted(r.label for (part, _), r in rows.items() if part == "val") == [0, 0, 0, 1, 1]
    fitted = np.array([r.features for (part, _), r in rows.items() if part == "train"])
    assert state.names == ["Age", "dose", "site_y"]
    assert fitted.mean(axis=0) == pytest.approx(0, abs=1e-12) and fitted.std(axis=0) == pytest.approx(1)
    raw = {p: np.array(r.features) * list(state.stds.values()) + list(state.means.values()) for (part, p), r in rows.items() if part == "test"}
    assert raw["t1"] == pytest.approx([state.medians["Age"], 0, 0]) and raw["t2"] == pytest.approx([4, 0, 1])
