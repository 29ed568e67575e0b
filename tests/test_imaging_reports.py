"""Agreement of repeats, feature selection and harmonization against pandas and NumPy, on rows made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.stat import Correlation

from cohortlab.jobs import features as feature_jobs
from cohortlab.jobs import joining
from cohortlab.operators.ranking import labels_below
from cohortlab.plans import imaging
from cohortlab.plans.imaging import choose_features, harmonize, rank_features
from cohortlab.plans.repeats import agreement, first_two


def test_second_records_against_first(spark):
    rows = [
        ("a", 1, 1.0, 5.0), ("a", 1, 1.0, 5.0), ("a", 3, 2.0, 5.0), ("a", 9, 50.0, 0.0),  # a replay of id 1, and a third record
        ("b", 4, 3.0, 5.0), ("b", 2, 3.0, 5.0), ("c", 7, 4.0, None), ("c", 8, 6.0, 5.0), ("d", 5, 9.0, 9.0), ("d", 5, 9.0, 9.0), (None, 6, 1.0, 1.0), (None, 7, 1.0, 1.0),
    ]
    pairs = first_two(spark.createDataFrame(rows, "who string, id int, x double, same double"), "who", "id")
    assert {(r.first.who, r.first.id, r.second.id) for r in pairs.collect()} == {("a", 1, 3), ("b", 2, 4), ("c", 7, 8)}
    found = {r.column: r for r in agreement(pairs, ["x", "same"]).collect()}
    a, b = np.array([1.0, 3, 4]), np.array([2.0, 3, 6])
    expected = 2 * np.cov(a, b, bias=True)[0, 1] / (a.var() + b.var() + (a.mean() - b.mean()) ** 2)
    assert (found["x"].pairs, found["x"].changed, found["x"].mean_change) == (3, 2, 1.0)
    assert found["x"].concordance == pytest.approx(expected)
    assert tuple(found["same"])[1:] == (2, 0, 0.0, None)
    assert [tuple(r)[1:] for r in agreement(pairs.limit(0), ["x"]).collect()] == [(0, 0, None, None)]


def test_feature_ranks_equal_pandas(spark):
    draw = np.random.default_rng(8)
    table = pd.DataFrame({"id": range(300), "y": draw.integers(0, 2, 300)})
    table["good"] = table.y + draw.normal(size=300)
    table["bent"] = -np.exp(table.good)
    table["ties"] = draw.integers(0, 4, 300).astype(float)
    table["constant"] = 1.0
    names = ["constant", "bent", "good", "ties"]
    aucs, correlation = rank_features(spark.createDataFrame(table), names, "y", "id")
    expected = table[names].corr("spearman").fillna(0)
    for a in names:
        pos, neg = table[a][table.y == 1].to_numpy()[:, None], table[a][table.y == 0].to_numpy()
        assert aucs[a] == pytest.approx(((pos > neg) + 0.5 * (pos == neg)).mean())
        assert all(correlation[a, b] == pytest.approx(expected.loc[a, b], abs=1e-9) for b in names if a != b)
    chosen = {f: (rank, kept, same) for f, _, rank, kept, same in choose_features(aucs, correlation)}
    assert chosen == {"bent": (1, True, None), "good": (2, False, "bent"), "ties": (3, True, None), "constant": (4, True, None)}


def test_correlations_read_finished_ranks(spark, monkeypatch):
    read, correlate = [], Correlation.corr
    monkeypatch.setattr(Correlation, "corr", lambda vectors, column: read.append(vectors) or correlate(vectors, column))
    # made up: a row without a label, one without a value of ``a`` and one without a key
    rows = [(1, 0, 1.0, 2.0), (2, 1, 3.0, 1.0), (3, 1, 3.0, 5.0), (4, None, 9.0, 9.0), (5, 0, None, 4.0), (None, 1, 2.0, 3.0)]
    aucs, correlation = rank_features(spark.createDataFrame(rows, "id int, y int, a double, b double"), ["a", "b"], "y", "id")
    assert aucs == {"a": 1.0, "b": 0.5}
    assert correlation["a", "b"] == pytest.approx(np.corrcoef([1, 3.5, 3.5, 2], [2, 1, 5, 3])[0, 1])
    plan = read[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    _, alone = rank_features(spark.createDataFrame(rows[:1], "id int, y int, a double, b double"), ["a", "b"], "y", "id")
    assert set(alone.values()) == {0.0} and len(read) == 1


def test_values_are_counted_once_before_they_are_ranked(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(imaging, "labels_below", lambda counts, groups: ranked.append(counts) or labels_below(counts, groups))
    # made up: repeats, a gap, a NaN and a row without a label
    rows = [(1, 0, 1.0), (2, 1, 1.0), (3, 1, 2.0), (4, 0, None), (5, 1, float("nan")), (6, None, 2.0)]
    rank_features(spark.createDataFrame(rows, "id int, y int, a double"), ["a"], "y", "id")
    assert sorted((r.s, r.pos, r.neg) for r in ranked[0].collect()) == [(1.0, 1, 1), (2.0, 1, 0)]
    assert "Aggregate" not in ranked[0]._jdf.queryExecution().executedPlan().toString()


def test_ranks_meet_by_key_before_they_are_grouped(spark, monkeypatch):
    plans, write = {}, imaging.cut_lineage
    monkeypatch.setattr(imaging, "cut_lineage", lambda df, label: plans.update({label: df._jdf.queryExecution().executedPlan().toString()}) or write(df, label))
    rank_features(spark.createDataFrame([(i, i % 2, float(i)) for i in range(9)], "id int, y int, a double"), ["a"], "y", "id")
    above = plans["feature_places"].split(" Exchange ")[0]
    assert above.count("Aggregate(keys=[_key") == 2


def test_harmonized_centers_share_level_and_spread(spark):
    draw = np.random.default_rng(9)
    table = pd.DataFrame({"center": draw.choice(["a", "b", "c"], 200), "y": draw.integers(0, 2, 200)})
    shift, scale = table.center.map({"a": 0, "b": 7, "c": -3}), table.center.map({"a": 1, "b": 4, "c": 0.5})
    table["v"] = 10 + shift + 2 * table.y + scale * draw.normal(size=200)
    table.loc[200] = ["alone", 1, 99.0]
    table.loc[201] = [None, 1, 5.0]
    rows = [(c if isinstance(c, str) else None, int(y), float(v)) for c, y, v in table.itertuples(index=False)]
    df = spark.createDataFrame(rows, "center string, y int, v double")
    found = harmonize(df, ["v"], "center", "y").toPandas()
    known = table.dropna()
    dummies = pd.get_dummies(known.center).to_numpy(float)
    design = np.column_stack((dummies, known.y.to_numpy(float)))
    effect = np.linalg.lstsq(design, known.v.to_numpy(float), rcond=None)[0][-1]
    assert len(found) == 201 and found.v.mean() == pytest.approx(known.v.mean())
    rest = (found.v - effect * found.y).groupby(found.center)
    assert np.allclose(rest.mean(), rest.mean().iloc[0])
    assert np.ptp(rest.std(ddof=0).drop("alone")) < 1e-9
    assert harmonize(df.limit(0), ["v"], "center", "y").count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reports_on_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    repeats = joining.repeat_agreement(spark, data_dir).collect()
    assert {r.source for r in repeats} == {"clinical", "ct", "pet"}
    assert all(r.concordance is None or -1 <= r.concordance <= 1 + 1e-12 for r in repeats)
    chosen = feature_jobs.select_features(spark, data_dir).collect()
    assert sorted(r["rank"] for r in chosen) == list(range(1, len(chosen) + 1))
    assert all(r["kept"] == (r["redundant_with"] is None) for r in chosen)
    patients = feature_jobs.harmonize_centers(spark, data_dir)
    assert patients.columns[:3] == ["PatientID", "CenterID", "Outcome"] and len(patients.columns) == 3 + len(chosen)
    rows = patients.collect()
    assert len({r.PatientID for r in rows}) == len(rows)
