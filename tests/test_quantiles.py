"""Exact distributed quantiles against NumPy, on both the direct and the bracketing path."""

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators import quantiles
from cohortlab.operators.quantiles import approx_quantiles, exact_quantiles, exact_medians


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    n = 3000
    a = rng.normal(size=n)
    a[::11] = np.nan
    b = np.round(rng.exponential(size=n) * 2)  # many ties
    c = np.full(n, 5.0)  # constant
    d = np.full(n, np.nan)  # empty
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "d": d})
    return pdf, spark.createDataFrame(pdf).repartition(5)


@pytest.mark.parametrize("max_window", [100_000, 200, 7])
def test_exact_matches_numpy(frame, max_window):
    pdf, df = frame
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, ["a", "b", "c", "d"], probs, max_window=max_window)
    for col in "abc":
        x = pdf[col].dropna().to_numpy()
        assert np.allclose(got[col], np.quantile(x, probs), rtol=1e-12, atol=1e-12)
    assert got["d"] == [None] * len(probs)


def test_even_length_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_medians(df, ["x"])["x"] == 2.5


def test_approx_rank_error(frame):
    pdf, df = frame
    x = np.sort(pdf["a"].dropna().to_numpy())
    n = len(x)
    got = approx_quantiles(df, ["a"], [0.25, 0.75], rank_error=0.01)["a"]
    for p, v in zip([0.25, 0.75], got):
        ranks = np.nonzero(x == v)[0]
        assert len(ranks) > 0  # a value of the column
        target = p * (n - 1)
        assert min(abs(ranks - target)) <= 0.01 * n + 1


def test_ranks_among_heavy_ties(spark):
    df = spark.range(4000).selectExpr("cast(id % 2 AS double) AS even", "cast(id % 3 = 0 AS double) AS third", "cast(floor(id / 500) AS double) AS steps")
    found = exact_quantiles(df, df.columns, [0.1, 0.5, 0.9], max_window=100, accuracy=100)
    table = df.toPandas()
    assert found == {c: table[c].quantile([0.1, 0.5, 0.9]).tolist() for c in df.columns}


def test_ranks_of_one_column_share_a_small_sketch(spark):
    df = spark.range(3000).selectExpr("cast(id AS double) AS x", "cast(id * 2 AS double) AS y")
    sketches = []
    sketch = quantiles.F.percentile_approx

    def counted(value, wanted, accuracy):
        sketches.append(accuracy)
        return sketch(value, wanted, accuracy)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles.F, "percentile_approx", counted)
        found = exact_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75], max_window=200)
    assert found == {"x": [749.75, 1499.5, 2249.25], "y": [1499.5, 2999.0, 4498.5]}
    assert len(sketches) == 2 and max(sketches) <= 1_000


def test_groups_of_partitions_are_sketched_apart(spark):
    df = spark.range(0, 6000, 1, 40).selectExpr("cast(id AS double) AS x")  # each partition holds a range of its own
    groups = quantiles.sketch_points(df, [("x", None, None), ("x", 100.0, 199.0)], 1_000)
    assert len(groups) == quantiles.SKETCH_GROUPS
    assert [sum(g[n] for g in groups) for n in ("n0", "n1")] == [6000, 100]
    assert exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 1.0], max_window=300) == {"x": [0.0, 1499.75, 2999.5, 5999.0]}
