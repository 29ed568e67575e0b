"""Every job with a DuckDB statement returns the same rows as that statement."""

import pytest

from cohortlab.jobs import cleaning, evaluation, features, joining, models, profiling, reference_sql, reference_sql_names, streams
from tests.oracle import compare, run_sql

MODULES = [cleaning, profiling, joining, features, evaluation, models, streams]


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    cols, expected = run_sql(data_dir, reference_sql(name))
    got = job(name)(spark, data_dir)
    assert sorted(got.columns) == sorted(cols), (got.columns, cols)
    rows = [tuple(r[c] for c in cols) for r in got.collect()]
    msg = compare(rows, expected, tol=5e-3 if name == "approx_roc_auc" else 1e-6)
    assert msg is None, msg
