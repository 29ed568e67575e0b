"""Keep-first de-duplication, duplicate groups and data-frame style joins."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.dedup import duplicate_count, duplicate_groups, keep_first
from cohortlab.operators.joins import composite_keys, join_safe, merge, merge_chain

ROWS = [  # made-up intake rows: a replay, a re-submission and null keys
    ("ID-1", 1, 70.0), ("ID-1", 1, 70.0), ("ID-1", 5, 71.0), ("ID-2", 2, 60.0),
    (None, 3, 50.0), (None, 4, 51.0), ("ID-3", 6, None),
]


@pytest.fixture(scope="module")
def intakes(spark):
    return spark.createDataFrame(ROWS, "PatientID string, intake_id long, Weight double")


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple(str(x) for x in t))


def test_keep_first_by_key(intakes):
    got = _sorted(keep_first(intakes, ["PatientID"], ["intake_id"]).collect())
    assert got == _sorted([("ID-1", 1, 70.0), ("ID-2", 2, 60.0), (None, 3, 50.0), ("ID-3", 6, None)])
    again = keep_first(keep_first(intakes, ["PatientID"], ["intake_id"]), ["PatientID"], ["intake_id"])
    assert _sorted(again.collect()) == got


def test_keep_first_whole_row(intakes):
    assert keep_first(intakes).count() == 6


def test_duplicate_count_matches_pandas(intakes):
    pdf = pd.DataFrame(ROWS, columns=["PatientID", "intake_id", "Weight"])
    assert duplicate_count(intakes) == (7, int(pdf.duplicated().sum()))
    assert duplicate_count(intakes, ["PatientID"]) == (7, int(pdf.duplicated(subset=["PatientID"]).sum()))


def test_duplicate_groups(intakes):
    whole = duplicate_groups(intakes).collect()
    assert len(whole) == 2 and all(r["copies"] == 2 for r in whole)
    by_key = duplicate_groups(intakes, ["PatientID"]).collect()
    assert _sorted((r["PatientID"], r["copies"]) for r in by_key) == _sorted([("ID-1", 3)] * 3 + [(None, 2)] * 2)


def test_merge_suffixes_like_pandas(spark):
    a = pd.DataFrame({"PatientID": ["p1", "p2", None], "CenterID": ["c1", "c2", "c3"], "v": [1, 2, 3]})
    b = pd.DataFrame({"PatientID": ["p1", "p2", None], "CenterID": ["c1", "cX", "c3"], "v": [10, 20, 30]})
    c = pd.DataFrame({"PatientID": ["p1", "p2", None], "CenterID": ["c1", "c2", "c3"], "v": [100, 200, 300]})
    exp = a.merge(b, on="PatientID").merge(c, on="PatientID")
    got = merge_chain([spark.createDataFrame(x) for x in (a, b, c)], ["PatientID"]).toPandas()
    assert list(got.columns) == list(exp.columns)

    def ordered(d):
        return d.sort_values("v_x", na_position="first").reset_index(drop=True)

    pd.testing.assert_frame_equal(ordered(got), ordered(exp), check_dtype=False)


def test_composite_join_drops_disagreeing_rows(spark):
    a = spark.createDataFrame([("p1", "c1", 1, 7), ("p2", "c2", 0, 8)], "PatientID string, CenterID string, Outcome long, x long")
    b = spark.createDataFrame([("p1", "c1", 1, 9), ("p2", "c2", 1, 9)], "PatientID string, CenterID string, Outcome long, x long")
    got = merge(a, b, ["PatientID", "CenterID", "Outcome"]).collect()
    assert [(r["PatientID"], r["x_x"], r["x_y"]) for r in got] == [("p1", 7, 9)]


def test_null_keys_match_only_when_null_safe(spark):
    a = spark.createDataFrame([(None, 1)], "k string, a long")
    b = spark.createDataFrame([(None, 2)], "k string, b long")
    assert merge(a, b, "k").count() == 1
    assert merge(a, b, "k", null_safe=False).count() == 0


def test_join_safe_keys_and_names(spark):
    cli = spark.createDataFrame([("p1", "c1", 1, 5)], "PatientID string, CenterID string, Outcome long, intake_id long")
    ct = spark.createDataFrame([("p1", "c1", 1, 3)], "PatientID string, CenterID string, Outcome long, scan_id long")
    pt = spark.createDataFrame([("p1", 4)], "PatientID string, scan_id long")
    keys = composite_keys([cli, ct, pt])
    assert keys == ["PatientID"]
    out = join_safe(cli, {"_CT": ct, "_PT": pt}, keys)
    assert {"scan_id_CT", "scan_id_PT", "CenterID", "CenterID_CT"} <= set(out.columns)
