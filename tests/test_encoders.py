"""Label codes and indicators of columns with any number of distinct values."""

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.encode import MAX_LEVELS, OneHot, code_table, indicator_rows, with_codes


def test_codes_follow_code_points_beyond_any_number_of_labels(spark):
    n = MAX_LEVELS + 2_000
    df = spark.range(3 * n).select("id", F.concat(F.lit("v"), (F.col("id") * 7 % n).cast("string")).alias("name"))
    got = {r.label: r.code for r in code_table(df, "name").collect()}
    assert got == {label: i for i, label in enumerate(sorted(f"v{i}" for i in range(n)))}


def test_codes_follow_first_appearance(spark):
    rows = [(5, "b"), (2, "c"), (9, "a"), (1, None), (3, "b"), (2, "a")]
    got = code_table(spark.createDataFrame(rows, "at long, name string"), "name", "at").orderBy("code").collect()
    assert [tuple(r) for r in got] == [("a", 0, 2), ("c", 1, 2), ("b", 2, 3)]


def test_labels_get_their_codes_and_unknown_ones_fail(spark):
    codes = code_table(spark.createDataFrame([("x",), ("\u00e9",), ("Z",), ("x",)], "name string"), "name")
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, "Z"), (4, "\u00e9"), (5, "x")], "id long, name string")
    coded = with_codes(rows, "name", codes)
    assert coded.columns == ["id", "name", "code"]
    assert {r.id: r.code for r in coded.collect()} == {1: 1, 2: None, 3: 0, 4: 2, 5: 1}
    with pytest.raises(Exception, match="label not seen in training: new"):
        with_codes(rows.union(spark.createDataFrame([(6, "new")], rows.schema)), "name", codes).collect()


def test_no_labels_give_no_codes(spark):
    empty = spark.createDataFrame([(None,)], "name string")
    assert code_table(empty, "name").collect() == []
    assert with_codes(empty, "name", code_table(empty, "name")).collect() == [(None, None)]


def test_sparse_indicators_equal_the_ones_of_the_columns(spark):
    fitted = spark.createDataFrame([("b",), ("a",), ("c",), (None,), ("b",)], "kind string")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None), (5, "new"), (6, "b")], "id long, kind string")
    wide = OneHot.fit(fitted, ["kind"]).transform(rows).collect()
    ones = {(r.id, name.removeprefix("kind_")) for r in wide for name in r.asDict() if name != "id" and r[name]}
    sparse = indicator_rows(rows, fitted, "id", "kind").select("id", "level").collect()
    assert {tuple(r) for r in sparse} == ones == {(2, "b"), (3, "c"), (6, "b")}
