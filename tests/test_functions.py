"""Scalar repair rules against plain-Python statements of the same rules."""

import math
import re

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.text import (
    MISSING_TOKENS,
    canonical_category,
    clip_unit,
    coerce_numeric,
    map_with_default,
    null_tokens,
    strip_text,
    title_case,
)
from cohortlab.operators.columns import empty_columns, normalize_names, normalized_names
from cohortlab.plans.clean import CLINICAL, repair_rows

ODD_TEXT = [
    "center-5", "CENTER-5 ", "\tCenter-5", "center-a", "o'neil", " male", "FEMALE", "f", "?", "unknown",
    "", " ", "NA ", "nan", "NaN", "Null", "#N/A", "<NA>", "x\ty", "  ID-12  ", "ÉCOLE-b2c", None,
]


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s")).alias("o")).collect()]


def _missing(v):
    return v is None or v in MISSING_TOKENS or v.strip() in MISSING_TOKENS


def test_strip_matches_python(spark):
    got = _one(spark, ODD_TEXT, strip_text)
    assert got == [None if v is None else v.strip() for v in ODD_TEXT]
    assert _one(spark, got, strip_text) == got  # stripping twice equals stripping once


def test_title_case_matches_python(spark):
    got = _one(spark, ODD_TEXT, title_case)
    assert got == [None if _missing(v) else v.strip().title() for v in ODD_TEXT]


def test_canonical_category(spark):
    got = _one(spark, ODD_TEXT, canonical_category)
    exp = []
    for v in ODD_TEXT:
        if _missing(v):
            exp.append(None)
        else:
            u = v.strip().upper()
            exp.append({"MALE": "M", "FEMALE": "F"}.get(u, u))
    assert got == exp


def test_null_tokens_whole_cell_case_sensitive(spark):
    got = _one(spark, ODD_TEXT, null_tokens)
    assert got == [None if (v is None or v in MISSING_TOKENS) else v for v in ODD_TEXT]
    assert "NA " in got and " " in got


NUMBERS = ["63", "63.0", " 1", "1e3", "+5", "-1", ".5", "5.", "1,5", "bad", "1d", "1f", "0x1p3", "inf", "NaN",
           "nan", "", " ", "?", None, "2", "0.5", "1E-2"]


def test_coerce_numeric_decimal_only(spark):
    got = _one(spark, NUMBERS, coerce_numeric)
    pat = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    exp = [float(v.strip()) if v is not None and pat.match(v.strip()) else None for v in NUMBERS]
    assert got == exp


def test_repair_parses_each_cell_once(spark):
    df = spark.createDataFrame([("p", " 3\u0085"), ("q", "0.5"), ("r", "-2\n"), ("s", "x")], "PatientID string, Outcome string")
    fixed = repair_rows(df, CLINICAL)
    assert [r.Outcome for r in fixed.orderBy("PatientID").collect()] == [1.0, 0.5, 0.0, None]
    plan = fixed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2  # as it stands, and trimmed


def test_coerce_numeric_numeric_input_nan_to_null(spark):
    got = _one(spark, [1.5, float("nan"), None], lambda c: coerce_numeric(c, "double"), "double")
    assert got == [1.5, None, None]


def test_clip_keeps_nulls_and_fractions(spark):
    got = _one(spark, [-1.0, 0.0, 0.5, 1.0, 2.0, None], clip_unit, "double")
    assert got == [0.0, 0.0, 0.5, 1.0, 1.0, None]


def test_map_with_default(spark):
    got = _one(spark, ["M", "F", "UNKNOWN", None], map_with_default)
    assert got == [0, 1, 0, 0]


def test_normalize_names_and_collision(spark):
    assert [n for _, n in normalized_names([" a b ", "c-d", "e.f"])] == ["a_b", "c_d", "e.f"]
    with pytest.raises(ValueError, match="normalize"):
        normalized_names(["a b", "A_b"])
    df = spark.createDataFrame([(1, 2)], "`glszm zone-variance` int, `x.y` int")
    assert normalize_names(df).columns == ["glszm_zone_variance", "x.y"]


def test_only_columns_without_early_values_are_read_to_the_end(spark):
    late = "if(id = 49999, 1.0, double('NaN')) AS late"
    df = spark.range(0, 50_000, 1, 2).selectExpr("if(id = 49998, raise_error('read to the end'), id) AS early", late, "cast(null AS int) AS never")
    assert empty_columns(df) == ["never"]
