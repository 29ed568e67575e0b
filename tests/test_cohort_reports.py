"""Attrition, rule comparison, outcome models and file deliveries against plain computations."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.jobs import joining
from cohortlab.operators.logistic import fit_logistic, medians_without, score_left_out
from cohortlab.plans.attrition import REASONS, compare_rule_sets
from cohortlab.plans.files import cohort_from_files, read_delivery
from cohortlab.plans.outcome_models import risk_factors, validated_centers
from cohortlab.sources.io import SOURCE_TABLES, csv_sink, read_table


def test_attrition_adds_up_and_ends_at_the_joined_cohort(spark, small_dir):
    clinical = pd.read_parquet(f"{small_dir}/clinical_intake.parquet")
    patients = clinical["PatientID"].str.strip().nunique()
    joined = joining.join_composite_key(spark, small_dir).count()
    for skip in (True, False):
        lost = joining.cohort_attrition(spark, small_dir, skip).toPandas()
        assert (lost[list(REASONS)].sum(axis=1) == lost["patients"]).all()
        assert lost["patients"].sum() == patients
        assert lost["center"].is_unique
        assert (lost["kept"].sum() == joined) is not skip  # most patients share one performance status


def test_a_repeated_key_multiplies_without_its_rows(spark):
    # made up: one patient 100,000 times in each source, which joins to 10**15 rows
    hot = spark.range(100_000).select(F.lit("p").alias("PatientID"), F.lit(None).cast("string").alias("CenterID"), F.lit(1).cast("long").alias("Outcome"), F.col("id").alias("intake_id"), F.col("id").alias("scan_id"))
    other = spark.createDataFrame([(" q", "A-1", 0, 1, 1), ("q", "a-1 ", 2, 2, 2)], hot.schema)
    rows = hot.union(other)
    got = {r.rule_set: tuple(r)[1:] for r in compare_rule_sets({"clinical": rows, "ct": rows, "pet": rows.where("PatientID <> 'q'")}).collect()}
    assert got["keep_all"][3:5] == (10**15 + 1, 2)
    assert got["per_key"] == (3, 3, 2, 2, 2, 0.5)
    assert got["per_patient"] == (2, 2, 2, 2, 2, 0.5)


def made_up_cohort(spark):
    """Made up: three centres of unequal size, gaps, a constant and a column in other units."""
    rng = np.random.default_rng(4)
    n = 400
    x = rng.normal(size=(n, 3))
    df = pd.DataFrame({"CenterID": np.array(["a", "b", "c"])[np.minimum(rng.integers(0, 5, n), 2)], "a": x[:, 0], "b": x[:, 1] * 1000 - 3, "c": 0.1, "d": x[:, 2]})
    df["Outcome"] = (x[:, 0] - x[:, 2] + rng.normal(size=n) > 0.3).astype(int)
    df.loc[rng.random(n) < 0.2, "b"] = np.nan
    return df, spark.createDataFrame(df).withColumn("b", F.nanvl("b", F.lit(None).cast("double"))).repartition(3)


def gradient(x, y, weights):
    """Of mean log loss plus 0.005 times the squared weights, for standardized rows with a leading 1."""
    p = 1 / (1 + np.exp(-x @ weights))
    return x.T @ (p - y) / len(y) + 0.01 * np.concatenate(([0], weights[1:]))


def test_left_out_models_reach_their_optimum(spark):
    df, table = made_up_cohort(spark)
    features = ["a", "b", "c", "d"]
    models = fit_logistic(table, features, "Outcome", leave_out="CenterID")
    scored = score_left_out(table, models, "CenterID", "Outcome").toPandas()
    assert models.left_out == ["a", "b", "c"]
    for m, center in enumerate(models.left_out):
        train, test = df[df["CenterID"] != center], df[df["CenterID"] == center]
        fill = train[features].median()
        mean, deviation = train[features].fillna(fill).mean(), train[features].fillna(fill).std(ddof=0)
        deviation["c"], mean["c"] = 1.0, 0.1
        x, z = (np.column_stack((np.ones(len(part)), (part[features].fillna(fill) - mean) / deviation)) for part in (train, test))
        assert np.abs(gradient(x, train["Outcome"].to_numpy(), models.weights[m])).max() < 1e-8
        prob = 1 / (1 + np.exp(-z @ models.weights[m]))
        np.testing.assert_allclose(np.sort(scored.loc[scored["CenterID"] == center, "prob"]), np.sort(prob), rtol=1e-7)
    report = validated_centers(table, features).toPandas().set_index("center")
    assert (report["n_train"] + report["n_test"] == len(df)).all()
    assert report["roc_auc"].between(0.7, 1).all()


def test_odds_ratios_follow_their_laws(spark):
    _, table = made_up_cohort(spark)
    features = ["a", "b", "c", "d"]
    plain = {r.feature: r for r in risk_factors(table, features).collect()}
    other = table.withColumn("b", F.col("b") / 7 + 5).withColumn("Outcome", 1 - F.col("Outcome"))
    swapped = {r.feature: r for r in risk_factors(other, features).collect()}
    assert plain["c"].odds_ratio == 1 and plain["a"].odds_ratio > 1.5 > 1 / 1.5 > plain["d"].odds_ratio
    for f in features:
        assert swapped[f].odds_ratio == pytest.approx(1 / plain[f].odds_ratio, rel=1e-6)
    one_label = risk_factors(table.where("Outcome = 1"), features).first()
    assert one_label.mean_0 is None and one_label.odds_ratio is None


def test_medians_without_each_group(spark):
    rng = np.random.default_rng(6)
    values = {"a": rng.normal(size=40), "b": np.array([0.0, -0.0, 5e-324, -1e300, 7.0, np.nan]), "c": np.array([7.0] * 9), "d": np.array([np.nan])}
    rows = [(g, [float(v), 1.0]) for g, vs in values.items() for v in vs]
    groups = sorted(values)
    found = medians_without(spark.createDataFrame(rows, "g string, x array<double>"), [0], groups, [*groups, None])
    expected = [np.nanmedian(np.concatenate([v for k, v in values.items() if k != g])) for g in [*groups, None]]
    assert found[:, 0].tolist() == expected


def test_deliveries_give_the_cohort_of_the_tables(spark, small_dir, scratch):
    paths = []
    for source, table in SOURCE_TABLES.items():
        df = read_table(spark, small_dir, table)
        columns = df.columns
        for part, order in enumerate((columns, columns[::-1])):  # files of one delivery in two column orders
            csv_sink(df.where(F.abs(F.hash("PatientID")) % 2 == part).select(order), f"{scratch}/{source}/{part}")
        paths.append(f"{scratch}/{source}/*")
    got = cohort_from_files(spark, *paths, out_dir=f"{scratch}/cleaned").toPandas()
    ids = ["PatientID", "CenterID", "Outcome", "intake_id", "scan_id_x", "scan_id_y"]
    want = joining.join_composite_key(spark, small_dir).toPandas()
    assert sorted(map(str, got[ids].to_numpy().tolist())) == sorted(map(str, want[ids].to_numpy().tolist()))
    ct = pd.read_parquet(f"{small_dir}/ct_features.parquet").drop_duplicates("scan_id").set_index("scan_id")["glrlm_run_entropy"]
    same = got.set_index("scan_id_x")["glrlm_run_entropy"]
    ct = ct.loc[same.index]
    assert (same[ct.notna()] == ct[ct.notna()]).all()
    assert set(os.listdir(f"{scratch}/cleaned")) == {"clinical", "ct", "pet"}


def test_cells_keep_commas_quotes_and_line_breaks(spark, scratch):
    # made up: the first file has line breaks inside a cell, the second its columns the other way round
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('id,note\n1,"two\nlines, ""quoted"""\n2,\n')
    with open(f"{scratch}/b.csv", "w") as f:
        f.write('note,id\n"a, b",3\nplain,4\n')
    got = {r.id: r.note for r in read_delivery(spark, scratch).collect()}
    assert got == {"1": 'two\nlines, "quoted"', "2": None, "3": "a, b", "4": "plain"}
