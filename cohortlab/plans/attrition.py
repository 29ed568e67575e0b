"""Where patients are lost between the raw sources and the joined cohort, and what other rules would keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.text import MISSING_TOKENS, clip_unit, null_tokens, strip_text, title_case
from cohortlab.operators.columns import numeric_columns
from cohortlab.plans import clean
from cohortlab.plans.cohort import COMPOSITE_KEY, cleaned_sources, encode_gender, feature_columns, join_composite
from cohortlab.session import cut_lineage

#: why a patient leaves the cohort, in the order in which the reasons are tried; the last one stays
REASONS = ("outlier", "no_ct", "no_pet", "center_differs", "outcome_differs", "kept")


def traced_patients(spark: SparkSession, data_dir: str, skip_zero_iqr: bool = True) -> tuple[DataFrame, dict[str, DataFrame]]:
    """PatientID, clinical CenterID and the first reason that applies, one row per clinical patient; and the cleaned sources.

    Sources are cleaned as for the joined cohort, but clinical outliers are marked (column ``outlier``), not dropped.
    """
    sources = cleaned_sources(spark, data_dir, "outlier", skip_zero_iqr)
    rows = sources["clinical"].select("PatientID", "CenterID", "Outcome", "outlier")
    for s in ("ct", "pet"):
        scan = sources[s].select("PatientID", F.struct("CenterID", "Outcome").alias(s))
        rows = rows.join(scan.withColumnRenamed("PatientID", "_id"), F.col("PatientID").eqNullSafe(F.col("_id")), "left").drop("_id")

    def differs(column: str) -> F.Column:
        return ~(F.col(column).eqNullSafe(F.col("ct")[column]) & F.col(column).eqNullSafe(F.col("pet")[column]))

    tests = [F.col("outlier"), F.col("ct").isNull(), F.col("pet").isNull(), differs("CenterID"), differs("Outcome")]
    reason = F.coalesce(*[F.when(t, F.lit(r)) for t, r in zip(tests, REASONS)], F.lit(REASONS[-1]))
    return rows.select("PatientID", "CenterID", reason.alias("reason")), sources


def kept_cohort(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The joined rows of the patients that :func:`traced_patients` keeps, with gender encoded, and the names of their features."""
    s = cleaned_sources(spark, data_dir, skip_zero_iqr=True)
    cohort = encode_gender(join_composite(s["clinical"], s["ct"], s["pet"]))
    features = [c for c in feature_columns(cohort) if c in numeric_columns(cohort)]
    return cut_lineage(cohort.select(*COMPOSITE_KEY, *features), "kept_cohort"), features


def _key_counts(df: DataFrame, order: str) -> DataFrame:
    """Rows that enter the join under each rule set, counted per key: rule_set, PatientID, CenterID, Outcome, n.

    All rule sets start from one count per raw key, so however often a key repeats, it is one row from there on.
    """
    raw = df.select(F.col("PatientID").cast("string"), F.col("CenterID").cast("string"), clip_unit(F.col("Outcome")).cast("long").alias("Outcome"), F.col(order).alias("_order"))
    keys = raw.groupBy(*COMPOSITE_KEY).agg(F.count(F.lit(1)).alias("n"), F.min("_order").alias("_order"))
    # one row per key: the list of tokens for this rule set has no Nan, none and Null
    fewer = [t for t in MISSING_TOKENS if t not in ("Nan", "none", "Null")]

    def under(rule: str, center: F.Column, n: F.Column) -> F.Column:
        return F.struct(F.lit(rule).alias("rule_set"), "PatientID", center.alias("CenterID"), "Outcome", n.alias("n"))

    both = keys.select(F.explode(F.array(under("keep_all", null_tokens("CenterID"), F.col("n")), under("per_key", null_tokens("CenterID", fewer), F.lit(1).cast("long")))).alias("r")).select("r.*")
    both = both.groupBy("rule_set", *COMPOSITE_KEY).agg(F.sum("n").alias("n")).withColumn("n", F.when(F.col("rule_set") == "keep_all", F.col("n")).otherwise(1))
    first = keys.groupBy(strip_text("PatientID").alias("PatientID")).agg(F.min_by(F.struct("CenterID", "Outcome"), "_order").alias("r"))
    patients = first.select(F.lit("per_patient").alias("rule_set"), "PatientID", title_case(F.col("r.CenterID")).alias("CenterID"), "r.Outcome", F.lit(1).cast("long").alias("n"))
    return both.unionByName(patients)


def compare_rule_sets(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, joined rows, patients and share of positive outcomes under three ways to clean the sources before their join.

    per_patient trims ids, unifies centre names and keeps each patient's first row; per_key keeps the first row per
    patient, centre and outcome as written; keep_all keeps every row, so that repeats multiply. Joined rows are the products of
    the counts per key, and are never produced.
    """
    counts = {s: _key_counts(df, clean.SPECS[s].order_column) for s, df in raw.items()}
    keys = ["rule_set", *COMPOSITE_KEY]
    joined = counts["clinical"]
    for s in ("ct", "pet"):
        other = counts[s].select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("n").alias("_n"))
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        joined = joined.join(other, same).select(*keys, (F.col("n") * F.col("_n")).alias("n"))
    rows = joined.groupBy("rule_set").agg(
        F.sum("n").alias("joined_rows"), F.count_distinct(strip_text("PatientID")).alias("patients"),
        (F.sum(F.when(F.col("Outcome") == 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("positive_share"))
    sizes = None
    for s, c in counts.items():
        size = c.groupBy("rule_set").agg(F.sum("n").alias(f"{s}_rows"))
        sizes = size if sizes is None else sizes.join(size, "rule_set", "full")
    zero = F.lit(0).cast("long")
    return sizes.join(rows, "rule_set", "left").select(
        "rule_set", *[F.coalesce(c, zero).alias(c) for c in ("clinical_rows", "ct_rows", "pet_rows", "joined_rows", "patients")], "positive_share")
