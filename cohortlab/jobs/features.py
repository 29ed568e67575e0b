"""Jobs that encode, scale, split and batch feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.encode import LabelCodes, OneHot, code_table, distinct_labels, with_codes
from cohortlab.operators.impute import MedianImputer
from cohortlab.operators.metrics import argmax_position
from cohortlab.operators.scale import Standardizer, assemble_features as assemble
from cohortlab.operators.split import assign_batches as batches, random_split as rsplit, stratified_split as ssplit
from cohortlab.plans import clean, imaging
from cohortlab.plans.cohort import (
    build_cohort,
    cleaned_sources,
    join_composite,
    prepare_features as prep,
    prepare_train_val_test as prep3,
)
from cohortlab.plans.federated import client_datasets as clients
from cohortlab.sources.io import SOURCE_TABLES, load_split as load_split_tables, read_table

CLASS_ORDER = ["At Risk", "Disease", "Healthy"]


def _blood(spark, data_dir):
    return read_table(spark, data_dir, "blood_panel")


def _features(df):
    return [c for c, t in df.dtypes if t in ("double", "float", "int", "bigint") and c != "sample_id"]


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender indicators of the repaired training rows, one row per row and kept level."""
    rep = clean.repair_clinical(read_table(spark, data_dir, "clinical_intake"))
    train = rep.filter(F.col("split") == "train")
    oh = OneHot.fit(train, ["Gender"])
    enc = oh.transform(train)
    names = oh.names()
    if not names:
        return spark.createDataFrame([], "intake_id bigint, indicator string, value int")
    return enc.select(
        "intake_id",
        F.explode(F.array(*[F.struct(F.lit(n).alias("indicator"), F.col(f"`{n}`").alias("value")) for n in names])).alias("e"),
    ).select("intake_id", "e.indicator", "e.value")


def encode_labels_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class codes learned in sorted order on training rows and applied to all labelled rows."""
    df = _blood(spark, data_dir)
    codes = code_table(df.filter(F.col("split") == "train"), "Class")
    return with_codes(df.filter(F.col("Class").isNotNull()), "Class", codes).select("sample_id", "split", "code")


def encode_labels_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class codes in order of first appearance along sample_id in the training rows."""
    df = _blood(spark, data_dir)
    return code_table(df.filter(F.col("split") == "train"), "Class", "sample_id")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Argmax class code of each scored row and its label name."""
    df = read_table(spark, data_dir, "scored_rows")
    codes = LabelCodes(CLASS_ORDER)
    code = argmax_position(F.col("class_logits"))
    return df.select("score_id", code.alias("code"), codes.label_of(code).alias("label"))


def fitted_blood(df: DataFrame, fit_rows: DataFrame):
    """Median imputer and standardizer for the blood features, fitted on ``fit_rows``."""
    feats = _features(df)
    imp = MedianImputer.fit(fit_rows, feats)
    sc = Standardizer.fit(imp.transform(fit_rows), feats)
    return feats, imp, sc


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled blood features as z-scores over all rows, packed in schema order."""
    df = _blood(spark, data_dir)
    feats, imp, sc = fitted_blood(df, df)
    return imp.transform(df).select("sample_id", sc.vector(feats).alias("features"))


def scaled_split(df: DataFrame):
    """Test rows scaled with training medians, means and stds (all training rows)."""
    train = df.filter(F.col("split") == "train")
    feats, imp, sc = fitted_blood(df, train)
    return feats, imp, sc


def standardize_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test blood features filled and scaled with training statistics only."""
    df = _blood(spark, data_dir)
    feats, imp, sc = scaled_split(df)
    test = df.filter(F.col("split") == "test")
    return imp.transform(test).select("sample_id", sc.vector(feats).alias("features"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled blood features packed into one vector per row; a gap fails the job."""
    df = _blood(spark, data_dir)
    feats = _features(df)
    filled = MedianImputer.fit(df, feats).transform(df)
    return assemble(filled, feats, keep=["sample_id"])


def _cohort(spark, data_dir):
    s = cleaned_sources(spark, data_dir)
    return join_composite(s["clinical"], s["ct"], s["pet"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified 80/20 split of the joined cohort with exact class counts."""
    cohort = _cohort(spark, data_dir).select("PatientID", "Outcome")
    return ssplit(cohort, "Outcome", "PatientID", 0.2, 42).select("PatientID", "Outcome", "part")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded unstratified split of the joined cohort with exactly floor(0.8 n) training rows."""
    cohort = _cohort(spark, data_dir).select("PatientID")
    return rsplit(cohort, "PatientID", 0.8, 42).select("PatientID", "part")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 32 training rows per epoch, reshuffled each epoch."""
    train = _blood(spark, data_dir).filter(F.col("split") == "train").select("sample_id")
    return batches(train, "sample_id", epochs=2, batch_size=32, seed=42).select("epoch", "sample_id", "batch")


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training classes, their row counts and how many there are."""
    train = _blood(spark, data_dir).filter(F.col("split") == "train")
    return distinct_labels(train, "Class")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized feature vectors of the training cohort, with the label."""
    rows, _ = prep(build_cohort(spark, data_dir, "train"))
    return rows


def prepare_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test feature rows scaled on the training part."""
    rows, _ = prep3(spark, data_dir)
    return rows.select("part", "PatientID", "CenterID", "label", "features")


def client_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per centre (client), scaled with the pooled feature state."""
    ds = clients(spark, data_dir)
    return ds.sizes


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imaging features that tell outcomes of training patients apart without repeating each other."""
    return imaging.select_features(load_split_tables(spark, data_dir, "train"))


def harmonize_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imaging features of the joined cohort without what stems from each centre's scanner."""
    return imaging.harmonize_centers({s: read_table(spark, data_dir, t) for s, t in SOURCE_TABLES.items()})
