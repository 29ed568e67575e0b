"""Cohort assembly: cleaned and joined sources, feature vectors and fitted feature state."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.text import map_with_default
from cohortlab.operators.columns import drop_empty_columns, is_numeric_type, q
from cohortlab.operators.dedup import keep_first
from cohortlab.operators.encode import OneHot
from cohortlab.operators.impute import MedianImputer
from cohortlab.operators.joins import composite_keys, join_safe, merge_chain
from cohortlab.operators.outliers import iqr_bounds, outlying
from cohortlab.operators.scale import Standardizer
from cohortlab.operators.split import stratified_split
from cohortlab.plans import clean
from cohortlab.session import cut_lineage
from cohortlab.sources.io import SOURCE_TABLES, check_split, load_split, read_table

COMPOSITE_KEY = ["PatientID", "CenterID", "Outcome"]
ID_PREFIXES = ("intake_id", "scan_id")
LABEL = "Outcome"


def clean_deduplicated(dd: DataFrame, spec: clean.SourceSpec, flag: str | None = None, skip_zero_iqr: bool = False) -> DataFrame:
    """Impute a repaired, de-duplicated source and drop clinical IQR outliers, or mark them in a boolean column ``flag``."""
    imputed, _ = clean.impute_by_source(dd, spec)
    if not spec.outlier_columns:
        return imputed
    outlier = outlying(imputed, iqr_bounds(imputed, spec.present(imputed, spec.outlier_columns)), skip_zero_iqr)
    return imputed.withColumn(flag, outlier) if flag else imputed.filter(~outlier)


def clean_tables(raw: dict[str, DataFrame], flag: str | None = None, skip_zero_iqr: bool = False) -> dict[str, DataFrame]:
    """The given raw sources ({clinical, ct, pet}), each cleaned end to end.

    Each cleaned table is written as a reliable checkpoint in the shared
    checkpoint folder: the joins and models built on it are planned against a short plan,
    and a lost executor reads the written table instead of redoing the cleaning.
    """
    out = {}
    for source, df in raw.items():
        spec = clean.SPECS[source]
        rep = clean.repair(df, spec)
        dd = keep_first(rep, [spec.id_column], [spec.order_column]).persist()
        out[source] = cut_lineage(clean_deduplicated(dd, spec, flag, skip_zero_iqr), f"clean_{source}")
        dd.unpersist()
    return out


def cleaned_sources(spark: SparkSession, data_dir: str, flag: str | None = None, skip_zero_iqr: bool = False) -> dict[str, DataFrame]:
    """The three sources of a folder, cleaned by :func:`clean_tables`."""
    return clean_tables({s: read_table(spark, data_dir, t) for s, t in SOURCE_TABLES.items()}, flag, skip_zero_iqr)


def join_composite(cli: DataFrame, ct: DataFrame, pet: DataFrame, null_safe: bool = True) -> DataFrame:
    """Inner join clinical, CT and PET on patient, centre and outcome (null equals null)."""
    return merge_chain([cli, ct, pet], COMPOSITE_KEY, "inner", ("_x", "_y"), null_safe)


def join_patient(tables, null_safe: bool = True) -> DataFrame:
    """Inner join on the patient id alone; suffixes per step."""
    return merge_chain(list(tables), ["PatientID"], "inner", ("_x", "_y"), null_safe)


def encode_gender(df: DataFrame, column: str = "Gender") -> DataFrame:
    """Gender as an integer: F is 1, anything else or null is 0."""
    if column not in df.columns:
        return df
    return df.withColumn(column, map_with_default(q(column), {"M": 0, "F": 1}, 0))


def build_cohort(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """One split of the three sources, repaired and imputed (no de-duplication), joined on
    patient, centre and outcome, with gender encoded."""
    check_split(split)
    raw = load_split(spark, data_dir, split)
    parts = []
    for source in ("clinical", "ct", "pet"):
        spec = clean.SPECS[source]
        imputed, _ = clean.impute_by_source(clean.repair(raw[source], spec), spec)
        parts.append(imputed)
    return encode_gender(join_composite(*parts))


def feature_columns(df: DataFrame, exclude=("PatientID", "CenterID")) -> list[str]:
    """Candidate features in column order: everything but keys, every copy of the label,
    id columns and timestamps."""
    out = []
    for f in df.schema.fields:
        c = f.name
        if c in exclude or c == LABEL or c.startswith(LABEL + "_"):
            continue
        if any(c == p or c.startswith(p + "_") for p in ID_PREFIXES):
            continue
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            continue
        if c == "split" or c.startswith("split_"):
            continue
        out.append(c)
    return out


@dataclass
class FeatureState:
    """Everything needed to turn a joined cohort into standardized feature vectors."""

    names: list[str]
    numeric: list[str]
    onehot: OneHot
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    def encode(self, df: DataFrame) -> DataFrame:
        """One-hot the text columns and align to the fitted feature names (absent ones 0)."""
        enc = self.onehot.transform(df)
        keep = [c for c in df.columns if c not in self.names and c not in self.onehot.levels]
        return enc.select(*[q(c) for c in keep], *[
            (q(c) if c in enc.columns else F.lit(0)).cast("double").alias(c) for c in self.names
        ])

    def vector(self):
        """Feature array: median-filled, then standardized, in ``names`` order."""
        vals = []
        for c in self.names:
            v = q(c).cast("double")
            m = self.medians.get(c)
            if m is not None:
                v = F.coalesce(v, F.lit(float(m)))
            vals.append((v - F.lit(self.means[c])) / F.lit(self.stds[c]))
        return F.array(*vals)

    def transform(self, df: DataFrame, keep=("PatientID", "CenterID"), label: str | None = LABEL) -> DataFrame:
        enc = self.encode(df)
        cols = [q(k) for k in keep if k in enc.columns]
        if label is not None and label in enc.columns:
            cols.append(q(label).cast("int").alias("label"))
        return enc.select(*cols, self.vector().alias("features"))


def fit_features(df: DataFrame, exclude=("PatientID", "CenterID")) -> FeatureState:
    """Fit feature names, one-hot levels, medians, means and population stds on ``df``."""
    cand = feature_columns(df, exclude)
    text = [c for c in cand if isinstance(df.schema[c].dataType, T.StringType)]
    numeric = [c for c in cand if is_numeric_type(df.schema[c].dataType) or isinstance(df.schema[c].dataType, T.BooleanType)]
    oh = OneHot.fit(df, text) if text else OneHot({})
    names = numeric + oh.names()
    state = FeatureState(names, numeric, oh)
    enc = state.encode(df)
    imp = MedianImputer.fit(enc, names)
    state.medians = imp.medians
    filled = imp.transform(enc)
    sc = Standardizer.fit(filled, names)
    state.means, state.stds = sc.means, sc.stds
    return state


def prepare_features(cohort: DataFrame) -> tuple[DataFrame, FeatureState]:
    """Standardized feature vectors with the label, and the fitted state."""
    state = fit_features(cohort)
    return state.transform(cohort), state


def safe_merge_split(spark: SparkSession, data_dir: str, split: str) -> tuple[DataFrame, list[str]]:
    """One split's sources repaired, imputed, de-duplicated on the chosen key and joined."""
    return safe_merge(load_split(spark, data_dir, split))


def safe_merge(raw: dict) -> tuple[DataFrame, list[str]]:
    """Sources ({clinical, ct, pet}) repaired and imputed, each de-duplicated on the
    composite key when all have it (else the patient id), then inner-joined; clinical
    names are kept and clashing CT and PET names get ``_CT`` and ``_PT``.

    Each repaired source is cached while its statistics (empty columns, missing counts,
    medians) are fitted, and the merged table is written as a reliable checkpoint, after
    which the caches are released.
    """
    parts, cached = {}, []
    for source in ("clinical", "ct", "pet"):
        spec = clean.SPECS[source]
        fixed = clean.repair(raw[source], spec, drop_empty=False).persist()
        cached.append(fixed)
        parts[source], _ = clean.impute_by_source(drop_empty_columns(fixed), spec)
    keys = composite_keys(list(parts.values()))
    ded = {s: keep_first(t, keys, [clean.SPECS[s].order_column]) for s, t in parts.items()}
    merged = cut_lineage(join_safe(ded["clinical"], {"_CT": ded["ct"], "_PT": ded["pet"]}, keys), "safe_merge")
    for t in cached:
        t.unpersist()
    return merged, keys


def prepare_train_val_test(spark: SparkSession, data_dir: str, val_size=0.2, seed: int = 42):
    """Train, validation and test feature rows, all scaled with the training part.

    Returns (rows with a ``part`` column, fitted state).
    """
    train, keys = safe_merge_split(spark, data_dir, "train")
    test, _ = safe_merge_split(spark, data_dir, "test")
    train, test = encode_gender(train), encode_gender(test)
    exclude = set(keys) | {"PatientID", "CenterID"}
    cand = feature_columns(train, exclude)
    text = [c for c in cand if isinstance(train.schema[c].dataType, T.StringType)]
    oh = OneHot.fit(train, text) if text else OneHot({})
    numeric = [c for c in cand if c not in text]
    names = numeric + oh.names()
    parts = stratified_split(train, LABEL, ["PatientID", "CenterID", LABEL], val_size, seed, out="part")
    # The split is written down: medians, means and the result all read it, and would each rank the rows anew.
    parts = cut_lineage(parts.withColumn("part", F.when(F.col("part") == "test", F.lit("val")).otherwise(F.lit("train"))), "train_val_split")
    base = FeatureState(names, numeric, oh)
    fit_rows = base.encode(parts.filter(F.col("part") == "train"))
    imp = MedianImputer.fit(fit_rows, names)
    sc = Standardizer.fit(imp.transform(fit_rows), names)
    state = FeatureState(names, numeric, oh, imp.medians, sc.means, sc.stds)
    # a column that the test sources lack is 0 there; a gap in one that they have takes the training median
    absent = [c for c in numeric if c not in test.columns]
    test_rows = test.withColumns({"part": F.lit("test"), **{c: F.lit(0.0) for c in absent}})
    allrows = parts.unionByName(test_rows, allowMissingColumns=True)
    out = state.transform(allrows, keep=("part", "PatientID", "CenterID"))
    return out, state
