"""The joined cohort from headed text files, as hospitals deliver them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.text import coerce_numeric
from cohortlab.operators.columns import normalize_names, q
from cohortlab.plans import clean
from cohortlab.plans.cohort import clean_tables, encode_gender, join_composite
from cohortlab.session import new_work_dir
from cohortlab.sources.io import csv_sink

#: columns that models do not use
LEFT_OUT = ("recorded_at", "acquired_at", "split")
#: the order of the known columns; others follow by name, since files have theirs in any order
ORDERED = {
    "clinical": "PatientID CenterID Gender Tobacco Alcohol Performance_status Surgery Chemotherapy Age Weight Outcome intake_id".split(),
    "ct": ("PatientID CenterID Outcome scan_id shape_volume shape_sphericity shape_elongation firstorder_mean firstorder_entropy firstorder_kurtosis "
           "glcm_contrast glcm_correlation glrlm_run_entropy glszm_zone_variance ngtdm_busyness level_max level_min level_total").split(),
    "pet": ("PatientID CenterID Outcome scan_id shape_volume shape_sphericity firstorder_mean firstorder_entropy glcm_contrast "
            "suv_max suv_mean suv_peak mtv tlg level_max level_min level_total").split(),
}


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """All cells of the headed, comma-separated files behind a path, as text; empty cells are null.

    The files may differ in the order of their columns. Quoted cells may hold commas, doubled quotes and line breaks. A
    file with a line break inside a cell has to be read by one task; one pass over the lines finds these files, by their
    odd numbers of quotes, and all others are split among tasks. A header is one line.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"))
    odd = F.regexp_count("value", F.lit('"')) % 2 == 1
    files = lines.groupBy("file_path").agg(F.min_by("value", "at").alias("header"), F.max(odd).alias("breaks"))
    parts = []
    for header, breaks, paths in files.groupBy("header", "breaks").agg(F.collect_list("file_path")).collect():
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", breaks)
        parts.append(reader.csv([p.replace("%20", " ") for p in paths]))
    if not parts:
        raise ValueError(f"no headed file with any line behind {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def typed(df: DataFrame, source: str) -> DataFrame:
    """A delivery with its ids and label as whole numbers and its columns in a fixed order; cleaning parses the rest."""
    spec = clean.SPECS[source]
    df = normalize_names(df).drop(*LEFT_OUT)
    whole = (spec.order_column, spec.label_column)
    names = spec.present(df, ORDERED[source]) + sorted(set(df.columns) - set(ORDERED[source]))
    return df.select(*[(F.col(c).try_cast("bigint") if c == spec.order_column else coerce_numeric(q(c)).cast("bigint") if c in whole else q(c)).alias(c) for c in names])


def cohort_from_files(spark: SparkSession, clinical: str, ct: str, pet: str, out_dir: str | None = None) -> DataFrame:
    """Clean the three deliveries and join the patients whose sources agree, with gender encoded.

    The cleaned sources are also written as headed text, to folders named after them in ``out_dir`` (by default a
    new work folder).
    """
    cleaned = clean_tables({s: typed(read_delivery(spark, path), s) for s, path in (("clinical", clinical), ("ct", ct), ("pet", pet))})
    out_dir = out_dir or new_work_dir(spark, "cleaned_sources")
    for source, df in cleaned.items():
        csv_sink(df, f"{out_dir}/{source}", mode="error")
    return encode_gender(join_composite(cleaned["clinical"], cleaned["ct"], cleaned["pet"]))
