"""Row validation of repaired clinical intakes: quarantine rule breakers with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import MISSING_TOKENS, NUMBER_RE, coerce_numeric, strip_text
from cohortlab.operators.columns import q
from cohortlab.plans.clean import CLINICAL, clamp_flags, repair_expressions
from cohortlab.operators.columns import normalize_names

RULES = ("patient_id", "center", "gender", "age", "weight", "outcome", "flag_range", "unparsable")


def _missing_text(c):
    t = strip_text(c)
    toks = list(MISSING_TOKENS)
    return c.isNull() | c.isin(toks) | t.isin(toks)


def _unparsable(df: DataFrame, c: str):
    if c not in df.columns:
        return F.lit(False)
    dt = df.schema[c].dataType.simpleString()
    if dt != "string":
        return F.lit(False)
    x = q(c)
    return ~_missing_text(x) & ~strip_text(x).rlike(NUMBER_RE)


def with_reasons(raw: DataFrame) -> DataFrame:
    """The repaired rows with a ``reasons`` array: sorted names of the broken rules."""
    norm = normalize_names(raw)
    types = {f.name: f.dataType.simpleString() for f in norm.schema.fields}
    raw_flags = {
        c: coerce_numeric(q(c), types[c]) for c in ("Tobacco", "Alcohol") if c in norm.columns
    }
    checks = clamp_flags(norm.select(
        *repair_expressions(norm, CLINICAL),
        *[v.alias(f"_raw_{c}") for c, v in raw_flags.items()],
        (_unparsable(norm, "Age") | _unparsable(norm, "Weight") | _unparsable(norm, "Tobacco")
         | _unparsable(norm, "Alcohol")).alias("_unparsable"),
    ), CLINICAL)
    flag_range = F.lit(False)
    for c in raw_flags:
        v = F.col(f"_raw_{c}")
        flag_range = flag_range | F.coalesce((v < 0) | (v > 1), F.lit(False))
    rules = {
        "patient_id": F.col("PatientID").isNull() | (F.col("PatientID") == ""),
        "center": F.col("CenterID").isNull(),
        "gender": ~F.coalesce(F.col("Gender").isin("M", "F"), F.lit(False)),
        "age": F.col("Age").isNull(),
        "weight": F.col("Weight").isNull(),
        "outcome": ~F.coalesce(F.col("Outcome").isin(0, 1), F.lit(False)),
        "flag_range": flag_range,
        "unparsable": F.col("_unparsable"),
    }
    reasons = F.array_compact(F.array(*[F.when(rules[r], F.lit(r)) for r in sorted(RULES)]))
    keep = [c for c in checks.columns if not c.startswith("_")]
    return checks.select(*keep, reasons.alias("reasons"))


def quarantine(raw: DataFrame, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split repaired clinical rows into (valid rows, quarantined rows with reasons).

    With ``out_dir`` the quarantined rows are written there as parquet and read back,
    so downstream jobs see exactly what was set aside.
    """
    checked = with_reasons(raw)
    bad = checked.filter(F.size("reasons") > 0)
    valid = checked.filter(F.size("reasons") == 0).drop("reasons")
    if out_dir:
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        bad = bad.sparkSession.read.parquet(f"{out_dir}/quarantine")
    return valid, bad
