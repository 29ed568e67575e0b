"""Source-driven cleaning of the three cohort feeds: repair, de-duplicate, impute, filter.

A :class:`SourceSpec` names the roles of a source's columns; the ``CLINICAL`` and
``IMAGING`` presets describe the intake and scan feeds. Every rule that names an
absent column is skipped, so the same cleaner serves any table with these roles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.text import (
    canonical_category,
    clip_unit,
    coerce_numeric,
    fill_constant,
    nan_to_null,
    null_tokens,
    strip_text,
    title_case,
)
from cohortlab.operators.columns import (
    drop_empty_columns,
    is_float_type,
    is_numeric_type,
    normalize_names,
    q,
)
from cohortlab.operators.dedup import keep_first
from cohortlab.operators.impute import MedianImputer, missing_counts
from cohortlab.operators.outliers import remove_outliers


@dataclass(frozen=True)
class SourceSpec:
    """Column roles of one source feed."""

    name: str
    kind: str  # "clinical" or "imaging"
    order_column: str  # says which repeat of a patient came first
    id_column: str = "PatientID"
    center_column: str = "CenterID"
    label_column: str = "Outcome"
    gender_column: str | None = None
    numeric_columns: tuple = ()  # text parsed into numbers
    flag_columns: tuple = ()  # parsed, then clamped into [0, 1]
    keep_text: tuple = ("split",)  # text columns that are not parsed
    zero_fill: tuple = ()  # imputed with 0
    median_fill: tuple | None = None  # imputed with the median; None = every free numeric column
    protected: tuple = ()  # never imputed
    outlier_columns: tuple = ()  # fenced by the IQR rule after imputation

    def present(self, df: DataFrame, cols) -> list[str]:
        have = set(df.columns)
        return [c for c in cols if c in have]


CLINICAL = SourceSpec(
    name="clinical",
    kind="clinical",
    order_column="intake_id",
    gender_column="Gender",
    numeric_columns=("Age", "Weight", "Performance_status"),
    flag_columns=("Tobacco", "Alcohol", "Surgery", "Chemotherapy", "Outcome"),
    zero_fill=("Tobacco", "Alcohol"),
    median_fill=("Performance_status",),
    protected=("PatientID", "CenterID", "Outcome", "intake_id", "recorded_at"),
    outlier_columns=("Age", "Weight", "Performance_status"),
)


def imaging_spec(name: str) -> SourceSpec:
    """Preset for a scan feed (CT or PET)."""
    return SourceSpec(
        name=name,
        kind="imaging",
        order_column="scan_id",
        protected=("PatientID", "CenterID", "Outcome", "scan_id", "acquired_at"),
    )


CT = imaging_spec("ct")
PET = imaging_spec("pet")
SPECS = {"clinical": CLINICAL, "ct": CT, "pet": PET}


def repair_expressions(df: DataFrame, spec: SourceSpec) -> list:
    """One column expression per (already name-normalized) column of ``df``; see :func:`clamp_flags` for the rest."""
    out = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in df.columns:
        dt = types[c]
        tname = dt.simpleString()
        if c == spec.id_column:
            e = strip_text(q(c))
        elif c == spec.center_column:
            e = title_case(q(c))
        elif c == spec.gender_column:
            e = canonical_category(q(c))
        elif c == spec.label_column:
            e = q(c) if is_numeric_type(dt) and not is_float_type(dt) else coerce_numeric(q(c), tname)
        elif c in spec.numeric_columns or c in spec.flag_columns:
            e = coerce_numeric(q(c), tname)
        elif isinstance(dt, T.StringType):
            if spec.kind == "imaging" and c not in spec.keep_text:
                e = coerce_numeric(q(c), tname)
            else:
                e = null_tokens(q(c))
        elif is_float_type(dt):
            e = nan_to_null(q(c))
        else:
            e = q(c)
        out.append(e.alias(c))
    return out


def clamp_flags(parsed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Clamp the parsed flags and label into [0, 1].

    Clamping reads a value several times, so it is a step of its own: in one step, each time would parse the cell anew.
    """
    clamped = {spec.label_column, *spec.flag_columns}
    return parsed.select(*[clip_unit(q(c)).alias(c) if c in clamped else q(c) for c in parsed.columns])


def repair_rows(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Row-level structural repair, without dropping empty columns (lazy, no job)."""
    df = normalize_names(df)
    return clamp_flags(df.select(*repair_expressions(df, spec)), spec)


def repair(df: DataFrame, spec: SourceSpec, drop_empty: bool = True) -> DataFrame:
    """Structural repair: normalized names, stripped ids, canonical categories, parsed and
    clamped numbers, missing tokens as nulls, and (one aggregate) empty columns dropped."""
    fixed = repair_rows(df, spec)
    return drop_empty_columns(fixed) if drop_empty else fixed


def repair_clinical(df: DataFrame, drop_empty: bool = True) -> DataFrame:
    return repair(df, CLINICAL, drop_empty)


def repair_imaging(df: DataFrame, source: str = "ct", drop_empty: bool = True) -> DataFrame:
    if source not in ("ct", "pet"):
        raise ValueError(f"imaging source must be 'ct' or 'pet', not {source!r}")
    return repair(df, SPECS[source], drop_empty)


def median_fill_columns(df: DataFrame, spec: SourceSpec) -> list[str]:
    """Columns that the spec median-fills on this table."""
    if spec.median_fill is not None:
        return spec.present(df, spec.median_fill)
    prot = set(spec.protected) | set(spec.zero_fill)
    return [
        f.name for f in df.schema.fields
        if is_numeric_type(f.dataType) and f.name not in prot
    ]


@dataclass
class ImputeReport:
    source: str
    rows: list  # (column, fill_value, filled)


def impute_by_source(df: DataFrame, spec: SourceSpec) -> tuple[DataFrame, ImputeReport]:
    """Fill gaps by the source's rules: zero-filled flags, median-filled measurements.

    Keys, labels, ids and timestamps are never imputed.
    """
    zero = spec.present(df, spec.zero_fill)
    med_cols = median_fill_columns(df, spec)
    counted = missing_counts(df, zero + [c for c in med_cols if c not in zero])
    imp = MedianImputer.fit(df, med_cols, counted=counted)
    zero_missing = counted[1]
    out = []
    for c in df.columns:
        if c in zero:
            out.append(fill_constant(q(c), 0.0).alias(c))
        else:
            out.append(q(c))
    filled = imp.transform(df.select(*out))
    report = [(c, 0.0, zero_missing[c]) for c in zero]
    report += [(c, imp.medians[c], imp.missing[c]) for c in med_cols]
    return filled, ImputeReport(spec.name, report)


@dataclass
class CleanResult:
    table: DataFrame
    rows_in: int
    duplicates_removed: int
    outliers_removed: int
    rows_out: int
    columns_out: int
    missing_cells: int
    impute: ImputeReport
    cached: DataFrame | None = None  # the persisted frame behind ``table``

    def release(self) -> None:
        """Drop the cached copy of the cleaned table."""
        if self.cached is not None:
            self.cached.unpersist()


def clean_source(df: DataFrame, spec: SourceSpec, persist: bool = True) -> CleanResult:
    """Repair, keep the first row per patient, impute, and (clinical) drop IQR outliers.

    Returns the cleaned table and an audit of what each step removed.
    """
    fixed = repair_rows(df, spec)
    if persist:
        fixed = fixed.persist()
    rows_in, raw_missing = missing_counts(fixed, fixed.columns)
    repaired = fixed.drop(*[c for c in fixed.columns if raw_missing[c] == rows_in])
    deduped = keep_first(repaired, [spec.id_column], [spec.order_column])
    if persist:
        deduped = deduped.persist()
    rows_dedup = deduped.count()
    imputed, rep = impute_by_source(deduped, spec)
    if spec.outlier_columns:
        cleaned, _ = remove_outliers(imputed, spec.present(imputed, spec.outlier_columns))
    else:
        cleaned = imputed
    cached = cleaned.persist() if persist else None
    if persist:
        cleaned = cached
    rows_out, miss = missing_counts(cleaned, cleaned.columns)
    cleaned = cleaned.drop(*[c for c in cleaned.columns if miss[c] == rows_out])
    miss = {c: miss[c] for c in cleaned.columns}
    if persist:
        fixed.unpersist()  # the cleaned copy is cached now; the earlier stages are not read again
        deduped.unpersist()
    return CleanResult(
        table=cleaned,
        rows_in=rows_in,
        duplicates_removed=rows_in - rows_dedup,
        outliers_removed=rows_dedup - rows_out,
        rows_out=rows_out,
        columns_out=len(cleaned.columns),
        missing_cells=sum(miss.values()),
        impute=rep,
        cached=cached,
    )
