"""Named jobs over a folder of cohort tables.

Every job has the signature ``job(spark, data_dir) -> DataFrame``: it reads the
parquet tables it needs from ``data_dir`` (``clinical_intake``, ``ct_features``,
``pet_features``, ``blood_panel``, ``scored_rows``, ``round_log``, ``client_params``)
and returns its result lazily or as a small report. Where a job has a DuckDB
statement that states the same result, it sits beside the job as ``<job>.sql``
and :func:`reference_sql` returns it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The DuckDB statement for job ``name``, or None when there is none."""
    p = _HERE / f"{name}.sql"
    return p.read_text() if p.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
