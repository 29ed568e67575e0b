"""Column expressions used by the repair and encoding steps."""

from cohortlab.functions.text import (
    MISSING_TOKENS,
    READER_NA_TOKENS,
    canonical_category,
    clip_unit,
    coerce_numeric,
    fill_constant,
    map_with_default,
    nan_to_null,
    null_tokens,
    strip_text,
    title_case,
)
