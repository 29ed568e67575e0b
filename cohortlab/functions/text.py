"""Scalar repair rules for text and number cells, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell missing-value tokens of the cleaning step: the hand-written list of the
# cleaner followed by the defaults of a headed-CSV reader, case-sensitive.
MISSING_TOKENS = (
    "?", "NA", "N/A", "na", "-", "None", "null", "Nan", "nan", "NaN", "none", "Null",
    "NULL", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "-1.#IND", "-1.#QNAN", "",
)

# Default missing-value tokens of a headed-CSV reader, used for type inference.
READER_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Characters that Python's str.strip() removes: ASCII white space, the separators
# U+001C..U+001F, NEL, NBSP and the Unicode space separators.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A name that is already in title case: ASCII words with a capital, parted by digits or the usual punctuation.
TITLED_RE = r"^[A-Z][a-z]*([0-9_.'-]+[A-Z][a-z]*)*[0-9_.'-]*\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Cast to text and remove leading and trailing white space; null stays null.

    ``btrim`` with a fixed character set is a plain scan of both ends, with no regex.
    """
    return F.btrim(_c(c).cast("string"), F.lit(WHITESPACE))


def null_tokens(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """A cell equal (whole-cell, case-sensitive) to a missing token becomes null."""
    x = _c(c)
    return F.when(~x.isin(list(tokens)), x)


def canonical_category(c: Column | str, synonyms=None, tokens=MISSING_TOKENS) -> Column:
    """Trim and upper-case a category, then map synonyms (default MALE->M, FEMALE->F).

    Null, or a missing token before or after trimming, gives null; other values pass
    through upper-cased.
    """
    synonyms = synonyms or {"MALE": "M", "FEMALE": "F"}
    raw = _c(c).cast("string")
    t = strip_text(raw)
    u = F.upper(t)
    mapped = u
    for k, v in synonyms.items():
        mapped = F.when(u == F.lit(k), F.lit(v)).otherwise(mapped)
    toks = list(tokens)
    return F.when(raw.isNull() | raw.isin(toks) | t.isin(toks), F.lit(None).cast("string")).otherwise(mapped)


def title_case(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Trim, then upper-case the first letter of every run of letters and lower-case the rest.

    Digits and punctuation are kept, so ``center-5``, ``CENTER-5 `` and a tab-led
    ``Center-5`` all give ``Center-5``. Null and missing tokens give null.

    ``initcap`` only starts words after spaces, so a space is inserted after every
    non-letter, the text is title-cased, and exactly those inserted spaces are removed.
    Names already written so, as most are, are left as they are.
    """
    raw = _c(c).cast("string")
    t = strip_text(raw)
    spaced = F.regexp_replace(t, r"([^\p{L}])", "$1 ")
    cased = F.regexp_replace(F.initcap(spaced), r"([^\p{L}]) ", "$1")
    toks = list(tokens)
    missing = F.lit(None).cast("string")
    return F.when(raw.isNull() | raw.isin(toks), missing).when(raw.rlike(TITLED_RE), raw).when(t.isin(toks), missing).otherwise(cased)


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes null; other values unchanged."""
    x = _c(c)
    return F.when(~F.isnan(x), x)


def coerce_numeric(c: Column | str, dtype=None) -> Column:
    """Parse a cell into a double; unparsable text, missing tokens and NaN become null.

    ``dtype`` is the column's Spark type name when known: numeric inputs are only
    NaN-checked, text inputs must spell a decimal number after trimming. Trimming costs more
    than parsing, so only cells that are no number as they stand are trimmed.
    """
    x = _c(c)
    if dtype is not None and dtype != "string":
        return nan_to_null(x.cast("double"))
    return F.coalesce(*[F.when(t.rlike(NUMBER_RE), t.try_cast("double")) for t in (x.cast("string"), strip_text(x))])


def clip_unit(c: Column | str, lower=0, upper=1) -> Column:
    """Clamp into [lower, upper]; null stays null and fractions are kept."""
    x = _c(c)
    return F.when(x < lower, F.lit(lower)).when(x > upper, F.lit(upper)).otherwise(x)


def fill_constant(c: Column | str, value=0.0) -> Column:
    """A null cell takes a constant."""
    return F.coalesce(_c(c), F.lit(value))


def map_with_default(c: Column | str, mapping=None, default=0) -> Column:
    """Look a value up in a small literal mapping; anything else or null gives ``default``."""
    mapping = mapping or {"M": 0, "F": 1}
    x = _c(c)
    out = F.lit(default)
    for k, v in mapping.items():
        out = F.when(x == F.lit(k), F.lit(v)).otherwise(out)
    return out.cast("int")
