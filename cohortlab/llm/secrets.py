"""Secrets in texts: assigned values, access keys, long hex strings, and strings that look random.

Known shapes are found by pattern. Other long strings face a battery of randomness tests for the
encoding that their characters suggest: a chi-squared test of an even spread over the alphabet, a
runs test and a lag-one serial correlation. Many written words, paths and identifiers fail it, but
not all: the tests have little power on short strings. So a string must also be unlike ordinary
words, by the letter pairs of all documents. A Benjamini-Hochberg step within each encoding and length
band sets the level of both, so that the many words of one length do not set it for rarer, longer
strings. The first bounds the random strings turned away, the second the clean strings reported.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.ordinary import SYMBOLS, bits_against, common_pairs, letter_pairs, surprise
from cohortlab.llm.spans import count_kind, in_order, labelled, matches, normal_tail, replaced, written_out
from cohortlab.llm.tasks import set_aside

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: strings that face the randomness tests; shorter ones leave the tests without power
RANDOM_LENGTH = 24
RANDOM = rf"[A-Za-z0-9+/_-]{{{RANDOM_LENGTH},}}+"
#: encodings of one case, tried in this order; whatever fits none is base64
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
)
#: share of true random strings that the tests may turn away
FALSE_REJECTIONS = 0.01
#: share of ordinary strings among those reported as random
FALSE_REPORTS = 0.01
_BIN = 4.0  # bins of p-values per factor of two


def _binned(bits: Column) -> Column:
    """The bin of a p-value of 2**-bits; those below 1e-12 share the last one."""
    return F.floor(_BIN * F.greatest(F.lit(0.0), F.least(bits, F.lit(-math.log2(1e-12))))).cast("int")


def _battery(match: Column, sources: list[Column]) -> Column:
    """(encoding, length band, bin, odd) of one string: the bins of its p-values as a random and as an ordinary string."""
    one_case = F.when((F.lower(match) == match) | (F.upper(match) == match) | F.lower(match).rlike(ENCODINGS[0][0]), F.lower(match))

    def places(symbols: Column, alphabet: str) -> Column:  # in (0, 1)
        return F.transform(F.split(symbols, ""), lambda c: (F.instr(F.lit(alphabet), c) - 0.5) / len(alphabet))

    def by_encoding(choices: list[Column]) -> Column:
        *known, other = choices
        return F.coalesce(*[F.when(one_case.rlike(pattern), c) for (pattern, _), c in zip(ENCODINGS, known)], other)

    alphabets = [alphabet for _, alphabet in ENCODINGS]
    bits = by_encoding([F.lit(math.log2(len(a))) for a in [*alphabets, SYMBOLS]])
    scaled = by_encoding([*(places(F.lower(match), a) for a in alphabets), places(F.translate(match, "-_", "+/"), SYMBOLS)])
    zero = F.struct(*(F.lit(0.0).alias(k) for k in ("n", "c0", "c1", "c2", "c3", "runs", "high", "dot")), F.lit(None).cast("double").alias("last"))

    def add(s: Column, x: Column) -> Column:
        quarter = F.floor(x * 4)
        counts = [(s[f"c{k}"] + F.when(quarter == k, 1.0).otherwise(0.0)).alias(f"c{k}") for k in range(4)]
        turn = F.when(s["last"].isNull() | ((s["last"] >= 0.5) != (x >= 0.5)), 1.0).otherwise(0.0)
        dot = F.coalesce((s["last"] - 0.5) * (x - 0.5), F.lit(0.0))
        high = F.when(x >= 0.5, 1.0).otherwise(0.0)
        return F.struct((s["n"] + 1).alias("n"), *counts, (s["runs"] + turn).alias("runs"), (s["high"] + high).alias("high"), (s["dot"] + dot).alias("dot"), x.alias("last"))

    def verdict(s: Column) -> Column:
        n = s["n"]
        chi = sum((s[f"c{k}"] * s[f"c{k}"] for k in range(1, 4)), s["c0"] * s["c0"]) * 4 / n - n
        spread = normal_tail((F.pow(chi / 3, 1 / 3) - (1 - 2 / 27)) / (2 / 27) ** 0.5)
        # signs of independent even draws change with chance 1/2 at each of n - 1 steps
        runs = 2 * normal_tail(F.abs(s["runs"] - 1 - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        serial = 2 * normal_tail(F.abs(s["dot"]) * 12 / F.sqrt(n - 1))
        p = F.least(F.lit(1.0), 3 * F.least(spread, runs, serial))
        return _binned(-F.log2(F.greatest(p, F.lit(1e-12))))

    band = F.least(F.floor(F.log2(F.length(match)) * 2), F.lit(20)).cast("int")
    odd = _binned(bits_against(match, bits, sources))
    return F.struct(by_encoding([F.lit(i) for i in range(len(ENCODINGS) + 1)]).alias("encoding"), band.alias("band"), F.aggregate(scaled, zero, add, verdict).alias("bin"), odd.alias("odd"))


def _first_rejected(bins: Counter[int], total: int, level: float) -> int:
    """The first bin that a Benjamini-Hochberg step rejects, of ``total`` strings with these p-values or 1."""
    first, so_far = 1 << 20, 0
    for b in sorted(bins, reverse=True):
        so_far += bins[b]
        if 2 ** (-b / _BIN) * total <= level * so_far:
            first = b
    return first


def rejection_levels(docs: DataFrame, sources: list[Column], level: float = FALSE_REJECTIONS) -> dict[tuple[int, int], tuple[int, int]]:
    """For each encoding and length band, the first bins that reject a string as random and as ordinary.

    Counts come from every document; each of the at most 4 x 21 bands has a bounded number of bins.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RANDOM), F.lit(0))).alias("match"))
    counts = found.select(_battery(F.col("match"), sources).alias("b")).groupBy("b.encoding", "b.band", "b.bin", "b.odd").count()
    tables: dict[tuple[int, int], Counter[tuple[int, int]]] = {}
    for r in counts.collect():
        tables.setdefault((r["encoding"], r["band"]), Counter())[r["bin"], r["odd"]] = r["count"]
    levels = {}
    for key, cells in tables.items():
        total, bins, odd = sum(cells.values()), Counter(), Counter()
        for (b, _), n in cells.items():
            bins[b] += n
        not_random = _first_rejected(bins, total, level)
        for (b, o), n in cells.items():
            if b < not_random:  # the others are never reported: their p-value counts as 1
                odd[o] += n
        levels[key] = not_random, _first_rejected(odd, total, FALSE_REPORTS)
    return levels


def find_secrets(docs: DataFrame, level: float = FALSE_REJECTIONS) -> DataFrame:
    """``docs`` with ``secret_spans``: every secret's (start, rank, end, kind), by start and kind.

    ``docs`` needs a text column; a column named secret_spans is replaced. Null and empty texts
    have no spans. Rows are judged one by one, so repeated rows get equal spans.
    """
    sources = [surprise(common_pairs()), surprise(letter_pairs(docs, RANDOM_LENGTH))]
    levels = rejection_levels(docs, sources, level)
    text = F.coalesce(F.col("text"), F.lit(""))
    groups = [
        labelled(matches(text, ASSIGN), 0, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        labelled(matches(text, ACCESS), 1, "access"),
        labelled(matches(text, HEX), 2, "hex"),
    ]
    if levels:
        not_random, not_ordinary = (F.create_map(*(F.lit(x) for (e, b), first in levels.items() for x in (e * 100 + b, first[i]))) for i in (0, 1))

        def passes(match: Column) -> Column:
            tested = F.transform(F.array(match), lambda m: _battery(m, sources))
            band = lambda t: t["encoding"] * 100 + t["band"]
            return F.exists(tested, lambda t: (t["bin"] < not_random[band(t)]) & (t["odd"] >= not_ordinary[band(t)]))

        groups.append(labelled(matches(text, RANDOM), 3, "random", passes))
    return docs.withColumn("secret_spans", in_order(groups))


def redact_secrets(docs: DataFrame, by: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in text replaced by ``by``; texts without one stay as they are."""
    renamed, given = set_aside(docs, "text")
    found = find_secrets(renamed)
    return found.withColumn("text", F.when(F.size("secret_spans") > 0, replaced(F.col("text"), F.col("secret_spans"), by)).otherwise(F.col("text"))).select(*given)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", F.col("secret_spans").alias("all"))
    base = F.filter("all", lambda s: s["rank"] < 3)
    counts = [count_kind(F.col("all"), k).alias(f"n_{k}") for k in ("assign", "access", "hex", "random")]
    return found.select("doc_id", *counts[:3], F.sha2(written_out(base), 256).alias("base_sha256"), written_out(F.col("all")).alias("spans"), counts[3])
