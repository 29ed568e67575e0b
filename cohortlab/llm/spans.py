"""Pattern matches in whole texts as column expressions: positions, checks, digests, replacement.

Positions count code points from 0, ends exclusive. Everything here is built-in SQL functions. The
patterns that callers pass are written with possessive repeats, so that one long run of letters or
digits costs time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: matches that one growing list holds
CHUNK = 128
_SPAN = "struct<start:int,end:int,match:string,before:string>"
#: characters before a match that are handed on with it
CONTEXT_WIDTH = 40


def _in_chunks(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step`` over consecutive chunks of ``items``, each from the last result on; an array of all results.

    An array that grows by one element is copied whole each time, so long lists are built chunk by chunk.
    """
    none = F.filter(F.array(start), lambda _: F.lit(False))

    def over(whole: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(CHUNK))
        return F.aggregate(firsts, none, lambda done, first: F.concat(done, F.array(step(F.coalesce(F.try_element_at(done, F.lit(-1)), start), F.slice(whole, first, CHUNK)))))

    return F.transform(F.array(items), over)[0]  # so that items are worked out once, not for every chunk


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a Java pattern: array of (start, end, match, before).

    ``before`` has the ``CONTEXT_WIDTH`` characters that precede the match. They are carried along, since to cut
    them from the text would take a walk from its start for each match.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    width = F.lit(CONTEXT_WIDTH)
    none = F.array().cast(f"array<{_SPAN}>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        before = F.right(F.concat(state["tail"], pair["gap"]), width)
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"), before.alias("before"))
        longer = F.struct(end.alias("at"), F.right(F.concat(before, pair["match"]), width).alias("tail"), F.concat(state["spans"], F.array(span)).cast(f"array<{_SPAN}>").alias("spans"))
        return F.when(pair["match"].isNull(), state).otherwise(longer)

    def chunk(last: Column, some: Column) -> Column:
        return F.aggregate(some, F.struct(last["at"].alias("at"), last["tail"].alias("tail"), none.alias("spans")), add)

    done = _in_chunks(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("spans")), chunk)
    return F.flatten(F.transform(done, lambda state: state["spans"]))


def labelled(spans: Column, rank: int, kind: str, keep: Callable[[Column], Column] | None = None, context: bool = False) -> Column:
    """Spans of one kind as (start, rank, end, kind), those whose match fails ``keep`` dropped; with ``context`` also their before."""
    if keep is not None:
        spans = F.filter(spans, lambda s: F.coalesce(keep(s["match"]), F.lit(False)))
    more = ["before"] if context else []
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), *[s[m].alias(m) for m in more]))


def in_order(groups: Sequence[Column]) -> Column:
    """All spans of several kinds by start, then by the kinds' ranks."""
    return F.array_sort(F.concat(*groups))


def written_out(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, by: str) -> Column:
    """``text`` with every span replaced by ``by``; ``spans`` are in order and may overlap."""
    none = F.array().cast("array<string>")

    def chunk(last: Column, some: Column) -> Column:
        # the stretch of text that these spans lie in is cut out once, since finding a place takes a walk from the start
        stretch = F.struct(last["at"].alias("at"), F.substring(text, last["at"] + 1, F.array_max(F.transform(some, lambda s: s["end"])) - last["at"]).alias("text"))

        def within(piece: Column) -> Column:
            def add(state: Column, s: Column) -> Column:
                part = F.concat(F.substring(piece["text"], state["at"] - piece["at"] + 1, s["start"] - state["at"]), F.lit(by))
                more = F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(part)).cast("array<string>").alias("parts"))
                inside = F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))
                return F.when(s["start"] >= state["at"], more).otherwise(inside)

            return F.aggregate(some, F.struct(piece["at"].alias("at"), none.alias("parts")), add)

        return F.transform(F.array(stretch), within)[0]

    done = _in_chunks(spans, F.struct(F.lit(0).alias("at"), none.alias("parts")), chunk)
    whole = F.transform(F.array(done), lambda d: F.concat(F.array_join(F.flatten(F.transform(d, lambda s: s["parts"])), ""), F.substring(text, F.element_at(d, -1)["at"] + 1, F.length(text))))[0]
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def normal_tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution, by a rational approximation (error below 1e-7)."""
    x = F.abs(z) / F.lit(2**0.5)
    t = 1 / (1 + 0.3275911 * x)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    tail = 0.5 * poly * F.exp(-x * x)
    return F.when(z >= 0, tail).otherwise(1 - tail)
