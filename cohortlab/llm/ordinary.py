"""How much likelier a string is as a draw of random symbols than as joined ordinary words.

Words, identifiers and paths are modelled as a chain: it moves between small letters, capitals,
digits and signs, and picks each letter by the one before it. Letter pairs come from two sources, the
documents' own words and a list of words common in identifiers, since prose in another language or
on one subject says little about a class name. A string is ordinary when either source explains it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: common in identifiers, paths and English
WORDS = """the of and to in is that for it as was with be by on not he his but at are this have from or had an they
which one you were all her she there would their we him been has when who will no more if out so up said what its about
than into them can only other time new some could these two may first then do any like my now over such our man me even
most made after also did many off before must well back through years where much your way down should because long each
just those people too how little state good very make world still see own men work here get both between life being
under three never know same last another while us might great old year come since against go came right used take
himself few house use during without again place around however home small found part school number value string index
array exception object list map key name type file path error code user data table count size date image page product
item review history article category service manager factory handler request response message config default public
static void main test result query java python com org net www html http download upload version release update library
local share example question answer zero next quick jump box""".split()
#: chances of the next kind of symbol after a small letter, capital, digit or sign, in joined words
_KINDS = np.array([[0.80, 0.08, 0.03, 0.09], [0.60, 0.32, 0.03, 0.05], [0.08, 0.07, 0.70, 0.15], [0.50, 0.35, 0.13, 0.02]])
_START = 26  # stands for the letter before a word


def letter_pairs(docs: DataFrame, shorter_than: int) -> np.ndarray:
    """How often each letter follows each other one, or starts a word, in all runs of symbols below a length."""
    runs = docs.select(F.explode(F.split("text", "[^A-Za-z0-9+/_-]++")).alias("run")).groupBy("run").count()
    runs = runs.where((F.length("run") > 0) & (F.length("run") < shorter_than))
    spaced = F.concat(F.lit(" "), F.lower("run"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("run")), lambda i: F.substring(spaced, i, F.lit(2)))
    rows = runs.select(F.explode(pairs).alias("pair"), "count").groupBy("pair").agg(F.sum("count").alias("n")).collect()
    return _counted((r["pair"], r["n"]) for r in rows)


def common_pairs() -> np.ndarray:
    return _counted((pair, 1) for word in WORDS for pair in zip(" " + word, word))


def _counted(pairs) -> np.ndarray:
    out = np.zeros((27, 26))
    for (before, letter), n in pairs:
        if "a" <= letter <= "z":
            out[ord(before) - 97 if "a" <= before <= "z" else _START, ord(letter) - 97] += n
    return out


def surprise(pairs: np.ndarray) -> Column:
    """A literal array: bits of each symbol of SYMBOLS after each other one, the earlier symbol's 64 entries together."""
    alone = (pairs.sum(axis=0) + 1) / (pairs.sum() + 26)
    follows = (pairs + 8 * alone) / (pairs.sum(axis=1, keepdims=True) + 8)
    kind = np.repeat([1, 0, 2, 3], [26, 26, 10, 2])
    letter = np.concatenate((np.arange(26), np.arange(26), np.full(12, _START)))
    chance = _KINDS[kind[:, None], kind[None, :]] / np.array([1, 1, 10, 2])[kind]
    before = np.where((kind[:, None] == 0) & (kind[None, :] == 1), _START, letter[:, None])  # a capital starts a word
    letters = slice(0, 52)
    chance[:, letters] *= follows[before[:, letters], letter[None, letters]]
    return F.lit(-np.log2(chance).ravel())


def bits_against(match: Column, symbol_bits: Column, sources: list[Column]) -> Column:
    """Bits by which random symbols of ``symbol_bits`` each explain ``match`` better than every source.

    An ordinary string has t bits or more with a chance of 2**-t at most, as for any likelihood ratio.
    """
    at = F.transform(F.split(F.translate(match, "-_", "+/"), ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
    names = [f"s{i}" for i in range(len(sources))]
    start = F.struct(F.lit(len(SYMBOLS) - 1).alias("last"), *(F.lit(0.0).alias(k) for k in names))

    def add(s: Column, x: Column) -> Column:
        return F.struct(x.alias("last"), *((s[k] + F.get(t, s["last"] * len(SYMBOLS) + x)).alias(k) for k, t in zip(names, sources)))

    return F.aggregate(at, start, add, lambda s: F.least(*(s[k] for k in names)) - symbol_bits * F.length(match))
