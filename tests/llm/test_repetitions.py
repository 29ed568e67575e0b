"""Runs of repeated words against a search of every period."""

import random

import pyarrow as pa

from cohortlab.llm.repetitions import find_in_words, find_runs, inverse_transform, run_digests, transform
from cohortlab.llm.words import blocks, words

DOCS = "doc_id long, text string, runs string"


def every_period(found):
    """All (start, length, period), by comparing the words at every distance."""
    runs = {}
    for q in range(1, len(found) // 4 + 1):
        i = 0
        while i < len(found) - q:
            end = i
            while end < len(found) - q and found[end] == found[end + q]:
                end += 1
            if end > i and end - i + q >= max(6, 4 * q):
                runs.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def made_up_words(rng):
    """Stretches of few different words, most of them repeated, some only in part; made up for the test."""
    out = []
    for _ in range(rng.randrange(5)):
        unit = [str(rng.randrange(rng.choice((1, 2, 30)))) for _ in range(rng.randrange(1, 40))]
        repeated = unit * rng.randrange(1, 9)
        out += repeated[: rng.randrange(1, len(repeated) + 1)]
    return out


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(11)
    for _ in range(300):
        docs = [made_up_words(rng) for _ in range(3)]
        for _, data, offsets in blocks(pa.array([" ".join(d) for d in docs])):
            found = words(data, offsets, lower=False)
            runs = [[] for _ in docs]
            for start, end, period in find_in_words(found).tolist():
                row = found.row[start]
                runs[row].append((start - found.first[row], end - start, period))
            assert runs == [every_period(d) for d in docs]


def test_transform_turns_convolution_into_products():
    rng = random.Random(1)
    a, b = ([[rng.randrange(2**30) for _ in range(16)]] for _ in range(2))
    product = inverse_transform(transform(pa.array(a[0]).to_numpy().astype("uint64")[None]) * transform(pa.array(b[0]).to_numpy().astype("uint64")[None]) % 2013265921)
    assert product[0].tolist() == [sum(a[0][i] * b[0][(k - i) % 16] for i in range(16)) % 2013265921 for k in range(16)]


def test_odd_texts_and_columns(spark):
    texts = [None, "", " \n ", "a", "a " * 5, "\ta" * 6, "x É É É É É É y", "a b " * 4 + "a", "A a " * 3, "long " * 200_000]
    rows = [(i, t, "replaced") for i, t in enumerate(texts)] + [(None, texts[7], None), (7, texts[7], None)]
    found = find_runs(spark.createDataFrame(rows, DOCS)).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found)
    alternating = ([(0, 9, 2)], "a b")
    expected = [([], ""), ([], ""), ([], ""), ([], "a"), ([], "a a a a a"), ([(0, 6, 1)], "a"), ([(1, 6, 1)], "x É y"), alternating, ([], "A a A a A a"), ([(0, 200_000, 1)], "long")]
    # six words of period 2 are a run only if they repeat it four times
    assert got == sorted([(False, i, *e) for i, e in enumerate(expected)] + [(False, 7, *alternating), (True, 0, *alternating)])
    assert find_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_longest_run_of_a_document(spark):
    text = "a " * 8 + "- " + "b c " * 4 + "- " + "d " * 8
    row = run_digests(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 0, 8, 1, 8000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
