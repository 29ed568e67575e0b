"""Near duplicates, benchmark passages and top products against brute force on small rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlab.llm.components import connected_components
from cohortlab.llm.decontaminate import find_passages
from cohortlab.llm.fm_index import FMIndex
from cohortlab.llm.near_duplicates import describe_sets, first_of_each_group, near_duplicates, shared_tiles
from cohortlab.llm.top_products import scaled_vectors, top_products

DOCS = "doc_id long, text string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_docs():
    """Random words, copies with a few words changed, and odd rows; all made up for the tests."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice((6, 40, 150)))]
        for _ in range(rng.choice((1, 2, 9))):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "changed"
            rows.append((len(rows) + 10, " ".join(words)))
    odd = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "ONE  two"), (5, "one two"), (None, "one two"), (7, "x" * 50_000), (8, "same " * 3000)]
    return rows + odd


def brute_groups(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for (doc, _), g in zip(rows, group):
        least[g] += [doc] if doc is not None else []
    return Counter((doc, len(s), min(least[g], default=None)) for (doc, _), s, g in zip(rows, sets, group))


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_docs()
    found = near_duplicates(spark.createDataFrame(rows, DOCS))
    assert Counter(map(tuple, found.collect())) == brute_groups(rows)


def template_pages(number, own):
    """Made-up pages that share 36 words in a row and add words of their own."""
    shared = " ".join(f"menu{i}" for i in range(36))
    return [(i, shared + "".join(f" own{i}x{k}" for k in range(own(i)))) for i in range(number)]


def test_pages_of_one_template_equal_brute_force(spark):
    rows = template_pages(150, lambda i: i % 17)  # those with few words of their own are similar
    found = near_duplicates(spark.createDataFrame(rows, DOCS))
    assert Counter(map(tuple, found.collect())) == brute_groups(rows)


def test_pages_that_only_share_a_template_are_not_compared(spark):
    rows = [(i, i, text) for i, text in template_pages(2000, lambda i: 8)]
    assert shared_tiles(describe_sets(spark.createDataFrame(rows, "doc_id long, key long, text string"))).count() == 0


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(3, text, "a"), (1, text, "b"), (2, "else", "c")], DOCS + ", component_id string")
    assert sorted(map(tuple, first_of_each_group(docs).select(*docs.columns).collect())) == [(1, text, "b"), (2, "else", "c")]


def test_connected_components(spark):
    links = spark.createDataFrame([(1, 5), (5, 7), (9, 7), (20, 21), (3, 3), (1, 5)], "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (5, 1), (7, 1), (9, 1), (20, 20), (21, 20)]


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for n in (1, 5, 200):
        text = rng.integers(1, 4, n)
        index = FMIndex(text)
        for k in (1, 2, 5):
            phrases = rng.integers(1, 5, (30, k))
            for phrase, low, high in zip(phrases, *index.search(phrases)):
                expected = [i for i in range(n - k + 1) if (text[i : i + k] == phrase).all()]
                assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


def test_passages_equal_brute_force_and_are_cut(spark):
    # made up: items of 14, 3 and no words, the second within the first
    long = " ".join(f"item{i}" for i in range(14))
    items = [(1, long), (2, "item3, ITEM4 item5"), (3, None), (4, "!")]
    texts = ["before. " + long.upper() + "! after", "item3 item4 item5", None, "", "item3 item4 clean", " ".join(long.split()[:10]) + " x " + long]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], DOCS + ", n_hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in find_passages(docs, benchmark).collect()}
    assert found == {0: (16, 14, [1, 2]), 1: (3, 3, [2]), 2: (0, 0, []), 3: (0, 0, []), 4: (3, 0, []), 5: (25, 24, [1, 2])}
    cut = {r.doc_id: r.text for r in find_passages(docs, benchmark, cut=True).collect()}
    assert cut == {0: "before. ! after", 1: "", 2: None, 3: "", 4: "item3 item4 clean", 5: " x "}
    assert find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("k", [1, 10])
def test_top_products_equal_brute_force(spark, k):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) * (i % 5)).tolist()) for i in range(300)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (None, [1.0] * 8), (304, [])]
    rows += [(400, rows[7][1]), (401, rows[7][1])]
    vectors = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    usable = [(i, np.floor(1024 * np.array(v + [0.0] * (8 - len(v)))).astype(int)) for i, v in rows if i is not None and i not in (300, 301, 302, 303)]
    expected = []
    for q, x in usable:
        if q % 100 == 0:
            best = sorted((-int(x @ y), i) for i, y in usable if i != q)[:k]
            expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    found = top_products(vectors, vectors.where("vec_id % 100 = 0"), k)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_products(vectors.limit(0), vectors.limit(0)).count() == 0
