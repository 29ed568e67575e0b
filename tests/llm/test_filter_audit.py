"""The audit of filters against filters that run one after the other."""

import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from cohortlab.llm.filter_audit import FILTERS, audit_filters, bit_counts


def failed(docs):
    """The letters of the failed filters of each (doc_id, text, ...)."""
    out = []
    for doc, text, *_ in docs:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        repeats = doc is not None and any(other is not None and other < doc and (t or "") == text for other, t, *_ in docs)
        marks = (len(found) < 100, 100 * len(set(found)) < 80 * len(found), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text), repeats)
        out.append("".join(f for f, m in zip(FILTERS, marks) if m))
    return out


def filtered_in_turn(docs, good, toxic):
    rows = defaultdict(list)
    for (doc, _, lang, *_), fails in zip(docs, failed(docs)):
        rows[lang or ""].append((fails, doc in good, doc in toxic))
    out = []
    for part, every in rows.items():
        steps, total = [], defaultdict(int)
        for order in permutations(FILTERS):
            left = every
            for k, f in enumerate(order):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                total[f] += len(gone)
                again = sum(f in r[0] for r in every) - len(gone)
                steps.append((f, part, "".join(order), k + 1, len(left), len(gone), again, sum(r[0] == f for r in every), sum(r[1] for r in gone), sum(r[2] for r in gone)))
        out += [(*step, total[f]) for f, *step in steps]
    return sorted(out)


def test_audit_equals_filters_run_in_turn(spark):
    # made up: long texts that pass, and texts that fail one filter or several, with copies
    clean = " ".join(f"word{i}" for i in range(120))
    texts = [clean, clean + " é", clean + " |", "short", "SHORT", "same " * 200, clean.upper(), clean.upper() + "#", None, "", "É" * 50, clean]
    docs = [(i * 3 % 23, t, lang, "extra") for i, t in enumerate(texts * 2) for lang in (("en", None, "fr", "")[i % 4],)]
    docs += [(None, clean, "en", None), (None, clean, "en", None), (0, clean, "en", None)]
    labels = [(0, 1, 0), (0, 1, 0), (3, 1, 1), (6, 0, 1), (9, None, None), (99, 1, 1), (12, 1, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(table, marks)
    expected = filtered_in_turn(docs, {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1})
    assert sorted(map(tuple, found.collect())) == expected
    assert audit_filters(table.limit(0), marks).count() == 0


def test_bits_are_counted_in_place():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 1000):
        values = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert bit_counts(values).tolist() == [int((values >> i & 1).sum()) for i in range(32)]
