"""Mixed corpora meet their targets with whole copies of whole documents."""

import random

import pytest

from cohortlab.llm.mixing import cycled_weights, mix_documents, source_targets

DOCS = "doc_id long, source string, text string, target string"


def test_targets_share_out_all_words_up_to_their_limit():
    assert source_targets({"a": 100, "b": 100}, {"a": 3, "b": 1}) == {"a": 150, "b": 50}
    # a stops at 30, so b and c share the other 180 by 1 to 2
    assert source_targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 1, "c": 2}) == {"a": 30, "b": 60, "c": 120}
    assert source_targets({"a": 10, "b": 0}, {"b": 1}) == {"a": 0, "b": 0}
    assert source_targets({}, {"a": 1}) == {}


def test_weights_follow_code_points_with_null_last():
    assert cycled_weights(["b", None, "é", "B", "a"]) == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    rows = []
    for source, n in (("hot", 3000), ("b", 300), ("tiny", 40), (None, 200), ("left out", 20)):
        rows += [(len(rows) + i, source, "w " * int(rng.paretovariate(1.2) * 9), "kept out") for i in range(n)]
        rows += [(-len(rows) - i, source, "same text of each copy", None) for i in range(n)]
    rows += [(None, "b", None, None), (7, "b", "", None), (7, "b", " \n", None)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {"hot": 1, "b": 2, "tiny": 50, None: 1}
    mixed = mix_documents(docs, weights).collect()
    assert len(mixed) == len(rows)
    assert all(0 <= r.copies <= 3 for r in mixed)
    sizes = {s: sum(len((t or "").split()) for _, x, t, _ in rows if x == s) for s in {r[1] for r in rows}}
    targets = source_targets(sizes, weights)
    assert targets["tiny"] == 3 * sizes["tiny"] and targets["left out"] == 0
    for source, size in sizes.items():
        part = [r for r in mixed if r.source == source]
        assert {(r.source_size, r.target) for r in part} == {(size, targets[source])}
        assert sum(r.copies * r.size for r in part) == pytest.approx(targets[source], rel=0.005, abs=5)
    again = mix_documents(docs.repartition(5), weights).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_no_documents(spark):
    assert mix_documents(spark.createDataFrame([], DOCS), {"a": 1}).count() == 0
    assert mix_documents(spark.createDataFrame([(1, "a", None, None)], DOCS), {"a": 1}).first().copies == 0
