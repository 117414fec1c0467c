from __future__ import annotations

import math
from collections import defaultdict

from shelfline.llm import mixing


def level_targets(sizes, weights=(5, 2, 1)):
    """Share by weight, cap at three times the size, share out what is left, and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        for s in full or open_:
            target[s] = 3.0 * sizes[s] if full else share * weight[s]
            left -= target[s]
        open_ = open_ - full if full else set()
    return target


def test_targets_and_taken_words(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), source) for i, source in enumerate(
        ["a"] * 5 + ["b"] * 300 + ["c"] * 40 + ["d", ""] + [None] * 30)] + [(999, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.training_order(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
        assert bool(r.positions) == (r.taken > 0)
        assert all(0 <= p < 1 for p in r.positions)
    assert len(found) == len(rows)
    expected = level_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert math.isclose(r.target, expected[r.source], rel_tol=1e-9, abs_tol=1e-9)
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    first = [r.positions[0] for r in found if r.positions]
    assert first == sorted(first)
    assert found == mixing.training_order(docs.repartition(3)).collect()


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.training_order(spark.createDataFrame([], schema)).collect() == []
    only = mixing.training_order(spark.createDataFrame([(1, None, None)], schema)).collect()
    assert [(r.size, r.target, r.taken) for r in only] == [(0, 0.0, 0)]
