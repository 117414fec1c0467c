from __future__ import annotations

import random

import pytest

from shelfline.llm import similar


def shingles(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y):
                ra, rb = root(a), root(b)
                parent[max(ra, rb)] = min(ra, rb)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def texts():
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choice("abcdeé") for _ in range(5)) for _ in range(n)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "one two"), (4, "ONE  two"), (5, "two one"),
            (6, "a a a a a a a a"), (7, "a a a a a")]
    passage = words(60)
    for i in range(30):  # share a passage, are not similar
        rows.append((10 + i, " ".join(words(60) + passage)))
    for family in range(12):  # drift apart step by step, so links chain
        base = words(rng.choice([8, 40, 300]))
        for i in range(8):
            rows.append((1000 - family * 20 - i, " ".join(base)))
            for _ in range(max(1, len(base) // 45)):
                base[rng.randrange(len(base))] = "new%d" % rng.randrange(10**6)
    return rows


def found(documents, rows):
    return {r.doc_id: (r.n_shingles, r.component_id)
            for r in similar.near_duplicates(documents(rows)).collect()}


def test_same_as_all_pairs(documents):
    rows = texts()
    assert found(documents, rows) == brute(rows)


def test_large_meetings_are_split_without_losing_links(documents, monkeypatch):
    rows = texts()
    monkeypatch.setattr(similar, "MAX_POINTS", 5)
    monkeypatch.setattr(similar, "MAX_SHINGLES", 700)
    assert found(documents, rows) == brute(rows)


def test_empty_table(documents):
    assert found(documents, []) == {}


@pytest.mark.parametrize("size", [1, 4, 5, 9])
def test_shingle_counts(size):
    import pyarrow as pa

    from shelfline.llm.tokens import blocks
    text = " ".join(f"w{i}" for i in range(size))
    _, first = similar.shingle_sets(next(blocks(pa.array([text, "", text]))))
    assert list(first) == [0, max(1, size - 4), max(1, size - 4), 2 * max(1, size - 4)]
