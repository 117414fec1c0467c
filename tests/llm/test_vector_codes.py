from __future__ import annotations

import numpy as np

from shelfline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute(rows, rounds=4):
    """Codebooks and codes by comparing every part with every entry."""
    rows = sorted(rows)
    points = np.array([[int(np.floor(1024 * x)) for x in v] for _, v in rows]).reshape(len(rows), 4, -1)
    books = points[:256].transpose(1, 0, 2).copy()
    for again in range(rounds + 1):
        gaps = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = gaps.argmin(axis=2)
        if again < rounds:
            for part in range(4):
                for entry in set(codes[:, part]):
                    own = points[codes[:, part] == entry, part]
                    books[part, entry] = [sum(c) // len(own) for c in own.T.tolist()]
    errors = gaps.min(axis=2).sum(axis=1)
    return books, {i: (bytes(map(int, c)), int(e)) for (i, _), c, e in zip(rows, codes, errors)}


def test_equals_comparing_all_entries(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = [centres[i % 12] + rng.normal(scale=0.05 + i % 3, size=8) for i in range(900)]
    vectors[40:300] = [vectors[0]] * 260  # one vector holds many rows, and many entries
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("-inf")] + [0.0] * 7)]
    table = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows + odd], SCHEMA).repartition(5)
    usable = vector_codes.usable(table)
    books = vector_codes.train(usable)
    codes = vector_codes.coded(usable, books)
    expected_books, expected = brute(rows)
    assert (books == expected_books).all()
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected

    # What a code restores is as far from the vector as its error says, but for the rounding.
    back = {r.vec_id: np.array(r.embedding) for r in vector_codes.restored(codes, books).collect()}
    for i, vector in rows:
        off = np.sqrt(((back[i] - vector) ** 2).sum()) - np.sqrt(expected[i][1]) / 1024
        assert abs(off) < 2 * np.sqrt(8) / 1024


def test_orchard_search_is_exact_on_ties():
    rng = np.random.default_rng(2)
    entries = rng.integers(-4, 4, size=(200, 3))  # many equal and equally far entries
    points = rng.integers(-6, 6, size=(500, 3))
    best, distance = vector_codes.Codebook(entries).nearest(points)
    gaps = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (best == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_few_and_no_vectors(spark):
    few = vector_codes.usable(spark.createDataFrame(
        [(1, [0.5, 0.25, 1.0], None, "x"), (2, [0.5, 0.25, 1e30], 1, "x"), (2, [1.0], 1, "x"),
         (None, [0.0, 0.0, 0.0], 1, "x")], SCHEMA))
    books = vector_codes.train(few)
    assert books.shape == (4, 3, 1)
    assert sorted(bytes(r.code) for r in vector_codes.coded(few, books).collect()) == [
        b"\0\0\0\0", b"\0\0\1\0", b"\2\2\2\0"]
    none = vector_codes.usable(spark.createDataFrame([], SCHEMA))
    assert vector_codes.coded(none, vector_codes.train(none)).collect() == []
