from __future__ import annotations

import random

from shelfline.llm import repeats


def brute(rows, size):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            window = data[i:i + size]
            if window in seen:
                gone[i:i + size] = b"\1" * size
            seen.add(window)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans,
                       bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def texts():
    rng = random.Random(5)
    def words(n):
        return " ".join("".join(rng.choice("aeinorstéß") for _ in range(rng.randint(1, 9)))
                        for _ in range(n))
    passage, base = words(60), words(200)
    rows = [(1, None), (2, ""), (3, "short"), (4, "short"), (5, "ab" * 3000), (6, "ab" * 70)]
    rows += [(10 + i, words(20) + " " + passage + " " + words(20)) for i in range(12)]
    for i in range(12):
        copy = base.split()
        copy[rng.randrange(200)] = words(1)
        rows.append((40 + i, " ".join(copy)))
    return rows + [(70, base), (71, base), (72, words(3000)), (9, base[:300])]


def found(documents, rows, size):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
            for r in repeats.remove_repeats(documents(rows), size).collect()}


def test_same_as_brute_force(documents):
    rows = texts()
    assert found(documents, rows, 100) == brute(rows, 100)
    assert found(documents, rows, 20) == brute(rows, 20)


def test_groups_too_large_to_compare_are_dealt_out_by_window(documents, monkeypatch):
    import numpy as np
    rows = texts()
    # The limit is read on the executors, so the settling step is run here directly.
    monkeypatch.setattr(repeats, "MAX_GROUP", 3)
    import pyarrow as pa
    ids = pa.array([i for i, _ in rows], pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, pa.array([t for _, t in rows])], ["doc_id", "text"])
    runs = pa.Table.from_batches(list(repeats._runs(100)(iter([batch]))))
    runs = runs.sort_by([(c, "ascending") for c in ("key", "content", "doc_id", "start")])
    out = pa.Table.from_batches(list(repeats._settle(iter(runs.to_batches(max_chunksize=7)))))
    marked = out.to_pylist()
    assert {r["kind"] for r in marked} == {0, 1, 2}
    removed = {}
    for r in marked:
        if r["kind"] == repeats.REPEATED:
            removed.setdefault(r["doc_id"], []).append({"start": r["start"], "n": r["n"]})
    compare = {}
    for r in marked:
        if r["kind"] != repeats.REPEATED:
            compare.setdefault(r["doc_id"], []).append(r)
    texts_of = dict(rows)
    joined = pa.RecordBatch.from_pylist(
        [{"doc_id": d, "text": texts_of[d], "runs": rs} for d, rs in compare.items()])
    spans = pa.Table.from_batches(list(repeats._spans(100)(iter([joined])))).sort_by(
        [(c, "ascending") for c in ("key", "doc_id", "start")])
    for b in repeats._factor_ranges(100)(iter(spans.to_batches(max_chunksize=50))):
        for r in b.to_pylist():
            removed.setdefault(r["doc_id"], []).append({"start": r["start"], "n": r["n"]})
    final = pa.RecordBatch.from_pylist(
        [{"doc_id": d, "text": t or "", "runs": removed.get(d, [])} for d, t in rows])
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept"])
           for b in repeats._cut_out(100)(iter([final])) for r in b.to_pylist()}
    assert got == brute(rows, 100)
    assert np.sum([v[1] for v in got.values()]) > 0


def test_texts_that_only_repeat_themselves(documents):
    rows = [(1, "a" * 400), (2, "b" * 100), (3, "c" * 101), (4, "-=" * 3000), (5, "d" * 1123),
            (6, "e" * 2147), (7, "start " + "12345 " * 60 + "end"),
            (8, "".join(f"{i:04}" for i in range(200)) + "fg" * 70), (9, "h" * 5000)]
    for size in (100, 20):
        assert found(documents, rows, size) == brute(rows, size)


def test_empty_table(documents):
    assert found(documents, [], 100) == {}


def test_very_common_windows_are_held_once():
    import pyarrow as pa
    window, other = b"x" * 100, b"y" * 100  # of one group, as after a clash of hashes
    rows = [{"key": 7, "doc_id": i, "start": 5, "bytes": other if i in (9, 60_000) else window}
            for i in range(70_000)]
    table = pa.Table.from_pylist(rows, pa.schema(repeats._SPAN))
    found = [r["doc_id"] for b in repeats._factor_ranges(100)(iter(table.to_batches(1000)))
             for r in b.to_pylist()]
    assert sorted(found) == [i for i in range(70_000) if i not in (0, 9)]


def test_repeated_and_missing_ids(documents):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text), (3, "b"), (3, "a" * 400), (None, text)]
    assert found(documents, rows, 100) == brute([(1, text), (2, text), (3, "a" * 400)], 100)
