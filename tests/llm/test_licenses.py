from __future__ import annotations

import random
import re

import pytest

from shelfline.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    places = [(i, label) for phrase, label in licenses.PHRASES.items()
              for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in places})))


def test_phrases_same_as_searching_every_place(documents):
    rng = random.Random(1)
    pieces = [w for p in [*licenses.PHRASES, *licenses.NOTICES] for w in p.split()]
    rows = [(1, None), (2, ""), (3, "..."), (4, "CC-BY-NC cc by nc by nc"), (5, "under the MIT"),
            (6, "license"), (7, "é" * 500 + " Under The\nMIT-License " * 40)]
    rows += [(10 + i, rng.choice([" ", ", ", "-"]).join(
        x for _ in range(60) for x in (
            rng.choice(list(licenses.PHRASES)).split() if rng.random() < 0.2
            else [rng.choice(pieces)]))) for i in range(60)]
    got = {r.doc_id: tuple(r)[1:6] for r in licenses.scanned(documents(rows)).collect()}
    assert got == {i: brute(t) for i, t in rows}


@pytest.mark.parametrize(("text", "labels"), [
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("Redistribution and use in source and binary forms, with or without any modification, are"
     " permitted provided that the following conditions are met:", "bsd"),
    ("the general public was under the impression", ""),
])
def test_notices(documents, text, labels):
    row = licenses.scanned(documents([(1, "Some words. " + text)])).first()
    assert row.labels == labels
    assert (row.score >= licenses.MIN_COVERED) == bool(labels)
    assert all(s.first >= 2 for s in row.spans)


def test_empty_table(documents):
    assert licenses.scanned(documents([])).collect() == []
