"""All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from shelfline.llm import personal_data
from shelfline.llm.personal_data import KINDS

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain(text):
    """The certain spans by the plain patterns, as (kind, start, end)."""
    spans = []
    for number, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub(r"[^0-9]", "", m.group())
            if (kind == "email" or kind == "phone" and 8 <= len(digits) <= 15
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == "ip" and all(int(x) <= 255 for x in m.group().split("."))):
                spans.append((number, m.start(), m.end()))
    return spans


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string")
    return {r.doc_id: r.spans for r in personal_data.found(docs).collect()}


def test_certain_spans_equal_the_plain_patterns(spark):
    rng = random.Random(8)
    pieces = ["a", "é", "𝄞", "@", ".", "-", " ", "+", "1", "25", "300", "_", "(", ")", "\n", "0", "x.y"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += ["".join(rng.choices("0123456789 -", weights=[9] * 10 + [5, 5], k=24)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f.", "1.2.3.4.5.6.7.8 300.1.2.3.4", "4111 1111-1111 1111, 5 4111111111111111",
              None, "", "a@b.c " * 1000, "x" * 3000 + "@y.z", "9" * 3000, "a@b" + ".c" * 1000,
              "é+49 (30) 1234-567. +1 (((( +1 23"]
    got = found(spark, texts)
    for i, text in enumerate(texts):
        assert [tuple(s)[:3] for s in got[i] if s.certain] == plain(text), text and text[:80]


def test_long_runs_take_linear_time(spark):
    n = 300_000
    got = found(spark, ["x" * n + "@y.z", "9" * n, "a@b" + ".c" * n, "1 " * n, "+" * n, "a@" * n])
    assert [[tuple(s)[:3] for s in got[i]] for i in range(6)] == [
        [(0, 0, n + 4)], [], [(0, 0, 2 * n + 3)], [], [], []]


def test_unlabelled_candidates_are_told_apart(spark):
    rng = random.Random(4)
    n = lambda k: "".join(rng.choices("23456789", k=k))
    def real():
        return rng.choice([
            (f"Call my phone {n(3)}-{n(3)}-{n(4)} today.", "phone"),
            (f"tel. (0{n(2)}) {n(3)} {n(4)}", "phone"),
            (f"Write an e-mail to bo{n(2)} (at) mail (dot) com please", "email"),
            (f"phone: +1 ({n(3)}) 555-{n(4)} or", "phone")])
    def other():
        return rng.choice([f"see order {n(8)}", f"$ {n(3)}.{n(3)}.{n(3)}", f"part {n(4)}/{n(4)}",
                           f"we met at home.Then it rained {n(2)}", f"time {n(2)}:{n(2)}:{n(2)}"])
    wanted = [real() for _ in range(200)]
    got = found(spark, [text for text, _ in wanted] + [other() for _ in range(200)])
    hits = sum([KINDS[s.kind] for s in got[i]] == [kind] for i, (_, kind) in enumerate(wanted))
    mistakes = sum(bool(got[200 + i]) for i in range(200))
    assert hits >= 190 and mistakes <= 10


def test_reliabilities_find_the_careless_labeler():
    rng = random.Random(1)
    counts = {}
    for _ in range(4000):
        real = rng.random() < 0.4
        votes = tuple(2 * (real if rng.random() < right else not real) for right in (0.95, 0.9, 0.9, 0.5))
        counts[votes] = counts.get(votes, 0) + 1
    real = personal_data.reliabilities(counts)
    assert real[2, 2, 2, 0] > 0.95 and real[0, 0, 0, 2] < 0.05
    assert abs(real[2, 2, 0, 2] - real[2, 2, 0, 0]) < 0.1  # the last one guesses


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.found(none).collect() == []
