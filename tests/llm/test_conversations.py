"""All turns here are made up for the tests, broken ones on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from shelfline.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def brute(turns):
    """The report of one conversation, by trying edits in order of cost and then initials."""
    turns = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in turns)
    numbers = {t for (known, t), _, _ in turns if known}
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, i, made = heapq.heappop(heap)
        roles = "".join(r[:1] for r, _ in made)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if not re.fullmatch("(s?(ua)*u?)?", roles) or len(audit) > 2 * len(turns) + 2:
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, (*made, (role, ""))))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, made))
            if faults[i] in ("", "truncated"):
                late = faults[i] == "truncated"
                if role:
                    heapq.heappush(heap, (cost + late, audit + "K", i + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + late, audit + "R", i + 1, (*made, (new, text))))
    text = "\n".join(f"{role}:{text}" for role, text in made)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256(text.encode()).hexdigest()), list(made)


@pytest.mark.parametrize("chunk", [1 << 16, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK", chunk)
    rng = random.Random(chunk)
    table = {i: [(rng.choice([None, 0, 1, 2, 3, 4, 5, 9]),
                  rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
                  rng.choice(["Yes.", "Why?", "Well", "So on. ", "Ok!\n", "", None, " \t", "é"]))
                 for _ in range(rng.randint(1, 6))] for i in range(150)}
    table[None] = [(1, "user", "Hello."), (2, "assistant", "Hello.")]
    rows = [(i, *turn, "x") for i, turns in table.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    expected = {i: brute(turns) for i, turns in table.items()}
    got = {r.conv_id: tuple(r)[1:] for r in conversations.summarised(turns).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        "repaired_sha256").collect()}
    assert got == {i: report for i, (report, _) in expected.items()}

    made = {i: [] for i in table}
    for r in conversations.repaired(turns).where("edit != 'D'").orderBy("place").collect():
        made[r.conv_id].append((r.role, r.text))
    assert made == {i: rows for i, (_, rows) in expected.items()}


def test_long_conversation(spark, monkeypatch):
    """A conversation over many batches and chunks is repaired as a whole."""
    monkeypatch.setattr(conversations, "CHUNK", 1000)
    n = 30_000
    turns = spark.range(n).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 1, 'user', 'assistant') AS role",
        "concat(id, '.') AS text")
    report = conversations.summarised(turns).first()
    # The first turn has nobody to answer, the last one no answer: one insertion on each side.
    assert (report.cost, report.audit) == (4, "I" + "K" * n + "I")


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.summarised(none).collect() == conversations.repaired(none).collect() == []
