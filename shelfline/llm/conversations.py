"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns
in pairs. Broken ones are mended by four edits: keep a turn, give it another
role, delete it, or insert an empty one. The cheapest edits come from dynamic
programming over the turns of a conversation, whose state is only the cost from
each of four roles on.

Turns are sorted by Spark and stream through the tasks, so a conversation may be
far longer than memory. One pass runs from the last turn to the first and leaves
one byte for each turn: the best edit in each state. These bytes are rows too,
``CHUNK`` turns in each, and the second pass, from the first turn to the last,
meets each chunk just before the turns that it decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.native import SPACES
from shelfline.llm.storage import saved

#: Edits in the order of their initials, which settles ties.
DELETE, INSERT, KEEP, REROLE = range(4)
INITIALS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
#: Turns whose edits one row holds.
CHUNK = 1 << 16

# The state is the role before: none, system, user or assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = "sua"
_NEXT = {(_NONE, "s"): _SYSTEM, (_NONE, "u"): _USER, (_SYSTEM, "u"): _USER,
         (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: The state after an inserted or changed turn, which always takes the role that is due.
_DUE = [_USER, _USER, _ASSISTANT, _USER]
_DUE_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: What is left to insert after the last turn.
_AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)


@lru_cache(maxsize=None)
def _step_back(after: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs from each state before a turn, the least taken as zero, and the edits in one byte.

    Costs of the states differ by a few units at most, so few steps ever occur.
    """
    late = TRUNCATED_COST * (fault == TRUNCATED)
    best = []
    for state in range(4):
        edits = [(after[state] + DELETE_COST, DELETE)]
        if fault in (SOUND, TRUNCATED):
            edits.append((after[_DUE[state]] + REROLE_COST + late, REROLE))
            if (state, initial) in _NEXT:
                edits.append((after[_NEXT[state, initial]] + late, KEEP))
        best.append(min(edits))
    for _ in range(2):  # more than two insertions in a row only come back to the same state
        best = [min(own, (best[_DUE[state]][0] + INSERT_COST, INSERT))
                for state, own in enumerate(best)]
    least = min(cost for cost, _ in best)
    return (tuple(cost - least for cost, _ in best),
            sum(edit << 2 * state for state, (_, edit) in enumerate(best)))


def examined(turns: DataFrame) -> DataFrame:
    """Every turn with its position in the conversation and its first fault.

    Turns are ordered by ``turn``, nulls first, then role and text. Faults are
    ``BLANK`` (nothing but white space), ``DUPLICATE`` (role and text came
    earlier) and ``TRUNCATED`` (does not end in ``.``, ``!`` or ``?``).
    ``gap`` counts the turn numbers missing before a turn, ``illegal`` tells
    whether its role cannot follow the one before.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(order), initial)
    return (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumns({
            "position": F.row_number().over(order).cast("long"),
            "gap": F.greatest(F.coalesce(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0)),
                              F.lit(0)).cast("long"),
            "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))})
        .withColumn("fault", F.when(end == "", BLANK)
                    .when(F.row_number().over(copies) > 1, DUPLICATE)
                    .when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)))


def _best_edits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of the best edits; the turns of a conversation come last one first."""
    name, costs, edits, first = None, _AT_END, bytearray(), 0

    def chunk() -> pd.DataFrame:
        return pd.DataFrame({"name": [name], "position": [first], "edits": [bytes(edits[::-1])]})

    for frame in frames:
        for new, position, initial, fault in zip(
                frame["name"], frame["position"], frame["initial"], frame["fault"], strict=True):
            if edits and (new != name or len(edits) == CHUNK):
                yield chunk()
                edits.clear()
            if new != name:
                name, costs = new, _AT_END
            costs, edit = _step_back(costs, initial, fault)
            edits.append(edit)
            first = position
    if edits:
        yield chunk()


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, int, str, str] | None]:
    """Conversation, edit, cost, role and text, turn by turn; None ends each frame.

    Every chunk of edits comes before its turns.
    """
    name, state, edits = None, _NONE, iter(b"")

    def inserted() -> tuple[str, int, int, str, str]:
        return name, INSERT, INSERT_COST, _DUE_ROLE[state], ""

    for frame in frames:
        for new, chunk, role, text, fault in zip(
                frame["name"], frame["edits"], frame["role"], frame["text"], frame["fault"],
                strict=True):
            if new != name:
                while state in (_SYSTEM, _USER):
                    state = _DUE[state]
                    yield inserted()
                name, state = new, _NONE
            if chunk is not None:
                edits = iter(chunk)
                continue
            byte = next(edits)
            while (edit := byte >> 2 * state & 3) == INSERT:
                state = _DUE[state]
                yield inserted()
            late = TRUNCATED_COST * (fault == TRUNCATED)
            if edit == DELETE:
                yield name, edit, DELETE_COST, role, text
            elif edit == KEEP:
                state = _NEXT[state, role[0]]
                yield name, edit, late, role, text
            else:
                state = _DUE[state]
                yield name, edit, REROLE_COST + late, _DUE_ROLE[state], text
        yield None
    while state in (_SYSTEM, _USER):
        state = _DUE[state]
        yield inserted()


def _edited_turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    name, place, rows = None, 0, []
    columns = ["name", "place", "edit", "role", "text"]
    for step in _repair(frames):
        if step is None:
            yield pd.DataFrame(rows, columns=columns)
            rows = []
            continue
        place = place + 1 if step[0] == name else 1
        name, edit, _, role, text = step
        rows.append((name, place, INITIALS[edit], role, text))
    yield pd.DataFrame(rows, columns=columns)


def _summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    name, cost, audit, digest = None, 0, bytearray(), hashlib.sha256()
    empty = True

    def summary() -> pd.DataFrame:
        return pd.DataFrame({"name": [name], "cost": [cost], "audit": [audit.decode()],
                             "repaired_sha256": [digest.hexdigest()]})

    for step in _repair(frames):
        if step is None:
            continue
        new, edit, price, role, text = step
        if new != name:
            if name is not None:
                yield summary()
            name, cost, digest, empty = new, 0, hashlib.sha256(), True
            audit.clear()
        cost += price
        audit += INITIALS[edit].encode()
        if edit != DELETE:
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
    if name is not None:
        yield summary()


def _with_edits(turns: DataFrame) -> DataFrame:
    """Examined turns and the chunks of their best edits, in reading order."""
    # Text keys keep whole-number ids exact in pandas; a null id is a conversation of its own.
    name = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("name")
    edits = (turns.select(name, "position", F.left("role", F.lit(1)).alias("initial"), "fault")
             .repartition("name").sortWithinPartitions("name", F.desc("position"))
             .mapInPandas(_best_edits, "name string, position long, edits binary"))
    rows = turns.select(name, "position", "role", "text", "fault")
    return (rows.unionByName(edits, allowMissingColumns=True).fillna({"fault": SOUND})
            .repartition("name")
            .sortWithinPartitions("name", "position", F.col("edits").isNull()))


def repaired(turns: DataFrame) -> DataFrame:
    """The edited turns of every conversation: ``conv_id, place, edit, role, text``.

    ``turns`` needs ``conv_id, turn, role, text``. ``edit`` is ``K`` (kept),
    ``R`` (another role), ``I`` (inserted) or ``D``: deleted turns are listed
    too, as they were. ``place`` counts from 1. Of equally cheap repairs the one
    whose edits come first in the alphabet is made. Null texts are blank, and
    turns without a role get one or go; rows without a ``conv_id`` form one
    conversation.
    """
    kind = dict(turns.dtypes)["conv_id"]
    edited = _with_edits(saved(examined(turns), "turns")).mapInPandas(
        _edited_turns, "name string, place long, edit string, role string, text string")
    return edited.select(_conv_id(kind), "place", "edit", "role", "text")


def summarised(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the repair as ``repaired`` makes it.

    ``gaps, blank, duplicate, truncated, illegal`` count missing turn numbers,
    faults and role changes that cannot be; ``cost`` and ``audit`` are the cost
    and the initials of the edits; ``repaired_sha256`` is the checksum of the
    repaired ``role:text`` lines.
    """
    kind = dict(turns.dtypes)["conv_id"]
    rows = saved(examined(turns), "turns")
    counts = rows.groupBy("conv_id").agg(
        F.sum("gap").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(column) for column, fault in
          (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        F.count_if("illegal").alias("illegal"))
    repairs = _with_edits(rows).mapInPandas(
        _summaries, "name string, cost long, audit string, repaired_sha256 string")
    repairs = repairs.select(_conv_id(kind).alias("own_id"), "cost", "audit", "repaired_sha256")
    return (counts.join(repairs, F.col("conv_id").eqNullSafe(F.col("own_id"))).drop("own_id"))


def _conv_id(kind: str):
    name = F.when(F.col("name") != "", F.substr("name", F.lit(2)))
    return name.cast(kind).alias("conv_id")
