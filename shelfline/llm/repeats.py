"""Removing passages that repeat: the first copy stays, later ones go.

A byte goes when some string of ``min_bytes`` bytes around it also starts
earlier in the corpus: in a text with a smaller ``doc_id``, or in the same text
further left. Put as a longest-previous-factor (LPF) array: position i starts a
removed string when LPF[i] >= min_bytes.

One suffix array of a whole corpus does not fit anywhere, so the corpus is cut
into groups that are independent of each other. Every window of ``min_bytes``
bytes belongs to the group named by the smallest hash of the short grams inside
it; equal windows have equal grams, so they always meet in one group. Adjacent
windows mostly share their smallest gram and travel as one *run*.

1. Runs whose whole content appears earlier are repeats as they stand. This
   needs only hashes, and settles the inside of every long copy.
   A run that repeats itself is settled where it is found.
2. Runs that share their group with different content, as at both ends of a
   copied passage, are compared byte by byte: the suffix array of the group's
   runs, sorted by prefix doubling up to ``min_bytes``, gives the previous
   smaller position of each suffix and with it the factor.
3. The removed windows of each text are joined to it and cut out.

Groups that a very common passage makes larger than ``MAX_GROUP`` different
runs are dealt out again, window by window, by the window's own content. However
often such a window occurs, a task holds only its first place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.documents import one_per_id
from shelfline.llm.storage import saved
from shelfline.llm.tokens import blocks, mix

MIN_BYTES = 100
GRAM_BYTES = 32
MAX_RUN = 1024
MAX_GROUP = 20_000
CHUNK_BYTES = 1 << 20

REPEATED, COMPARE, COMPARE_SINGLY = 0, 1, 2

RUNS = "key long, content long, doc_id long, start long, n int"
FOUND = "doc_id long, start long, n int, key long, kind int"
SPANS = "key long, doc_id long, start long, bytes binary"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _rows(schema: list[tuple[str, pa.DataType]], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, (_, t) in zip(columns, schema, strict=True)],
        names=[n for n, _ in schema])


_RUN = [("key", pa.int64()), ("content", pa.int64()), ("doc_id", pa.int64()),
        ("start", pa.int64()), ("n", pa.int32())]
_FOUND = [("doc_id", pa.int64()), ("start", pa.int64()), ("n", pa.int32()),
          ("key", pa.int64()), ("kind", pa.int32())]
_SPAN = [("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())]


def _runs(min_bytes: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            found, within = [], []
            for block in blocks(batch["text"]):
                gram = min(GRAM_BYTES, min_bytes)
                if len(block.data) < min_bytes:
                    continue
                grams = block.gram_hashes(gram)
                least = sliding_min(grams, min_bytes - gram + 1)
                counts = np.maximum(np.diff(block.bounds) - min_bytes + 1, 0)
                total = int(counts.sum())
                if not total:
                    continue
                # Windows inside one text only; each text's windows are adjacent.
                text = np.repeat(np.arange(len(block)), counts)
                first = np.cumsum(counts) - counts
                offset = np.arange(total) - first[text]
                least = least[block.bounds[text] + offset]
                cut = np.ones(total, bool)
                cut[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                # A run that goes on after its smallest gram has that gram again: it may
                # repeat itself, as a line of dashes does.
                again = np.zeros(total, bool)
                again[:-1] = (grams[block.bounds[text] + offset] == least)[:-1] & ~cut[1:]
                begin = np.flatnonzero(cut)
                length = np.diff(np.append(begin, total))
                # Long periodic stretches share one gram; keep runs short all the same.
                pieces = -(-length // MAX_RUN)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = np.repeat(begin, pieces) + piece * MAX_RUN
                length = np.minimum(np.repeat(length, pieces) - piece * MAX_RUN, MAX_RUN)
                periodic = np.flatnonzero(np.logical_or.reduceat(again, begin))
                text, start = text[begin], offset[begin]
                at = block.bounds[text] + start
                for run in periodic:
                    windows = np.arange(length[run])
                    earlier = previous_factors(
                        block.data[at[run]:at[run] + length[run] + min_bytes - 1], windows,
                        min_bytes)
                    first, n = _ranges(earlier, np.zeros_like(windows))
                    within.append(np.stack([np.zeros_like(n), np.zeros_like(n), np.full_like(
                        n, ids[block.first_row + text[run]]), start[run] + first, -n]))
                content = block.span_hashes(at, at + length + min_bytes - 1)
                found.append(np.stack([least[begin].view(np.int64), content.view(np.int64),
                                       ids[block.first_row + text], start, length]))
            if found:
                yield _rows(_RUN, *_settle_here(np.concatenate(found, axis=1)))
            if within:
                rows = np.concatenate(within, axis=1)
                yield _rows(_RUN, _by_text(rows[2]), *rows[1:])
    return find


def _by_text(doc_id: np.ndarray) -> np.ndarray:
    """Keys that deal rows out by their text."""
    return mix(doc_id.astype(np.int64).view(np.uint64)).view(np.int64)


def _ranges(marked: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each stretch of marked windows that lies in one span."""
    cut = np.ones(len(marked), bool)
    cut[1:] = (marked[1:] != marked[:-1]) | (span[1:] != span[:-1])
    begin = np.flatnonzero(cut)
    length = np.diff(np.append(begin, len(marked)))
    return begin[marked[begin]], length[marked[begin]]


def _settle_here(runs: np.ndarray) -> np.ndarray:
    """Mark runs that repeat another one of the same batch by a negative length.

    They are settled already, so they are dealt out by their text instead of
    their group: however common a passage is, a batch sends its group one run
    of each content.
    """
    key, content, doc_id, start, n = runs
    order = np.lexsort((start, doc_id, content, key))
    again = np.zeros(len(key), bool)
    again[order[1:]] = ((key[order[1:]] == key[order[:-1]])
                        & (content[order[1:]] == content[order[:-1]]))
    return np.stack([np.where(again, _by_text(doc_id), key), content, doc_id, start,
                     np.where(again, -n, n)])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs sorted by group and content: mark repeats, pass on what needs comparing.

    Only the first run of each content waits for the end of its group, and only
    up to ``MAX_GROUP`` of them, so a group of any size fits in memory.
    """
    waiting: list[np.ndarray] = []
    last_key = last_content = None
    large = False

    def compare(rows: np.ndarray, kind: int) -> pa.RecordBatch:
        return _rows(_FOUND, rows[2], rows[3], rows[4], rows[0], np.full(rows.shape[1], kind))

    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        known, rows = rows[:, rows[4] < 0], rows[:, rows[4] > 0]
        yield _rows(_FOUND, known[2], known[3], -known[4], known[0],
                    np.full(known.shape[1], REPEATED))
        key, content = rows[0], rows[1]
        if not len(key):
            continue
        same_key, same = np.zeros(len(key), bool), np.zeros(len(key), bool)
        same_key[1:] = key[1:] == key[:-1]
        same[1:] = same_key[1:] & (content[1:] == content[:-1])
        same_key[0] = last_key is not None and key[0] == last_key
        same[0] = same_key[0] and content[0] == last_content
        last_key, last_content = key[-1], content[-1]
        again = rows[:, same]
        yield _rows(_FOUND, again[2], again[3], again[4], again[0],
                    np.full(again.shape[1], REPEATED))

        fresh = rows[:, ~same]
        starts = np.flatnonzero(~same_key[~same])
        head = starts[0] if len(starts) else fresh.shape[1]
        if head:
            waiting.append(fresh[:, :head])
        if len(starts):
            group = np.concatenate(waiting, axis=1) if waiting else fresh[:, :0]
            if group.shape[1] > 1 or large:
                yield compare(group, COMPARE_SINGLY if large else COMPARE)
            sizes = np.diff(np.append(starts, fresh.shape[1]))
            inner = np.repeat(sizes > 1, sizes)
            inner[starts[-1] - head:] = False
            yield compare(fresh[:, head:][:, inner], COMPARE)
            waiting, large = [fresh[:, starts[-1]:]], False
        if sum(w.shape[1] for w in waiting) > MAX_GROUP:
            yield compare(np.concatenate(waiting, axis=1), COMPARE_SINGLY)
            waiting, large = [], True
    if waiting:
        group = np.concatenate(waiting, axis=1)
        if group.shape[1] > 1 or large:
            yield compare(group, COMPARE_SINGLY if large else COMPARE)


def _spans(min_bytes: int):
    """Cut the bytes of each run that needs comparing out of its text.

    Of equal single windows in one chunk only the earliest is sent to be
    compared. The others are settled and go on without bytes, dealt out by text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, bytes]] = []
            earliest: dict[bytes, tuple[int, int]] = {}
            size = 0

            def chunk() -> pa.RecordBatch:
                whole = rows + [(hash_of(w), *at, w) for w, at in earliest.items()]
                return _rows(_SPAN, *(zip(*whole, strict=True) if whole else [[]] * 4))

            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"],
                                          batch["runs"], strict=True):
                data = text.as_py().encode()
                for run in runs.as_py():
                    start, n, key = run["start"], run["n"], run["key"]
                    if run["kind"] == COMPARE:
                        rows.append((key, doc_id, start, data[start:start + n + min_bytes - 1]))
                        size += n + min_bytes
                        continue
                    for i in range(start, start + n):
                        window, at = data[i:i + min_bytes], (doc_id, i)
                        known = earliest.setdefault(window, at)
                        if known != at:
                            earliest[window], later = min(known, at), max(known, at)
                            rows.append((later[0], *later, b""))
                    size += n * min_bytes
                if size > CHUNK_BYTES:
                    yield chunk()
                    rows, earliest, size = [], {}, 0
            yield chunk()
    return cut


def hash_of(data: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def previous_factors(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """For each start (ascending): is its factor of ``depth`` bytes also at an earlier start?

    Suffixes are ranked by their first 8 bytes and the ranks doubled until they
    cover ``depth`` bytes, which is the suffix order down to that depth. Within
    it, equal suffixes stand together with positions ascending, so the previous
    smaller position of a suffix is its neighbour, if that one is equal, and the
    longest previous factor is at least ``depth`` exactly then.
    """
    n = len(data)
    padded = np.zeros(n + depth + 8, np.uint64)
    padded[:n] = data
    value = np.zeros(n + depth, np.uint64)
    covered = min(8, depth)
    for i in range(covered):
        value = (value << np.uint64(8)) | padded[i:i + n + depth]
    # Ranks are needed wherever a later half may begin: all positions of the spans.
    rank = np.unique(value, return_inverse=True)[1].astype(np.uint64)
    while covered < depth:
        step = min(covered, depth - covered)
        later = np.zeros_like(rank)
        later[:-step] = rank[step:]
        rank = np.unique((rank << np.uint64(32)) | later, return_inverse=True)[1].astype(np.uint64)
        covered += step
    mine = rank[starts]
    order = np.argsort(mine, kind="stable")
    earlier = np.zeros(len(starts), bool)
    earlier[order[1:]] = mine[order[1:]] == mine[order[:-1]]
    return earlier


def _factor_ranges(min_bytes: int):
    """Spans sorted by group: the windows of each that also start earlier, as ranges."""
    def solve(key, doc_id, start, spans) -> pa.RecordBatch:
        order = np.lexsort((start, doc_id))
        doc_id, start = doc_id[order], start[order]
        spans = [spans[i] for i in order]
        sizes = np.array([len(s) for s in spans])
        windows = sizes - min_bytes + 1
        span = np.repeat(np.arange(len(spans)), windows)
        offset = np.arange(len(span)) - (np.cumsum(windows) - windows)[span]
        earlier = previous_factors(np.frombuffer(b"".join(spans), np.uint8),
                                   (np.cumsum(sizes) - sizes)[span] + offset, min_bytes)
        begin, length = _ranges(earlier, span)
        zeros = np.zeros(len(begin), np.int64)
        return _rows(_FOUND, doc_id[span[begin]], start[span[begin]] + offset[begin], length,
                     zeros, zeros)

    def settled(rows: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        zeros = np.zeros(rows.num_rows, np.int64)
        return _rows(_FOUND, rows["doc_id"].to_numpy(), rows["start"].to_numpy(), zeros + 1,
                     zeros, zeros)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            known = pc.equal(pc.binary_length(batch["bytes"]), 0)
            yield settled(batch.filter(known))
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.nbytes for b in held) < CHUNK_BYTES:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            key = table["key"].to_numpy()
            whole = int(np.searchsorted(key, key[-1]))  # the last group may go on
            if whole:
                done = table.slice(0, whole)
                yield solve(key[:whole], done["doc_id"].to_numpy(), done["start"].to_numpy(),
                            done["bytes"].to_pylist())
            last = table.slice(whole)
            if pc.max(pc.binary_length(last["bytes"])).as_py() == min_bytes:
                # Single windows, earliest first: later ones need only the first of each content.
                content = last["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
                first = np.zeros(len(content), bool)
                first[np.unique(content, return_index=True)[1]] = True
                yield settled(last.filter(pa.array(~first)))
                last = last.filter(pa.array(first))
            held = last.to_batches()
        if held:
            table = pa.Table.from_batches(held)
            yield solve(table["key"].to_numpy(), table["doc_id"].to_numpy(),
                        table["start"].to_numpy(), table["bytes"].to_pylist())
    return find


def _cut_out(min_bytes: int):
    kept_type = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                 ("n_spans", pa.int64()), ("kept", pa.binary())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])
            size = 0
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"],
                                          batch["runs"], strict=True):
                data = text.as_py().encode()
                kept, removed, spans, end = [], 0, 0, 0
                for run in sorted(runs.as_py() or (), key=lambda r: r["start"]):
                    start, stop = run["start"], run["start"] + run["n"] + min_bytes - 1
                    if start > end or not spans:
                        kept.append(data[end:start])
                        spans += 1
                        removed += stop - start
                        end = stop
                    elif stop > end:
                        removed += stop - end
                        end = stop
                kept.append(data[end:])
                for column, value in zip(
                        out, (doc_id, len(data), removed, spans, b"".join(kept)), strict=True):
                    column.append(value)
                size += len(data)
                if size > 8 * CHUNK_BYTES:
                    yield _rows(kept_type, *out)
                    out, size = ([], [], [], [], []), 0
            yield _rows(kept_type, *out)
    return cut


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Cut out what repeats: ``doc_id, n_bytes, n_removed, n_spans, kept`` for each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and so are
    rows without an id and further rows with the same one (see ``one_per_id``).
    ``n_spans`` counts the maximal removed runs and ``kept`` holds the remaining
    bytes. A null text counts as empty, texts under ``min_bytes`` and empty ones
    stay as they are, an empty table gives no rows, and of equal texts the one
    with the smallest ``doc_id`` stays.
    """
    docs = one_per_id(docs).select(F.col("doc_id").cast("long"),
                                   F.coalesce("text", F.lit("")).alias("text"))
    runs = docs.mapInArrow(_runs(min_bytes), RUNS)
    found = saved(
        runs.repartition("key").sortWithinPartitions("key", "content", "doc_id", "start")
        .mapInArrow(_settle, FOUND), "repeat-runs")

    compare = (found.where(F.col("kind") != REPEATED).groupBy("doc_id")
               .agg(F.collect_list(F.struct("start", "n", "key", "kind")).alias("runs")))
    factors = saved(
        docs.join(compare, "doc_id").mapInArrow(_spans(min_bytes), SPANS)
        .repartition("key").sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(_factor_ranges(min_bytes), FOUND), "repeat-factors")

    removed = (found.where(F.col("kind") == REPEATED).unionByName(factors).groupBy("doc_id")
               .agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    return docs.join(removed, "doc_id", "left").mapInArrow(
        _cut_out(min_bytes),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
