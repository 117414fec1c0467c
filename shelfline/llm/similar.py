"""Near-duplicate documents: a similarity join on word shingles with an R-tree.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. Shingles are hashed into ``GROUPS`` groups; a
document is the point of its counts per group. Two sets cannot share more than
the sum of the smaller counts, group by group, and a box around several points
bounds them all at once, which is what the R-tree's nodes are for.

1. Equal sets are collapsed to the document with the smallest id.
2. Documents meet where they agree on the smallest shingle under one of
   ``ORDERS`` random orders. Two sets of similarity s agree under one order with
   probability s, so a pair at 0.75 is missed with probability 0.25^16, about
   2e-10: no more than the hashes themselves may fail. Each meeting builds an
   R-tree; pairs that survive the bound, and whose sketches agree often enough,
   are candidates. The sketch keeps texts that only share a passage from hanging
   together with everything that has it.
3. Candidates that hang together are brought into one place with their texts and
   compared exactly. Documents known to be linked already are not compared.

Meetings too large for a task are split into panes, one task for each two panes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import connected
from shelfline.llm.documents import one_per_id
from shelfline.llm.storage import saved
from shelfline.llm.tokens import Block, blocks, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.75
GROUPS = 32
ORDERS = 16
#: A document's sketch: a byte of its smallest shingle under each of so many orders. Similar sets
#: agree in fewer than MIN_AGREED places with a probability under 1e-10.
SKETCH = 32
MIN_AGREED = 7
NODE = 64
#: Most points, and most shingles, that one task compares with each other.
MAX_POINTS = 200_000
MAX_SHINGLES = 3_000_000

_FACTORS = mix(np.arange(1, 1 + max(SKETCH, SHINGLE_WORDS), dtype=np.uint64)) | np.uint64(1)
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(block: Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and where each text's begin.

    A text with fewer than ``size`` words has one shingle of all its words.
    """
    begin, end, first = block.words()
    word = block.span_hashes(begin, end)
    n_words = np.diff(first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    text = np.repeat(np.arange(len(block)), counts)
    at = first[text] + np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    length = np.minimum(n_words, size)[text]
    value = length.astype(np.uint64)
    padded = np.append(word, np.zeros(size, np.uint64))
    for i in range(size):
        value = value + np.where(i < length, padded[at + i] * _FACTORS[i], np.uint64(0))
    value = mix(value)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[fresh], np.searchsorted(text[fresh], np.arange(len(block) + 1))


def group_counts(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The point of each set: its shingles per group."""
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    cell = row * GROUPS + (shingles % np.uint64(GROUPS)).astype(np.int64)
    return np.bincount(cell, minlength=n * GROUPS).reshape(n, GROUPS).astype(np.int32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"]
        for block in blocks(batch["text"]):
            shingles, first = shingle_sets(block.lowered())
            sizes = np.diff(first)
            filled = np.flatnonzero(sizes)
            content = np.zeros(len(block), np.uint64)
            least = np.zeros((len(block), SKETCH), np.uint64)
            if len(filled):
                content[filled] = np.add.reduceat(mix(shingles), first[filled])
                for i in range(SKETCH):
                    least[filled, i] = np.minimum.reduceat(shingles * _FACTORS[i], first[filled])
            least = mix(least + np.arange(SKETCH, dtype=np.uint64))
            points = np.concatenate([group_counts(shingles, first).view(np.uint8),
                                     least.astype(np.uint8)], axis=1)
            keys = least[:, :ORDERS].ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays([
                ids.slice(block.first_row, len(block)), pa.array(sizes, pa.int64()),
                pa.array(content.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * ORDERS,
                                         pa.array(keys)),
                pa.array([p.tobytes() for p in points], pa.binary()),
            ], names=["doc_id", "n_shingles", "content", "least", "point"])


def in_panes(rows: DataFrame, key: str, weight: str, limit: int) -> DataFrame:
    """Add ``pane``: rows of a key are compared within each pane; light keys have one.

    The rows of a key heavier than ``limit`` are dealt into parts, and every two
    parts share a pane, so each two rows of the key still meet.
    """
    heavy = (rows.groupBy(key).agg(F.sum(weight).alias("_total")).where(F.col("_total") > limit)
             .select(key, F.ceil(F.col("_total") * 2 / limit).cast("int").alias("_parts")))
    part, other = F.pmod(F.xxhash64("doc_id"), F.col("_parts")).cast("int"), F.col("_other")
    return (rows.join(heavy, key, "left")
            .withColumn("_other", F.explode(F.when(
                F.col("_parts").isNotNull(), F.sequence(F.lit(0), F.col("_parts") - 1))
                .otherwise(F.array(F.lit(0)))))
            .withColumn("pane", F.when(F.col("_parts").isNotNull(),
                                       F.least(part, other) * F.col("_parts")
                                       + F.greatest(part, other)).otherwise(0))
            .drop("_parts", "_other"))


def by_key(solve: Callable[[pa.Table], pa.RecordBatch | None]):
    """Call ``solve`` with the rows of each key and pane; rows come sorted by both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def results(table: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                if high - low > 1:
                    yield solve(table.slice(low, high - low))

        for batch in batches:
            if not batch.num_rows:
                continue
            key, pane = batch["key"].to_numpy(), batch["pane"].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (pane[1:] != pane[:-1])) + 1
            if held and (held[-1]["key"][-1].as_py(), held[-1]["pane"][-1].as_py()) != (
                    key[0], pane[0]):
                yield from results(pa.Table.from_batches(held), np.array(
                    [0, sum(b.num_rows for b in held)]))
                held = []
            if not len(cuts):
                held.append(batch)
                continue
            head = pa.Table.from_batches([*held, batch.slice(0, cuts[0])])
            yield from results(head, np.array([0, head.num_rows]))
            yield from results(pa.Table.from_batches([batch]), cuts)
            held = [batch.slice(cuts[-1])]
        if held:
            yield from results(pa.Table.from_batches(held), np.array(
                [0, sum(b.num_rows for b in held)]))
    return run


def needed(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """The overlap at which sets of these sizes reach the similarity, less a rounding margin."""
    return similarity / (1 + similarity) * (a + b) - 1e-6


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _candidates(similarity: float):
    """Link the points of one meeting that the bound lets pass, as stars."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        rows = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint8).reshape(
            len(table), -1)
        points, sketches = rows[:, :-SKETCH].copy().view(np.int32), rows[:, -SKETCH:]
        sizes = points.sum(axis=1)
        order = np.lexsort((*points.T[:2], sizes))
        points, sketches, sizes = points[order], sketches[order], sizes[order]
        ids = table["doc_id"].to_numpy()[order]
        parent = np.arange(len(ids))
        starts = np.arange(0, len(ids), NODE)
        high = np.maximum.reduceat(points, starts)
        largest, smallest = np.maximum.reduceat(sizes, starts), sizes[starts]
        for x, low in enumerate(starts):
            # Later leaves hold larger sets; their boxes tell which can reach the overlap.
            box = np.minimum(high[x:], high[x]).sum(axis=1) >= needed(
                smallest[x:], smallest[x], similarity)
            near = x + np.flatnonzero(box & (smallest[x:] * similarity <= largest[x]))
            for y in near:
                mine, theirs = slice(low, low + NODE), slice(starts[y], starts[y] + NODE)
                if parent[mine].max() == parent[theirs].min() == parent[mine].min() == (
                        parent[theirs].max()):
                    continue
                shared = np.minimum(points[mine, None], points[None, theirs]).sum(axis=2)
                passed = (shared >= needed(sizes[mine, None], sizes[None, theirs], similarity)) & (
                    (sketches[mine, None] == sketches[None, theirs]).sum(axis=2) >= MIN_AGREED)
                if x == y:
                    passed = np.triu(passed, 1)
                for i, j in zip(*np.nonzero(passed), strict=True):
                    a, b = _root(parent, low + i), _root(parent, starts[y] + j)
                    parent[max(a, b)] = min(a, b)
            while (parent[parent] != parent).any():
                parent = parent[parent]
        linked = np.flatnonzero(parent != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[parent[linked]])],
                                          schema=_LINK)
    return by_key(solve)


def _verified(similarity: float):
    """Compare the candidates of one component exactly and link what is similar, as stars."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        ids = table["doc_id"].to_numpy()
        parts, sizes = [], []
        for block in blocks(table["text"].combine_chunks()):
            shingles, first = shingle_sets(block.lowered())
            parts.append(shingles)
            sizes.append(np.diff(first))
        shingles, sizes = np.concatenate(parts), np.concatenate(sizes)
        first = np.append(0, np.cumsum(sizes))
        points = group_counts(shingles, first)
        distinct, number = np.unique(shingles, return_inverse=True)
        marked = np.zeros(len(distinct), bool)
        rest = np.arange(len(ids))
        found: list[tuple[int, int]] = []
        while len(rest) > 1:
            centre, rest = rest[0], rest[1:]
            reached = [centre]
            while reached and len(rest):
                one = reached.pop()
                need = needed(sizes[rest], sizes[one], similarity)
                near = np.flatnonzero(
                    (np.minimum(sizes[rest], sizes[one]) >= need)
                    & (np.minimum(points[rest], points[one]).sum(axis=1) >= need))
                if not len(near):
                    continue
                mine = number[first[one]:first[one + 1]]
                marked[mine] = True
                other = rest[near]
                begins = np.cumsum(sizes[other]) - sizes[other]
                places = np.arange(sizes[other].sum()) + np.repeat(first[other] - begins,
                                                                  sizes[other])
                shared = np.add.reduceat(marked[number[places]], begins, dtype=np.int64)
                marked[mine] = False
                union = sizes[other] + sizes[one] - shared
                linked = shared >= similarity * union - 1e-9
                found += [(int(i), int(centre)) for i in other[linked]]
                reached += other[linked].tolist()
                rest = np.delete(rest, near[linked])
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], schema=_LINK)
    return by_key(solve)


def _meet(rows: DataFrame, solve) -> DataFrame:
    return (rows.repartition("key", "pane").sortWithinPartitions("key", "pane")
            .mapInArrow(solve, "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents that links connect share a component.

    Words are lower-cased (A-Z) and split at ASCII whitespace. ``component_id``
    is the smallest ``doc_id`` reachable by links, the document itself included.
    Null texts and texts without words have no shingles and link with nothing;
    equal texts link; an empty table gives no rows. ``docs`` needs ``doc_id`` and
    ``text``; rows without an id, or with one that came already, are left out.
    """
    docs = one_per_id(docs).select(F.col("doc_id").cast("long"),
                                   F.coalesce("text", F.lit("")).alias("text"))
    sets = saved(docs.mapInArrow(
        _features, "doc_id long, n_shingles long, content long, least array<long>, point binary"),
        "shingle-sets")
    filled = sets.where("n_shingles > 0")
    copies = filled.groupBy("n_shingles", "content").agg(F.min("doc_id").alias("first_id"))

    points = (filled.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "semi")
              .select("doc_id", "point", F.explode("least").alias("key"), F.lit(1).alias("one")))
    candidates = connected(_meet(
        in_panes(points, "key", "one", MAX_POINTS).select("key", "pane", "doc_id", "point"),
        _candidates(similarity)))

    texts = (docs.join(candidates.withColumnRenamed("node", "doc_id"), "doc_id")
             .withColumnRenamed("component", "key")
             .withColumn("weight", F.length("text") / 6))
    links = connected(_meet(
        in_panes(texts, "key", "weight", MAX_SHINGLES).select("key", "pane", "doc_id", "text"),
        _verified(similarity)))

    of_copy = (copies.join(links.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("n_shingles", "content",
                       F.coalesce("component", "first_id").alias("component_id")))
    return (sets.select("doc_id", "n_shingles", "content")
            .join(of_copy, ["n_shingles", "content"], "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))
