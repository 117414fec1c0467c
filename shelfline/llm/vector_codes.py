"""Compress vectors into a few bytes: each part is named by the nearest entry of a codebook.

Vectors are cut into equal parts, and every part position has its own codebook,
fitted by repeatedly assigning all parts and averaging them. The nearest entry
is found by Orchard's search: each entry knows the others by distance from it,
so a search walks the list of its best entry so far, jumps to the list of any
closer one, and stops where the triangle inequality rules out the rest.

Components are whole numbers (``SCALE`` steps to one), so sums and distances are
exact and a fit gives the same codebooks however Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Components beyond this many steps count as this, so that distances stay below 2^63.
LARGEST = 1 << 24


class Codebook:
    """The entries of one part position, each with all entries in order of distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        lengths = (entries * entries).sum(axis=1)
        between = lengths[:, None] + lengths - 2 * entries @ entries.T
        self.order = np.argsort(between, axis=1, kind="stable")
        # The last column ends every list: nothing is that far.
        self.between = np.pad(np.take_along_axis(between, self.order, axis=1),
                              ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the lower of equals, and its squared distance."""
        best, place = np.zeros((2, len(points)), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[:, 0] = True
        live = np.arange(len(points))
        while True:
            # An entry closer than the best lies within twice the best's distance of it.
            live = live[self.between[best[live], place[live]] <= 4 * distance[live]]
            if not len(live):
                return best, distance
            entry = self.order[best[live], place[live]]
            place[live] += 1
            new = ~visited[live, entry]
            row, entry = live[new], entry[new]
            visited[row, entry] = True
            found = ((points[row] - self.entries[entry]) ** 2).sum(axis=1)
            closer = (found < distance[row]) | (found == distance[row]) & (entry < best[row])
            row = row[closer]
            best[row], distance[row], place[row] = entry[closer], found[closer], 0


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` can be coded.

    Null vectors, those with a null or non-finite component, and those of
    another length than the vector with the smallest ``vec_id`` are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull() & finite)
    first = whole.select(F.min(F.struct(
        F.col("vec_id").isNull(), "vec_id", F.size("embedding").alias("size")))["size"]).first()
    return whole.where(F.size("embedding") == (first[0] or 0))


def _points(embedding: pa.Array) -> np.ndarray:
    """Whole-number vectors as an array (vector, part, component); zeros fill up the last part."""
    values = embedding.flatten().to_numpy(zero_copy_only=False).astype(float)
    steps = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    size = len(values) // max(len(embedding), 1)
    width = -(-size // PARTS)
    steps = np.pad(steps.reshape(len(embedding), size), ((0, 0), (0, width * PARTS - size)))
    return steps.reshape(len(embedding), PARTS, width)


def _sums(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Number and sum of the parts nearest to each entry, one row of each entry from a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for batch in batches:
            points = _points(batch["embedding"])
            for part, book in enumerate(books):
                entry, _ = book.nearest(points[:, part])
                counts[part] += np.bincount(entry, minlength=len(book.entries))
                np.add.at(sums[part], entry, points[:, part])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"])

    partial = vectors.select("embedding").mapInArrow(
        run, "part long, entry long, n long, sums array<long>")
    return partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[
        F.sum(F.get("sums", F.lit(i))) for i in range(codebooks.shape[2])]).alias("sums"))


def train(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of ``usable`` vectors, as whole numbers (part, entry, component).

    The vectors with the smallest ids are the first entries; then all vectors
    take part in every round. Only one row for each entry reaches the driver.
    Fewer than ``ENTRIES`` vectors make a smaller codebook, none an empty one.
    """
    first = (vectors.select("vec_id", "embedding")
             .orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).toArrow())
    codebooks = _points(first["embedding"].combine_chunks()).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        for row in _sums(vectors, codebooks).collect():
            codebooks[row.part, row.entry] = np.array(row.sums) // row.n
    return codebooks


def coded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of ``usable`` vectors.

    ``code`` holds one byte for each part, the number of its nearest entry;
    ``error`` is the squared distance between the vector and the entries named.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        for batch in batches:
            if not len(batch):
                continue
            points = _points(batch["embedding"])
            entries, errors = zip(*[book.nearest(points[:, part])
                                    for part, book in enumerate(books)], strict=True)
            codes = np.stack(entries, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes() for c in codes]),
                 pa.array(sum(errors))], names=["vec_id", "label", "code", "error"])

    columns = vectors.select("vec_id", "label", "embedding")
    kinds = dict(columns.dtypes)
    return columns.mapInArrow(
        run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def restored(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id`` and the ``embedding`` that each code stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, PARTS)
            parts = [entries[names[:, part]] for part, entries in enumerate(codebooks)]
            # Components were rounded down, so the middle of a step is closest to them.
            vectors = (np.concatenate(parts, axis=1) + 0.5) / SCALE
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(list(vectors), pa.list_(pa.float64()))],
                names=["vec_id", "embedding"])

    columns = codes.select("vec_id", "code")
    return columns.mapInArrow(run, f"vec_id {dict(columns.dtypes)['vec_id']}, embedding array<double>")
