"""What the trained classifiers share: labelled samples, folds and calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.storage import saved

#: Most bytes of text in a labelled sample.
SAMPLE_BYTES = 1 << 27


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_bytes: int = SAMPLE_BYTES) -> pa.Table:
    """``text``, ``label`` and ``weight`` of up to ``per_class`` documents of each class.

    Only this bounded sample reaches the driver. Documents are chosen by a hash
    of their id; ``weight`` is how many documents of its class one stands for.
    Where the texts come to more than ``max_bytes``, every class gives fewer, but
    at least one; a text over a 32nd of that is passed over.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).alias("label")))
    sizes = saved(known.groupBy("label").agg(
        F.count("*").alias("n"), F.approx_count_distinct("doc_id").alias("ids")), "class-sizes")
    # Hashes are spread evenly: the lowest ones hold all wanted documents and about as many more.
    place = F.xxhash64("doc_id")
    share = F.least(F.lit(1.0), F.lit(2.0 * per_class + 100) / F.col("ids"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(place, "doc_id"))
    chosen = saved(known.join(sizes, "label")
                   .where(place.cast("double") <= share * 2.0 ** 64 - 2.0 ** 63)
                   .select("doc_id", "label", "n", rank.alias("rank"))
                   .where(F.col("rank") <= per_class), "chosen-documents")
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = saved(own.where(F.octet_length("text") <= max_bytes // 32).join(chosen, "doc_id"),
                  "chosen-texts")
    so_far = F.sum("bytes").over(Window.orderBy("rank"))
    last = (texts.groupBy("rank").agg(F.sum(F.octet_length("text")).alias("bytes"))
            .select("rank", so_far.alias("bytes")).where(F.col("bytes") <= max_bytes)
            .agg(F.coalesce(F.max("rank"), F.lit(1))).first()[0])
    rows = (texts.where(F.col("rank") <= last).select("doc_id", "text", "label", "n")
            .toArrow().sort_by("doc_id"))
    n = rows["n"].to_numpy().astype(float)
    taken = {k["values"].as_py(): k["counts"].as_py() for k in rows["label"].value_counts()}
    weight = n / np.array([taken[v] for v in rows["label"].to_pylist()] or [1.0] * len(n))
    return pa.table({"text": rows["text"].combine_chunks(), "label": rows["label"],
                     "weight": weight})


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibration(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt scaling, by Newton steps)."""
    slope, offset = 1.0, 0.0
    weight = weight / max(weight.mean(), 1e-12)
    design = np.stack([margin, np.ones_like(margin)])
    for _ in range(50):
        p = sigmoid(slope * margin + offset)
        gradient = design @ (weight * (p - label)) + 1e-2 * np.array([slope, offset])
        curve = (design * (weight * p * (1 - p))) @ design.T + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        slope, offset = slope - np.clip(step[0], -2, 2), offset - np.clip(step[1], -2, 2)
    return float(slope), float(offset)
