"""A linear quality classifier on n-gram indicators (naive Bayes support vectors).

Features are the n-grams a text contains, not how often: groups of three
characters, and one to three neighbouring word shapes (first and last
character class, length, and whether the word repeats the one before it).
Shapes let the model see tables, symbol runs and stuttering in any language.

Each indicator is scaled by the logarithm of how much likelier it is in good
texts than in bad ones; a linear hinge-loss model is then fitted to the scaled,
length-normalised indicators by dual coordinate descent (Wang and Manning 2012;
Hsieh et al. 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.learning import calibration, labelled_sample, sigmoid
from shelfline.llm.tokens import Block, blocks, mix

FEATURES = 1 << 15
#: Texts whose features are looked up at a time.
TEXTS = 1 << 10
#: Most labelled documents of each class that the model is fitted on.
PER_CLASS = 2500
ROUNDS = 20
COST = 1.0

# Character classes: other, digit, capital, small letter, non-ASCII, closing punctuation.
_CLASS = np.zeros(256, np.uint64)
for _number, _characters in ((1, range(48, 58)), (2, range(65, 91)), (3, range(97, 123)),
                             (4, range(128, 256)), (5, b".,;:!?")):
    _CLASS[list(_characters)] = _number


def indicators(block: Block) -> np.ndarray:
    """Which features each text of the block has, one row per text."""
    found = np.zeros((len(block), FEATURES), bool)
    text = np.repeat(np.arange(len(block)), np.diff(block.bounds))
    if not len(text):
        return found

    def mark(rows: np.ndarray, hashes: np.ndarray) -> None:
        found[rows, (hashes % np.uint64(FEATURES)).astype(np.int64)] = True

    grams = block.gram_hashes(3)
    inside = text[:len(grams)] == text[len(text) - len(grams):]
    mark(text[:len(grams)][inside], grams[inside])

    begin, end, first = block.words()
    if not len(begin):
        return found
    row = np.repeat(np.arange(len(block)), np.diff(first))
    word = block.span_hashes(begin, end)
    again = np.zeros(len(word), np.uint64)
    again[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
    shape = (((_CLASS[block.data[begin]] * np.uint64(8) + _CLASS[block.data[end - 1]])
              * np.uint64(8) + np.minimum((end - begin) // 3, 7).astype(np.uint64))
             * np.uint64(2) + again + np.uint64(1))
    value = np.zeros(len(shape), np.uint64)
    for size in range(1, 4):
        n = len(shape) - size + 1
        if n <= 0:
            break
        value = value[:n] * np.uint64(1031) + shape[size - 1:]
        whole = row[:n] == row[size - 1:]
        mark(row[:n][whole], mix(value[whole]))
    return found


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray,
                            cost: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the hinge-loss model for sparse rows (feature numbers, values)."""
    weights = np.zeros(FEATURES)
    alpha = np.zeros(len(rows))
    norms = [float(v @ v) for _, v in rows]
    random = np.random.default_rng(7)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            at, values = rows[i]
            if not norms[i]:
                continue
            gradient = sign[i] * (weights[at] @ values) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * sign[i] * values
                alpha[i] = new
    return weights


class QualityModel:
    """Weights on indicators; ``score`` is the probability that a text is good."""

    def __init__(self, texts: pa.Array, label: np.ndarray, weight: np.ndarray) -> None:
        found = [np.flatnonzero(x) for b in blocks(texts, most=TEXTS) for x in indicators(b)]
        label = np.asarray(label, float)
        if not len(label) or label.min() == label.max():  # nothing to tell apart
            self.ratio, self.weights = np.zeros(FEATURES), np.zeros(FEATURES)
            self.scale = (0.0, 20.0 * (label.mean() - 0.5) if len(label) else 0.0)
            return
        counts = [1 + np.bincount(np.concatenate([f for f, y in zip(found, label, strict=True)
                                                  if y == side]), minlength=FEATURES)
                  for side in (0, 1)]
        self.ratio = (np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum()))
        rows = [(f, self.ratio[f] / max(np.linalg.norm(self.ratio[f]), 1e-9)) for f in found]
        self.weights = dual_coordinate_descent(
            rows, np.where(label > 0, 1.0, -1.0), COST * np.ones(len(rows)))
        margin = np.array([self.weights[f] @ v for f, v in rows])
        self.scale = calibration(margin, label, np.asarray(weight, float))

    def score(self, block: Block) -> np.ndarray:
        text, feature = np.divmod(np.flatnonzero(indicators(block)), FEATURES)
        add = lambda values: np.bincount(text, values[feature], len(block))
        margin = add(self.ratio * self.weights) / np.maximum(np.sqrt(add(self.ratio ** 2)), 1e-6)
        return sigmoid(self.scale[0] * margin + self.scale[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Fit on a bounded sample of the labelled documents (``doc_id, quality`` of 0 or 1)."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    return QualityModel(sample["text"].combine_chunks(), sample["label"].to_numpy(),
                        sample["weight"].to_numpy())


def score_blocks(model):
    """Score Arrow batches of ``doc_id, text`` with any model that scores blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], most=TEXTS):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first_row, len(block)),
                     pa.array(model.score(block), pa.float64())], names=["doc_id", "score"])
    return run


def scored(docs: DataFrame, model) -> DataFrame:
    """``doc_id, score`` of every whole text; null counts as an empty text."""
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(score_blocks(model), "doc_id long, score double"))
