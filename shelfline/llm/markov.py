"""Text likelihood under a hidden Markov language model.

A text is its lower-cased words and one end mark. A hidden state moves from word
to word; each state gives out word classes, and each class its words. The most
frequent words are classes of their own, the others share a class by length and
are told apart by their counts in all training texts.

Training is Baum-Welch: every partition adds up how often it expects each state
change and each class from each state, and the sums over all partitions are the
next model. A bounded sample gives the first model; rounds over all texts follow
until their likelihood settles.

Texts of a block are cut into stretches of ``STRETCH`` words that are worked on
together. A stretch is the product of its words' state changes, and the products
follow each other in the forward recursion, so even a very long text is scored
exactly and with few array operations. All values are scaled as they go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.documents import one_per_id
from shelfline.llm.learning import labelled_sample
from shelfline.llm.storage import saved
from shelfline.llm.tokens import Block, blocks

STATES = 8
OWN_CLASS = 4000
SHAPES = 16
#: Counts of this many most frequent words travel with the model; other words are joined.
FREQUENT = 32_000
STRETCH = 64
#: Documents of the sample that training starts from, and rounds on it.
SAMPLE_DOCS = 400
SAMPLE_ROUNDS = 15
#: Rounds over all texts end when one adds less than this share to the log-likelihood.
SETTLED = 2e-3
END = -1
TINY = 1e-300


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shape of each token, an end mark after each text, and where texts begin."""
    block = block.lowered()
    begin, end, first = block.words()
    first = first + np.arange(len(first))
    token = np.full(first[-1], END, np.int64)
    shape = np.zeros(first[-1], np.int64)
    real = np.ones(first[-1], bool)
    real[first[1:] - 1] = False
    token[real] = block.span_hashes(begin, end).view(np.int64)
    shape[real] = np.minimum((end - begin) // 2, SHAPES - 1)
    return token, shape, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for block in blocks(batch["text"]):
            token, shape, _ = _tokens(block)
            token, at, n = np.unique(token, return_index=True, return_counts=True)
            found.append((token, shape[at], n))
        if not found:
            continue
        token, shape, n = (np.concatenate(x) for x in zip(*found, strict=True))
        token, at, number = np.unique(token, return_index=True, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(token), pa.array(shape[at]),
             pa.array(np.bincount(number, n).astype(np.int64))], names=["token", "shape", "n"])


@dataclass
class Vocabulary:
    """The frequent words by hash, with their counts, and the totals of each shape."""

    tokens: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # class of the frequent words that are a class of their own, else -1
    total: int
    distinct: int
    shape_mass: np.ndarray

    def look_up(self, token: np.ndarray, shape: np.ndarray) -> tuple[np.ndarray, ...]:
        """Class and count of each token; the count is -1 where it has to be joined."""
        place = np.minimum(np.searchsorted(self.tokens, token), max(len(self.tokens) - 1, 0))
        found = self.tokens[place] == token if len(self.tokens) else np.zeros(len(token), bool)
        count = np.where(found, self.counts[place], -1) if len(self.tokens) else found - 1
        own = np.where(found, self.own[place], -1) if len(self.tokens) else found - 1
        return np.where(own >= 0, own, OWN_CLASS + shape), count, own >= 0


def _vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # How often the last of the frequent words appears at least; there are few levels.
    level = F.floor(F.log2("n") * 8)
    least, held = 0, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        least, held = row["level"], held + row["count"]
        if held >= FREQUENT:
            break
    top = (counts.where(level >= least).orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow())
    token, n = top["token"].to_numpy(), top["n"].to_numpy()
    own = np.where(np.arange(len(token)) < OWN_CLASS, np.arange(len(token)), -1)
    mass = np.ones(SHAPES)  # one unseen word for each shape
    for row in counts.groupBy("shape").agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[row["shape"]] += row["mass"]
    shapes = top["shape"].to_numpy()
    np.subtract.at(mass, shapes[:OWN_CLASS], n[:OWN_CLASS] + 1)
    order = np.argsort(token)
    return Vocabulary(token[order], n[order], own[order], total[0], total[1], mass)


@dataclass
class Model:
    start: np.ndarray = field(default_factory=lambda: np.full(STATES, 1 / STATES))
    change: np.ndarray = field(default_factory=lambda: np.full(
        (STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES))
    give: np.ndarray = field(default_factory=lambda: np.random.default_rng(5).dirichlet(
        np.full(OWN_CLASS + SHAPES, 1.0), STATES).T)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Model:
        """The model that the expected counts (start, changes, classes) call for."""
        start, change, give = np.split(counts, [1, 1 + STATES])
        share = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
        return cls(share(start[0] + 0.1, 0), share(change + 0.1, 1), share(give + 1e-3, 0))


class _Stretches:
    """A block's classes laid out as stretches, those with most words first.

    At each step of a stretch the ones that still have a word are then a leading
    part of every array.
    """

    def __init__(self, model: Model, classes: np.ndarray, first: np.ndarray) -> None:
        self.model = model
        lengths = np.diff(first)
        self.per_text = -(-lengths // STRETCH)
        self.text_first = np.cumsum(self.per_text) - self.per_text
        text = np.repeat(np.arange(len(lengths)), self.per_text)
        begin = first[text] + (np.arange(len(text)) - self.text_first[text]) * STRETCH
        words = np.minimum(first[text + 1] - begin, STRETCH)
        order = np.argsort(-words, kind="stable")
        self.place = np.argsort(order)  # where each stretch of each text stands now
        self.live = [int(np.searchsorted(-words[order], -t)) for t in range(STRETCH)]
        self.classes = [classes[begin[order[:k]] + t] for t, k in enumerate(self.live)]
        self.opening = self.place[self.text_first]  # a text's first word has no change before it
        # Product of the changes of each stretch, scaled.
        product, scale = np.tile(np.eye(STATES), (len(text), 1, 1)), np.zeros(len(text))
        for t, k in enumerate(self.live):
            stepped = (product[:k].reshape(-1, STATES) @ model.change).reshape(k, STATES, STATES)
            if t == 0:
                stepped[self.opening] = product[self.opening]
            np.multiply(stepped, model.give[self.classes[t]][:, None, :], out=product[:k])
            if t % 8 == 7:
                top = product.max(axis=(1, 2)) + TINY
                product /= top[:, None, None]
                scale += np.log(top)
        self.product, self.scale = product, scale

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-likelihood of each text, and the state weights before each stretch."""
        n = len(self.per_text)
        state, log = np.tile(self.model.start, (n, 1)), np.zeros(n)
        before = np.zeros((len(self.scale), STATES))
        for i in range(int(self.per_text.max(initial=0))):
            live = np.flatnonzero(self.per_text > i)
            at = self.place[self.text_first[live] + i]
            before[at] = state[live]
            after = np.einsum("ns,nst->nt", state[live], self.product[at])
            total = after.sum(axis=1) + TINY
            state[live] = after / total[:, None]
            log[live] += np.log(total) + self.scale[at]
        return log, before

    def expected(self) -> np.ndarray:
        """Expected starts, state changes and classes per state, added over the block.

        ``likelihood`` then holds the natural log-likelihood of the block.
        """
        log, before = self.forward()
        self.likelihood = log.sum()
        n = len(self.per_text)
        state, after = np.ones((n, STATES)), np.ones((len(self.scale), STATES))
        for i in range(int(self.per_text.max(initial=0)) - 1, -1, -1):
            live = np.flatnonzero(self.per_text > i)
            at = self.place[self.text_first[live] + i]
            after[at] = state[live]
            earlier = np.einsum("nst,nt->ns", self.product[at], state[live])
            state[live] = earlier / (earlier.sum(axis=1, keepdims=True) + TINY)
        start, change = np.zeros((1, STATES)), np.zeros((STATES, STATES))
        given = [self.model.give[c] for c in self.classes]
        states, state = [], before
        for t, k in enumerate(self.live):
            moved = state[:k] @ self.model.change
            if t == 0:
                moved[self.opening] = state[self.opening]
            moved *= given[t]
            moved /= moved.sum(axis=1, keepdims=True) + TINY
            states.append(moved)
            state = moved
        seen = [np.zeros(0)] * STRETCH
        for t in range(STRETCH - 1, -1, -1):
            k = self.live[t]
            seen[t] = states[t] * after[:k]
            seen[t] /= seen[t].sum(axis=1, keepdims=True) + TINY
            ahead = given[t] * after[:k]
            back = ahead @ self.model.change.T
            previous = (states[t - 1] if t else before)[:k]
            # Pairs of states before and at this word, each pair's weights adding to one.
            norm = 1 / ((previous * back).sum(axis=1, keepdims=True) + TINY)
            if t == 0:
                start += seen[t][self.opening].sum(axis=0)
                norm[self.opening] = 0
            change += ((previous * norm).T @ ahead) * self.model.change
            after[:k] = back / (back.sum(axis=1, keepdims=True) + TINY)
        classes, seen = np.concatenate(self.classes), np.concatenate(seen)
        give = np.stack([np.bincount(classes, seen[:, s], OWN_CLASS + SHAPES)
                         for s in range(STATES)], axis=1)
        return np.concatenate([start, change, give])


def _block_counts(model: Model, vocabulary: Vocabulary, block: Block) -> tuple[np.ndarray, float]:
    token, shape, first = _tokens(block)
    stretches = _Stretches(model, vocabulary.look_up(token, shape)[0], first)
    return stretches.expected(), stretches.likelihood


def _full_round(docs: DataFrame, model: Model, vocabulary: Vocabulary) -> tuple[np.ndarray, float]:
    """Expected counts and log-likelihood of all texts under a model."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + STATES + OWN_CLASS + SHAPES, STATES))
        likelihood = 0.0
        for batch in batches:
            for block in blocks(batch["text"]):
                counts, log = _block_counts(model, vocabulary, block)
                total += counts
                likelihood += log
        values = np.append(total.ravel(), likelihood)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(values.size)), pa.array(values)],
                                         names=["cell", "value"])
    sums = (docs.select("text").mapInArrow(expect, "cell long, value double").groupBy("cell")
            .agg(F.sum("value").alias("value")).toArrow().sort_by("cell"))["value"].to_numpy()
    return sums[:-1].reshape(-1, STATES), float(sums[-1]) if len(sums) else 0.0


def _train(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    sample = labelled_sample(docs, docs.select("doc_id", F.lit(0).alias("all")), "all", SAMPLE_DOCS)
    texts = list(blocks(sample["text"].combine_chunks()))
    model = Model()
    for _ in range(SAMPLE_ROUNDS if texts else 0):
        model = Model.from_counts(sum(_block_counts(model, vocabulary, b)[0] for b in texts))
    likelihood, settled = -np.inf, not vocabulary.total
    while not settled:
        counts, reached = _full_round(docs, model, vocabulary)
        settled = reached - likelihood < SETTLED * abs(reached)
        model, likelihood = Model.from_counts(counts), reached
    return model


def _per_text(text: np.ndarray, n_texts: int, values: np.ndarray) -> np.ndarray:
    return np.bincount(text, values, n_texts)


def _score(model: Model, vocabulary: Vocabulary):
    names = ["doc_id", "n_tokens", "n_known", "count_log", "score", "tokens", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                token, shape, first = _tokens(block)
                classes, count, own = vocabulary.look_up(token, shape)
                text = np.repeat(np.arange(len(block)), np.diff(first))
                add = partial(_per_text, text, len(block))
                log_count = np.log10(np.maximum(count, 0) + 1.0)
                score = _Stretches(model, classes, first).forward()[0] / np.log(10)
                score += add(np.where(own, 0, log_count - np.log10(vocabulary.shape_mass)[shape]))
                # Rarer words: each once per text, for the join with their counts.
                rare = np.flatnonzero(count < 0)
                order = rare[np.lexsort((token[rare], text[rare]))]
                fresh = np.ones(len(order), bool)
                fresh[1:] = (token[order[1:]] != token[order[:-1]]) | (
                    text[order[1:]] != text[order[:-1]])
                begin = np.flatnonzero(fresh)
                cuts = np.searchsorted(text[order[begin]], np.arange(len(block) + 1))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(v)) for v in (
                    token[order[begin]], np.diff(np.append(begin, len(order))))]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(block.first_row, len(block)), pa.array(np.diff(first)),
                    pa.array(add(count > 0).astype(np.int64)), pa.array(add(log_count)),
                    pa.array(score), *lists], names=names)
    return run


def likelihoods(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under models learned from ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is that of single words with add-one smoothing; ``score`` that
    of the hidden Markov model. Both tables need ``doc_id`` and ``text``; null
    counts as an empty text, which is its end mark alone. Without training texts
    every token is unknown. Rows without an id, or with one that came already,
    are left out.
    """
    whole = lambda x: one_per_id(x).select(F.col("doc_id").cast("long"),
                                           F.coalesce("text", F.lit("")).alias("text"))
    docs, training = whole(docs), whole(training)
    counts = saved(training.select("text").mapInArrow(_count, "token long, shape long, n long")
                   .groupBy("token").agg(F.min("shape").alias("shape"), F.sum("n").alias("n")),
                   "word-counts")
    vocabulary = _vocabulary(counts)
    model = _train(training, vocabulary)
    scored = saved(docs.mapInArrow(
        _score(model, vocabulary),
        "doc_id long, n_tokens long, n_known long, count_log double, score double,"
        " tokens array<long>, times array<long>"), "text-scores")
    rare = (scored.select("doc_id", F.explode(F.arrays_zip("tokens", "times")).alias("x"))
            .select("doc_id", F.col("x.tokens").alias("token"), F.col("x.times").alias("times"))
            .join(counts.select("token", "n"), "token").groupBy("doc_id")
            .agg(F.sum("times").alias("rare_known"),
                 F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log")))
    known, log = (F.coalesce(c, F.lit(0)) for c in ("rare_known", "rare_log"))
    size = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("count_log") + log - F.col("n_tokens") * F.lit(size)).alias("base_score"),
        (F.col("score") + log).alias("score"))
