"""Finding benchmark items in training texts by BM25 search with early pruning.

The benchmark's items are indexed once: for every word, the items that hold it
and the word's BM25 weight in each, as a share of the item's own total. Every
passage of every text is then a query, and its score for an item is the share of
the item that it covers. All items above a threshold are wanted, not a top list.

Most passages are dismissed without looking at any item, in the manner of
block-max WAND: the largest share a word has in any item bounds what it can add,
and the same per block of items decides which blocks to open. What remains is
verified: the passage must hold the item's question and its answer, not just
their words. Either most word triples of both are found, or the answer follows the
question with few words changed, added or left out. The threshold of an item is low
enough that its two weightiest words may be among the changed ones.

Scripts without spaces between words, such as Chinese, Japanese and Thai, go by
character: each counts as a word.

The index has a size limit; larger benchmarks are searched in several parts. How
rare a word is and how long items are is counted over the whole benchmark, so the
number of parts changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.storage import saved
from shelfline.llm.tokens import Block, blocks, mix

#: Passages start every ``STRIDE`` words. Longer items are covered in pieces of a stride.
PASSAGE = 128
STRIDE = 64
THRESHOLD = 0.6
OVERLAP = 0.6
ANSWER_SHARE = 1 / 3
ITEM_BLOCK = 16
MAX_ITEMS = 20_000
#: Words of an item that may be changed, and the least words of an item for that.
CHANGED = 2
MIN_CHANGED = 6
#: Passages that are aligned with items at a time.
ALIGNED = 4096
#: Index entries that are held against passages at a time.
ENTRIES = 1 << 21
K1, B = 1.2, 0.75


def _expand(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of the given rows of a grouped table, and whose each is."""
    counts = first[rows + 1] - first[rows]
    whose = np.repeat(np.arange(len(rows)), counts)
    return first[rows][whose] + np.arange(len(whose)) - (np.cumsum(counts) - counts)[whose], whose


def _triples(word: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words, three by three; a shorter text is one group."""
    if len(word) < 3:
        word = np.append(word, np.zeros(3 - len(word), np.uint64))
    return np.unique(mix(word[:-2] * np.uint64(3) + mix(word[1:-1] * np.uint64(5)
                                                        + mix(word[2:]))))


def _pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and word hashes of each piece of the items; those over a stride have several."""
    for block in blocks(texts):
        block = block.lowered()
        begin, end, first = block.terms()
        hashes = block.span_hashes(begin, end)
        for d in range(len(block)):
            own = hashes[first[d]:first[d + 1]]
            for piece in np.array_split(own, -(-len(own) // STRIDE)) if len(own) else ():
                yield block.first_row + d, piece


class WordCounts(NamedTuple):
    """The whole benchmark's pieces and their mean length, and how many hold each indexed word."""

    pieces: int
    mean_size: float
    held: np.ndarray


class ItemIndex:
    """Postings of the items' pieces, with upper bounds per word and per block of pieces."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, counts: WordCounts | None = None) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        item, words, answers = [], [], []
        for row, piece in _pieces(texts):
            answer = max(3, int(len(piece) * ANSWER_SHARE))
            item.append(ids[row])
            words.append(piece)
            answers.append(answer)
            self.parts.append((_triples(piece[:-answer] if len(piece) >= answer + 3 else piece),
                               _triples(piece[-answer:])))
        self.items = np.array(item, np.int64)
        n = len(words)
        sizes = np.array([len(w) for w in words], float)
        piece = np.repeat(np.arange(n), sizes.astype(int))
        word = np.concatenate(words) if n else np.zeros(0, np.uint64)
        self.words, word = np.unique(word, return_inverse=True)
        self.size, self.answer = sizes.astype(int), np.array(answers, int)
        self.text = np.full((n, int(self.size.max(initial=0))), -1)
        self.text[np.arange(self.text.shape[1]) < self.size[:, None]] = word
        pairs, times = np.unique(word * max(n, 1) + piece, return_counts=True)
        word, self.piece = pairs // max(n, 1), pairs % max(n, 1)
        self.first = np.searchsorted(word, np.arange(len(self.words) + 1))
        counts = counts or WordCounts(n, sizes.mean() if n else 1.0, np.diff(self.first))
        rarity = np.log(1 + (counts.pieces - counts.held + 0.5) / (counts.held + 0.5))[word]
        weight = rarity * times * (K1 + 1) / (
            times + K1 * (1 - B + B * sizes[self.piece] / max(counts.mean_size, 1)))
        total = np.bincount(self.piece, weight, n)
        self.share = weight / total[self.piece]
        # What a passage must cover, and each word's part of that.
        heaviest = np.lexsort((-self.share, self.piece))
        rank = np.arange(len(heaviest)) - np.searchsorted(self.piece[heaviest], self.piece[heaviest])
        spare = np.where(self.size < MIN_CHANGED, 0, np.minimum(
            CHANGED, (self.answer * (1 - OVERLAP) + 1e-9).astype(int)))
        lost = np.where(rank < spare[self.piece[heaviest]], self.share[heaviest], 0)
        self.needed = np.minimum(THRESHOLD, 1 - np.bincount(self.piece[heaviest], lost, n)) - 1e-9
        part = self.share / self.needed[self.piece]
        self.bound = np.maximum.reduceat(part, self.first[:-1]) if n else part
        # The same per block of pieces: the largest share of the word in the block.
        block_of = self.piece // ITEM_BLOCK
        fresh = np.ones(len(word), bool)
        fresh[1:] = (word[1:] != word[:-1]) | (block_of[1:] != block_of[:-1])
        at = np.flatnonzero(fresh)
        self.block, self.block_first = block_of[at], np.searchsorted(word[at],
                                                                    np.arange(len(self.words) + 1))
        self.block_bound = np.maximum.reduceat(part, at) if n else part

    def _aligned(self, piece: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares of question and answer that stand in passages in order, one after the other.

        These are edit distances to the best stretch of the passage. The answer
        may begin wherever enough of the question has ended.
        """
        size, asked = self.size[piece], self.size[piece] - self.answer[piece]
        at = np.arange(passage.shape[1] + 1, dtype=np.int16)
        cost = np.zeros((len(piece), len(at)), np.int16)
        question = np.zeros(len(piece))
        for i in range(int(size.max(initial=0))):
            turn = np.flatnonzero(asked == i)
            question[turn] = 1 - cost[turn].min(axis=1) / asked[turn]
            ended = cost[turn] <= (1 - OVERLAP) * asked[turn, None] + 1e-9
            cost[turn] = np.where(ended, 0, PASSAGE)
            live = np.flatnonzero(size > i)
            old = cost[live]
            new = old + np.int16(1)
            other = passage[live] != self.text[piece[live], i][:, None]
            np.minimum(new[:, 1:], old[:, :-1] + other, out=new[:, 1:])
            cost[live] = np.minimum.accumulate(new - at, axis=1) + at
        answer = np.maximum(0, 1 - cost.min(axis=1) / self.answer[piece])
        return question, answer

    def _covered(self, passage: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Passage, piece of an item, and score, where a passage covers enough of the piece."""
        n_blocks = -(-len(self.items) // ITEM_BLOCK)
        at, whose = _expand(self.block_first, word)
        cell, cells = np.unique(passage[whose] * n_blocks + self.block[at], return_inverse=True)
        opened = cell[np.bincount(cells, self.block_bound[at], len(cell)) >= 1]

        at, whose = _expand(self.first, word)
        inside = np.isin(passage[whose] * n_blocks + self.piece[at] // ITEM_BLOCK, opened)
        at, whose = at[inside], whose[inside]
        pair, pairs = np.unique(passage[whose] * len(self.items) + self.piece[at],
                                return_inverse=True)
        score = np.bincount(pairs, self.share[at], len(pair))
        hit = np.flatnonzero(score >= self.needed[pair % len(self.items)])
        return (*np.divmod(pair[hit], len(self.items)), score[hit])

    def search(self, block: Block) -> Iterator[tuple[int, int, float, float, float, int]]:
        """Text, item, score, shares of question and answer found, first word of the passage."""
        block = block.lowered()
        begin, end, first = block.terms()
        if not len(begin) or not len(self.words):
            return
        hashes = block.span_hashes(begin, end)
        number = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = np.flatnonzero(self.words[number] == hashes)
        text = np.searchsorted(first, known, "right") - 1
        # Each word is in the passage that starts in its own stride and in the one before.
        stride = (known - first[text]) // STRIDE
        per_text = -(-np.diff(first) // STRIDE)
        offset = np.cumsum(per_text) - per_text
        passage = np.concatenate([offset[text] + stride, (offset[text] + stride - 1)[stride > 0]])
        word = np.concatenate([number[known], number[known][stride > 0]])
        pairs = np.unique(passage * len(self.words) + word)
        passage, word = pairs // len(self.words), pairs % len(self.words)
        bound = np.bincount(passage, self.bound[word], int(per_text.sum()))
        live = bound[passage] >= 1
        passage, word = passage[live], word[live]

        if not len(passage):
            return
        # Passages are taken some at a time, so memory does not grow with the benchmark.
        begins = np.flatnonzero(np.diff(passage, prepend=-1))
        turn = np.cumsum(np.diff(self.first)[word])[begins] // ENTRIES
        cuts = begins[1:][np.diff(turn) > 0]
        where, piece, score = (np.concatenate(x) for x in zip(*[
            self._covered(*some) for some in zip(np.split(passage, cuts), np.split(word, cuts),
                                                 strict=True)], strict=True))
        row = np.searchsorted(offset, where, "right") - 1
        start = first[row] + (where - offset[row]) * STRIDE
        stop = np.minimum(start + PASSAGE, first[row + 1])
        shares = np.zeros((len(where), 2))
        for i in range(len(where)):
            triples = _triples(hashes[start[i]:stop[i]])
            shares[i] = [np.isin(p, triples).mean() for p in self.parts[piece[i]]]
        number = np.where(self.words[number] == hashes, number, -1)
        unsure = np.flatnonzero((shares.min(axis=1) < OVERLAP) & (self.size[piece] >= MIN_CHANGED))
        for some in np.split(unsure, range(ALIGNED, len(unsure), ALIGNED)):
            place = start[some, None] + np.arange(PASSAGE)
            passages = np.where(place < stop[some, None],
                                number[np.minimum(place, len(number) - 1)], -1)
            shares[some] = np.maximum(shares[some], np.stack(
                self._aligned(piece[some], passages), axis=1))
        for i in np.flatnonzero(shares.min(axis=1) >= OVERLAP - 1e-9):
            yield (int(row[i]), int(self.items[piece[i]]), float(min(score[i], 1.0)),
                   float(shares[i, 0]), float(shares[i, 1]), int(start[i] - first[row[i]]))


def _words_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's distinct words, and its size in a row without a word."""
    for batch in batches:
        part = batch["part"].to_numpy()
        for row, piece in _pieces(batch["text"]):
            word = np.unique(piece).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(word) + 1, part[row])),
                 pa.concat_arrays([pa.array(word), pa.nulls(1, pa.int64())]),
                 pa.array(np.append(np.zeros(len(word), np.int64), len(piece)))],
                names=["part", "word", "size"])


def _part_counts(items: DataFrame) -> Callable[[int], WordCounts]:
    """Word counts of the whole benchmark, for the words of any of its parts."""
    own = saved(items.mapInArrow(_words_of_parts, "part long, word long, size long")
                .groupBy("part", "word").agg(F.count("*").alias("n"), F.sum("size").alias("size")),
                "benchmark-words")
    pieces, size = own.where("word is null").agg(F.sum("n"), F.sum("size")).first()
    words = own.where("word is not null")
    held = saved(words.select("part", "word").join(
        words.groupBy("word").agg(F.sum("n").alias("held")), "word"), "benchmark-word-counts")

    def of_part(part: int) -> WordCounts:
        found = held.where(F.col("part") == part).select("word", "held").toArrow()
        order = np.argsort(found["word"].to_numpy().view(np.uint64))
        return WordCounts(pieces or 0, (size or 0) / (pieces or 1), found["held"].to_numpy()[order])
    return of_part


def leaks(docs: DataFrame, items: DataFrame, max_items: int = MAX_ITEMS) -> DataFrame:
    """Benchmark items found in texts: one row per ``doc_id`` and ``item_id``.

    ``score`` is the BM25 share of the item that the best passage covers,
    ``question_share`` and ``answer_share`` how much of either part it repeats,
    and ``first_word`` where the passage starts. ``items`` needs ``item_id`` and
    ``text``, whose last third is taken as the answer. Null and empty texts and
    items under three words match nothing, nor do texts without an id; repeated items
    are each reported.
    """
    kinds = [("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
             ("question_share", pa.float64()), ("answer_share", pa.float64()),
             ("first_word", pa.int64())]

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy(zero_copy_only=False)
                for block in blocks(batch["text"]):
                    rows = [(int(ids[block.first_row + d]), *rest)
                            for d, *rest in index.search(block)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, (_, t) in zip(
                            zip(*rows, strict=True) if rows else [[]] * len(kinds), kinds,
                            strict=True)], names=[n for n, _ in kinds])
        return run

    docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), "text")
    parts = max(1, -(-items.count() // max_items))
    # Bounded by max_items on average; the hash deals them out evenly.
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).cast("long"))
    counts = _part_counts(items) if parts > 1 else lambda part: None  # one part counts its own
    found = None
    for part in range(parts):
        own = items.where(F.col("part") == part).toArrow()
        index = ItemIndex(own["item_id"].to_numpy(), own["text"].combine_chunks(), counts(part))
        here = docs.mapInArrow(search(index), ", ".join(
            f"{n} {'double' if t == pa.float64() else 'long'}" for n, t in kinds))
        found = here if found is None else found.unionByName(here)
    best = F.max(F.struct("score", "question_share", "answer_share",
                          (-F.col("first_word")).alias("place"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", "best.question_share", "best.answer_share",
        (-F.col("best.place")).alias("first_word"))
