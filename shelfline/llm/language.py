"""Language identification with Bloom filters that answer for all languages at once.

The filters of all languages are stored bit-sliced: one table whose entries are
bitmasks, one bit per language. Looking up an n-gram's entries and combining
them with AND gives every language that contains it. The hits per language are
corrected for the share of hits that each filter gives by mistake, and the
language with most true hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.learning import labelled_sample
from shelfline.llm.tokens import Block, blocks

GRAM_BYTES = 5
SLOTS = 1 << 20
PROBES = 2
#: Most documents of each language that the filters are filled from.
PER_LANGUAGE = 800
#: An n-gram counts for a language when it makes up this share of its n-grams.
MIN_SHARE = 2e-5
UNKNOWN = "und"


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams inside each text and the text each belongs to."""
    text = np.repeat(np.arange(len(block)), np.diff(block.bounds))
    grams = block.gram_hashes(GRAM_BYTES)
    inside = text[:len(grams)] == text[len(text) - len(grams):]
    return grams[inside], text[:len(grams)][inside]


class LanguageFilters:
    def __init__(self, texts: pa.Array, langs: list[str]) -> None:
        self.names = sorted(set(langs))
        self.table = np.zeros((-(-len(self.names) // 64), SLOTS), np.uint64)
        langs = np.array([self.names.index(x) for x in langs], int)
        found: list[list[np.ndarray]] = [[] for _ in self.names]
        for block in blocks(texts):
            grams, text = _grams(block.lowered())
            lang = langs[block.first_row + text]
            for i in np.unique(lang):
                found[i].append(grams[lang == i])
        self.mistakes = np.zeros(len(self.names))
        for i, parts in enumerate(found):
            if not parts:
                continue
            grams, counts = np.unique(np.concatenate(parts), return_counts=True)
            grams = grams[counts >= max(1, MIN_SHARE * counts.sum())]
            word, bit = self.table[i // 64], np.uint64(1 << (i % 64))
            for slot in self._slots(grams):
                word[slot] |= bit
            self.mistakes[i] = (np.count_nonzero(word & bit) / SLOTS) ** PROBES

    @staticmethod
    def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
        for probe in range(PROBES):
            yield ((grams >> np.uint64(20 * probe)) % np.uint64(SLOTS)).astype(np.int64)

    def predict(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language of each text, and its share of all true hits."""
        grams, text = _grams(block.lowered())
        total = np.bincount(text, minlength=len(block)).astype(float)
        masks = None
        for slot in self._slots(grams):
            found = self.table[:, slot]
            masks = found if masks is None else masks & found
        hits = np.stack([np.bincount(
            text[(masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1) > 0], minlength=len(block))
            for i in range(len(self.names))], axis=1)
        true = np.maximum((hits - total[:, None] * self.mistakes) / (1 - self.mistakes), 0)
        best = true.argmax(axis=1)
        return best, true.max(axis=1) / np.maximum(true.sum(axis=1), 1e-9)


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageFilters:
    """Fill the filters from documents with a known ``lang``, a bounded number of each."""
    sample = labelled_sample(docs, docs, "lang", per_language)
    return LanguageFilters(sample["text"].combine_chunks(), sample["label"].to_pylist())


def identified(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything when no language could be learned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch["letters"].to_numpy(zero_copy_only=False)
            for block in blocks(batch["text"]):
                rows = slice(block.first_row, block.first_row + len(block))
                if filters.names:
                    best, share = filters.predict(block)
                    names = np.array(filters.names, object)[best]
                    known = letters[rows]
                else:
                    names, share = np.full(len(block), UNKNOWN, object), np.zeros(len(block))
                    known = np.zeros(len(block), bool)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first_row, len(block)),
                     pa.array(np.where(known, names, UNKNOWN), pa.string()),
                     pa.array(np.where(known, share, 0.0))],
                    names=["doc_id", "lang_pred", "score"])

    text = F.coalesce("text", F.lit(""))
    return (docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                        text.rlike(r"\p{L}").alias("letters"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))
