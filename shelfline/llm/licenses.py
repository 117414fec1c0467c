"""Finding licence notices with a suffix automaton of their words.

One automaton holds every run of words of every notice. Reading a text through
it gives, at each word, the longest run ending there that some notice contains.
Runs of ``MIN_MATCH`` words or more are placed in the notices they come from and
chained, in order and across small gaps, into spans; a notice is found where a
chain covers most of it. Fixed phrases are found on the way: a phrase stands
wherever the current run ends with it.

Almost no word of a text is near a licence, so whole blocks are first searched
for groups of three words that some notice has, and only their surroundings are
read word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tokens import ALPHANUMERIC, Block, blocks, mix

MIN_MATCH = 3
MAX_GAP = 4
MIN_COVERED = 0.8

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices as they are commonly put into files, and the licence each stands for.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files the software to deal in the software without restriction":
        "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "you may not use this file except in compliance with the license": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "this program is free software you can redistribute it and or modify it under the terms of the"
    " gnu general public license as published by the free software foundation": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without"
    " fee is hereby granted": "isc",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


class SuffixAutomaton:
    """All runs of words of several word lists; state 0 is the empty run."""

    def __init__(self, lists: list[list[str]]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (list, place of the last word)
        for number, words in enumerate(lists):
            state = 0
            for place, word in enumerate(words):
                state = self._extend(state, word)
                self.ends[state].add((number, place))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _new(self, length: int, link: int, following: dict[str, int]) -> int:
        self.next.append(dict(following))
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: str) -> int:
        """The state for exactly the run of ``state`` and ``word``, made if it is missing."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], self.next[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def endings(self, lists: list[list[str]]) -> list[list[int]]:
        """For each state, which of these lists its run may end with, if it is long enough."""
        own = defaultdict(list)
        for number, words in enumerate(lists):
            state = 0
            for word in words:
                state = self.next[state][word]
            own[state].append(number)
        found: list[list[int]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found[state] = found[self.link[state]] + own[state]
        return found

    def read(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """State and length of the longest known run that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            else:
                length = 0
            yield state, length


class LicenseScanner:
    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]) -> None:
        lists = [p.split() for p in [*phrases, *notices]]
        self.labels = [*phrases.values(), *notices.values()]
        self.sizes = [len(x) for x in lists]
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton(lists)
        self.endings = self.automaton.endings(lists[:len(phrases)])
        groups = pa.array([" ".join(x[i:i + MIN_MATCH]) for x in lists
                           for i in range(len(x) - MIN_MATCH + 1)])
        self.groups = np.unique(np.concatenate([
            self._group_hashes(b)[0][b.words(ALPHANUMERIC)[2][:-1]] for b in blocks(groups)]))
        self.vocabulary = {w for x in lists for w in x}

    @staticmethod
    def _group_hashes(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash of each word with the next ones, across text ends too; then the words."""
        begin, end, first = block.words(ALPHANUMERIC)
        word = np.append(block.span_hashes(begin, end), np.zeros(MIN_MATCH - 1, np.uint64))
        group = np.zeros(len(begin), np.uint64)
        for i in range(MIN_MATCH):
            group = mix(group * np.uint64(31) + word[i:i + len(begin)])
        return group, begin, end, first

    def scan(self, block: Block) -> list[dict]:
        """What each text of the block holds; see :func:`scanned` for the fields."""
        block = block.lowered()
        group, begin, end, first = self._group_hashes(block)
        hits = np.flatnonzero(np.isin(group, self.groups))
        text = np.searchsorted(first, hits, "right") - 1
        near: dict[int, list[int]] = defaultdict(list)
        for row, hit in zip(text.tolist(), hits.tolist(), strict=True):
            near[row].append(hit)
        return [self._judge(self._read(block, begin, end, int(first[d]), int(first[d + 1]),
                                       near.get(d, ())), int(first[d + 1] - first[d]))
                for d in range(len(block))]

    def _read(self, block, begin, end, low, high, hits) -> list[tuple[int, int, int, int]]:
        """Runs found in one text: list, place in it, place in the text, words."""
        word = lambda i: block.data[begin[i]:end[i]].tobytes().decode("utf-8", "replace")
        found, done = [], low
        for hit in hits:
            if hit < done:
                continue
            words, stop = [], hit
            while stop < high and (w := word(stop)) in self.vocabulary:
                words.append(w)
                stop += 1
            steps = [*self.automaton.read(words), (0, 0)]
            for i, (state, length) in enumerate(steps[:-1]):
                at = hit - low + i + 1
                for number in self.endings[state]:
                    size = self.sizes[number]
                    if size <= length:
                        found.append((number, 0, at - size, size))
                if length < MIN_MATCH or steps[i + 1][1] > length:
                    continue  # too short, or it goes on
                for number, place in self.automaton.ends[state]:
                    if number >= self.n_phrases:
                        found.append((number, place + 1 - length, at - length, length))
            done = max(stop, hit + 1)
        return found

    def _judge(self, found: list[tuple[int, int, int, int]], n_words: int) -> dict:
        starts = [start for number, _, start, _ in found if number < self.n_phrases]
        base = {self.labels[number] for number, *_ in found if number < self.n_phrases}
        runs = defaultdict(list)
        for number, place, start, size in found:
            if number >= self.n_phrases:
                runs[number].append((start, place, size))
        spans = []
        for number, parts in runs.items():
            chain: list[tuple[int, int, int]] = []
            for start, place, size in [*sorted(parts), (n_words + MAX_GAP + 1, 0, 0)]:
                if chain:
                    s, p, n = chain[-1]
                    if start >= s + n and place >= p + n and start - s - n <= MAX_GAP:
                        chain.append((start, place, size))
                        continue
                    covered = sum(n for *_, n in chain) / self.sizes[number]
                    if covered >= MIN_COVERED:
                        spans.append((covered, chain[0][0], s + n, self.labels[number]))
                chain = [(start, place, size)]
        # Notices resemble each other; where spans overlap, the best covered one counts.
        best = [x for x in spans if not any(
            y[0] > x[0] and y[1] < x[2] and x[1] < y[2] for y in spans)]
        labels = base | {label for *_, label in best}
        return {
            "n_words": n_words, "n_base": len(starts), "first_word": min(starts, default=None),
            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)),
            "score": 1.0 if base else max((c for c, *_ in best), default=0.0),
            "spans": [{"label": x, "first": a, "last": b - 1} for _, a, b, x in sorted(best)]}


RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long,"
          " base_labels string, labels string, score double,"
          " spans array<struct<label: string, first: long, last: long>>")


def scanned(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
            notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Licences of every whole text.

    ``n_base, first_word, last_word, base_labels`` describe the places of the
    fixed phrases, counted in words from 0; ``labels`` adds the notices found,
    ``spans`` says where those stand, and ``score`` is the best covered share.
    Words are lower-case runs of ASCII letters and digits and of all other
    characters beyond ASCII. Null and empty texts have no words and no licence.
    """
    for text in [*phrases, *notices]:
        if not re.fullmatch(r"[a-z0-9]+( [a-z0-9]+){2,}", text):
            raise ValueError(f"a phrase needs three or more lower-case words: {text!r}")
    scanner = LicenseScanner(phrases, notices)
    kinds = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
        ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
        ("labels", pa.string()), ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()),
                                      ("last", pa.int64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for block in blocks(batch["text"]):
                rows = scanner.scan(block)
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": i, **row} for i, row in zip(
                        ids[block.first_row:], rows, strict=False)], schema=kinds)

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, RESULT))
