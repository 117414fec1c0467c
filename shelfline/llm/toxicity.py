"""Toxicity scores from a small recurrent network, trained and run in numpy.

A text is read in overlapping windows of ``WINDOW`` words. A bidirectional gated
recurrent network reads each window, attention pools its states into one
vector, and that gives the window's score; a text is as toxic as its worst
window. Each word enters as an embedding of the word itself, if it was frequent
in training, plus the mean embedding of its character n-grams, which carry over
to endings and words never seen.

Labels are given per document, not per window, so training alternates: the
current network picks the worst window of each toxic document as its example,
and the worst and some random ones of each clean document as counter-examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.llm.learning import calibration, labelled_sample, sigmoid
from shelfline.llm.tokens import ALPHANUMERIC, BLOCK_BYTES, Block, blocks

WINDOW = 16
STRIDE = 8
HIDDEN = 8
SIZE = 8
WORDS = 1 << 12
GRAMS = 1 << 14
GRAM_BYTES = 4
#: Most labelled documents of each class that the network is trained on.
PER_CLASS = 1200
ROUNDS = 4
STEPS = 30
#: A word gets an embedding of its own when this many training documents hold it.
MIN_DOCS = 5


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _parts(block: Block) -> Iterator[Block]:
    """One text in overlapping parts of about ``BLOCK_BYTES`` that together have its windows."""
    start, size = 0, BLOCK_BYTES
    while len(block.data) - start > size:
        data = block.data[start:start + size]
        begin, end, _ = Block(data, np.array([0, size])).words(ALPHANUMERIC)
        windows = (len(begin) - 1 - WINDOW) // STRIDE + 1  # without the last word, which may be cut
        if windows < 1:
            size *= 2
            continue
        stop = end[(windows - 1) * STRIDE + WINDOW - 1]
        yield Block(data[:stop], np.array([0, stop]))
        start, size = start + begin[windows * STRIDE], BLOCK_BYTES
    yield Block(block.data[start:], np.array([0, len(block.data) - start]))


class _Words:
    """The distinct words of a block, with their character n-grams, and its windows."""

    def __init__(self, block: Block) -> None:
        block = block.lowered()
        begin, end, first = block.words(ALPHANUMERIC)
        hashes = block.span_hashes(begin, end)
        self.hashes, example, self.number = np.unique(
            hashes, return_index=True, return_inverse=True)
        self.first = first
        # N-grams of the first appearance of each word; a short word is one n-gram.
        begin, length = begin[example], (end - begin)[example]
        counts = np.maximum(length - GRAM_BYTES + 1, 1)
        self.gram_first = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) - np.repeat(self.gram_first - begin, counts)
        grams = block.span_hashes(at, at + np.repeat(np.minimum(length, GRAM_BYTES), counts))
        self.grams = (grams % np.uint64(GRAMS)).astype(np.int64)
        self.gram_counts = counts

        n_words = np.diff(first)
        n_windows = np.maximum(-(-(n_words - WINDOW) // STRIDE), 0) + 1  # an empty text has one
        self.text = np.repeat(np.arange(len(block)), n_windows)
        self.window_first = np.cumsum(n_windows) - n_windows
        start = (np.arange(len(self.text)) - self.window_first[self.text]) * STRIDE
        place = start[:, None] + np.arange(WINDOW)
        # Places past the end of a text read the blank word, which comes after all others.
        number = np.append(self.number, len(self.hashes))
        self.windows = np.where(place < n_words[self.text][:, None],
                                number[np.minimum(first[self.text][:, None] + place,
                                                  len(self.number))], len(self.hashes))


class ToxicityModel:
    def __init__(self, texts: pa.Array, label: np.ndarray, weight: np.ndarray) -> None:
        random = np.random.default_rng(11)
        draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
        self.p = {"word": draw(WORDS + 1, SIZE) * 0.1, "gram": draw(GRAMS, SIZE) * 0.1,
                  "input": draw(2, SIZE, 3 * HIDDEN), "gates": draw(2, HIDDEN, 2 * HIDDEN),
                  "state": draw(2, HIDDEN, HIDDEN), "bias": np.zeros((2, 3 * HIDDEN), np.float32),
                  "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN),
                  "shift": np.zeros(1, np.float32)}
        self.known = np.zeros(0, np.uint64)
        self.scale = (1.0, 0.0)
        label = np.asarray(label, float)
        if not len(label) or label.min() == label.max():  # nothing to tell apart
            self.scale = (0.0, 20.0 * (label.mean() - 0.5) if len(label) else -10.0)
            return
        self._train([_Words(b) for b in blocks(texts)], label, np.asarray(weight, float), random)

    # -- the network ------------------------------------------------------------------

    def _inputs(self, words: _Words) -> np.ndarray:
        """Embedding of each distinct word, and a last row for the blank."""
        place = np.searchsorted(self.known, words.hashes)
        found = (np.append(self.known, np.uint64(0))[place] == words.hashes) & (
            place < len(self.known))
        self._own = np.where(found, place, WORDS)
        total = np.zeros((len(words.hashes) + 1, SIZE), np.float32)
        if len(words.hashes):
            total[:-1] = np.add.reduceat(self.p["gram"][words.grams], words.gram_first, axis=0)
            total[:-1] /= words.gram_counts[:, None]
            total[:-1] += np.where(found[:, None], self.p["word"][self._own], 0)
        return total

    def _read(self, inputs: np.ndarray, windows: np.ndarray, keep: list | None = None):
        """Score of each window; ``keep`` collects what the backward pass needs."""
        p, n = self.p, len(windows)
        states = np.zeros((WINDOW, n, 2 * HIDDEN), np.float32)
        for way in (0, 1):
            gate_input = inputs @ p["input"][way] + p["bias"][way]
            h = np.zeros((n, HIDDEN), np.float32)
            side = slice(way * HIDDEN, (way + 1) * HIDDEN)
            for t in range(WINDOW)[::1 - 2 * way]:
                x = gate_input[windows[:, t]]
                gates = _gate(x[:, :2 * HIDDEN] + h @ p["gates"][way])
                update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                fresh = np.tanh(x[:, 2 * HIDDEN:] + (reset * h) @ p["state"][way])
                if keep is not None:
                    keep.append((way, t, h, update, reset, fresh))
                h = h + update * (fresh - h)
                states[t, :, side] = h
        attention = np.exp(np.clip(states @ p["attend"], -20, 20))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        return pooled @ p["out"] + p["shift"], states, attention, pooled

    def _gradients(self, inputs, windows, label) -> tuple[dict, np.ndarray]:
        p, keep = self.p, []
        margin, states, attention, pooled = self._read(inputs, windows, keep)
        g = {k: np.zeros_like(v) for k, v in p.items() if k not in ("word", "gram")}
        error = ((sigmoid(margin) - label) / len(label)).astype(np.float32)
        g["out"], g["shift"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * p["out"]
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_score = attention * (d_weight - (attention * d_weight).sum(axis=0))
        d_states = attention[:, :, None] * d_pooled + d_score[:, :, None] * p["attend"]
        g["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_inputs = np.zeros_like(inputs)
        d_h = [0.0, 0.0]
        for way, t, h, update, reset, fresh in reversed(keep):
            d = d_states[t, :, way * HIDDEN:(way + 1) * HIDDEN] + d_h[way]
            d_fresh = d * update * (1 - fresh ** 2)
            d_reset_h = d_fresh @ p["state"][way].T
            d_gates = np.concatenate([d * (fresh - h) * update * (1 - update),
                                      d_reset_h * h * reset * (1 - reset)], axis=1)
            g["state"][way] += (reset * h).T @ d_fresh
            g["gates"][way] += h.T @ d_gates
            d_h[way] = d * (1 - update) + d_reset_h * reset + d_gates @ p["gates"][way].T
            d_x = np.concatenate([d_gates, d_fresh], axis=1)
            g["bias"][way] += d_x.sum(axis=0)
            g["input"][way] += inputs[windows[:, t]].T @ d_x
            np.add.at(d_inputs, windows[:, t], d_x @ p["input"][way].T)
        return g, d_inputs

    # -- training ---------------------------------------------------------------------

    def _first_guess(self, parts: list[_Words], label: np.ndarray) -> None:
        """Frequent words, and n-grams that lean to one class as a start for their embedding."""
        hashes, counts = np.unique(np.concatenate([
            np.unique(np.stack([w.hashes[w.number], np.repeat(np.arange(len(w.first) - 1),
                                                             np.diff(w.first)).astype(np.uint64)]),
                      axis=1)[0] for w in parts]), return_counts=True)
        frequent = hashes[counts >= MIN_DOCS]
        if len(frequent) > WORDS:
            frequent = hashes[np.argsort(-counts, kind="stable")[:WORDS]]
        self.known = np.sort(frequent)
        seen = np.ones((2, GRAMS))
        row = 0
        for w in parts:
            for d in range(len(w.first) - 1):
                own = np.unique(w.number[w.first[d]:w.first[d + 1]])
                grams = np.unique(np.concatenate(
                    [w.grams[w.gram_first[i]:w.gram_first[i] + w.gram_counts[i]] for i in own]
                    or [np.zeros(0, int)]))
                seen[int(label[row]), grams] += 1
                row += 1
        n = np.array([(label == 0).sum(), (label == 1).sum()]) + 2.0
        self.p["gram"][:, 0] = np.log((seen[1] / n[1]) / (seen[0] / n[0]))

    def _train(self, parts, label, weight, random) -> None:
        self._first_guess(parts, label)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        first = np.cumsum([0] + [len(w.first) - 1 for w in parts])
        step = 0
        for turn in range(ROUNDS):
            chosen = []
            for part, w in enumerate(parts):
                inputs = self._inputs(w)
                if turn:
                    margin = self._read(inputs, w.windows)[0]
                else:
                    margin = inputs[:, 0][w.windows].max(axis=1)
                order = np.lexsort((-margin, w.text))
                worst = order[w.window_first]
                clean = label[first[part] + w.text] == 0
                others = np.flatnonzero(clean & (random.random(len(clean)) < 0.02))
                chosen.append(np.union1d(worst, others))
            for _ in range(STEPS):
                step += 1
                part = int(random.integers(len(parts)))
                w, rows = parts[part], chosen[part]
                rows = random.choice(rows, min(len(rows), 512), replace=False)
                used, windows = np.unique(w.windows[rows], return_inverse=True)
                inputs = self._inputs(w)
                own, real = self._own, used < len(w.hashes)
                g, d_inputs = self._gradients(inputs[used], windows.reshape(len(rows), WINDOW),
                                              label[first[part] + w.text[rows]])
                g["word"], g["gram"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["gram"])
                np.add.at(g["word"], own[used[real]], d_inputs[real])
                for i, d in zip(used[real], d_inputs[real], strict=True):
                    n = w.gram_counts[i]
                    np.add.at(g["gram"], w.grams[w.gram_first[i]:w.gram_first[i] + n], d / n)
                self._step(g, moments, step)
        margin = np.concatenate([
            np.maximum.reduceat(self._read(self._inputs(w), w.windows)[0], w.window_first)
            for w in parts])
        self.scale = calibration(margin.astype(float), label, weight)

    def _step(self, gradients: dict, moments: dict, step: int) -> None:
        """One step of Adam."""
        for name, g in gradients.items():
            mean, square = moments[name]
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            self.p[name] -= (0.01 * (mean / (1 - 0.9 ** step))
                             / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)).astype(np.float32)

    # -- use --------------------------------------------------------------------------

    def score(self, block: Block) -> np.ndarray:
        """Probability that each text is toxic, from its worst window."""
        worst = np.full(len(block), -np.inf)
        for part in _parts(block) if len(block) == 1 else [block]:
            words = _Words(part)
            margin = self._read(self._inputs(words), words.windows)[0]
            worst = np.maximum(worst, np.maximum.reduceat(margin, words.window_first))
        return sigmoid(self.scale[0] * worst + self.scale[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents (``doc_id, toxic`` of 0 or 1)."""
    sample = labelled_sample(docs, labels, "toxic", per_class)
    return ToxicityModel(sample["text"].combine_chunks(), sample["label"].to_numpy(),
                         sample["weight"].to_numpy())
