from __future__ import annotations

import math
from collections import Counter

import numpy as np

from shelfline.llm import markov


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_base_score_same_as_counting(documents):
    rows = [(1, "The cat sat"), (2, "the the dog"), (3, None), (4, ""), (5, "a new cat"),
            (6, "the " * 500)]
    training = [r for r in rows if r[0] != 5]
    counts = Counter(t for _, text in training for t in tokens(text))
    total = sum(counts.values())
    got = {r.doc_id: r for r in markov.likelihoods(documents(rows), documents(training)).collect()}
    assert set(got) == {r[0] for r in rows}
    for i, text in rows:
        own = tokens(text)
        assert got[i].n_tokens == len(own)
        assert got[i].n_known == sum(counts[t] > 0 for t in own)
        assert got[i].train_tokens == total
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0


def test_without_training_texts(documents):
    got = markov.likelihoods(documents([(1, "a b")]), documents([])).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0)]
    assert markov.likelihoods(documents([]), documents([(1, "a b")])).collect() == []


def test_stretches_follow_the_plain_forward_recursion():
    rng = np.random.default_rng(0)
    model = markov.Model(start=rng.dirichlet(np.ones(markov.STATES)),
                         change=rng.dirichlet(np.ones(markov.STATES), markov.STATES))
    lengths = [1, 63, 64, 65, 700]
    first = np.cumsum([0, *lengths])
    classes = rng.integers(0, 50, first[-1])
    stretches = markov._Stretches(model, classes, first)
    log, _ = stretches.forward()
    counts = np.zeros((1 + markov.STATES + 50, markov.STATES))
    for d, (low, high) in enumerate(zip(first[:-1], first[1:], strict=True)):
        ahead, back, total = [], [np.ones(markov.STATES)], 0.0
        state = model.start
        for i in range(low, high):
            state = (state if i == low else state @ model.change) * model.give[classes[i]]
            total += np.log(state.sum())
            state = state / state.sum()
            ahead.append(state)
        assert np.isclose(total, log[d])
        for i in range(high - 1, low, -1):
            b = model.change @ (model.give[classes[i]] * back[0])
            back.insert(0, b / b.sum())
        for i in range(low, high):
            seen = ahead[i - low] * back[i - low]
            counts[1 + markov.STATES + classes[i]] += seen / seen.sum()
            if i == low:
                counts[0] += seen / seen.sum()
            else:
                pair = (ahead[i - low - 1][:, None] * model.change
                        * (model.give[classes[i]] * back[i - low])[None])
                counts[1:1 + markov.STATES] += pair / pair.sum()
    assert np.allclose(stretches.expected()[:len(counts)], counts)


def test_training_goes_on_until_the_likelihood_settles(documents, monkeypatch):
    # Two kinds of texts, so that there are hidden states to find.
    rows = [(i, " ".join(("a b c" if i % 2 else "x y z").split()[(i + k) % 3] for k in range(30)))
            for i in range(60)]
    reached, full_round = [], markov._full_round

    def recorded(*given):
        counts, likelihood = full_round(*given)
        reached.append(likelihood)
        return counts, likelihood

    monkeypatch.setattr(markov, "_full_round", recorded)
    monkeypatch.setattr(markov, "SAMPLE_ROUNDS", 1)
    markov.likelihoods(documents(rows), documents(rows))
    gains = [(b - a) / abs(b) for a, b in zip(reached, reached[1:], strict=False)]
    assert len(gains) > 1 and gains[-1] < markov.SETTLED
    assert all(g >= markov.SETTLED for g in gains[:-1])
