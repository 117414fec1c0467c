"""The trained models on held-out texts; all texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from shelfline.llm import language, quality_model, toxicity
from shelfline.llm.learning import labelled_sample
from shelfline.llm.tokens import blocks

SYLLABLES = {"xx": ["ba", "do", "ri", "en"], "yy": ["zu", "pf", "ge", "ich"]}


def prose(rng, lang="xx", n=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def labelled(spark, name, make):
    rng = random.Random(6)
    rows = [(i, make(rng, i % 2), i % 2) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2]) for r in rows], f"doc_id long, {name} int")


def accuracy(docs, labels, name, model):
    rows = quality_model.scored(docs, model).join(labels, "doc_id", "left").collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 for r in rows)
    known = [r for r in rows if r[name] is not None and r.doc_id >= 160]
    return sum((r.score >= 0.5) == bool(r[name]) for r in known) / len(known)


def test_quality_of_held_out_texts(spark):
    docs, labels = labelled(spark, "quality", lambda rng, good: prose(rng) if good else
                            " ".join(w + "***" for w in prose(rng).split()))
    model = quality_model.train(docs, labels.where("doc_id < 160"))
    assert accuracy(docs, labels, "quality", model) >= 0.95


def test_toxicity_of_held_out_texts(spark):
    def text(rng, toxic):
        words = prose(rng).split()
        if toxic:  # an invented insult with changing endings
            words.insert(rng.randrange(60), "grumpfk" + rng.choice(["a", "en", "ito", "s"]))
        return " ".join(words)
    docs, labels = labelled(spark, "toxic", text)
    model = toxicity.train(docs, labels.where("doc_id < 160"))
    assert accuracy(docs, labels, "toxic", model) >= 0.9


def test_models_without_labels(spark):
    docs, labels = labelled(spark, "quality", lambda rng, _: prose(rng))
    model = quality_model.train(docs, labels.where("false"))
    assert quality_model.scored(docs, model).count() == docs.count()
    model = toxicity.train(docs, labels.where("false").withColumnRenamed("quality", "toxic"))
    assert quality_model.scored(docs, model).count() == docs.count()


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, lang), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    extra = [(900, None, "xx"), (901, "12 34 !", "yy"), (902, "", None)]
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame(rows + extra, schema)
    got = {r.doc_id: r.lang_pred for r in language.identified(
        docs, language.train(docs.where("doc_id < 80"))).collect()}
    assert got == {i: lang for i, _, lang in rows} | {900: "und", 901: "und", 902: "und"}
    nothing = language.identified(docs, language.train(docs.where("false"))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def peak_of(work):
    tracemalloc.start()
    result = work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return result, peak


def test_sample_is_bounded_in_rows_and_bytes(spark, documents):
    docs = documents([(i, "x" * (100 if i else 50_000)) for i in range(3000)] + [(None, "y")])
    labels = spark.range(3000).selectExpr("id doc_id", "if(id % 10 = 0, 'rare', 'usual') kind")
    whole = labelled_sample(docs, labels, "kind", 200)
    assert sorted(whole["label"].to_pylist()) == ["rare"] * 200 + ["usual"] * 200
    assert np.isclose(sum(whole["weight"].to_pylist()), 3000)
    small = labelled_sample(docs, labels, "kind", 200, max_bytes=20_000)
    # A hundred of each, but for the long one.
    assert sorted(small["label"].to_pylist()) == ["rare"] * 99 + ["usual"] * 100
    assert np.isclose(sum(small["weight"].to_pylist()), 3000)
    # One document labelled many times is still found.
    same = spark.range(5000).selectExpr("7L doc_id", "'only' kind")
    assert set(labelled_sample(docs, same, "kind", 10)["label"].to_pylist()) == {"only"}


def test_hinge_loss_fit_equals_plain_subgradient_descent():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 5))
    sign = np.where(x @ rng.normal(size=5) + rng.normal(size=40) > 0, 1.0, -1.0)
    rows = [(np.arange(5), row) for row in x]
    fitted = quality_model.dual_coordinate_descent(rows, sign, np.ones(40), rounds=2000)[:5]
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - sign * (x @ w)).sum()
    plain, best = np.zeros(5), np.inf
    for step in range(1, 20_000):
        wrong = sign * (x @ plain) < 1
        plain = plain - (plain - (sign * wrong) @ x) / (step + 10)
        best = min(best, loss(plain))
    assert loss(fitted) <= best + 1e-6 and best - loss(fitted) < 0.05


def test_gradients_equal_differences_of_the_loss():
    rng = random.Random(3)
    model = toxicity.ToxicityModel(pa.array([], pa.string()), np.zeros(0), np.zeros(0))
    model.p = {k: v.astype(float) for k, v in model.p.items()}
    (block,) = blocks(pa.array([prose(rng, n=40), prose(rng, n=9)]))
    words = toxicity._Words(block)
    inputs, label = model._inputs(words).astype(float), np.resize([0.0, 1.0], len(words.windows))

    def loss():
        margin = model._read(inputs, words.windows)[0]
        return np.mean(np.log1p(np.exp(margin)) - label * margin)

    gradients, to_inputs = model._gradients(inputs, words.windows, label)
    for values, slope in [*((model.p[k], g) for k, g in gradients.items()), (inputs, to_inputs)]:
        for at in {0, values.size // 2, values.size - 1}:
            place, kept = np.unravel_index(at, values.shape), values.flat[at]
            sides = []
            for move in (1e-3, -1e-3):
                values[place] = kept + move
                sides.append(loss())
            values[place] = kept
            assert np.isclose(slope[place], (sides[0] - sides[1]) / 2e-3, atol=1e-4)


def test_many_short_texts_need_little_memory():
    model = quality_model.QualityModel(pa.array(["good text", "b4d ###"] * 20), [1, 0] * 20,
                                       np.ones(40))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(10_000)),
                                        "text": ["some words of a short text " * 3] * 10_000})
    found, peak = peak_of(lambda: list(quality_model.score_blocks(model)([batch])))
    assert sum(len(b) for b in found) == 10_000 and peak < 300e6


def test_long_texts_are_read_in_parts_with_the_same_windows(monkeypatch):
    rng = random.Random(4)
    texts = [prose(rng, n=60) + end for end in (" bad", " fine")] * 30
    model = toxicity.ToxicityModel(pa.array(texts), [1, 0] * 30, np.ones(60))
    score = lambda text: model.score(next(blocks(pa.array([text]))))[0]
    for n in [*range(1, 60), 500]:
        text = prose(rng, n=n) + ", " + "z" * 300 * (n % 2)
        whole = score(text)
        monkeypatch.setattr(toxicity, "BLOCK_BYTES", 150)
        assert np.isclose(score(text), whole, atol=1e-5)
        monkeypatch.undo()
    long = prose(rng, n=5000)
    long = (long + " ") * (30_000_000 // len(long))
    assert peak_of(lambda: score(long))[1] < 300e6
