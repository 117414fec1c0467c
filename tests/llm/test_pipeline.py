"""The stages of the corpus pipeline on small made-up tables with every odd kind of row."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Extra columns named like those that the stages make for themselves.
CLASHING = "size long, n_removed long, score double, component_id long, key string, kept string"


def prose(rng, n=120):
    return " ".join("".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8)))
                    for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(12)
    good = {i: prose(rng) for i in range(60)}
    bad = {i: "*** ".join(prose(rng).split()) for i in range(100, 160)}
    item, passage = prose(rng, 30), prose(rng, 70)
    texts = {**good, **bad,
             200: good[5], 201: good[6] + " more",  # an exact and a near copy
             202: prose(rng) + " " + passage, 203: prose(rng) + " " + passage,
             204: prose(rng) + " " + item + " " + prose(rng), 205: prose(rng, 20_000)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web" if i % 3 else None, len(t)) for i, t in texts.items()]
    rows += [rows[7], (8, good[8], None, None, None), (None, good[9], "en", "web", 1),
             (300, None, None, None, None), (301, "", "en", "web", 0), (302, "two words", "en", "", 9)]
    labels = [(i, int(i < 100)) for i in (*good, *bad)] + [(999, 1), (1000, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(*r, 1, 2, 0.5, 3, "k", "x") for r in rows],
                                 f"{COLUMNS}, {CLASHING}")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, texts, passage


def test_whole_pipeline(spark, corpus, tmp_path):
    folder, texts, passage = corpus
    corpus_pipeline.run(spark, folder).write.parquet(f"{tmp_path}/out")
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    kept = {r.doc_id: r for r in rows}
    assert len(kept) == len(rows)
    assert not {200, 201, 204, None} & set(kept)
    assert not [i for i in kept if 100 <= i < 160]
    for i in kept:
        if i in texts and i != 203:
            assert kept[i].text == texts[i]
        assert 0 < kept[i].taken <= 3 * kept[i].size
    assert 205 not in kept or kept[205].size == 20_000
    assert all(passage not in r.text for r in rows if r.doc_id == 203)
    assert len(set(range(60)) & set(kept)) >= 30  # the mix leaves out some good documents


@pytest.mark.parametrize("number", range(5))
def test_each_stage_alone(spark, corpus, tmp_path, number):
    folder, texts, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    name, stage = corpus_pipeline.STAGES[number]
    for case, given in (("all", docs), ("none", docs.where("false")),
                        ("nulls", docs.where("text is null or doc_id is null"))):
        path = f"{tmp_path}/{case}"
        stage(spark, given, folder).write.parquet(path)
        after = spark.read.parquet(path)
        if number < 4:
            assert set(after.columns) == set(docs.columns), name
        assert after.where("doc_id is null").count() == 0
        if case == "all":
            assert after.count() > 50
