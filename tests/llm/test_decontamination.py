from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from shelfline.llm import decontamination
from shelfline.llm.tokens import blocks


def make():
    rng = random.Random(2)
    common = ["the", "of", "and", "to", "in"]
    words = lambda n: [rng.choice(common) if rng.random() < 0.4 else
                       "".join(rng.choice("abcdefgé") for _ in range(6)) for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([8, 30, 60, 150])))) for i in range(60)]
    items += [(100, None), (101, ""), (102, items[0][1]), (103, "one two")]
    docs, planted = [(900, None), (901, "")], set()
    for i in range(200):
        text = words(rng.choice([5, 100, 700]))
        if i % 4 == 0:
            item, passage = items[rng.randrange(60)]
            at = rng.randrange(len(text))
            text[at:at] = passage.replace("a", "A").split()
            planted.add((i, item))
            if item == 0:
                planted.add((i, 102))
        docs.append((i, ", ".join(text)))
    # The words of an item in another order are not the item.
    shuffled = items[5][1].split()
    rng.shuffle(shuffled)
    return items, [*docs, (950, " ".join(shuffled))], planted


def found(spark, documents, items, docs, **more):
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.leaks(documents(docs), table, **more).collect()
    assert len({(r.doc_id, r.item_id) for r in rows}) == len(rows)
    return {(r.doc_id, r.item_id) for r in rows}


def test_finds_planted_items_and_nothing_else(spark, documents):
    items, docs, planted = make()
    assert found(spark, documents, items, docs) == planted
    assert found(spark, documents, items, docs, max_items=20) == planted


def test_number_of_parts_changes_no_score(spark, documents):
    items, docs, planted = make()
    table = spark.createDataFrame(items, "item_id long, text string")
    whole, parted = ({(r.doc_id, r.item_id): [round(x, 9) for x in r[2:]] for r in
                      decontamination.leaks(documents(docs), table, max_items=n).collect()}
                     for n in (1000, 7))
    assert whole == parted and set(whole) == planted


def test_finds_items_with_words_changed(spark, documents):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(rng.choice([2, 6])))
                       for _ in range(n)]
    items = [(i, words(rng.randrange(15, 60))) for i in range(80)]
    docs, planted = [], set()
    for item, passage in items:
        answer = len(passage) // 3
        for k, places in enumerate([[-1], [-2], [-2, -4], rng.sample(range(len(passage)), 2)]):
            copy = list(passage)
            for place in places:
                copy[place] = "changed"
            docs.append((item * 10 + k, " ".join(words(90) + copy + words(40))))
            planted.add((item * 10 + k, item))
        # The question with another answer is not the item.
        docs.append((item * 10 + 9, " ".join(words(90) + passage[:-answer] + words(answer + 40))))
    assert found(spark, documents, [(i, " ".join(w)) for i, w in items], docs) == planted


def test_finds_items_in_scripts_without_spaces(spark, documents):
    items = [(1, "水在标准大气压下的沸点是多少？答案是一百摄氏度。"), (2, "日本で一番高い山は何ですか。富士山です。"),
             (3, "เมืองหลวงของประเทศไทยคือกรุงเทพมหานคร"), (4, "𠀀𠀁𠀂𠀃𠀄𠀅𠀆𠀇")]
    before, after = "我们昨天去公园散步，看见很多花，", "然后大家一起回家吃晚饭" * 9
    docs = [(i, before * 5 + text.rstrip("。") + after) for i, text in items]
    docs += [(9, before * 5 + after), (10, items[0][1].replace("标", "高"))]
    assert found(spark, documents, items, docs) == {(1, 1), (2, 2), (3, 3), (4, 4), (10, 1)}


def test_empty_tables(spark, documents):
    assert found(spark, documents, [], [(1, "a b c")]) == set()
    assert found(spark, documents, [(1, "a b c")], []) == set()


def test_memory_does_not_grow_with_the_benchmark(monkeypatch):
    rng = np.random.default_rng(3)
    text = " ".join(f"w{int(n)}" for n in rng.zipf(1.3, size=40_000) % 3000)
    words = text.split()
    items = pa.array([" ".join(words[i:i + 40]) for i in rng.integers(0, 39_000, size=1500)])
    index = decontamination.ItemIndex(np.arange(1500), items)
    (block,) = blocks(pa.array([text]))
    tracemalloc.start()
    found = list(index.search(block))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {item for _, item, *_ in found} == set(range(1500)) and peak < 400e6
    monkeypatch.setattr(decontamination, "ENTRIES", 1 << 40)  # all at once
    assert sorted(index.search(block)) == sorted(found)
