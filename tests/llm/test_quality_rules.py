from __future__ import annotations

import random
import re
from collections import Counter

from shelfline.llm import quality_rules


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_same_as_plain_python(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice(["a", "b", "é", "𝄞", " ", " ", "\n", "\t", " ", "#"])
                             for _ in range(n))
    rows = [(1, None), (2, ""), (3, " \n\n "), (4, "x y z x y z"), (5, "a\na\n\na"),
            (6, "word " * 20_000), *[(10 + i, text(400)) for i in range(40)]]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in rows],
                                 "doc_id long, text string, lang string, source string")
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules.judged(docs).collect()}
    assert got == {i: brute(t) for i, t in rows}


def test_limits_follow_the_group(spark):
    rng = random.Random(9)
    def text(symbols):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + "#" * symbols
                        for _ in range(80))
    rows = [(i, text(0), "en", "prose") for i in range(300)]
    rows += [(1000 + i, text(2), "en", "code") for i in range(300)]
    rows += [(5000, text(2), "en", "prose"), (5001, text(0) + " Fine", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality_rules.judged(docs).where("not kept").collect()}
    assert dropped == {5000}  # symbols are usual in code, not in prose


def test_junk_sets_no_limits(spark):
    rng = random.Random(3)
    def text(symbols):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + "#" * symbols
                        for _ in range(60))
    # Made-up junk: half of one large source, all of another that also sends many empty pages,
    # and half of a language's only one.
    rows = [(i, text(0), "en", f"site{i % 24}") for i in range(1440)]
    rows += [(1000 + i, text(i % 2), "en", "mixed") for i in range(600)]
    rows += [(2000 + i, text(1), "en", "spam") for i in range(400)]
    rows += [(4000 + i, "#", "en", "spam") for i in range(400)]
    rows += [(3000 + i, text(i % 2), "fi", "only") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality_rules.judged(docs).where("not kept").collect()}
    assert dropped == {i for i, text, _, _ in rows if "#" in text}


def test_code_among_prose_stays(spark):
    rng = random.Random(7)
    def text(symbols):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7)))
                        + "%" * rng.choice([0, symbols]) for _ in range(80))
    # Made-up texts: six prose sources, and code whose snippets differ in their use of symbols.
    rows = [(i, text(0), "en", f"prose{i % 6}") for i in range(1800)]
    rows += [(5000 + i, text(rng.randint(1, 5)), "en", "code") for i in range(300)]
    rows += [(9000 + i, text(4), "en", f"prose{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {r.doc_id for r in quality_rules.judged(docs).where("not kept").collect()}
    assert dropped == set(range(9000, 9006))


def test_limits_do_not_jump_with_size(spark):
    rng = random.Random(11)
    def text(symbols):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) + "#" * symbols
                        for _ in range(60))
    counts = quality_rules.measured(spark.createDataFrame(
        [(i, text(0), "en", f"site{i % 5}") for i in range(500)]
        + [(1000 + i, text(1), "en", f"code{n}") for n in (199, 200) for i in range(n)],
        "doc_id long, text string, lang string, source string")).selectExpr(
        "*", "false AS base_failed", "n_symbols / n_words AS symbol_share", "0D AS capital_share",
        "0D AS line_share", "0D AS repeat_share", "5D AS word_length")
    limits = {r.group_source: r.symbol_share_high for r in quality_rules._limits(counts).collect()}
    assert abs(limits["code199"] - limits["code200"]) < 0.02 and limits["code200"] >= 1


def test_empty_table(spark):
    assert quality_rules.judged(spark.createDataFrame(
        [], "doc_id long, text string, lang string, source string")).collect() == []
