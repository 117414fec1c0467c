"""Quality rules whose limits follow each language and source.

Fixed cut-offs suit one kind of text. Here every measure of a document is held
against its own group: quantile sketches give the quartiles of the measure per
language and source, and a document fails when it lies far outside them.

Junk must not set limits that let it pass, so a group is also held against its
language, or all documents, where every source counts the same. But a source
that is unlike the others throughout, code among prose, keeps what its own
undisputed part supports: the limits are never tighter than the better three
fifths of its documents ask for. Groups have a say by their size, without a step
between small and large ones, and none when most of their texts fail the base rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm import native
from shelfline.llm.storage import saved

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Most documents of one source that count in its language.
MAX_SHARE = 200
#: How many documents' weight the wider limits have in those of a group.
PRIOR = 20
#: A measure fails beyond this many quartile distances from the quartiles.
REACH = 3.0
#: The least distance of a limit from the quartile, so that groups of very even texts stay whole.
SLACK = {"symbol_share": 0.1, "capital_share": 0.2, "line_share": 0.5, "repeat_share": 0.4,
         "word_length": 2.0}


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs twice or more."""
    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def covered(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        def again(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            return F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        places = F.flatten(F.transform(native.bind(ranked, again),
                                       lambda x: F.sequence(x["i"], x["i"] + 2)))
        return F.size(F.array_distinct(places))

    return native.bind(words, lambda w: native.bind(hashes(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word on them that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"),
                     lambda line: F.length(F.translate(line, native.SPACES, "")) > 0)
    return native.bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts the rules use, per document."""
    text = native.text_or_empty()
    return docs.select(
        "doc_id", "lang", "source",
        native.word_count(text).alias("n_words"),
        F.length(F.translate(text, native.SPACES, "")).cast("long").alias("word_chars"),
        native.count_of(text, SYMBOLS).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(native.words(text)).alias("n_repeat_words"),
        native.count_of(text, CAPITALS).alias("n_capitals"),
        (native.count_of(text, "\n") + 1).alias("n_lines"))


def _sides(sketches: str, measure: str) -> tuple[Column, Column]:
    """The lowest and highest value that passes, by the quartiles of a sketch."""
    low, high = (F.kll_sketch_get_quantile_double(F.col(sketches)[measure], F.lit(q))
                 for q in (0.25, 0.75))
    reach = F.greatest(REACH * (high - low), F.lit(SLACK[measure]))
    return low - reach, high + reach


def _undisputed(sketches: str, measure: str) -> tuple[Column, Column]:
    """The same by the values that junk of up to three fifths, on either side, cannot reach."""
    least, low, high, most = (F.kll_sketch_get_quantile_double(F.col(sketches)[measure], F.lit(q))
                              for q in (0.05, 0.4, 0.6, 0.95))
    reach = lambda spread: F.greatest(2 * REACH * spread, F.lit(SLACK[measure]))
    return high - reach(most - high), low + reach(low - least)


def _limits(counts: DataFrame) -> DataFrame:
    """Per language and source: the lowest and highest value of each measure that passes."""
    fine = ~F.col("base_failed")
    groups = counts.groupBy("lang", "source").agg(
        F.count_if(fine).alias("n"), F.count_if("base_failed").alias("failed"),
        *[F.kll_sketch_agg_double(F.when(fine, F.col(m))).alias(m) for m in SLACK]).where("n > 0")
    # Evenly spaced quantiles stand for a group, so a large source weighs no more than others.
    ranks = F.array(*[F.lit((i + 0.5) / MAX_SHARE) for i in range(MAX_SHARE)])
    weight = F.least("n", F.lit(MAX_SHARE)).cast("int")
    places = F.transform(F.sequence(F.lit(1), weight),
                         lambda i: ((i - 0.5) * MAX_SHARE / weight).cast("int"))
    points = (groups.select("lang", weight.alias("weight"), F.explode(places).alias("place"), *[
        F.kll_sketch_get_quantile_double(m, ranks).alias(m) for m in SLACK])
        .select("lang", "weight", *[F.get(m, "place").alias(m) for m in SLACK]))
    wider = points.groupBy("lang").agg(
        F.count("*").alias("n"), F.max("weight").alias("largest"),
        *[F.kll_sketch_agg_double(m).alias(m) for m in SLACK])
    every = wider.agg(*[F.kll_merge_agg_double(m).alias(m) for m in SLACK])
    sketches = lambda name: F.struct(*SLACK).alias(name)
    chosen = (
        groups.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
                      F.greatest(F.col("n") - F.col("failed"), F.lit(0)).alias("say"), sketches("own"))
        .join(wider.select("lang", "n", "largest", sketches("wider")),
              F.col("group_lang").eqNullSafe(F.col("lang")))
        .join(every.select(sketches("every"))))  # one row

    def mean(narrow: Column, documents: Column, wide: Column) -> Column:
        return (narrow * documents + wide * PRIOR) / (documents + PRIOR)

    columns = []
    for measure in SLACK:
        # A language is no check on its only source. Word lengths differ too much between languages.
        others = F.col("n") - (0 if measure == "word_length" else F.col("largest"))
        parts = [_sides("every", measure), _sides("wider", measure), _sides("own", measure),
                 _undisputed("own", measure)]
        for side, tighter, looser, end in ((0, F.greatest, F.least, "low"), (1, F.least, F.greatest, "high")):
            every_, language, own, undisputed = (part[side] for part in parts)
            wide = mean(language, others, every_)
            usual = tighter(wide, mean(own, F.col("say"), wide))
            columns.append(looser(usual, mean(undisputed, F.col("say"), usual))
                           .alias(f"{measure}_{end}"))
    return chosen.select("group_lang", "group_source", *columns)


def judged(docs: DataFrame) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id, text, lang, source``. Null and empty texts have no
    words and fail the base rule; null is a language and a source like any
    other. Only documents that pass the base rule shape the limits.
    """
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    counts = saved(measured(docs), "quality-counts").withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "symbol_share": share("n_symbols", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words")})
    limits = _limits(counts)
    inside = F.lit(True)
    for measure in SLACK:
        inside = inside & F.col(measure).between(F.col(f"{measure}_low"), F.col(f"{measure}_high"))
    joined = counts.join(limits, F.col("lang").eqNullSafe(F.col("group_lang"))
                         & F.col("source").eqNullSafe(F.col("group_source")), "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
