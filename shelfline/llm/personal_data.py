"""Find personal data: e-mail and IP addresses, card and phone numbers.

What has an unmistakable form is taken as it is. Looser candidates, such as phone
numbers without a country code or addresses written "name (at) host (dot) com",
are judged by weak supervision. Four labelers vote on every span: its form,
lists of known beginnings and endings, words before it, and the characters beside
it. No labels are needed: expectation-maximisation estimates from the votes alone
how reliable each labeler is, and a naive Bayes classifier of the spans' own
features learns from the probabilities that result.

All texts are read once, by column expressions. Positions count code points, the
end is exclusive. The votes and features of a span are small numbers, so all that
leaves Spark are a few hundred counts, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm import native
from shelfline.llm.storage import saved

KINDS = ["email", "ip", "card", "phone"]

# Unmistakable forms. Possessive quantifiers and the conditions in front keep a search linear in
# the text without changing what it finds: a match begins where its first run does.
_ADDRESS = r"[A-Za-z0-9._%+-]"
CERTAIN = {
    "email": rf"(?:(?<!{_ADDRESS})|\G){_ADDRESS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Candidates that need a judgement, searched outside the certain spans.
_AT, _DOT = r"(?:@| ?[(\[]at[)\]] ?| at )", r"(?:\.| ?[(\[]dot[)\]] ?| dot )"
POSSIBLE = {
    "email": rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]{{1,64}}+{_AT}[\p{{L}}0-9-]{{1,63}}"
             rf"(?:{_DOT}[\p{{L}}0-9-]{{1,63}}){{1,5}}",
    "ip": r"(?<![\p{L}0-9:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\p{L}0-9:])",
    "card": r"(?<![\p{L}0-9])(?<![0-9][ .-])[0-9](?:[ .-]?[0-9]){12,18}+(?!\p{L}|[ .-]?[0-9])",
    "phone": r"(?<![\p{L}0-9+])(?<![0-9][ ().\/-])\(?[0-9](?:[ ().\/-]{0,3}[0-9]){6,11}+"
             r"(?!\p{L}|[ ().\/-]{0,3}[0-9])",
}

# What the labelers look for. A form speaks for its kind and against it where it is missing.
FORM = {
    "email": r"@|[(\[]at",
    "ip": r"::|^(?:[^:]+:){7}|^[0-9.]+$",
    "card": r"^(?:[0-9]{4}[ .-]?){3}[0-9]{1,7}$|^[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{4,5}$",
    "phone": r"^\+|\)|^0|^[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}$",
}
#: Endings of host names, common networks, card issuers, and country or area codes.
KNOWN = {
    "email": r"(?i)\W(?:com|org|net|edu|gov|info|io|eu|at|ch|de|es|fr|it|nl|pl|pt|se|uk|us|ca|mx|br)$",
    "ip": r"(?i)^(?:10\.|127\.|192\.168\.|fe80:|2001:|fd)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[0-8]|6(?:011|4|5))",
    "phone": r"^(?:\+(?:1|7|[2-6][0-9]|8[1246]|9[0-58])|\(?0[1-9]|\(?[2-9][0-9]{2}\D)",
}
CUE = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|correo|courriel|kontakt|schreib)",
    "ip": r"(?i)\b(?:ip|host|server|client|login|address|adresse|direcci)",
    "card": r"(?i)\b(?:card|visa|master|amex|credit|karte|carte|tarjeta)",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|anruf|appel|llam|ruf)",
}
#: Words and signs before numbers of other kinds.
OTHER = r"(?i)(?:\b(?:version|isbn|issn|order|invoice|page|article|nr|no|part|time|id|sku)\b\W*|[$€£#=]\s*)$"

_FEATURES, _VALUES = 4, 16
_VOTES = list(product(range(3), repeat=4))  # against, silent, for
_BLOCK = 256


def matches(text: Column, pattern: str) -> Column:
    """Every match: the length of the gap before it, its text, and what stands beside it."""
    def placed(gaps: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m, i: F.struct(
            F.length(F.get(gaps, i)).alias("gap"), m.alias("text"),
            F.right(F.get(gaps, i), F.lit(30)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(1)).alias("after")))

    return F.when(text.rlike(pattern), native.bind(F.split(text, pattern, -1), placed))


def _ends(found: Column) -> Column:
    """Where each match ends; in blocks, as an array grows by copying."""
    size = lambda m: m["gap"] + F.length(m["text"])
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / _BLOCK).cast("int")),
                         lambda i: F.slice(found, i * _BLOCK + 1, _BLOCK))
    def sums(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda done, m: F.concat(
            done, F.array(F.element_at(done, -1) + size(m))))
    return F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(
        done, F.slice(sums(block, F.element_at(done, -1)), 2, _BLOCK)))


def _hidden(text: Column, pattern: str) -> Column:
    """The text with every match replaced by as many line feeds."""
    def parts(found: Column) -> Column:
        return F.transform(F.split(text, pattern, -1), lambda gap, i: F.concat(
            gap, F.repeat(F.lit("\n"), F.coalesce(F.length(F.get(found, i)), F.lit(0)))))

    return F.array_join(native.bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), parts), "")


def _valid(kind: str, span: Column) -> Column:
    """Whether a match of the certain form is one of its kind."""
    text = span["text"]
    if kind == "ip":
        return text.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$")
    if kind == "card":
        return F.call_function("luhn_check", F.translate(text, " -", ""))
    if kind == "phone":
        return F.length(F.translate(text, "+ ().-", "")).between(8, 15)
    return F.lit(True)


def _judged(kind: str, span: Column, certain: bool) -> Column:
    """A span without its text: what the labelers say of it, and its features as numbers."""
    text, before, after = span["text"], span["before"], span["after"]
    vote = lambda good, bad: F.when(good, 2).when(bad, 0).otherwise(1)
    votes = [
        vote(text.rlike(FORM[kind]), F.lit(True)),
        vote(text.rlike(KNOWN[kind]), F.lit(False)),
        vote(before.rlike(CUE[kind]), before.rlike(OTHER)),
        vote(F.lit(False), before.rlike(r"[\p{L}0-9=/_]$") | after.rlike(r"[\p{L}0-9=/_]"))]
    place = lambda known, char: F.instr(F.lit(known), char)
    features = [
        F.least(F.regexp_count(text, F.lit(r"[\p{L}0-9]+")), F.lit(9)),
        place("x-.(/:@[+", F.regexp_extract(text, r"[^\p{L}0-9 ]", 0)),
        place("0123456789", F.left(text, F.lit(1))),
        F.when(before == "", 0).when(before.rlike(r"\s$"), 1).otherwise(2)]
    number = KINDS.index(kind)
    return F.struct(
        F.lit(number).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        F.lit(certain).alias("certain"),
        sum(v * 3 ** i for i, v in enumerate(reversed(votes))).cast("int").alias("votes"),
        F.array(*[(f + _VALUES * (_FEATURES * number + i)).cast("int")
                  for i, f in enumerate(features)]).alias("features"))


def _placed(found: Column) -> Column:
    """Matches with their start and end in the text."""
    return native.bind(_ends(found), lambda ends: F.transform(found, lambda m, i: m.withField(
        "start", F.get(ends, i) + m["gap"]).withField("end", F.get(ends, i + 1))))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: the certain and the possible spans of every text, judged."""
    read = docs.select("doc_id", native.text_or_empty().alias("text"))
    read = read.withColumns({kind: matches(F.col("text"), CERTAIN[kind]) for kind in KINDS})
    for kind in KINDS:
        read = read.withColumn("text", F.when(
            F.col(kind).isNotNull(), _hidden(F.col("text"), CERTAIN[kind])).otherwise(F.col("text")))
    found = saved(read.select("doc_id", *KINDS, *[
        matches(F.col("text"), POSSIBLE[kind]).alias(f"more_{kind}") for kind in KINDS]), "matches")

    every = found.select("doc_id", F.transform(
        F.array(*[c for c in found.columns if c != "doc_id"]), _placed).alias("placed"))
    spans = []
    for i, kind in enumerate(KINDS):
        certain = F.filter(F.get("placed", F.lit(i)), lambda span: _valid(kind, span))
        spans += [F.transform(certain, lambda span: _judged(kind, span, True)),
                  F.transform(F.get("placed", F.lit(i + len(KINDS))),
                              lambda span: _judged(kind, span, False))]
    return every.select("doc_id", F.flatten(
        F.filter(F.array(*spans), lambda some: some.isNotNull())).alias("spans"))


def reliabilities(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a span is real, for each combination of votes.

    ``counts`` tells how many spans got which votes (0 against, 1 silent, 2 for).
    Expectation-maximisation: the probabilities give how often each labeler casts
    each vote on real and other spans, and these give new probabilities. One
    made-up right vote for each labeler settles which of the two classes is which.
    """
    real = {votes: 1 / (1 + math.exp(len(votes) - sum(votes))) for votes in _VOTES}
    for _ in range(steps):
        sides = []
        for side in (0, 1):
            weight = {v: n * (real[v] if side else 1 - real[v]) for v, n in counts.items()}
            total = sum(weight.values())
            casts = [[0.5 + (vote == 2 * side) + sum(w for v, w in weight.items() if v[i] == vote)
                      for vote in range(3)] for i in range(len(_VOTES[0]))]
            sides.append((total + 1, [[c / (total + 2.5) for c in cast] for cast in casts]))
        real = {v: 1 / (1 + math.prod(
            [sides[0][0] / sides[1][0]] + [sides[0][1][i][x] / sides[1][1][i][x]
                                           for i, x in enumerate(v)])) for v in _VOTES}
    return real


def train(spans: DataFrame) -> list[float]:
    """Weights of the span classifier, one for each value of each feature.

    ``spans`` is what ``candidates`` returns. A span is taken for real when the
    weights of its features add up to more than zero.
    """
    each = spans.select(F.inline("spans"))
    counts: list[dict[tuple[int, ...], int]] = [{} for _ in KINDS]
    for row in each.groupBy("kind", "votes").count().collect():
        counts[row.kind][_VOTES[row.votes]] = row["count"]
    real = [p for kind in counts for p in reliabilities(kind).values()]
    belief = F.get(F.array(*map(F.lit, real)), F.col("kind") * len(_VOTES) + F.col("votes"))
    sums = {row.feature: (row.real, row.n - row.real) for row in each
            .select(belief.alias("real"), F.explode("features").alias("feature"))
            .groupBy("feature").agg(F.sum("real").alias("real"), F.count("*").alias("n")).collect()}
    weights = [0.0] * (len(KINDS) * _FEATURES * _VALUES)
    for start in range(0, len(weights), _VALUES):
        known = {i: sums[i] for i in range(start, start + _VALUES) if i in sums}
        yes, no = (sum(s[side] for s in known.values()) + 1 for side in (0, 1))
        for i, (real_here, other_here) in known.items():
            # Every feature carries its share of how common real spans are.
            weights[i] = (math.log((real_here + 0.5) / yes) - math.log((other_here + 0.5) / no)
                          + math.log(yes / no) / _FEATURES)
    return weights


def found(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: ``kind, start, end, certain`` of all personal data in each text.

    Spans are ordered by kind, as in ``KINDS``, then by start; ``kind`` is its
    place there. Certain spans always stay. Null and empty texts have none, and
    every row of ``docs`` gives one row.
    """
    spans = saved(candidates(docs), "personal-data")
    weights = F.array(*map(F.lit, train(spans)))
    score = lambda span: F.aggregate(span["features"], F.lit(0.0),
                                     lambda total, f: total + F.get(weights, f))
    kept = F.filter("spans", lambda span: span["certain"] | (score(span) > 0))
    fields = ["kind", "start", "end", "certain"]
    return spans.select("doc_id", F.array_sort(F.transform(kept, lambda span: F.struct(
        *[span[name].alias(name) for name in fields]))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
