"""The corpus operators as filters of a documents table, for use one after another.

Each takes the session, the documents (``doc_id, text, lang, source, n_chars``
and any others) and the folder of the tables that the operator needs besides.
Rows without a ``doc_id`` cannot be followed through a stage and are left out.
Where rows repeat an id, the stages that compare or change texts keep one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import decontamination, mixing, quality_model, repeats, similar
from shelfline.llm.documents import one_per_id


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality_model.scored(docs, quality_model.train(docs, labels))
    return docs.join(scores.where("score >= 0.5").select("doc_id"), "doc_id", "semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    docs = one_per_id(docs)
    first = similar.near_duplicates(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out of texts that an earlier document has, and drop texts left empty.

    A cut inside a character drops what is left of it (and replacement characters with it).
    Texts without a cut stay as they are.
    """
    docs = one_per_id(docs)
    cut = F.col("cut.n_removed") > 0
    rest = F.regexp_replace(F.make_valid_utf8(F.col("cut.kept").cast("string")), "�", "")
    text = F.when(cut, rest).otherwise(F.col("own.text"))
    count = F.when(cut, F.length(rest)).otherwise(F.col("own.n_chars")).cast("long")
    new = {"text": text.alias("text"), "n_chars": count.alias("n_chars")}
    return (docs.alias("own").join(repeats.remove_repeats(docs).alias("cut"), "doc_id")
            .where(~cut | (F.length(F.trim(rest)) > 0))
            .select(*[new.get(c, F.col("doc_id" if c == "doc_id" else f"own.`{c}`"))
                      for c in docs.columns]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    docs = docs.where(F.col("doc_id").isNotNull())
    found = decontamination.leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with their training positions, in training order.

    Columns of ``docs`` named like one that the mix adds are replaced by it.
    """
    docs = one_per_id(docs)
    plan = mixing.training_order(docs).where("taken > 0").drop("source")
    own = docs.drop(*[c for c in plan.columns if c != "doc_id"])
    return own.join(plan, "doc_id").orderBy(F.get("positions", F.lit(0)), "doc_id")
