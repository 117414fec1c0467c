"""The corpus operators as queries over the stored tables of one folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    decontamination,
    language,
    licenses,
    markov,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    repeats,
    similar,
    toxicity,
    vector_codes,
)
from shelfline.llm.learning import fold
from shelfline.llm.storage import saved


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages seen earlier are cut out."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's rule counts and whether it stays."""
    return quality_rules.judged(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, in training order."""
    order = mixing.training_order(_table(spark, folder, "documents"))
    return order.select("doc_id", "size", "source_size", "target", "taken", "positions", "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, named by its smallest id."""
    return similar.near_duplicates(_table(spark, folder, "documents"))


def _with_folds(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.withColumn("held_out", fold("doc_id", folds) == held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from two thirds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_model.train(docs, labels.where(fold("doc_id", 3) != 1))
    return _with_folds(quality_model.scored(docs, model), 3, 1).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that state it."""
    docs = _table(spark, folder, "documents")
    filters = language.train(docs.where(fold("doc_id", 4) != 2))
    return _with_folds(language.identified(docs, filters), 4, 2).select(
        "doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(fold("doc_id", 3) != 1))
    return _with_folds(quality_model.scored(docs, model), 3, 1).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of each document, learned from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    scores = markov.likelihoods(docs, docs.where(fold("doc_id", 7) != 2))
    return _with_folds(scores, 7, 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document names."""
    return licenses.scanned(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.leaks(_table(spark, folder, "documents"),
                                 _table(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code, its error and that of its label, and a checksum of the codebooks."""
    vectors = vector_codes.usable(_table(spark, folder, "embeddings"))
    codebooks = vector_codes.train(vectors)
    codes = saved(vector_codes.coded(vectors, codebooks), "vector-codes")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(checksum).alias("codebooks_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: certain spans by kind, and all that were found."""
    found = personal_data.found(_table(spark, folder, "documents"))
    certain = F.filter("spans", lambda span: span["certain"])
    counts = [F.size(F.filter("spans", lambda span: span["certain"] & (span["kind"] == i)))
              .cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.listed(certain), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))
