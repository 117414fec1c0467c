"""Prepare a training corpus: from raw documents to an ordered, mixed training set.

Each stage reads the documents its predecessor kept, written as Parquet, and
passes on those it keeps. All stages but the last return the columns of
``documents``; the last one puts the documents in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm import stages
from shelfline.llm.storage import saved

STAGES = [
    ("quality classifier", stages.drop_low_quality),
    ("n-gram Jaccard join", stages.drop_near_duplicates),
    ("suffix-array dedup", stages.cut_repeats),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("mixing sources to target weights", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the training set."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
