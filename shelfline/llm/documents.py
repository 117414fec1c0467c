"""Documents tables as the corpus operators need them: one row for each id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_per_id(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``; rows without an id are left out.

    Of several rows with one id, that with the smallest text stays, null first;
    ``lang`` and ``source`` break ties.
    Only the ids are read unless some repeat, so a clean table costs no shuffle
    of its texts.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    order = [c for c in ("text", "lang", "source") if c in docs.columns]
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(*order))
    return docs.withColumn("_place", place).where("_place = 1").drop("_place")
