"""Substitutes: products bought beside the same things, but not together.

A product's profile says with which others it is bought more often than by
chance. Products with like profiles serve the same need; those bought together
are complements instead and are left out. Profiles are compared in blocks of
products, so a task holds two blocks at a time, and all comparisons are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 500  # products in a block, about


def profiles(pairs: DataFrame) -> DataFrame:
    """Per product, the others bought with it more than by chance, and the logarithms of their lifts.

    ``pairs`` is what ``basket_product_pairs`` returns.
    """
    together = pairs.where("lift > 1").select("prod_a", "prod_b", F.log("lift").alias("weight"))
    both_ways = together.unionAll(together.select("prod_b", "prod_a", "weight"))
    return (both_ways.groupBy(F.col("prod_a").alias("prod_key"))
            .agg(F.collect_list(F.struct("prod_b", "weight")).alias("others"))
            .select("prod_key", F.col("others.prod_b").alias("others"),
                    F.col("others.weight").alias("weights")))


def substitute_products(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most similar profile to each product's, ties to smaller keys.

    ``similarity`` is the cosine between the profiles. Only products that are not
    bought together more than by chance count.
    """
    own = profiles(pairs)
    blocks = F.greatest(F.ceil(own.agg(F.count("*")).scalar() / BLOCK), F.lit(1)).cast("int")
    placed = own.withColumns({"block": F.pmod(F.xxhash64("prod_key"), blocks).cast("int"),
                              "blocks": blocks})
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    profile = ["prod_key", "others", "weights"]
    wanted = placed.select(*profile, "block", every.alias("other_block"))
    # New columns, as both sides come from one table.
    offered = placed.select(*[F.col(c).alias(c) for c in profile], every.alias("block"),
                            F.col("block").alias("other_block"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        sides = [side.sort_values("prod_key") for side in (left, right)]
        columns = np.unique(np.concatenate([x for side in sides for x in side["others"]] or [[]]))
        matrices = []
        for side in sides:
            matrix = np.zeros((len(side), len(columns)))
            for row, (others, weights) in enumerate(zip(side["others"], side["weights"])):
                matrix[row, np.searchsorted(columns, others)] = weights
            matrices.append(matrix)
        keys, other_keys = (side["prod_key"].to_numpy() for side in sides)
        lengths = [np.sqrt((matrix ** 2).sum(axis=1)) for matrix in matrices]
        similar = matrices[0] @ matrices[1].T / np.outer(*lengths)
        similar[keys[:, None] == other_keys] = 0
        for row, others in enumerate(sides[0]["others"]):
            similar[row, np.isin(other_keys, others)] = 0
        best = np.argsort(-similar, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(keys)), best.shape[1])
        found = pd.DataFrame({"prod_key": keys[row], "substitute_key": other_keys[best.ravel()],
                              "similarity": similar[row, best.ravel()]})
        return found[found["similarity"] > 0]

    key = ["block", "other_block"]
    compared = wanted.groupBy(*key).cogroup(offered.groupBy(*key)).applyInPandas(
        compare, "prod_key bigint, substitute_key bigint, similarity double")
    order = Window.partitionBy("prod_key").orderBy(F.desc("similarity"), "substitute_key")
    return (compared.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= k).drop("place"))
