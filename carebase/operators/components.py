"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebase.session import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id that it reaches: columns ``id`` and ``smallest``.

    ``links`` has two id columns; order, repeats, loops and NULLs don't matter.
    Alternating stars: a round hangs every id's larger neighbours, then its
    smaller ones, on the smallest id around it. Chains shorten by a constant
    factor each time, so rounds grow with the logarithm of the longest chain and
    links never become more. Each round is checkpointed.
    """
    a, b = links.columns
    edges = cut_lineage(links.filter(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        around = both.groupBy("id").agg(F.min("to").alias("_min")).select("id", F.least("id", "_min").alias("low"))
        larger = (both.filter(F.col("to") > F.col("id")).join(around, "id")
                  .select(F.col("to").alias("id"), F.col("low").alias("to")).distinct())
        lowest = larger.groupBy("id").agg(F.min("to").alias("low"))
        # An id points at its lowest neighbour, and so do its other neighbours.
        smaller = (larger.join(lowest, "id").filter(F.col("to") != F.col("low")).select(F.col("to").alias("id"), F.col("low").alias("to"))
                   .unionByName(lowest.select("id", F.col("low").alias("to"))).distinct())
        after = cut_lineage(smaller)
        if after.exceptAll(edges).isEmpty():
            return after.select("id", F.col("to").alias("smallest"))
        edges = after
