"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebase.llm.text import keep


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``root``.

    ``links`` has two bigint columns ``a`` and ``b``; loops, repeats, either
    direction and NULLs are fine. Each pass points every node's larger neighbours
    and then its smaller ones at its smallest neighbour, until only stars around
    the smallest nodes are left. Passes grow with the logarithm of the longest
    path, edges never become more, and each pass is written out, so a lost
    executor repeats one pass.
    """
    edges = keep(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    before = None
    while (now := _state(edges)) != before and now[0]:
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a"))
                                                  .otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = keep(smaller.union(lowest.select("a", "low")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
