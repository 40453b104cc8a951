"""Ordering operators: top-k, top-k per group and consecutive numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group.

    A ``row_number() <= k`` filter lets Spark insert a group limit before the
    shuffle, so every task forwards at most ``k`` rows per group and a huge
    group costs no more than a small one downstream.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def consecutive_numbers(df: DataFrame, order_col: str, out_col: str,
                        start: Column | int = 1, bucket_width: int = 1 << 20) -> DataFrame:
    """Number rows 0, 1, 2, ... by ``order_col`` (unique), plus ``start``.

    A single global ``row_number`` would run in one task. Instead rows fall into
    fixed ranges of the ordering key; each range is numbered by its own task,
    and each range's offset is the running total of the sizes of the ranges
    before it, itself computed over ranges of ranges, so no step gathers more
    than one range's rows even when the key is sparse. No range holds more
    than ``bucket_width`` rows because the key is unique.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = (running_total(counts, [], ["_bucket"], "_n", "_through", bucket_width=bucket_width)
               .select("_bucket", (F.col("_through") - F.col("_n")).alias("_offset")))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(offsets, "_bucket")
            .withColumn(out_col, start_col + F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_bucket", "_offset"))


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                  bucket_width: int = 1 << 20) -> DataFrame:
    """Running sum of ``value`` within each group, in ``order`` (the first order
    column numeric and unique within a group up to ties broken by the rest).

    Rows fall into fixed ranges of the first order column; each (group, range)
    is summed by its own window, and the totals of earlier ranges of the group,
    one small row per range, are carried in. A group of any size is thus
    spread over many tasks; with no group columns the carried totals are one
    row per range.
    """
    rng = F.floor(F.col(order[0]) / F.lit(bucket_width))
    tagged = df.withColumn("_range", rng)
    totals = tagged.groupBy(*group, "_range").agg(F.sum(value).alias("_t"))
    carried = totals.withColumn(
        "_carry", F.coalesce(F.sum("_t").over(Window.partitionBy(*group).orderBy("_range")
                                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(*group, "_range", "_carry")
    within = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.join(carried, [*group, "_range"])
            .withColumn(out, F.col("_carry") + F.sum(value).over(within))
            .drop("_range", "_carry"))
