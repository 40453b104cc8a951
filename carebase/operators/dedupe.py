"""Collapse repeated rows: one row per key, chosen by a rule.

All three operators are hash aggregations on the key, so Spark combines rows
map-side before the shuffle and a key holding a large share of the rows never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (compared left to right),
    remaining ties broken by the other columns so the choice is deterministic."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def smallest_per_key(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` whose every column is that column's smallest value
    over the key's rows (NULLs ignored)."""
    cols = [c for c in (columns or df.columns) if c != key]
    return df.groupBy(key).agg(*[F.min(c).alias(c) for c in cols])


def row_key(c: str | Column) -> Column:
    """The key of a row as text, as reports and violation tables show it."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")
