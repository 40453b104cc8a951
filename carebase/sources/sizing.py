"""Bound what one task holds and what the driver broadcasts, whatever the size of the tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from carebase.sources.tables import read_table

ROWS_A_TASK = 100_000
# Shuffled rows and Parquet files are packed, and repetitive tables take ten times that space or more once read.
# So tasks get little packed data, and a table is broadcast only if it is small even then.
BOUNDS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.autoBroadcastJoinThreshold": "256k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m",
}
PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def sized_by(*tables: str) -> Callable:
    """Let a job (spark, base_dir, ...) that writes its results shuffle into as many parts as the rows of ``tables`` need.

    The session's own settings are back when the job returns.
    """
    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, base_dir: str, *args, **kwargs) -> DataFrame:
            rows = sum(read_table(spark, base_dir, t).count() for t in tables)
            parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_A_TASK)
            wanted = {**BOUNDS, PARTITIONS: str(parts)}
            before = {key: spark.conf.get(key, None) for key in wanted}
            try:
                for key, value in wanted.items():
                    spark.conf.set(key, value)
                return job(spark, base_dir, *args, **kwargs)
            finally:
                for key, value in before.items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)
        return run
    return decorate
