"""Read raw tables with their declared schemas.

A table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of parts).
Reading with the declared schema means nothing is inferred, a missing column
comes back as NULL instead of failing, and Parquet still receives the pushed
filters and the pruned column list of every plan built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebase.schema import RAW_SCHEMAS
from carebase.session import apply_defaults


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema, in a session that has the settings jobs rely on."""
    apply_defaults(spark)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_calls(spark: SparkSession, base_dir: str, kind: str | None = None,
               standalone: bool | None = None) -> DataFrame:
    """The application call log, one row per request_seq.

    Repeated rows share a request_seq and are copies, so one per sequence
    number is kept. ``kind`` keeps one call kind; ``standalone`` keeps calls
    outside (True) or inside (False) a transaction.
    """
    calls = read_table(spark, base_dir, "procedure_calls")
    if kind is not None:
        calls = calls.filter(F.col("call") == kind)
    if standalone is True:
        calls = calls.filter(F.col("txn_id").isNull())
    elif standalone is False:
        calls = calls.filter(F.col("txn_id").isNotNull())
    return calls.dropDuplicates(["request_seq"])
