"""Writers for typed tables, quarantine tables and clustered layouts.

Written data is never deleted or overwritten. Every run of a job writes its
tables into a new version folder and then records the version in a small
append-only ``_versions`` table next to them; readers take the latest
recorded version of each table. A rerun therefore replaces what readers see
without removing what an earlier run wrote, and a run that stops halfway
leaves no recorded version behind.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A unique id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, cluster_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``, which must not exist yet.

    ``cluster_by`` hash-distributes rows on those columns first so each
    partition folder gets few, large files; ``sort_within`` orders rows inside
    every file so Parquet min/max statistics let later filters skip row groups.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, root: str, table: str, run_id: str, **layout) -> str:
    """Write one table of a run as a new version under ``root`` and record it.

    Returns the folder written. ``layout`` takes the arguments of ``write_table``.
    """
    folder = f"{root.rstrip('/')}/{table}/run={run_id}"
    write_table(df, folder, **layout)
    record_version(df.sparkSession, root, table, run_id, folder)
    return folder


VERSIONS = "table_name string, run_id string, folder string, files array<string>"


def record_version(spark: SparkSession, root: str, table: str, run_id: str, folder: str, files: list[str] | None = None) -> None:
    """Let readers of ``table`` under ``root`` see ``folder`` from now on, or only ``files`` if they are given."""
    spark.createDataFrame([(table, run_id, folder, files)], VERSIONS).write.mode("append").parquet(f"{root.rstrip('/')}/_versions")


def latest_version(spark: SparkSession, root: str, table: str) -> Row | None:
    """The latest recorded version of ``table`` under ``root``: its run_id, folder and files."""
    try:
        spark.read.parquet(f"{root.rstrip('/')}/_versions")
    except AnalysisException:
        return None
    versions = spark.read.schema(VERSIONS).parquet(f"{root.rstrip('/')}/_versions")
    return versions.filter(F.col("table_name") == table).orderBy(F.col("run_id").desc()).first()


def latest_folder(spark: SparkSession, root: str, table: str) -> str | None:
    """The folder of the latest recorded version of ``table`` under ``root``."""
    version = latest_version(spark, root, table)
    return version.folder if version else None


def read_latest(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """The latest recorded version of ``table`` under ``root``."""
    version = latest_version(spark, root, table)
    if version is None:
        raise FileNotFoundError(f"no recorded version of {table} under {root}")
    reader = spark.read if version.files else spark.read.option("basePath", version.folder)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*(version.files or [version.folder]))
