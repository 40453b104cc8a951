"""Turn raw documents into a training corpus: each stage writes a table that the next one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carebase.llm.bpe import token_digests
from carebase.llm.decontaminate import without_benchmark
from carebase.llm.quality import good_documents
from carebase.llm.secret_scan import mask_secrets
from carebase.llm.simhash import one_per_group
from carebase.llm.text import find_package, keep, read_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs, read_documents(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    find_package(spark)
    return one_per_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark."""
    return without_benchmark(docs, read_documents(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    find_package(spark)
    return mask_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and decode them again."""
    find_package(spark)
    return token_digests(docs)


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates),
          ("benchmark passages", benchmark_passages), ("secrets", secrets), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
