"""Table-wide integrity checks that return violations instead of aborting.

A database refuses a bad row at write time; over an extract we scan whole
tables and report every violation with the table, the row key and the rule,
so a data team can quarantine or repair rows in bulk. Every check is a
filter, an aggregation or an anti join, so it runs distributed and combines
map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebase.functions.text import canon_enum, folded
from carebase.schema import Relationship
from carebase.session import materialise


def _key_text(key: str) -> Column:
    return F.col(key).cast("string")


def _fingerprint(df: DataFrame) -> Column:
    """A hash of the whole row. Hashing skips NULLs, so where they stand is hashed too."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """``duplicate_keys_in`` of one table."""
    return duplicate_keys_in({table: df}, {table: key})


def duplicate_keys_in(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Keys shared by two or more distinct rows, and the count of NULL-key rows, in every table.

    Exact copies of a row count once. Columns: table_name, row_key, rule, rows.

    Each row is reduced to a fingerprint of all its columns, and a key is suspect
    if its smallest and largest fingerprints differ. So only key and fingerprint
    are shuffled; whole rows are compared for the suspect and NULL keys alone.
    """
    prints = reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), _key_text(keys[t]).alias("row_key"), _fingerprint(df).alias("_print"))
        for t, df in tables.items()])
    suspects = materialise(
        prints.groupBy("table_name", "row_key").agg(F.min("_print").alias("_low"), F.max("_print").alias("_high"))
        .filter("_low != _high or row_key is null").select("table_name", F.col("row_key").alias("_suspect")), "suspect-keys")
    counts = []
    for t, df in tables.items():
        found = suspects.filter(F.col("table_name") == t).select("_suspect")
        rows = df.join(found, _key_text(keys[t]).eqNullSafe(F.col("_suspect")), "left_semi").distinct()
        counts.append(rows.groupBy(_key_text(keys[t]).alias("row_key")).agg(F.count("*").alias("rows"))
                      .select(F.lit(t).alias("table_name"), "row_key",
                              F.when(F.col("row_key").isNull(), "null_key").otherwise("duplicate_key").alias("rule"), "rows"))
    return reduce(DataFrame.unionByName, counts).filter("rows > 1 or row_key is null")


def clashing_values(df: DataFrame, table: str, key: str, column: str, fold_text: bool = True) -> DataFrame:
    """Rows whose non-NULL ``column`` equals that of a row with a different key.

    Text compares under the case-, accent- and trailing-space-insensitive
    collation. Columns: table_name, column_name, row_key, value.
    """
    is_text = dict(df.dtypes)[column] == "string"
    cmp = folded(column) if (is_text and fold_text) else F.col(column)
    vals = (df.select(key, column).filter(F.col(column).isNotNull()).distinct()
            .withColumn("_cmp", cmp))
    clashing = (vals.groupBy("_cmp").agg(F.count_distinct(key).alias("_keys"))
                .filter(F.col("_keys") >= 2).select("_cmp"))
    return (vals.join(clashing, "_cmp", "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    _key_text(key).alias("row_key"), F.col(column).cast("string").alias("value"))
            .distinct())


def null_required(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
    """(table_name, row_key, column_name) for every NULL in a required column."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                       lambda x: x.isNotNull())
    return (df.select(_key_text(key).alias("row_key"), missing.alias("_missing"))
            .filter(F.size("_missing") > 0)
            .select(F.lit(table).alias("table_name"), "row_key", F.explode("_missing").alias("column_name"))
            .distinct())


def outside_domain(df: DataFrame, table: str, key: str, column: str, allowed: list[str]) -> DataFrame:
    """Non-NULL values matching no allowed value, ignoring case and surrounding spaces.

    Columns: table_name, row_key, column_name, value (raw text).
    """
    return (df.filter(F.col(column).isNotNull() & canon_enum(column, allowed).isNull())
            .select(F.lit(table).alias("table_name"), _key_text(key).alias("row_key"),
                    F.lit(column).alias("column_name"), F.col(column).alias("value"))
            .distinct())


def too_long(df: DataFrame, table: str, key: str, limits: dict[str, int]) -> DataFrame:
    """Text longer than its limit in characters. Columns: table_name, row_key, column_name, length."""
    over = F.filter(
        F.array(*[F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                                         F.char_length(c).alias("length")))
                  for c, n in limits.items()]),
        lambda x: x.isNotNull())
    return (df.select(_key_text(key).alias("row_key"), over.alias("_over"))
            .filter(F.size("_over") > 0)
            .select(F.lit(table).alias("table_name"), "row_key", F.explode("_over").alias("_o"))
            .select("table_name", "row_key", "_o.column_name", F.col("_o.length").cast("int").alias("length"))
            .distinct())


def negative_values(df: DataFrame, table: str, key: str, column: str) -> DataFrame:
    """Rows with ``column`` below zero. Columns: table_name, row_key, column_name, value."""
    return (df.filter(F.col(column) < 0)
            .select(F.lit(table).alias("table_name"), _key_text(key).alias("row_key"),
                    F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"))
            .distinct())


def orphans(child: DataFrame, table: str, key: str, column: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key.

    ``parent_keys`` has one column named ``_parent``. Columns: table_name,
    row_key, column_name, missing_id.
    """
    refs = child.select(_key_text(key).alias("row_key"), F.col(column).alias("_parent")) \
        .filter(F.col("_parent").isNotNull()).distinct()
    return (refs.join(parent_keys, "_parent", "left_anti")
            .select(F.lit(table).alias("table_name"), "row_key", F.lit(column).alias("column_name"),
                    F.col("_parent").alias("missing_id")))


def all_orphans(tables: dict[str, DataFrame], keys: dict[str, str], relationships: Iterable[Relationship]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key, over all relationships at once.

    Parent keys and references go into one tagged table that is grouped once by
    parent table and id; a popular parent shrinks to one row before the shuffle.
    Only the ids without a parent then look for their child rows. Columns:
    table_name, row_key, column_name, missing_id.
    """
    relationships = list(relationships)
    references = []
    for child in dict.fromkeys(r.child for r in relationships):
        links = F.array(*[F.struct(F.lit(r.column).alias("column_name"), F.lit(r.parent).alias("parent"), F.col(r.column).alias("id"))
                          for r in relationships if r.child == child])
        references.append(tables[child].select(F.lit(child).alias("table_name"), _key_text(keys[child]).alias("row_key"),
                                               F.inline(links)))
    references = reduce(DataFrame.unionByName, references).filter("id is not null")
    parents = [tables[p].select(F.lit(p).alias("parent"), F.col(keys[p]).alias("id"), F.lit(True).alias("known"))
               for p in dict.fromkeys(r.parent for r in relationships)]
    tagged = reduce(DataFrame.unionByName, parents, references.select("parent", "id", F.lit(False).alias("known")))
    missing = materialise(tagged.groupBy("parent", "id").agg(F.bool_or("known").alias("known"))
                          .filter("not known").select("parent", "id"), "missing-parents")
    return (references.join(missing, ["parent", "id"], "left_semi")
            .select("table_name", "row_key", "column_name", F.col("id").alias("missing_id")).distinct())
