"""Set-oriented changes to tables: insert, upsert, update, delete, cascades.

Parquet tables are immutable, so every operator returns the table's next state
as a DataFrame; writing it as a new version (``reload_table``) is the caller's
choice. Batches of change requests carry a
sequence column, and each operator gives the same result as applying the
requests one at a time in that order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carebase.operators.ranking import consecutive_numbers


def apply_defaults(rows: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each defaulted column the rows do not carry; an explicit NULL stays NULL."""
    missing = {c: v for c, v in defaults.items() if c not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def backfill_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add derived columns to every row unless the table already has them."""
    return apply_defaults(df, exprs)


def insert_rows(target: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append rows by column name; absent columns take their default or NULL."""
    rows = apply_defaults(rows, defaults or {})
    return target.unionByName(rows.select(*[c for c in rows.columns if c in target.columns]),
                              allowMissingColumns=True)


def update_where(target: DataFrame, cond: Column, sets: dict[str, Column]) -> DataFrame:
    """Assign columns on rows where ``cond`` is true (NULL leaves the row)."""
    hit = F.coalesce(cond, F.lit(False))
    return target.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return target.filter(~F.coalesce(cond, F.lit(False)))


def delete_matching(target: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Remove rows whose key appears in ``keys``."""
    return target.join(keys.select(*([on] if isinstance(on, str) else on)).distinct(), on, "left_anti")


def assign_ids(target: DataFrame, rows: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Number new rows from the target's largest id plus one (1 when empty), in
    ``order_col`` order, without a single-task global sort."""
    base = target.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_base"))
    return (consecutive_numbers(rows.crossJoin(base), order_col, id_col, start=F.col("_base") + 1)
            .drop("_base"))


def upsert(target: DataFrame, rows: DataFrame, key: str | list[str], update_cols: Iterable[str],
           order_col: str) -> DataFrame:
    """Insert rows whose key is new; on a key clash overwrite only ``update_cols``.

    Several requests for one key collapse as if applied in ``order_col`` order:
    the first sets the columns written only on insert, the last sets the
    updated columns. A match flag, not ``coalesce``, decides, so an update can
    set a column to NULL.
    """
    keys = [key] if isinstance(key, str) else list(key)
    update_cols = list(update_cols)
    others = [c for c in target.columns if c not in keys]
    insert_only = [c for c in others if c not in update_cols]
    collapsed = rows.groupBy(*keys).agg(
        *[F.min_by(c, order_col).alias(c) for c in insert_only if c in rows.columns],
        *[F.max_by(c, order_col).alias(c) for c in update_cols if c in rows.columns])
    new = collapsed.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in collapsed.columns if c not in keys]) \
        .withColumn("_req", F.lit(True))
    old = target.withColumn("_had", F.lit(True))
    joined = old.join(new, keys, "full_outer")

    def pick(c: str) -> Column:
        incoming = F.col(f"_new_{c}") if f"_new_{c}" in new.columns else F.lit(None).cast(target.schema[c].dataType)
        if c in update_cols:
            return F.when(F.col("_req").isNotNull(), incoming).otherwise(F.col(c))
        return F.when(F.col("_had").isNotNull(), F.col(c)).otherwise(incoming)

    return joined.select(*keys, *[pick(c).alias(c) for c in others]).select(*target.columns)


def cascade_delete(tables: dict[str, DataFrame], relationships, root: str,
                   keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete root rows by key and, transitively, every row whose parent goes
    through a cascading relationship.

    ``relationships`` lists objects with child, column, parent, parent_key and
    on_delete ("cascade" or "restrict"). Parents are resolved before children;
    a row goes when any of its cascading parents goes. Returns the next state
    of every table and the restricted references that would be left dangling
    (child table, column, parent key), which a caller should treat as refusals.
    """
    gone: dict[str, DataFrame] = {root: keys.select(F.col(keys.columns[0]).alias("_key")).distinct()}
    pending = [root]
    while pending:
        parent = pending.pop(0)
        for rel in [r for r in relationships if r.parent == parent and r.on_delete == "cascade"]:
            child_key = tables[rel.child].columns[0]
            hit = (tables[rel.child].join(gone[parent], F.col(rel.column) == F.col("_key"), "left_semi")
                   .select(F.col(child_key).alias("_key")))
            gone[rel.child] = hit if rel.child not in gone else gone[rel.child].unionByName(hit)
            gone[rel.child] = gone[rel.child].distinct()
            if rel.child not in pending:
                pending.append(rel.child)
    refusals = None
    for rel in [r for r in relationships if r.on_delete == "restrict" and r.parent in gone]:
        dangling = (tables[rel.child].join(gone[rel.parent], F.col(rel.column) == F.col("_key"), "left_semi")
                    .select(F.lit(rel.child).alias("table_name"), F.lit(rel.column).alias("column_name"),
                            F.col(rel.column).alias("parent_key")).distinct())
        refusals = dangling if refusals is None else refusals.unionByName(dangling)
    nxt = {}
    for name, df in tables.items():
        if name in gone:
            nxt[name] = df.join(gone[name], F.col(df.columns[0]) == F.col("_key"), "left_anti")
        else:
            nxt[name] = df
    if refusals is None:
        refusals = keys.sparkSession.createDataFrame([], "table_name string, column_name string, parent_key bigint")
    return nxt, refusals


def cascade_rekey(tables: dict[str, DataFrame], relationships, root: str, mapping: DataFrame) -> dict[str, DataFrame]:
    """Change root keys by ``mapping`` (old_key, new_key) and carry the change to
    every column that references the root."""
    m = mapping.select(F.col(mapping.columns[0]).alias("_old"), F.col(mapping.columns[1]).alias("_new"))
    nxt = dict(tables)
    root_key = tables[root].columns[0]
    nxt[root] = (tables[root].join(m, F.col(root_key) == F.col("_old"), "left")
                 .withColumn(root_key, F.coalesce("_new", root_key)).select(*tables[root].columns))
    for rel in [r for r in relationships if r.parent == root]:
        df = nxt[rel.child]
        nxt[rel.child] = (df.join(m, F.col(rel.column) == F.col("_old"), "left")
                          .withColumn(rel.column, F.coalesce("_new", rel.column)).select(*df.columns))
    return nxt


def filter_atomic_groups(changes: DataFrame, group: str, ok: str, committed: DataFrame) -> DataFrame:
    """Keep the change rows of a group only if the group committed and none of
    its rows failed (``ok`` false); ``committed`` lists the committed groups."""
    clean = (changes.groupBy(group).agg(F.bool_and(F.coalesce(F.col(ok), F.lit(False))).alias("_clean"))
             .filter("_clean").select(group))
    return changes.join(clean, group, "left_semi").join(committed.select(group), group, "left_semi")


def reload_table(df: DataFrame, root: str, table: str) -> str:
    """Replace what readers of ``table`` under ``root`` see with ``df``: a new
    version is written and recorded, earlier versions stay untouched. Running
    it again gives the same table. Returns the folder written."""
    from carebase.sources.sinks import new_run_id, write_version
    return write_version(df, root, table, new_run_id())


def query_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a named view so SQL can filter, sort and limit it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
