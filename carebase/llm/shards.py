"""Cut a corpus into shards of equal bytes along its metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebase.llm.text import keep, read_documents

DIMENSION_BITS, ORDER_BITS, STEP_BITS = 20, 40, 12
TOLERANCE = 0.002   # of a shard's bytes by which a cut may miss its place
LARGE_GROUP = 0.1   # of a shard's bytes, from which on copies of one text are dealt out
ROWS_AT_ONCE = 10_000


@dataclass
class Node:
    """A box of the tree: how many shards it holds, and once it is cut, by which dimension and where."""

    shards: int
    dimension: int = 0
    cut: int = -1  # positions below it go to the first child


def _code(column: Column) -> Column:
    return F.when(column.isNull(), 0).otherwise(F.pmod(F.xxhash64(column), F.lit(1 << DIMENSION_BITS)))


def _pick(values: list[int], at: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("bigint") for v in values]), (at + 1).cast("int"))


def _cuts(items: DataFrame, nodes: list[Node], spans: list[tuple[int, int]], leaf_bytes: float) -> None:
    """Find the weighted median of each node's widest dimension by ever finer histograms."""
    dims = range(len(spans))
    weight = {}
    for row in items.groupBy("node").agg(*[f(F.col("at")[d]).alias(f"{n}{d}") for d in dims
                                           for n, f in (("low", F.min), ("high", F.max))], F.sum("bytes").alias("bytes")
                                         ).collect():
        weight[row.node] = row.bytes
        width = [(row[f"high{d}"] - row[f"low{d}"]) / max(1, spans[d][1] - spans[d][0]) for d in dims]
        nodes[row.node].dimension = max(dims, key=lambda d: (width[d], -d))
    low, before = [0] * len(nodes), [0] * len(nodes)
    goal = [weight.get(i, 0) * (n.shards // 2) / n.shards for i, n in enumerate(nodes)]
    todo = {i for i, n in enumerate(nodes) if n.shards > 1 and i in weight}
    position = F.element_at("at", _pick([n.dimension for n in nodes], F.col("node")).cast("int") + 1)
    bits = DIMENSION_BITS + ORDER_BITS
    while todo and bits:
        bits -= STEP_BITS
        bin_of = F.shiftright(position - _pick(low, F.col("node")), bits)
        inside = items.filter(F.col("node").isin(sorted(todo))).select("node", bin_of.alias("bin"), "bytes").filter(
            F.col("bin").between(0, (1 << STEP_BITS) - 1))
        bins: dict[int, list] = {}
        for row in inside.groupBy("node", "bin").agg(F.sum("bytes").alias("bytes")).orderBy("node", "bin").collect():
            bins.setdefault(row.node, []).append(row)
        for i in sorted(todo):
            for row in bins[i]:
                if before[i] + row.bytes > goal[i] or row is bins[i][-1]:
                    break
                before[i] += row.bytes
            start = low[i] + (row.bin << bits)
            rest = goal[i] - before[i]
            nodes[i].cut = start if rest <= row.bytes / 2 else start + (1 << bits)
            low[i] = start
            if row.bytes <= TOLERANCE * leaf_bytes:
                todo.discard(i)


def kd_shards(docs: DataFrame, dimensions: list[Column], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Assign documents to ``shards`` of nearly equal bytes, or to as many as ``target_bytes`` asks for.

    Boxes of documents are cut in two at the weighted median of the metadata
    dimension in which they are widest, until each holds one shard. Columns:
    doc_id, size (bytes of the text and one), text_crc32, shard and slot, which
    numbers a shard's documents from 0. Equal texts go to one shard, save for
    groups of more than LARGE_GROUP of a shard, which would make shards uneven:
    these are dealt out by document id. NULL texts are empty; NULL metadata counts as one value.
    """
    text = F.coalesce("text", F.lit(""))
    rows = keep(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
                            F.array(*dimensions).alias("at")), "shard-rows")
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("n"),
                     *[f(F.col("at")[d]).alias(f"{n}{d}") for d in range(len(dimensions))
                       for n, f in (("low", F.min), ("high", F.max))]).first()
    shards = shards or max(1, -(-(total.bytes or 0) // (target_bytes or 1 << 30)))
    leaf_bytes = (total.bytes or 0) / shards
    spans = [(total[f"low{d}"] or 0, total[f"high{d}"] or 0) for d in range(len(dimensions))]
    spans = [(a << ORDER_BITS, b << ORDER_BITS) for a, b in spans]

    pieces = F.least(F.count("*"), F.ceil(F.sum("size") / F.lit(max(1.0, leaf_bytes * LARGE_GROUP))))
    groups = rows.groupBy("group").agg(F.min("at").alias("at"), pieces.alias("pieces"))
    rows = keep(rows.drop("at").join(groups, "group").withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces")),
                "shard-pieces")
    order = F.pmod(F.xxhash64("group", "piece"), F.lit(1 << ORDER_BITS))
    items = keep(rows.groupBy("group", "piece").agg(F.min("at").alias("at"), F.sum("size").alias("bytes"))
                 .withColumn("at", F.transform("at", lambda a: F.shiftleft(a.cast("bigint"), ORDER_BITS) + order)),
                 "shard-items")

    nodes, leaf = [Node(shards)], F.lit(0).cast("bigint")
    while any(n.shards > 1 for n in nodes):
        boxes = items.withColumn("node", leaf)
        _cuts(boxes, nodes, spans, leaf_bytes)
        position = F.element_at("at", _pick([n.dimension for n in nodes], F.col("node")).cast("int") + 1)
        first, made = [], []
        for n in nodes:
            first.append(len(made))
            made += [Node(n.shards // 2), Node(n.shards - n.shards // 2)] if n.shards > 1 else [Node(1)]
        split = F.when((_pick([n.shards for n in nodes], F.col("node")) > 1)
                       & (position >= _pick([n.cut for n in nodes], F.col("node"))), 1).otherwise(0)
        items = keep(boxes.select("group", "at", "piece", "bytes",
                                  (_pick(first, F.col("node")) + split).alias("node")), "shard-boxes")
        nodes, leaf = made, F.col("node")
    items = items.select("group", "piece", leaf.cast("int").alias("shard"))
    placed = rows.join(items, ["group", "piece"])
    return _numbered(placed.select("doc_id", "size", "text_crc32", "shard"), max(1, total.n // (shards * ROWS_AT_ONCE)))


def _numbered(placed: DataFrame, parts: int) -> DataFrame:
    """Number each shard's rows from 0, by parts of about equal size that tasks number on their own."""
    placed = keep(placed.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))), "shard-placed")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("shard", "_part").agg(F.count("*").alias("n")).select(
        "shard", "_part", F.coalesce(before, F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32")
    return placed.withColumn("_n", F.row_number().over(order)).join(starts, ["shard", "_part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_n") - 1).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, cut along the length, source and language of documents."""
    docs = read_documents(spark, base_dir)
    length = (F.log2(F.octet_length(F.coalesce("text", F.lit(""))) + 1) * (1 << 14)).cast("bigint")
    found = kd_shards(docs, [length, _code(F.col("source")), _code(F.col("lang"))], shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
