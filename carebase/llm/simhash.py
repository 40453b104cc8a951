"""Near-duplicate documents by 64-bit fingerprints of their word shingles."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebase.llm.graph import components
from carebase.llm.text import add_from_text, keep, read_documents, words

SEED = 42
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The bits that more than half of the shingles' hashes have, as a signed 64-bit number; 0 without words."""
    found = words(text)
    if not found:
        return 0
    grams = list(map(b" ".join, zip(*(found[i:] for i in range(shingle))))) or [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, len(grams))
    by_byte = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    ones = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * ones.ravel() > len(grams), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    return add_from_text(docs, lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]],
                         [T.StructField("fingerprint", T.LongType())], text)


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints that differ in at most ``max_bits`` bits.

    The 64 bits are cut into ``max_bits // 2 + 1`` segments, so that two close
    fingerprints differ by one bit at most in some segment. Every fingerprint is
    filed under each of its segments and looks up each segment and all of its
    one-bit neighbours; complete distances decide about what it finds. A
    segment is about 32 bits long at the usual distance, which keeps chance
    matches rare however many documents there are.
    """
    count = max_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    filed, asked = [], []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        mask = (1 << (high - low)) - 1
        part = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1))
        filed.append(F.struct(F.lit(i).alias("segment"), part.alias("value")))
        flips = [0] + [1 << bit if bit < 63 else -(1 << 63) for bit in range(high - low)]
        asked += [F.struct(F.lit(i).alias("segment"), part.bitwiseXOR(F.lit(flip)).alias("value")) for flip in flips]
    prints = prints.select("fingerprint").distinct()
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*filed)))
    probes = prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*asked)))
    return (probes.join(table, ["segment", "value"])
            .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``fingerprint`` and ``component_id`` (smallest id reachable over close fingerprints) of each document.

    NULL and empty texts have fingerprint 0 and link like any other. Repeated
    ids keep their rows. Equal fingerprints are one node, so copies add no links.
    An empty table gives an empty result.
    """
    prints = keep(add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle)
                  .select("doc_id", "fingerprint"), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(close_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = roots.union(roots.select("root", "root").distinct()).join(first, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest"))
    linked = linked.join(smallest, "root").select("fingerprint", "smallest")
    groups = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest document id of its near-duplicate group."""
    found = near_duplicates(read_documents(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays."""
    stay = near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(stay, "doc_id", "left_semi")
