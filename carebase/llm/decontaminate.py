"""Find benchmark passages in documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebase.llm.text import add_from_text, keep, keep_where, read_documents

# Letters, digits and everything beyond ASCII make words; A-Z become a-z and the rest separates.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                 for c in range(256))
BLOCK_WINDOWS = 200_000


def letter_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_LETTERS).split() if text else []


def item_windows(benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Distinct windows of ``size`` consecutive words (or the whole shorter item) with the ids that have them."""
    def cut() -> object:
        def run(texts: list) -> list:
            out = []
            for found in map(letter_words, texts):
                out.append(sorted({b" ".join(found[i:i + size]).decode() for i in range(max(1, len(found) - size + 1))})
                           if found else [])
            return [out]
        return run

    rows = add_from_text(benchmark.select(F.col("item_id").cast("string"), "text"), cut,
                         [T.StructField("windows", T.ArrayType(T.StringType()))])
    return (rows.filter("item_id is not null").select("item_id", F.explode("windows").alias("window")).distinct()
            .groupBy("window").agg(F.collect_list("item_id").alias("items")))


def _word_counts(docs: DataFrame, wanted: Broadcast) -> dict[bytes, int]:
    """How often the words of a block of windows stand in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, asked = Counter(), wanted.value
        for batch in batches:
            for text in batch.column(0):
                seen.update(filter(asked.__contains__, letter_words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         names=["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.toLocalIterator()}


def _index(windows: list, counts: dict[bytes, int]) -> dict:
    """Windows by their rarest word, then by its position and the window's length.

    A document holds a window only if it holds all of its words, so one word,
    the rarest, is all that has to be looked up.
    """
    index: dict = defaultdict(lambda: defaultdict(dict))
    for row in windows:
        found = tuple(row.window.encode().split(b" "))
        at = min(range(len(found)), key=lambda i: (counts.get(found[i], 0), found[i], i))
        index[found[at]][at, len(found)][found] = row["items"]
    return {word: {place: dict(at) for place, at in places.items()} for word, places in index.items()}


def _spans(found: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    spans, items = [], set()
    for i in [i for i, word in enumerate(found) if word in index]:
        for (at, size), known in index[found[i]].items():
            start = i - at
            if start >= 0 and start + size <= len(found):
                if hit := known.get(tuple(found[start:start + size])):
                    spans.append((start, start + size))
                    items.update(hit)
    return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Add ``n_words``, ``spans`` (word ranges inside benchmark windows, end exclusive) and ``items`` to documents.

    Windows are ordered by their words' rarity in the documents; each is looked
    up by its rarest word, checked against the document's bounds from that
    word's position, and compared in full. Tasks get the windows in blocks of
    BLOCK_WINDOWS at most, so a large benchmark takes more passes, not more
    memory. NULL texts have no words, items without an id or words match nothing.
    """
    spark = docs.sparkSession
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("spans", span),
              T.StructField("items", T.ArrayType(T.StringType()))]
    windows = keep(item_windows(benchmark, size), "windows")
    blocks = max(1, math.ceil(windows.count() / BLOCK_WINDOWS))
    texts, out = docs.select("text"), docs
    for block in range(blocks):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        asked = spark.sparkContext.broadcast({w for row in part for w in row.window.encode().split(b" ")})
        index = spark.sparkContext.broadcast(_index(part, _word_counts(texts, asked) if part else {}))

        def look(index: Broadcast = index) -> object:
            def run(texts: list, spans: list | None = None, items: list | None = None) -> list:
                made: tuple[list, list, list] = ([], [], [])
                for k, text in enumerate(texts):
                    found = letter_words(text)
                    at, ids = _spans(found, index.value)
                    if spans is not None:
                        at += [(s["start"], s["end"]) for s in spans[k]]
                        ids.update(items[k])
                    made[0].append(len(found))
                    made[1].append([{"start": s, "end": e} for s, e in _merged(at)])
                    made[2].append(sorted(ids))
                return list(made)
            return run

        out = add_from_text(out, look, fields, also=("spans", "items") if block else ())
    return out


def add_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """The passages with ``n_hit``, the words inside them, and ``contaminated``: at least a twentieth of all words."""
    found = find_benchmark_passages(docs, benchmark, size)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, in how many items, and whether that is too much."""
    found = add_contamination(read_documents(spark, base_dir).select("doc_id", "text"),
                              read_documents(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return keep_where(docs, lambda d: add_contamination(d, benchmark), "not contaminated")
