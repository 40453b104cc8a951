"""Drop lines that many documents share, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebase.llm.text import read_documents

SPACE = "\t\n\v\f\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _line_key(line: Column, min_chars: int) -> Column:
    """A hash of the line without ASCII space around it and with A-Z in lower case; NULL for a shorter line."""
    bare = F.btrim(line, F.lit(SPACE))
    # lower() is fast on plain ASCII, where it changes A-Z alone; elsewhere it would also change other letters.
    lowered = F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))
    return F.when(F.char_length(bare) >= min_chars, F.md5(lowered))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with ``text`` less its common lines, and new columns ``n_lines`` (before) and ``n_dropped``.

    Lines are equal if they differ only in ASCII space at their ends and in the
    case of A-Z. A line of at least ``min_chars`` characters that stands in at
    least ``min_documents`` rows of ``docs`` is dropped wherever it stands. The
    others keep their order and spelling. Each row counts as a document, also
    one with a NULL or repeated ``doc_id``. A NULL text is one empty line and
    becomes an empty text. The new columns replace any of the same name.

    Only hashes are counted and looked up, so a line that millions of documents
    share is never gathered anywhere; texts move once, with their own row.
    """
    # Rows that agree in id and text lose the same lines, so the pair can name a row.
    row = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keys = F.transform(lines, lambda line: _line_key(line, min_chars))
    common = (docs.select(F.explode(F.array_distinct(keys)).alias("key")).filter("key is not null")
              .groupBy(F.unhex("key").alias("key")).agg(F.count("*").alias("n"))
              .filter(F.col("n") >= min_documents).select("key"))
    dropped = (docs.select(*row, F.posexplode(keys).alias("place", "key")).filter("key is not null")
               .withColumn("key", F.unhex("key")).join(common, "key", "left_semi")
               .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places"))
               .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "places"))

    others = [c for c in docs.columns if c.lower() not in ("doc_id", "text", "n_lines", "n_dropped")]
    whole = docs.select(*row, lines.alias("lines"), F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    text = F.array_join(F.when(F.col("places").isNull(), F.col("lines"))
                        .otherwise(F.transform(kept, lambda place: F.get("lines", place))), "\n")
    named = {"doc_id": F.col("doc_id"), "text": text.alias("text")}
    return (whole.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select(*[named.get(c, F.col(f"others.`{c}`")) for c in docs.columns if c in named or c in others],
                    F.size("lines").cast("bigint").alias("n_lines"),
                    F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_dropped")))


def documents_without_common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
