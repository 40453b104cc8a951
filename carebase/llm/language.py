"""Tell a document's language by how well text in each known language helps to compress it."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import groupby

import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebase.llm.text import add_from_text, read_documents

UNDETERMINED = "und"
SAMPLE_ROWS = 400         # labelled documents of each language that fill its dictionary
SAMPLE_CHARS = 20_000     # of longer ones a stretch stands in the sample, anywhere in the text
PIECE_CHARS = 2_000       # every text gives one piece before any gives a second
DICTIONARY_BYTES = 64 << 10
BLOCK = 4096              # texts are compressed in blocks, so that the dictionary helps all along
NARROW = 0.03             # a lead below this share of the size is no decision
_LETTER = regex.compile(r"\p{L}")


def _dictionary(texts: Iterable[str]) -> bytes:
    """The first pieces of all texts, then their second pieces and so on, as far as there is room."""
    texts, pieces, held = list(texts), [], 0
    for start in range(0, SAMPLE_CHARS, PIECE_CHARS):
        for text in texts:
            if held < DICTIONARY_BYTES and (piece := text[start:start + PIECE_CHARS]):
                pieces.append(piece.lower().encode())
                held += len(pieces[-1])
    return b"\n".join(pieces)[:DICTIONARY_BYTES]


def language_samples(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, bytes]:
    """Text in each language of ``docs`` (text, lang) for its dictionary.

    Takes the distinct texts with the smallest hashes, at most ``sample_rows`` of
    a language, so that copies count once. Where a long text's stretch begins
    follows from its hash, so all parts of texts are learned from.
    """
    size = F.char_length("text")
    start = F.when(size > SAMPLE_CHARS, F.pmod(F.xxhash64("text"), size - PIECE_CHARS)).otherwise(0) + 1
    stretch = F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS))
    hashed = (docs.filter("lang is not null and text is not null")
              .select("lang", stretch.alias("text")).withColumn("hash", F.xxhash64("text")))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = (hashed.select("lang", "hash").distinct().withColumn("_n", F.row_number().over(order))
              .filter(F.col("_n") <= sample_rows).select("lang", "hash"))
    texts = hashed.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    found = {lang: _dictionary(row.text for row in rows)
             for lang, rows in groupby(texts.orderBy("lang", "hash").toLocalIterator(), lambda row: row.lang)}
    return {lang: sample for lang, sample in found.items() if len(sample) >= 8}


class Languages:
    """A compressor with a dictionary for each language, at a fast and at a thorough level."""

    def __init__(self, samples: dict[str, bytes]) -> None:
        self.levels = []
        for level in (1, 9):
            made = {}
            for lang, sample in sorted(samples.items()):
                words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=level)
                made[lang] = zstandard.ZstdCompressor(level=level, dict_data=words, write_checksum=False,
                                                      write_content_size=False, write_dict_id=False)
            self.levels.append(made)

    def tell(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score between 0 and 1, and whether the lead over the next language is clear."""
        if not text or not self.levels[0] or not _LETTER.search(text):
            return UNDETERMINED, 0.0, False
        raw = text.lower().encode()
        blocks = [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]
        for made in self.levels:
            sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in made.items()}
            best, *others = sorted(sizes, key=sizes.get)
            lead = min((sizes[o] - sizes[best] for o in others), default=math.inf)
            if clear := lead >= NARROW * sizes[best] + 3:
                break
        return best, 1 / sum(math.exp(sizes[best] - s) for s in sizes.values()), clear


def add_language(docs: DataFrame, samples: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``clear`` to documents from their whole texts alone.

    The smallest compressed size wins. A narrow lead is rejected and measured
    again with a thorough search; if it stays narrow, ``clear`` is false. NULL
    texts and texts without a letter are ``und``, as is everything without samples.
    """
    def make() -> object:
        languages = Languages(samples)
        return lambda texts: list(zip(*map(languages.tell, texts)))

    return add_from_text(docs, make, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                                      T.StructField("clear", T.BooleanType())], text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = add_language(docs.select("doc_id", "text"), language_samples(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "clear")
