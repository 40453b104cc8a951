"""Encode documents with a byte-pair tokenizer, reusing the chunks that they share, and decode them again."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from carebase.llm.text import add_from_text, keep_in_worker, read_documents

VOCABULARY = "word_bpe_49k.json"
CHUNK_BITS = 10       # chunks of 1024 bytes on average
KEPT_WORDS = 250_000  # encoded words and joins, and bytes of encoded chunks, after which a worker starts anew
KEPT_BYTES = 16 << 20
_TABLE = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)


def cut_chunks(text: bytes, bits: int = CHUNK_BITS) -> list[bytes]:
    """Cut after each character whose rolling hash over the last 16 bytes has ``bits`` zeros on top.

    The bytes alone decide, so equal passages are cut alike wherever they stand.
    """
    raw = np.frombuffer(text, np.uint8)
    rolled = _TABLE[raw]
    for reach in (1, 2, 4, 8):
        rolled[reach:] = rolled[reach:] + (rolled[:-reach] << np.uint32(reach))
    ends = np.flatnonzero(rolled[:-1] >> np.uint32(32 - bits) == 0) + 1
    ends = [0, *ends[(raw[ends] & 0xC0) != 0x80].tolist(), len(text)]
    return [text[start:end] for start, end in zip(ends, ends[1:])] if text else []


def passage_key(text: str | None) -> int:
    """The smallest hash of a text's chunks, which copies and most near copies share."""
    return min(map(xxhash.xxh64_intdigest, cut_chunks((text or "").encode())), default=0) >> 1


class Chunk(NamedTuple):
    """A chunk's cut words at both ends, and the ids of what stands between its first and last white space."""

    head: bytes
    first: bytes
    last: bytes
    tail: bytes
    ids: bytes


class ChunkEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, put together from chunks.

    For tokenizers that drop white space and never join what it parts. Every
    chunk, and every word in new chunks, is encoded once while it is remembered.
    The word that a chunk's end cuts is encoded anew together with the whole
    words around it; if these come out as they did in their chunks, the join is
    right, and if not, the whole text is encoded anew.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, Chunk | None] = {}
        self.held = 0
        one, two, both = self._library([b"one", b"two", b"one \n two"])
        if both != one + two:
            raise ValueError(f"{path} keeps white space; its chunks can't be put together")

    def _library(self, texts: list[bytes]) -> list[bytes]:
        made = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in made]

    def _learn(self, texts: set[bytes]) -> None:
        new = [t for t in texts if t not in self.words]
        for start in range(0, len(new), 10_000):
            self.words.update(zip(new[start:start + 10_000], self._library(new[start:start + 10_000])))

    def _learn_chunks(self, chunks: set[bytes]) -> None:
        parts = {}
        for chunk in chunks:
            words = chunk.split()
            head = words.pop(0) if words and not chunk[:1].isspace() else b""
            if head == chunk:
                self.chunks[chunk] = None  # no white space: it lies inside a word
                continue
            tail = words.pop() if words and not chunk[-1:].isspace() else b""
            parts[chunk] = head, tail, words
        self._learn({word for _, _, words in parts.values() for word in words})
        for chunk, (head, tail, words) in parts.items():
            ids = b"".join(map(self.words.__getitem__, words))
            self.chunks[chunk] = Chunk(head, words[0] if words else b"", words[-1] if words else b"", tail, ids)
            self.held += len(chunk) + len(ids)

    def _parts(self, chunks: list[bytes]) -> list[bytes | tuple[bytes, bytes, bytes]]:
        """Ids of the chunks' insides and, between them, each cut word with the words before and after it."""
        parts: list = []
        before = word = b""
        for chunk in chunks:
            known = self.chunks[chunk]
            if known is None:
                word += chunk
                continue
            if word or known.head:
                parts.append((before, word + known.head, known.first))
            parts.append(known.ids)
            before, word = known.last, known.tail
        return [*parts, (before, word, b"")] if word else parts

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.words) > KEPT_WORDS:
            self.words = {}
        if self.held > KEPT_BYTES:
            self.chunks, self.held = {}, 0
        raw = [(t or "").encode() for t in texts]
        cut = [cut_chunks(t) for t in raw]
        self._learn_chunks({c for chunks in cut for c in chunks}.difference(self.chunks))
        parts = [self._parts(chunks) for chunks in cut]
        joins = {join for row in parts for join in row if isinstance(join, tuple)}
        self._learn({text for join in joins for text in (join[0], join[2], b" ".join(join)) if text})
        repaired = {join: self._repaired(*join) for join in joins}
        out = []
        for text, row in zip(raw, parts):
            ids = [repaired[part] if isinstance(part, tuple) else part for part in row]
            out.append(self._library([text])[0] if None in ids else b"".join(ids))
        return out

    def _repaired(self, before: bytes, word: bytes, after: bytes) -> bytes | None:
        """Ids of a cut word, or None if it changes those of the words around it."""
        ids = self.words[b" ".join((before, word, after))]
        head, tail = self.words.get(before, b""), self.words.get(after, b"")
        if len(head) + len(tail) <= len(ids) and ids.startswith(head) and ids.endswith(tail):
            return ids[len(head):len(ids) - len(tail)]
        return None

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (packed little-endian unsigned 32-bit numbers) and ``decoded`` to documents.

    ``vocabulary`` is the path of a tokenizer file that every executor can open.
    Documents are first dealt out by their smallest chunk, so that copies meet in
    one task and their chunks are encoded once; Spark splits large groups. NULL
    and empty texts get no ids and an empty decoded text.
    """
    def key() -> Callable:
        return lambda texts: [[passage_key(t) for t in texts]]

    def encode() -> Callable:
        encoder = keep_in_worker(vocabulary, lambda: ChunkEncoder(vocabulary))  # it keeps what it knows from task to task

        def run(texts: list) -> list:
            ids = encoder.encode(texts)
            return [ids, map(encoder.decode, ids)]
        return run

    dealt = add_from_text(docs, key, [T.StructField("_passage", T.LongType())], text).hint("rebalance", "_passage")
    return add_from_text(dealt, encode, [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())],
                         text).drop("_passage")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of its decoded text."""
    return token_digests(read_documents(spark, base_dir))


def token_digests(docs: DataFrame) -> DataFrame:
    found = encode_documents(docs.select("doc_id", "text"), default_vocabulary())
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
