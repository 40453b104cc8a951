"""Align the tokens that two tokenizers make of the same texts, and count which token ids stand for the same bytes."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carebase.llm.text import _slices, keep, read_documents
from carebase.session import env_path

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 500_000      # characters from which on a run of white space could exhaust the fast encoder's stack
BLOCK_DOCS = 1 << 15     # documents that one bitmap covers
BLOCK_POSTINGS = 1 << 22  # pairs in documents after which a block ends early
DENSE = BLOCK_DOCS // 8  # bytes of a bitmap that isn't packed


class Tokens(NamedTuple):
    """One tokenizer: ids of a list of texts, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    spelled: list[bytes]


def byte_level_tokens(path: str) -> Tokens:
    """A byte-level tokenizer, applied to a space and the text; special tokens in a text are plain text."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    special = {t["id"] for t in held["added_tokens"]}
    # Bytes that print as themselves stand for themselves; the others follow from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in held["model"]["vocab"].items() if i not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    spelled = [b""] * (1 + max(*ranks.values(), *special))
    for token, i in ranks.items():
        spelled[i] = token

    def encode(text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return fast.encode_ordinary(" " + text)
        return plain.encode(" " + text, add_special_tokens=False).ids

    return Tokens(lambda texts: [encode(t) for t in texts], spelled)


def piece_tokens(path: str) -> Tokens:
    """A piece tokenizer, which puts the space before the text itself."""
    model = SentencePieceProcessor(model_file=path)
    spelled = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Tokens(lambda texts: model.encode(texts, num_threads=1), spelled)


def pack_bitmap(members: np.ndarray) -> bytes:
    """A set of ascending numbers below BLOCK_DOCS: few of them as 16-bit numbers, many as one bit each."""
    if members.size * 2 < DENSE:
        return members.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCS, bool)
    bits[members] = True
    return np.packbits(bits).tobytes()


def unpack_bitmap(packed: bytes) -> np.ndarray:
    if len(packed) < DENSE:
        return np.frombuffer(packed, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


class Alignment(NamedTuple):
    """Aligned texts, one entry of each list for each text, and how often each pair is linked in each text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    doc: np.ndarray
    pair: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns texts by the bytes that their tokens cover.

    Where a token of A and one of B end at the same byte, a group ends. Between
    any two ends of either kind lies just one overlap of an A and a B token, so
    links are found by merging the ends, without comparing tokens.
    """

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        self.sizes = [np.array([len(s) for s in tokens.spelled]) for tokens in (a, b)]
        # Decimal ids with what follows them: a comma within a group, or the mark that ends its side.
        self.names = [f"{i}{mark}" for tokens, end in ((a, "|"), (b, ";"))
                      for i in range(len(tokens.spelled)) for mark in (",", end)]

    def align(self, texts: list[str | None]) -> Alignment:
        given = [i for i, t in enumerate(texts) if t]
        chosen = [texts[i] for i in given]
        encoded = zip(given, self.a.encode(chosen), self.b.encode(chosen)) if chosen else ()
        spell = [partial(map, tokens.spelled.__getitem__) for tokens in (self.a, self.b)]
        good = [(i, a, b) for i, a, b in encoded if b"".join(spell[0](a)) == b" " + texts[i].encode() == b"".join(spell[1](b))]
        out = Alignment(*np.zeros((4, len(texts)), np.int64), [""] * len(texts), *np.zeros((3, 0), np.int64))
        if not good:
            return out
        rows = np.array([i for i, _, _ in good])
        n_a, n_b = (np.array([len(g[side]) for g in good]) for side in (1, 2))
        a, b = (np.concatenate([np.array(g[side]) for g in good]) for side in (1, 2))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # Texts stand one behind the other; before[e] counts the ends at or before byte e.
        ends = np.zeros((2, end_a[-1] + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        before_a, before_b, before_both, before_any = (np.cumsum(e, dtype=np.int32)
                                                       for e in (*ends, ends[0] & ends[1], ends[0] | ends[1]))
        text_ends = end_a[np.cumsum(n_a) - 1]
        n_groups, n_links = (np.diff(count[text_ends], prepend=0) for count in (before_both, before_any))

        # Each side's tokens follow one another; within a group all of A stand before all of B.
        both = np.flatnonzero(ends[0] & ends[1])
        place_a = np.arange(a.size) + np.r_[0, before_b[both]][before_both[end_a - 1]]
        place_b = np.arange(b.size) + before_a[both][before_both[end_b - 1]]
        order = np.empty(a.size + b.size, np.int64)
        order[place_a] = 2 * a + ends[1, end_a]
        order[place_b] = 2 * (len(self.a.spelled) + b) + ends[0, end_b]
        stops = np.cumsum(n_a + n_b)
        for i, start, stop in zip(rows, np.r_[0, stops], stops):
            out.groups[i] = "".join(map(self.names.__getitem__, order[start:stop].tolist()))[:-1]

        cuts = np.flatnonzero(ends[0] | ends[1])
        pairs = a[before_a[cuts - 1]] * len(self.b.spelled) + b[before_b[cuts - 1]]
        width = len(self.a.spelled) * len(self.b.spelled)
        linked, times = np.unique(np.repeat(rows, n_links) * width + pairs, return_counts=True)
        for column, values in zip(out, (n_a, n_b, n_groups, n_links)):
            column[rows] = values
        return out._replace(doc=linked // width, pair=linked % width, times=times)


INDEX = {"block": T.LongType(), "doc": T.IntegerType(), "n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(),
         "n_links": T.LongType(), "groups_sha256": T.StringType(), "a": T.IntegerType(), "b": T.IntegerType(),
         "n_docs": T.LongType(), "planes": T.ArrayType(T.BinaryType())}


def _batch(first: tuple[str, pa.Array], columns: dict[str, np.ndarray | list]) -> pa.RecordBatch:
    """Rows of the index; columns that are not given are NULL."""
    types = {name: to_arrow_type(kind) for name, kind in INDEX.items()}
    return pa.RecordBatch.from_arrays(
        [first[1], *(pa.array(columns[name], t) if name in columns else pa.nulls(len(first[1]), t) for name, t in types.items())],
        names=[first[0], *types])


def _postings(block: int, found: list[tuple[np.ndarray, ...]], n_b_ids: int) -> Iterator[dict[str, np.ndarray | list]]:
    """The pairs of a block of documents, each with its bitmaps: plane k holds the documents whose link count has bit k."""
    doc, pair, times = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(pair, kind="stable")
    doc, pair, times = doc[order], pair[order], times[order]
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    links = np.add.reduceat(times, starts) if starts.size else starts
    for first in range(0, starts.size, 20_000):
        some = slice(first, first + 20_000)
        planes = []
        for start, end in zip(starts[some], np.r_[starts[1:], pair.size][some]):
            members, count = doc[start:end], times[start:end]
            planes.append([pack_bitmap(members[(count >> k & 1) > 0]) for k in range(int(count.max()).bit_length())])
        ids = pair[starts[some]]
        yield {"block": np.full(ids.size, block), "a": ids // n_b_ids, "b": ids % n_b_ids, "n_links": links[some],
               "n_docs": np.diff(np.r_[starts, pair.size])[some], "planes": planes}


def index_pairs(docs: DataFrame, row_id: str, make: Callable[[], Aligner]) -> DataFrame:
    """Align all texts once and write what each document and each linked pair needs.

    A row with ``doc`` describes that document of its ``block``, a row with ``a``
    and ``b`` the documents of the block in which the two ids are linked. A
    task ends a block after BLOCK_DOCS documents or BLOCK_POSTINGS pairs, so its
    memory doesn't depend on the table.
    """
    schema = T.StructType([docs.schema[row_id], *(T.StructField(name, kind) for name, kind in INDEX.items())])
    id_type = to_arrow_type(docs.schema[row_id].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        block, held, found = TaskContext.get().partitionId() << 32, 0, []

        def finish() -> Iterator[pa.RecordBatch]:
            for columns in _postings(block, found, len(aligner.b.spelled)) if found else ():
                yield _batch((row_id, pa.nulls(len(columns["a"]), id_type)), columns)

        for batch in batches:
            for start, n in _slices(batch.column(1)):
                for at in range(start, start + n, BLOCK_DOCS):
                    part = batch.slice(at, min(BLOCK_DOCS, start + n - at))
                    if held + part.num_rows > BLOCK_DOCS or sum(len(f[0]) for f in found) > BLOCK_POSTINGS:
                        yield from finish()
                        block, held, found = block + 1, 0, []
                    made = aligner.align(part.column(1).to_pylist())
                    found.append(((made.doc + held).astype(np.uint16), made.pair, made.times.astype(np.int32)))
                    yield _batch((row_id, part.column(0)), {
                        "block": np.full(part.num_rows, block), "doc": np.arange(held, held + part.num_rows),
                        "n_a": made.n_a, "n_b": made.n_b, "n_groups": made.n_groups, "n_links": made.n_links,
                        "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in made.groups]})
                    held += part.num_rows
        yield from finish()

    return keep(docs.select(row_id, "text").mapInArrow(run, schema), "token-pairs")


def pair_counts(index: DataFrame) -> DataFrame:
    """For each linked pair ``a`` and ``b``: in how many documents, by how many links, and whether no other ``a`` has more links to ``b``.

    Blocks cover different documents, so their bits add up.
    """
    counts = (index.filter("a is not null").groupBy("a", "b")
              .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")))
    most = counts.groupBy("b").agg(F.max("n_links").alias("most"))
    return counts.join(most, "b").select("a", "b", "n_docs", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def _document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Send each pair's count back along its bitmaps and add up what arrives at each document."""
    sent = (index.filter("a is not null").select("block", "a", "b", "planes")
            .join(counts.select("a", "b", F.col("n_links").alias("count"), "best"), ["a", "b"])
            .select("block", "count", "best", "planes").repartition("block").sortWithinPartitions("block"))

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = None, None

        def scores() -> pa.RecordBatch:
            docs = np.flatnonzero(sums[1])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(docs.size, block)), pa.array(docs, pa.int32()), *map(pa.array, sums[:, docs])],
                names=["block", "doc", "n_best", "count_sum"])

        for batch in batches:
            for at, count, best, planes in zip(*(c.to_pylist() for c in batch.columns)):
                if at != block:
                    if block is not None:
                        yield scores()
                    block, sums = at, np.zeros((2, BLOCK_DOCS), np.int64)
                for k, plane in enumerate(planes):
                    docs = unpack_bitmap(plane)
                    sums[1, docs] += count << k
                    if best:
                        sums[0, docs] += 1 << k
        if block is not None:
            yield scores()

    return sent.mapInArrow(receive, "block bigint, doc int, n_best bigint, count_sum bigint")


def align_tokenizers(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                     row_id: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """How the tokens of each text align, and the counts of all linked pairs of ids.

    The first table has a row for each row of ``docs``: ``row_id``, numbers of
    tokens, groups and links, a digest of the groups, ``n_best`` (links to the
    id most often linked to their B id) and ``count_sum`` (over its links, how
    often their pair is linked in all texts). The second is that of ``pair_counts``.
    A text that is NULL, empty or not spelled exactly by its tokens has none.
    Each row counts, also with a NULL or repeated id; other columns aren't used.
    ``byte_level`` and ``pieces`` are vocabulary files that all executors see.
    """
    byte_level = byte_level or os.path.join(env_path("TOKENIZER_DIR"), BYTE_LEVEL)
    pieces = pieces or os.path.join(env_path("TOKENIZER_DIR"), PIECES)
    index = index_pairs(docs, row_id, lambda: Aligner(byte_level_tokens(byte_level), piece_tokens(pieces)))
    counts = keep(pair_counts(index), "pair-counts")
    scores = _document_scores(index, counts)
    none = F.lit(0).cast("bigint")
    aligned = (index.filter("doc is not null").join(scores, ["block", "doc"], "left")
               .select(row_id, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
                       F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"))
    return aligned, counts


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    return align_tokenizers(read_documents(spark, base_dir))[0]
