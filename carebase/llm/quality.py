"""Quality rules on word and line statistics, with an isolation forest for documents that look unlike the rest."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebase.llm.text import add_from_text, keep, keep_where, read_documents

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TREES = 100
TREE_ROWS = 1024       # each tree grows from about so many good documents, or more where the trees' parts are larger
DEPTH = 10
GOOD_LOSS_WEIGHT = 50  # rejecting one in a hundred good documents costs as much as keeping half of the bad ones
_STEADY = 20  # words of ordinary text added to each share, so that a few words alone don't look odd
_SYMBOLS = b"#*$%&|<>"
_UPPER = string.ascii_uppercase.encode()
_MARKS = string.punctuation.encode()


def _count(text: bytes, which: bytes) -> int:
    return len(text) - len(text.translate(None, which))


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside windows of ``size`` words that the text holds more than once, the first included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    code, most = ids[:n], len(known)
    for k in range(1, size):
        if most > (1 << 62) // len(known):
            code = np.unique(code, return_inverse=True)[1]
            most = int(code.max()) + 1
        code, most = code * len(known) + ids[k:k + n], most * len(known)
    _, which, found = np.unique(code, return_inverse=True, return_counts=True)
    if len(found) == n:
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = found[which] > 1
    edges[:n] += again
    edges[size:size + n] -= again
    return int(np.count_nonzero(np.cumsum(edges) > 0))


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The rules' counts, and what the forest looks at: word length and the shares of symbols, capitals and marks.

    Repeats have a fixed rule; ordinary texts vary so much in them that they would hide the rest from the forest.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    chars = len(text or "") - _count(raw, b" \t\n\r\x0b\x0c")
    counts = [n, chars, _count(raw, _SYMBOLS), len(lines) - len(set(lines)), repeated_words(words)]
    shares = [(chars + 5 * _STEADY) / (n + _STEADY), counts[2] / (n + _STEADY),
              _count(raw, _UPPER) / (chars + 5 * _STEADY), _count(raw, _MARKS) / (chars + 5 * _STEADY)]
    return counts, shares


def fails_rules(counts: list[int]) -> bool:
    return counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEAT_PERCENT * counts[0]


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which n random points are told apart."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


def grow_tree(rows: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random splits of ``rows`` in heap order (children of i: 2i+1 and 2i+2): feature, cut, and for leaves the path
    length as a multiple of the usual one."""
    rng = np.random.default_rng(seed)
    size = 2 ** (DEPTH + 1) - 1
    feature, cut, path = np.zeros(size, int), np.full(size, np.inf), np.zeros(size)
    todo = [(0, 0, rows)]
    while todo:
        node, level, part = todo.pop()
        spread = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 and level < DEPTH else []
        if len(spread):
            f = feature[node] = rng.choice(spread)
            at = cut[node] = rng.uniform(part[:, f].min(), part[:, f].max())
            todo += [(2 * node + 1, level + 1, part[part[:, f] <= at]), (2 * node + 2, level + 1, part[part[:, f] > at])]
        else:  # all later rows go left without a split, down to a leaf that keeps this path length
            while 2 * node + 1 < size:
                node = 2 * node + 1
            path[node] = level + _expected_path(len(part))
    return feature, cut, path / max(float(_expected_path(len(rows))), 1e-9)


@dataclass
class Forest:
    """One row a tree, as ``grow_tree`` returns them."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    threshold: float = np.inf

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Near 1 for rows that few random splits isolate, below 0.5 for ordinary ones; to four decimals."""
        trees = np.arange(len(self.feature))
        at = np.zeros((len(rows), len(trees)), int)
        for _ in range(DEPTH):
            value = np.take_along_axis(rows, self.feature[trees, at], axis=1)
            at = 2 * at + 1 + (value > self.cut[trees, at])
        return np.round(2.0 ** -self.path[trees, at].mean(axis=1), 4)

    def calibrate(self, scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> None:
        """The threshold that rejects most bad rows for the good ones it costs, from the number of both at each of the
        rising ``scores``; none without both kinds."""
        if good.any() and bad.any():
            rejected, lost = (1 - np.cumsum(n) / n.sum() for n in (bad, good))
            self.threshold = float(scores[np.argmax(rejected - GOOD_LOSS_WEIGHT * lost)])


def labelled_shares(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``shares`` and ``good`` of all labelled documents that pass the fixed rules."""
    def measure() -> object:
        def run(texts: list) -> list:
            made = [statistics(t) for t in texts]
            return [[s for _, s in made], [fails_rules(c) for c, _ in made]]
        return run

    known = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg((F.min("quality") > 0).alias("good")))
    fields = [T.StructField("shares", T.ArrayType(T.DoubleType())), T.StructField("failed", T.BooleanType())]
    measured = add_from_text(docs.select("doc_id", "text"), measure, fields).filter("not failed")
    return measured.select("doc_id", "shares").join(known, "doc_id")


def fit_forest(docs: DataFrame, labels: DataFrame) -> Forest | None:
    """Learn what good documents look like, and the threshold from good and bad ones; None without labelled rows.

    Every good document goes into one tree at least, and into more while trees
    would be small. All labelled documents are scored for the threshold.
    """
    rows = keep(labelled_shares(docs, labels), "labelled-shares")
    n_good, n = rows.agg(F.count_if("good"), F.count("*")).first()
    if not n:
        return None
    copies = -(-TREES * TREE_ROWS // (n_good or n))
    trees = F.sequence(F.lit(0), F.lit(min(copies, TREES) - 1))
    if copies < TREES:
        trees = F.array_distinct(F.transform(trees, lambda k: F.pmod(F.xxhash64("doc_id", k), F.lit(TREES)).cast("int")))

    def grow(part: pa.Table) -> pa.Table:
        shares, tree = np.array(part["shares"].to_pylist()), part["tree"][0].as_py()
        made = grow_tree(shares[np.lexsort(shares.T)], tree)
        return pa.table({"tree": pa.array([tree], pa.int32()), **{c: [v.tolist()] for c, v in zip(("feature", "cut", "path"), made)}})

    grown = ((rows.filter("good") if n_good else rows).select("shares", F.explode(trees).alias("tree")).groupBy("tree")
             .applyInArrow(grow, "tree int, feature array<bigint>, cut array<double>, path array<double>").collect())
    grown.sort(key=lambda r: r.tree)
    forest = Forest(*(np.array([r[c] for r in grown]) for c in ("feature", "cut", "path")))
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = shared.value.scores(np.array(batch.column(0).to_pylist()))
                yield pa.RecordBatch.from_arrays([pa.array(scores), batch.column(1)], names=["score", "good"])

    counts = (rows.select("shares", "good").mapInArrow(score, "score double, good boolean").groupBy("score")
              .agg(F.count_if("good"), F.count_if(~F.col("good"))).orderBy("score").collect())
    forest.calibrate(*map(np.array, zip(*counts)))
    return forest


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the rules' counts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept`` to documents.

    A document is kept if it passes the fixed rules and the forest of random
    splits doesn't isolate it sooner than the threshold learned from ``labels``
    (doc_id, quality 0 or 1). Without labels only the fixed rules decide. NULL
    and empty texts have no words and fail. Whole texts count, whatever their length.
    """
    forest = docs.sparkSession.sparkContext.broadcast(fit_forest(docs, labels))
    fields = [*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("base_failed", T.BooleanType()),
              T.StructField("anomaly", T.DoubleType()), T.StructField("kept", T.BooleanType())]

    def judge() -> object:
        def run(texts: list) -> list:
            made = [statistics(t) for t in texts]
            failed = np.array([fails_rules(c) for c, _ in made])
            known = forest.value
            scores = known.scores(np.array([s for _, s in made])) if known else np.zeros(len(made))
            kept = ~failed & (scores <= known.threshold if known else True)
            return [*zip(*(c for c, _ in made)), failed, scores, kept]
        return run

    return add_from_text(docs, judge, fields)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    judged = judge_quality(read_documents(spark, base_dir).select("doc_id", "text"),
                           read_documents(spark, base_dir, "labels"))
    return judged.drop("text").select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    return keep_where(docs, lambda d: judge_quality(d, labels), "kept")
