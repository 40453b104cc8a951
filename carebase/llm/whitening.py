"""Whiten embedding vectors: project them on their principal components and give each component unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from carebase.llm.text import read_documents

SCALE, SHIFT = 64, 1_000_000   # an entry c becomes the whole number floor(64 c) + 1000000
COMPONENTS = 32
BLOCK = 4096                   # vectors that a task turns into a matrix at once
STEPS = 12                     # most correction steps; each about doubles the number of right digits

Wide = np.longdouble


class Whitening(NamedTuple):
    """What is known of all ``n`` vectors: exact sums, and the components with their variances."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total: float

    def centre(self) -> np.ndarray:
        return np.array([s // self.n for s in self.sums], np.int64)

    def rest(self) -> np.ndarray:
        """The mean less its whole part; exact to double precision even for large sums."""
        return np.array([s % self.n / self.n for s in self.sums])

    def apply(self, x: np.ndarray, k: int) -> np.ndarray:
        """The first ``k`` whitened coordinates of whole-number vectors; NaN for components without variance."""
        scale = np.full(len(self.variances), np.nan)
        scale[self.varied()] = 1 / np.sqrt(self.variances[self.varied()])
        return ((x - self.centre()) - self.rest()) @ self.components[:, :k] * scale[:k]

    def varied(self) -> np.ndarray:
        """Components whose variance is more than rounding error."""
        return self.variances > len(self.sums) * np.finfo(float).eps * max(self.variances.max(initial=0), 0)


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as a whole-number matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            values = part.column(column).flatten().to_numpy(zero_copy_only=False).astype(float)
            yield part, np.floor(SCALE * values.reshape(part.num_rows, -1)).astype(np.int64) + SHIFT


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has no NULL and no infinite or missing number, and as many entries as most vectors have."""
    number = lambda c: c.isNotNull() & (F.abs(c) < float("inf"))  # NaN counts as larger than any number
    whole = rows.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, number))
    sizes = whole.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("n"))
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return whole.filter(F.size(vector) == (common["size"] if common else 0))


def _summed(rows: DataFrame, make: Callable[[np.ndarray], np.ndarray], kind: str) -> tuple[int, dict[tuple[int, int], object]]:
    """The number of vectors and the sum over all of them of the matrix that ``make`` derives from a block.

    A task adds up its own blocks and sends one row for each entry, so what
    is shuffled depends on the number of tasks and entries, not on vectors.
    """
    schema = T.StructType.fromDDL(f"i int, j int, n bigint, v {kind}")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for part, x in _blocks(batches, 0):
            made = make(x)
            total, n = made if total is None else total + made, n + part.num_rows
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(np.full(i.size, n), pa.int64()),
                 pa.array(total.ravel(), to_arrow_type(schema["v"].dataType))], names=schema.names)

    value = F.col("v").cast("decimal(20,0)") if kind == "bigint" else F.col("v")
    found = rows.mapInArrow(add_up, schema).groupBy("i", "j").agg(F.sum("n").alias("n"), F.sum(value).alias("v")).collect()
    return (found[0].n if found else 0), {(r.i, r.j): r.v for r in found}


def _matrix(entries: dict[tuple[int, int], float]) -> np.ndarray:
    size = 1 + max(i for i, _ in entries)
    out = np.zeros((size, size))
    for at, v in entries.items():
        out[at] = v
    return out


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns, right to double precision.

    Single-precision eigenvectors are the start. Each step measures, in wider
    numbers, how far the vectors are from orthonormal and the matrix from
    diagonal in them, and corrects both by matrix products (Ogita and Aishima,
    2018). Where eigenvalues lie too close together for that, the vectors of
    such a cluster are first turned by solving the small problem that the
    matrix poses within their span, shifted by the cluster's mean so that its
    differences keep their digits.
    """
    a = np.asarray(matrix, Wide)
    size = float(np.abs(a).max(initial=0)) or 1.0
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(Wide)
    one = np.eye(len(a), dtype=Wide)
    before = np.inf
    for _ in range(STEPS):
        off = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(off))
        order = np.argsort(-values, kind="stable")
        x, off, s, values = x[:, order], off[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        blur = 2 * (np.linalg.norm((s - np.diag(values)).astype(float), 2) + np.linalg.norm(off.astype(float), 2))
        gaps = values - values[:, None]
        close = np.abs(gaps) <= blur
        step = np.where(close, off / 2, (s + values * off) / np.where(close, 1, gaps))
        x = x + x @ step
        ends = [0, *(np.flatnonzero(values[:-1] - values[1:] > blur) + 1), len(a)]
        for start, end in zip(ends, ends[1:]):
            if end - start > 1:
                span = x[:, start:end]
                shift = values[start:end].mean()
                inner = span.T @ (a @ span - shift * span)
                x[:, start:end] = span @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1][:, ::-1].astype(Wide)
        size_of_step = float(np.abs(step).max(initial=0))
        if size_of_step < 1e-17 or size_of_step >= before and before < 1e-14:
            break
        before = size_of_step
    for _ in range(3):  # rounding between close eigenvalues leaves vectors slightly askew
        x = x + x @ (one - x.T @ x) / 2
    values = (x * (a @ x)).sum(0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), x[:, order].astype(float)


def fit(rows: DataFrame, vector: str = "embedding") -> Whitening | None:
    """Learn from all ``rows``, which hold usable vectors; None if there are none.

    The covariance is summed around the whole part of the mean, where products
    of whole numbers are exact, so it doesn't depend on how the rows are split.
    """
    rows = rows.select(vector)
    n, found = _summed(rows, lambda x: x.sum(0)[None], "bigint")
    if not n:
        return None
    sums = [int(found[0, j]) for j in range(len(found))]
    centre = np.array([s // n for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        d = (x - centre).astype(float)
        return d.T @ d

    rest = np.array([Wide(s % n) / n for s in sums])
    covariance = _matrix(_summed(rows, products, "double")[1]).astype(Wide) / n - np.outer(rest, rest)
    variances, components = eigenvectors(covariance)
    return Whitening(n, sums, variances, components, float(np.trace(covariance)))


def identity_error(rows: DataFrame, vector: str, model: Whitening, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, by a pass over them."""
    used = np.flatnonzero(model.varied()[:components])

    def products(x: np.ndarray) -> np.ndarray:
        w = model.apply(x, components)[:, used]
        return w.T @ w

    if not used.size:
        return 0.0
    found = _matrix(_summed(rows.select(vector), products, "double")[1]) / model.n
    return float(np.abs(found - np.eye(used.size)).max())


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each row the exact sum of (n x - sum)^2; None where it exceeds 64 bits."""
    centre, rest = (np.array([f(s, n) for s in sums], np.int64) for f in (int.__floordiv__, int.__mod__))
    d = x - centre
    widest = (int(np.abs(d).max(initial=0)) + 1) * n
    if widest * widest * len(sums) < 1 << 63:
        return ((n * d - rest) ** 2).sum(1).tolist()
    exact = [sum((n * int(v) - int(r)) ** 2 for v, r in zip(row, rest)) for row in d]
    return [v if v < 1 << 63 else None for v in exact]


WHITENED = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(rows: DataFrame, row_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component: ``row_id``, ``component`` (from 1) and what is measured.

    ``whitened`` is the vector's coordinate, ``explained`` the component's share
    of all variance, ``identity_error`` how far the coordinates' covariance is
    from the identity, ``n`` the number of vectors and ``deviation`` n squared
    times the vector's squared distance from the mean. Vectors that are NULL,
    hold a NULL or infinite number, or have another length than most are left
    out; each other row counts, also with a NULL or repeated id. A component
    without variance, as when there are fewer vectors than components, has
    NULL coordinates. Other columns of ``rows`` are not used.
    """
    rows = usable_vectors(rows.select(row_id, vector), vector)
    schema = T.StructType([rows.schema[row_id], *T.StructType.fromDDL(WHITENED).fields])
    model = fit(rows, vector)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    error = identity_error(rows, vector, model, components)
    k = min(components, len(model.sums))
    explained = model.variances[:k] / model.total if model.total > 0 else np.zeros(k)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches, 1):
            m = len(x)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(np.repeat(np.arange(m), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, model.n)),
                pa.array(deviations(x, model.n, model.sums), pa.int64()).take(pa.array(np.repeat(np.arange(m), k))),
                pa.array(model.apply(x, k).ravel(), from_pandas=True),
                pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))], names=schema.names)

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding."""
    return whiten(read_documents(spark, base_dir, "embeddings"))
