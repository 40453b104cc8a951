"""Run text code over documents in bounded slices, and keep intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from carebase.session import scratch_path

SLICE_BYTES = 2 << 20
_KEPT: dict[str, object] = {}  # what this worker keeps from task to task
_WANTED: set[str] = set()      # names in _KEPT that its present task asked for


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the path that the driver has it on, if they see that path."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def read_documents(spark: SparkSession, base_dir: str, table: str = "documents") -> DataFrame:
    find_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES of text each; one longer text stands alone."""
    start = held = 0
    for i, n in enumerate(pc.binary_length(column).fill_null(0).to_pylist()):
        if held and held + n > SLICE_BYTES:
            yield start, i - start
            start, held = i, 0
        held += n
    if start < len(column):
        yield start, len(column) - start


def keep_in_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returned when a task of this worker first asked for ``name``; kept until a task does without it."""
    _WANTED.add(name)
    if name not in _KEPT:
        _KEPT[name] = make()
    return _KEPT[name]


def begin_task(make: Callable[[], Callable]) -> Callable:
    """Call ``make`` for a new task, and free what earlier tasks kept in this worker and this one does not ask for."""
    _WANTED.clear()
    work = make()
    unused = _KEPT.keys() - _WANTED
    for name in unused:
        del _KEPT[name]
    if unused:
        pa.default_memory_pool().release_unused()
    return work


def add_from_text(docs: DataFrame, make: Callable[[], Callable[[list], Sequence]], fields: list[T.StructField],
                  text: str = "text", also: Sequence[str] = ()) -> DataFrame:
    """Add columns that Python code derives from each whole text.

    ``make`` runs once in a task and returns a function from a list of texts
    (and one list for each column in ``also``) to one list for each of ``fields``.
    Texts arrive in slices of a few MB, so memory does not follow the table or
    the batch size. A new column replaces an input column of the same name.
    """
    new = {f.name.lower() for f in fields}
    names = docs.columns
    kept = [i for i, n in enumerate(names) if n.lower() not in new]
    at = [names.index(c) for c in (text, *also)]
    out_names = [names[i] for i in kept] + [f.name for f in fields]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = begin_task(make)
        for batch in batches:
            for start, n in _slices(batch.column(at[0])):
                part = batch.slice(start, n)
                made = work(*[part.column(i).to_pylist() for i in at])
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept] + [pa.array(c, t) for c, t in zip(made, types, strict=True)],
                    names=out_names)

    return docs.mapInArrow(run, T.StructType([docs.schema.fields[i] for i in kept] + fields))


def keep_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents for which ``condition`` holds on what ``judge`` adds to them, with their own columns.

    ``judge`` sees ``doc_id`` and ``text``; the other columns wait in one packed
    column, so that none of them can clash with what it adds.
    """
    packed = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns
                                                      if c not in ("doc_id", "text")] or [F.lit(0)]).alias("_others"))
    own = [F.col(c) if c in ("doc_id", "text") else F.col(f"_others.`{c}`") for c in docs.columns]
    return judge(packed).filter(condition).select(own)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from these files, so neither a lost executor nor a second
    use of the table repeats the work before them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
