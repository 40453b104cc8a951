"""Write web pages as WARC archives, and read archives back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebase.llm.text import find_package, keep, read_documents
from carebase.session import scratch_path

FILE_BYTES = 1 << 30   # compressed size after which a task begins a new file
SMALL_RANGE = 8 << 20  # bytes of payloads that are worth a task of their own
SAMPLED = 64           # page ids that weigh a range
RECORD = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSED = "range int, page_id bigint, sha1 binary, refers_to bigint, url string, size bigint, record binary"
COMPRESSED_NAMES = [c.split()[0] for c in COMPRESSED.split(", ")]
MANIFEST = "file string, bytes bigint, sha256 string, records bigint"
READ = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
        "payload_digest string, payload binary")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own, the same bytes for the same content."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items()),
             f"WARC-Block-Digest: sha1:{_digest(block)}", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
                refers_to: int | None, date: str) -> bytes:
    headers = {"WARC-Record-ID": f"<{RECORD}{'' if page_id is None else page_id}>", "WARC-Date": date,
               "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if refers_to is None:
        return _record("response", headers, http + payload)
    return _record("revisit", headers | {"WARC-Refers-To": f"<{RECORD}{refers_to}>", "WARC-Profile": PROFILE}, http)


def _range_starts(ids: DataFrame, file_bytes: int) -> np.ndarray:
    """Page ids at which a new range begins, so that ranges hold about equal bytes.

    They follow from the pages alone: ids are weighed on a sample that their own
    hashes choose, so another run or cluster cuts the archives alike. A range of
    a large table fills about one file; a small table gets up to 64 ranges.
    """
    rows, size = ids.agg(F.count("page_id"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = 1 + size // (4 * file_bytes) + min(63, size // SMALL_RANGE)
    step = max(1, rows // (ranges * SAMPLED))
    chosen = ids.filter(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0))
    sample = np.array(chosen.select("page_id", "size").collect(), np.int64).reshape(-1, 2)
    sample = sample[np.lexsort(sample.T[::-1])]
    weight = np.cumsum(sample[:, 1] + 1)
    return np.unique(sample[np.searchsorted(weight, weight[-1:] * np.arange(1, ranges) / ranges), 0])


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = "2000-01-01T00:00:00Z",
                   min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in ``folder`` and return their manifest.

    Pages are sorted by id over all files. Of pages with equal payloads of at
    least ``min_bytes`` the one with the largest id holds the payload and the
    others refer to it. The same pages always give the same files. A task writes
    under temporary names, then renames each file to one that holds its position
    and digest; only files in the manifest, which is written last, count. So
    neither repeated nor stopped tasks leave half a file or a record twice.
    ``folder`` is new and open to all executors. A NULL page is an empty payload;
    pages without an id are never referred to.

    Copies are found on digests alone. Payloads are compressed where they are
    read and move once, to the task that writes them.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sha1 = F.unhex(F.sha1(payload)).alias("sha1")
    ids = keep(pages.select("page_id", sha1, F.octet_length(payload).cast("bigint").alias("size")), "page-digests")
    starts = _range_starts(ids, file_bytes)
    holders = (ids.filter(F.col("size") >= min_bytes).groupBy("sha1")
               .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1 and refers_to is not null"))
    # A reference stands before the page that it is for, which has the same id and digest.
    references = (ids.join(holders, "sha1").filter("page_id is null or page_id != refers_to")
                  .select("page_id", "sha1", "refers_to", F.lit(None).cast("string").alias("url"),
                          F.lit(None).cast("binary").alias("payload")).distinct())
    rows = references.unionByName(pages.select("page_id", sha1, F.lit(None).cast("bigint").alias("refers_to"),
                                               F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload")))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                made = [(r["payload"] is not None and page_record(r["page_id"], r["url"], r["payload"], len(r["payload"]),
                                                                  base64.b32encode(r["sha1"]).decode(), None, date)) or None
                        for r in part.to_pylist()]
                page_ids = part.column("page_id")
                ranges = np.searchsorted(starts, page_ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges, pa.int32()), page_ids.cast(pa.int64()), part.column("sha1"), part.column("refers_to"), part.column("url"),
                     pc.binary_length(part.column("payload")).cast(pa.int64()), pa.array(made, pa.binary())], names=COMPRESSED_NAMES)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        done, out, current, reference = [], None, None, None

        def close() -> None:
            out.close()
            name = f"{current:06d}-{number:04d}-{check.hexdigest()[:16]}.warc.gz"
            store.move(temporary, f"{root}/{name}")
            done.append((name, size, check.hexdigest(), records))

        for row in (r for batch in batches for r in batch.to_pylist()):
            page = row["page_id"], row["sha1"]
            if row["refers_to"] is not None:
                reference = page, row["refers_to"]
                continue
            if out is not None and (size >= file_bytes or row["range"] != current):
                close()
                out = None
            if row["range"] != current:
                current, number = row["range"], -1
            if out is None:
                temporary, number = f"{root}/_{uuid.uuid4().hex}.tmp", number + 1
                out, size, records, check = store.open_output_stream(temporary), 0, 0, hashlib.sha256()
            data = row["record"]
            if reference is not None and reference[0] == page:
                data = page_record(row["page_id"], row["url"], b"", row["size"], base64.b32encode(row["sha1"]).decode(),
                                   reference[1], date)
            out.write(data)
            check.update(data)
            size, records = size + len(data), records + 1
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in done], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string(), pa.int64()))],
            names=["file", "bytes", "sha256", "records"])

    find_package(pages.sparkSession)
    written = (rows.mapInArrow(compress, COMPRESSED).repartition("range")
               .sortWithinPartitions("range", "page_id", "sha1", F.col("refers_to").desc_nulls_last(), "url").mapInArrow(write, MANIFEST))
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _headers(file: gzip.GzipFile) -> dict[str, str] | None:
    """The header lines up to an empty one; None at the end of the file."""
    first = file.readline()
    if not first:
        return None
    out = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(RECORD)
    return int(number) if number else None


def read_archives(folder: str, manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the archives in ``manifest``, one file a task; damaged blocks and payloads raise an error."""
    files = max(1, manifest.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                while (headers := _headers(file)) is not None:
                    block = file.read(int(headers["content-length"]))
                    file.read(4)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    kept = headers["warc-type"] == "response"
                    if headers["warc-block-digest"] != f"sha1:{_digest(block)}" or kept and _digest(payload) != digest:
                        raise ValueError(f"{name}: record {headers['warc-record-id']} is damaged")
                    size = int(http.lower().rpartition(b"content-length:")[2])
                    rows.append((_page(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"],
                                 _page(headers.get("warc-refers-to")), size, digest,
                                 payload if payloads and kept else None))
                    held += len(payload) * payloads + 500
                    if held > 8 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
            yield _batch(rows)

    return manifest.select("file").repartition(files).mapInArrow(read, READ)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      names=[c.split()[0] for c in READ.split(", ")])


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder, then list the records read back from them."""
    folder = scratch_path(spark, "warc")
    manifest = write_archives(read_documents(spark, base_dir, "pages"), folder)
    return read_archives(folder, manifest, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
