"""Archives of made-up pages against a plain version of the rule for copies."""

import base64
import hashlib
from collections import defaultdict

import pytest

from carebase.llm import warc

PAGES = [(i * 7 - 500, f"http://a.example/{i}", ["", "<p>é</p>", None, f"own {i}", "x\r\n\r\ny" * 50][i % 5]) for i in range(300)]
PAGES += [(None, "http://b.example/", "<p>é</p>"), (None, None, "only here"), (9999, "http://c.example/", "a" * 3_000_000)]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_copies_refer_to_the_last_page(spark, tmp_path, monkeypatch, min_bytes):
    monkeypatch.setattr(warc, "SMALL_RANGE", 1 << 18)
    pages = spark.createDataFrame([(*p, 1, "x") for p in PAGES], "page_id long, url string, html string, size int, record string")
    runs = []
    for name, table in (("one", pages), ("two", pages.repartition(7, "url"))):
        manifest = warc.write_archives(table, str(tmp_path / name), file_bytes=20_000, min_bytes=min_bytes)
        runs.append(sorted(tuple(r) for r in manifest.collect()))
    assert runs[0] == runs[1] and len(runs[0]) > 3 and sum(r[3] for r in runs[0]) == len(PAGES)

    groups = defaultdict(list)
    for page_id, _, html in PAGES:
        groups[html or ""].append(page_id)
    wanted = set()
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        last = max((i for i in groups[html or ""] if i is not None), default=None)
        refers = last if len(data) >= min_bytes and last != page_id else None
        wanted.add((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "response" if refers is None else "revisit", refers))
    found = warc.read_archives(str(tmp_path / "one"), spark.read.parquet(str(tmp_path / "one" / "manifest"))).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == wanted
    assert len(found) == len(PAGES)
    whole = {p: (h or "").encode() for p, _, h in PAGES}
    assert all(r.payload == whole[r.page_id] for r in found if r.record_type == "response" and r.page_id is not None)


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    manifest = warc.write_archives(none, str(tmp_path / "none"))
    assert warc.read_archives(str(tmp_path / "none"), manifest).count() == 0
