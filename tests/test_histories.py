"""Episodes of care against SQL; document versions and fields against plain Python over the same tables."""

import json
import os
from collections import Counter, defaultdict
from datetime import date

import duckdb
import pytest

from carebase.functions.json_values import changed_keys, paths
from carebase.plans import histories
from carebase.plans.reference_sql import reference_sql
from tests.oracle import assert_same, duck


def _rows(base, table, columns):
    return duckdb.sql(f"SELECT DISTINCT {columns} FROM '{os.path.join(base, table)}.parquet'").fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_episodes(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(histories.care_episodes(spark, base), duck(base), reference_sql("care_episodes"))


def test_changed_keys_compare_values_not_spelling():
    assert changed_keys('{"a": 10, "b": {"x": 1, "y": [2]}}', '{"b":{"y":[2.0],"x":1e0},"a":10.0}') == []
    assert changed_keys('{"a": null, "b": 1, "c": 0}', '{"b": true, "c": -0.0}') == ["a", "b"]
    assert changed_keys('{"a": 1, "a": 2}', '{"a": 2, "é": "1"}') == ["é"]
    assert changed_keys('{"n": 12345678901234567890123456789012}', '{"n": 12345678901234567890123456789013}') == ["n"]
    for text in (None, "", "[1]", '{"a": NaN}', '{"a": 1} x', "[" * 200_000):
        assert changed_keys(text, "{}") is None and changed_keys("{}", text) is None


def test_paths_of_odd_documents():
    assert paths('{"a": [1, {"B c": null}, []], "a.b": true, "a": [1, "x", [2]]}') == {
        ("$", "object"), ("$.a", "array"), ("$.a[*]", "number"), ("$.a[*]", "string"), ("$.a[*]", "array"),
        ("$.a[*][*]", "number"), ("$.a.b", "boolean")}
    assert paths(" null ") == {("$", "null")} and paths('{"\\ud800": 1}') == {("$", "object"), ("$.?", "number")}
    assert paths("{'a': 1}") == paths(None) == {("$", "invalid")}


def test_history_of_documents(spark, odd_dir, tmp_path):
    saved = defaultdict(list)
    for kind, (table, key, day) in histories.VERSIONED.items():
        for doc_id, valid_from, document in _rows(odd_dir, table, f"{key}, {day}, document"):
            saved[kind, doc_id].append((valid_from, document))
    want = set()
    for key, versions in saved.items():
        versions.sort(key=lambda v: (v[0], v[1].encode()))
        for n, (valid_from, document) in enumerate(versions):
            valid_to = versions[n + 1][0] if n + 1 < len(versions) else None
            changes = changed_keys(versions[n - 1][1], document) if n else []
            want.add((*key, n + 1, valid_from, valid_to, None if changes is None else tuple(changes), document))
    history = histories.document_history(spark, odd_dir, str(tmp_path))
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in history.collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[5] for r in got)
    now = histories.documents_as_of(history, "2100-01-01")
    assert now.count() == len(saved) and now.filter("valid_to is not null").count() == 0
    past = {(r.doc_kind, r.doc_id): r.valid_from for r in histories.documents_as_of(history, "2025-06-30").collect()}
    assert past == {key: max(days) for key, v in saved.items() if (days := [d for d, _ in v if d <= date(2025, 6, 30)])}


def _walk(value, path="$"):
    yield path, ("null" if value is None else "boolean" if isinstance(value, bool) else "string" if isinstance(value, str)
                 else "number" if isinstance(value, (int, float)) else "array" if isinstance(value, list) else "object")
    for step, inner in ([(f".{k}", v) for k, v in value.items()] if isinstance(value, dict) else
                        [("[*]", v) for v in value] if isinstance(value, list) else []):
        yield from _walk(inner, path + step)


def test_structure_of_documents(spark, odd_dir):
    want = Counter()
    for table, key, day in [*histories.VERSIONED.values(), ("treatment_records", "treatment_id", "1")]:
        current = {}
        for doc_id, order, document in _rows(odd_dir, table, f"{key}, {day}, document"):
            current[doc_id] = max(current.get(doc_id, (order, "")), (order, document))
        for _, document in current.values():
            try:
                found = set(_walk(json.loads(document)))
            except ValueError:
                found = {("$", "invalid")}
            want.update((table, *f) for f in found)
    got = {tuple(r)[:3]: r.documents for r in histories.document_structure(spark, odd_dir).collect()}
    assert got == dict(want)
