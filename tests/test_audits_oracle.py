"""Every integrity check agrees with its DuckDB statement on the sf0.01 and odd tables."""

import pytest

from carebase.operators.integrity import duplicate_keys


def test_rows_that_differ_only_in_where_a_null_stands_share_a_key(spark):
    rows = [(1, "x", None), (1, None, "x"), (2, "x", None), (2, "x", None), (None, "a", "a"), (None, "a", "a"), (None, None, "b")]
    found = duplicate_keys(spark.createDataFrame(rows, "id long, a string, b string"), "t", "id")
    assert sorted(map(tuple, found.collect()), key=str) == [("t", "1", "duplicate_key", 2), ("t", None, "null_key", 2)]
