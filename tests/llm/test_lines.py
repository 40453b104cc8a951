"""Common lines against a plain version of the same rule."""

from collections import Counter

import pytest

from carebase.llm.lines import LOWER, SPACE, UPPER, drop_common_lines

# Made-up texts: a footer in many spellings, a line repeated within one text, blank, missing and very long texts.
TEXTS = [f"Über {i}\n {'ALL' if i % 2 else 'all'} rights reserved\t\nend {i % 3}" for i in range(9)]
TEXTS += ["once\n" * 40, None, "", "\n\n", "all rights reserved", "all rights reserved", "ALL RIGHTS RESERVED É", " all rights reserved",
          "\n".join(["End 1", *map(str, range(20_000)), "end 1"])]


def plain(texts, min_documents, min_chars):
    fold = str.maketrans(UPPER, LOWER)
    keys = [[line.strip(SPACE).translate(fold) for line in (t or "").split("\n")] for t in texts]
    times = Counter(k for found in keys for k in set(found))
    gone = {k for k, n in times.items() if n >= min_documents and len(k) >= min_chars}
    return ["\n".join(line for line, k in zip((t or "").split("\n"), found) if k not in gone) for t, found in zip(texts, keys)]


@pytest.mark.parametrize("min_documents,min_chars", [(10, 1), (4, 1), (3, 6), (2, 0)])
def test_common_lines_go_everywhere(spark, min_documents, min_chars):
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_lines int, places string")
    found = {r.doc_id: r for r in drop_common_lines(docs, min_documents, min_chars).collect()}
    assert [found[i].text for i in range(len(TEXTS))] == plain(TEXTS, min_documents, min_chars)
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        left = found[i].text.split("\n") if found[i].n_dropped < len(lines) else []
        assert (found[i].n_lines, found[i].places) == (len(lines), "x") and found[i].n_dropped == len(lines) - len(left)


def test_rows_with_missing_or_repeated_ids_are_documents_too(spark):
    rows = [(None, "a\nfoot"), (None, "b\nfoot"), (7, "c\nfoot"), (7, "c\nfoot"), (7, "foot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.text, r.n_dropped) for r in drop_common_lines(docs, 5).collect())
    assert found == [("7", "", 1), ("7", "c", 1), ("7", "c", 1), ("None", "a", 1), ("None", "b", 1)]
    assert drop_common_lines(docs.limit(0)).count() == 0
