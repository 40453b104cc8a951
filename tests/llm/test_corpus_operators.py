"""Corpus operators on small made-up texts, against plain versions of the same rules."""

import hashlib
import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carebase.llm import (bpe, decontaminate, graph, language, licenses, quality, secret_scan, shards,
                          simhash, text, warc)
from carebase.llm.automata import Automaton

WORDS = "the river ran past seven old mills and a quiet town where nobody spoke of winter before it came".split()
LONG = " ".join(f"{w}{i}" for i in range(300) for w in WORDS[:5])
# Made-up texts: missing, empty, blank, repeated, very long, and without plain letters.
ODD = [None, "", " \n\t", "x", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS) + " again", LONG, "é́ ß İ 日本語   ok", "a" * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with null metadata and columns whose names operators use for their own."""
    rows = [(i, t, None if i % 3 else "en", None, 1, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, spans string")


def test_tokens_equal_the_tokenizers(spark, docs):
    path = bpe.default_vocabulary()
    plain = Tokenizer.from_file(path)
    for row in bpe.encode_documents(docs, path).collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_chunk_ends_follow_the_text_not_its_place():
    chunks = bpe.cut_chunks(LONG.encode(), 6)
    moved = bpe.cut_chunks(b"something else first " + LONG.encode(), 6)
    assert b"".join(chunks) == LONG.encode() and set(chunks[2:]) <= set(moved)


def test_groups_link_over_close_fingerprints(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(ODD)}
    assert {i: r.fingerprint for i, r in found.items()} == prints
    for i in prints:
        reached, new = {i}, {i}
        while new:
            new = {j for j in prints for k in new if (prints[j] ^ prints[k]) .bit_count() <= 3} - reached
            reached |= new
        assert found[i].component_id == min(reached)


@pytest.mark.parametrize("bits", [1, 3, 5])
def test_every_close_pair_is_found(spark, bits):
    values = [0, 1, 7, 1 << 63, (1 << 63) | 3, 0xFFFF << 20, (0xFFFF << 20) ^ 0b10101, -1]
    values = [v - (1 << 64) if v >= 1 << 63 else v for v in values]
    found = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits)
    mask = (1 << 64) - 1
    assert {tuple(r) for r in found.collect()} == {
        (a, b) for a in values for b in values if a < b and ((a ^ b) & mask).bit_count() <= bits}


def test_components_of_a_long_path_and_no_links(spark):
    path = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in graph.components(path).collect()} == {(i, 0) for i in range(1, 61)}
    assert graph.components(path.limit(0)).count() == 0


def test_benchmark_windows(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[:15])), (2, "Mills, AND a!"), (3, None), (None, "x"), (4, "--")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.add_contamination(docs.drop("n_words"), items).collect()}
    assert (found[4].n_words, found[4].n_hit, found[4]["items"]) == (19, 15, ["1", "2"])
    assert found[4].contaminated and not found[7].contaminated and found[0].n_words == 0
    assert decontaminate.without_benchmark(docs, items).columns == docs.columns


def test_all_labelled_documents_count_for_quality(spark):
    # Made-up texts: 12,000 ordinary ones, and 30 in capitals, all of them labelled.
    text = F.concat(F.lit(" ".join(WORDS) + " "), F.col("doc_id"))
    known = spark.range(12_030).withColumnRenamed("id", "doc_id").withColumn(
        "text", F.when(F.col("doc_id") < 30, F.upper(text)).otherwise(text))
    labels = known.select("doc_id", (F.col("doc_id") >= 30).cast("int").alias("quality"))
    assert quality.labelled_shares(known, labels).count() == 12_030
    kept = quality.good_documents(known, labels)
    # At GOOD_LOSS_WEIGHT, all bad ones are worth less than one in fifty good ones.
    assert kept.filter("doc_id < 30").isEmpty() and kept.count() > 12_000 * 0.98


def test_quality_counts_and_clean_documents(spark, docs):
    # Made-up good texts and symbol-ridden bad ones.
    rows = [(100 + i, " ".join(WORDS[i % 9:] + [f"word{i}"] + WORDS[: i % 5]) if i % 5 else "a### b%%% c$$$ " * 3 + f"{i} " * 9,
             i % 5 > 0) for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    labels = known.select("doc_id", F.col("good").cast("int").alias("quality"))
    judged = {r.doc_id: r for r in quality.judge_quality(known, labels).collect()}
    kept = [judged[i].kept for i, _, good in rows if good]
    assert sum(kept) >= 0.97 * len(kept) and not any(judged[i].kept for i, _, good in rows if not good)
    unlabelled = {r.doc_id: r for r in quality.judge_quality(docs, labels.limit(0)).collect()}
    assert unlabelled[0].base_failed and unlabelled[4].kept and unlabelled[7].n_words == 1500
    assert quality.good_documents(docs, labels).columns == docs.columns


def test_repeated_words():
    words = b"a b c d e f a b c d e g".split()
    assert quality.repeated_words(words) == 10 and quality.repeated_words(words[:6]) == 0


def test_secrets_and_learned_formats(spark):
    # Made-up credentials: the labelled ones share a format with the bare one in the last text.
    made = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(80)]
    texts = [f'x token = "kx-{m[:20].upper()}" and order number-{i:012d} end' for i, m in enumerate(made)]
    texts += [None, "", "API_KEY: short", f"É {made[0][:30]} AKIA" + "A1" * 9, f"see kx-{made[1][:20].upper()} here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(docs).collect()}
    assert [k for k, _, _ in found[0]] == ["assign"] and found[80] == found[81] == found[82] == []
    assert found[83] == [("hex", 2, 32), ("access", 33, 55)] and found[84] == [("format", 4, 27)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[84] == "see [SECRET] here" and masked[80] is None


@pytest.mark.parametrize("digits", [20, 8])
def test_many_bare_credentials_are_found(spark, digits):
    # Made-up credentials: few have a keyword, most stand alone, and there are hardly any other long strings.
    keys = [f"zq-{hashlib.sha256(str(i).encode()).hexdigest()[:digits].upper()}" for i in range(400)]
    texts = [f"token = {k} for the mountain railway" for k in keys[:60]] + [f"the mountain railway {k} again" for k in keys[60:]]
    texts += ["4000123412341234 192.168.100.200 mail2.example.com internationalization", " ".join(WORDS)]
    found = [r.secrets for r in secret_scan.find_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert all([s.kind for s in f] == ["assign"] for f in found[:60]) and found[400] == found[401] == []
    bare = [[(s.kind, s.start, s.end) for s in f] for f in found[60:400]]
    assert sum(f == [("format", 21, 24 + digits)] for f in bare) >= 0.9 * len(bare)


def test_automaton_prefers_its_format():
    learned = Automaton.learn([f"id-{i:04d}" for i in range(0, 4000, 7)])
    assert learned.bits("id-9999") < learned.bits("99-9999") < learned.bits("unknown") * 2


def test_languages(spark):
    # Made-up sentences from small vocabularies.
    vocab = {"en": "the house and garden were behind those trees near water".split(),
             "de": "das haus und der garten waren hinter jenen bäumen am wasser".split()}
    rows = [(i, " ".join(v[(i * k + k) % len(v)] for k in range(40)), lang) for i in range(30) for lang, v in vocab.items()]
    samples = language.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([("behind the garden and water were trees", "en"), ("hinter dem haus und garten am wasser", "de"),
                                 (None, "und"), ("12 ½ --", "und")], "text string, lang string")
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in language.add_language(new, samples).collect())
    assert language.add_language(new, {}).filter("lang_pred != 'und'").count() == 0


def test_language_samples_hold_many_texts_and_long_ones(spark):
    # Made-up texts; the one with the smallest hash, which comes first in a sample, has many copies.
    texts = spark.createDataFrame([(f"text{i}x " + f"{WORDS[i]} " * 150,) for i in range(15)], "text string")
    first = texts.orderBy(F.xxhash64("text")).first().text
    rows = [(r.text, "en") for r in texts.collect()] + [(first, "en")] * 500 + [("lang und weit " * 2000, "de")]
    samples = language.language_samples(spark.createDataFrame(rows, "text string, lang string"))
    assert all(f"text{i}x".encode() in samples["en"] for i in range(15)) and b"lang und weit" in samples["de"]


def test_language_samples_reach_all_parts_of_long_texts(spark):
    # Made-up texts of 60,000 characters whose thirds have words of their own.
    rows = [("".join(f"{part}{i} ".ljust(10) * 2000 for part in ("front", "mid", "back")), "en") for i in range(12)]
    sample = language.language_samples(spark.createDataFrame(rows, "text string, lang string"))["en"]
    assert all(part in sample for part in (b"front", b"mid", b"back"))
    assert language.language_samples(spark.createDataFrame([(None, "en"), ("x", None)], "text string, lang string")) == {}


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, "copy" * 50 if i % 3 == 0 else "t" * (i % 97) + str(i), i % 5) for i in range(3000)] + [(3000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind long")
    found = shards.kd_shards(docs, [F.coalesce(F.length("text"), F.lit(0)), F.coalesce("kind", F.lit(0))], 5).collect()
    assert len(found) == 3001
    sizes = {s: sum(r["size"] for r in found if r.shard == s) for s in range(5)}
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    for s in sizes:
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    assert shards.kd_shards(docs.limit(0), [F.length("text")], 4).count() == 0


def test_shards_keep_copies_together_and_measure_texts(spark):
    # Made-up texts: many small groups of copies, missing and blank texts, and other scripts.
    texts = [None, "", "é" * 9, *[f"text {i % 700} " * (1 + i % 13) for i in range(2800)]]
    rows = [(i, t, "x", i % 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string, shard int")
    found = {r.doc_id: r for r in shards.kd_shards(docs, [F.length("text")], 4).collect()}
    assert set(found) == set(range(len(texts)))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (found[i]["size"], found[i].text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert all(len({found[i].shard for i, t in enumerate(texts) if t == text}) == 1 for text in set(texts[3:60]))
    sizes = [sum(r["size"] for r in found.values() if r.shard == s) for s in range(4)]
    assert max(sizes) < 1.05 * min(sizes)


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/ b", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "x", "y\r\n\r\n")],
                                  "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    manifest = warc.write_archives(pages, folder, file_bytes=300)
    found = {r.page_id: r for r in warc.read_archives(folder, manifest).collect()}
    assert manifest.count() >= 2 and not [f for f in os.listdir(folder) if f.endswith(".tmp")]
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 9)
    assert found[2].payload.decode() == "<p>é</p>" and found[3].payload == b"" and found[4].payload == b"y\r\n\r\n"


def test_workers_free_what_a_task_does_without():
    made = []
    with_it = lambda: text.keep_in_worker("encoder", lambda: made.append(1) or len(made))
    assert text.begin_task(with_it) == text.begin_task(with_it) == 1
    text.begin_task(lambda: None)
    assert not text._KEPT and text.begin_task(with_it) == 2
    text.begin_task(lambda: None)


def test_licences_and_directories(spark):
    files = [("a/LICENSE", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
              "associated documentation files, to deal in the Software without restriction"),
             ("a/b/c.txt", "no notice"), ("a/b/d.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore"),
             ("e.txt", "the licence was lost"), ("f/g.txt", None), (None, None)]
    found = {r.path: (r.licences, r.origin) for r in
             licenses.find_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": (["MIT"], "a/LICENSE"), "a/b/c.txt": (["MIT"], "a/LICENSE"),
                     "a/b/d.txt": (["Apache-2.0"], "a/b/d.txt"), "e.txt": ([], None), "f/g.txt": ([], None), None: ([], None)}


def test_files_without_notices_are_not_broadcast(spark):
    files = spark.range(1_000_000).select(
        F.concat(F.lit("a/b/"), "id").alias("path"),
        F.when(F.col("id") == 0, "Released under the MIT License.").otherwise("no notice").alias("text"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "64m")
    try:
        found = licenses.find_licences(files).groupBy("licences", "origin").count().collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert [tuple(r) for r in found] == [(["MIT"], "a/b/0", 1_000_000)]


def test_whole_licence_texts_and_wrapped_notices(spark):
    texts = {p.stem: p.read_text(encoding="utf-8") for p in licenses.TEXTS.glob("*.txt")}
    # Made-up owners and surroundings.
    files = [(f"{name}/LICENSE", "Copyright (c) 2020 Jane Doe\n\n" + text) for name, text in texts.items()]
    gnu = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
           "License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.")
    files += [("x/gnu.py", f"# A tool for rivers.\n# {gnu}\nimport os\n"),
              ("x/bsd.go", "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\npackage x"),
              ("x/long.txt", " ".join(WORDS) + " Released under the MIT License. " + " ".join(WORDS)),
              ("x/none.txt", "the permission to copy the river was a licence of " + " ".join(WORDS)),
              ("y/terms.txt", texts["MIT"]), ("y/z/code.c", "int x;")]
    found = {r.path: r.licences for r in
             licenses.find_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {f"{name}/LICENSE": [name] for name in texts} | {
        "x/gnu.py": ["GPL-3.0"], "x/bsd.go": ["BSD-3-Clause"], "x/long.txt": ["MIT"], "x/none.txt": [],
        "y/terms.txt": ["MIT"], "y/z/code.c": ["MIT"]}
