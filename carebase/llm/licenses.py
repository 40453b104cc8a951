"""Find the licence of each file: its own notices, or else those of the nearest directory above it."""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebase.llm.text import keep, read_documents

# Notices as they stand in file headers; the full texts are in the folder TEXTS.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                   "language governing permissions and limitations under the License."),
]
_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public "
               "License as published by the Free Software Foundation, either version {1} of the License, or (at your "
               "option) any later version.")
_GNU_WARRANTY = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                 "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License "
                 "for more details.")
for _name, _kind, _version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                               ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    TEMPLATES += [(_name, text.format(_kind, _version)) for text in (_GNU_HEADER, _GNU_HEADER + _GNU_WARRANTY)]
TEXTS = Path(__file__).with_name("licence_texts")
FULL_TEXTS = range(len(TEMPLATES), len(TEMPLATES) + len(list(TEXTS.glob("*.txt"))))
TEMPLATES += [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES})]

# A notice names one of these; texts without any are not compared.
MARKERS = r"(?i)licen[sc]e|permission|redistribution|public\s+domain|copyright"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"
SIMILARITY = 0.8
SEEDS = 8            # a window is compared where one in so many of a template's word pairs stand in their places
ONLY_NOTICES = 0.9   # share of a text's words in notices from which on it counts as a licence file


def _terms(text: str | Column) -> Column:
    """The words of a passage in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _template_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, float]:
    """Templates, their word pairs with places, their weights, rarities of words, and that of a word in no template."""
    texts = [re.findall(r"[^\W_]+", text.lower()) for _, text in TEMPLATES]
    rarity = {word: math.log((len(texts) + 1) / (n + 1)) + 1
              for word, n in Counter(word for words in texts for word in set(words)).items()}
    known, pairs, weights = [], [], []
    for i, words in enumerate(texts):
        weighted = {word: n * rarity[word] for word, n in Counter(words).items()}
        known.append((i, TEMPLATES[i][0], i in FULL_TEXTS, math.hypot(*weighted.values())))
        weights += [(i, word, weight) for word, weight in weighted.items()]
        joined = [f"{a} {b}" for a, b in zip(words, words[1:])]
        times = Counter(joined)
        pairs += [(i, len(words), pair, at) for at, pair in enumerate(joined) if times[pair] == 1]
    return (spark.createDataFrame(known, "template int, licence string, full boolean, length double"),
            spark.createDataFrame(pairs, "template int, n_words int, pair string, at int"),
            spark.createDataFrame(weights, "template int, word string, other double"),
            spark.createDataFrame(list(rarity.items()), "word string, rarity double"), math.log(len(texts) + 1) + 1)


def match_templates(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text_id``, ``notices`` and ``only_notices`` of those ``texts`` (text_id, text) that hold a notice.

    Windows as long as a template, across line ends, are laid where the text has
    word pairs of the template in their places. Vectors hold each word's count
    times its rarity over the templates; a window with a large enough cosine is
    a notice. Of notices that share most of their words one stays: a full
    licence text before a phrase in it, then the one most like its template.
    """
    known, pairs, weights, rarities, unknown = _template_tables(texts.sparkSession)
    split = keep(texts.select("text_id", _terms("text").alias("words")), "licence-words")
    joined = F.transform(F.expr("slice(words, 1, greatest(size(words) - 1, 0))"),
                         lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1)))
    # Words put in between move later pairs, so places within an eighth of the template count together.
    step = F.greatest(F.lit(1), F.floor(F.col("n_words") / SEEDS))
    places = (split.select("text_id", F.posexplode(joined).alias("pos", "pair")).join(F.broadcast(pairs), "pair")
              .groupBy("text_id", "template", "n_words", (F.col("pos") - F.col("at")).alias("start"))
              .agg(F.count("*").alias("n"))
              .groupBy("text_id", "template", "n_words", F.floor(F.col("start") / step).alias("near"))
              .agg(F.sum("n").alias("n"), F.max_by("start", F.struct("n", -F.col("start"))).alias("start"))
              .filter(F.col("n") >= F.floor(F.col("n_words") / SEEDS)))
    size = F.size("words")
    window = ["text_id", "template", "first", "end", "size"]
    # Packed words look small enough to broadcast when they aren't, hence the merge.
    terms = (places.join(split.hint("merge"), "text_id")
             .select("text_id", "template", F.greatest("start", F.lit(0)).alias("first"),
                     F.least(F.col("start") + F.col("n_words"), size).alias("end"), size.alias("size"), "words")
             .select(*window, F.explode(F.slice("words", F.col("first") + 1, F.col("end") - F.col("first"))).alias("word"))
             .groupBy(*window, "word").agg(F.count("*").alias("n")))
    weight = F.col("n") * F.coalesce("rarity", F.lit(unknown))
    likeness = F.round(F.col("dot") / F.col("own_length") / F.col("length"), 6)
    found = (terms.join(F.broadcast(rarities), "word", "left").join(F.broadcast(weights), ["template", "word"], "left")
             .groupBy(*window).agg(F.sum(weight * F.coalesce("other", F.lit(0.0))).alias("dot"),
                                   F.sqrt(F.sum(weight * weight)).alias("own_length"))
             .join(F.broadcast(known), "template").withColumn("likeness", likeness).filter(F.col("likeness") >= similarity)
             .groupBy("text_id", "size").agg(F.collect_list(F.struct(
                 F.struct("full", "likeness", -F.col("template"), -F.col("first")).alias("rank"), "first", "end", "licence"))
                 .alias("all")))

    def beaten(one: Column) -> Column:
        shared = lambda other: F.least(one["end"], other["end"]) - F.greatest(one["first"], other["first"])
        shorter = lambda other: F.least(one["end"] - one["first"], other["end"] - other["first"])
        return F.exists("all", lambda other: (other["rank"] > one["rank"]) & (shared(other) * 2 > shorter(other)))

    notices = found.select("text_id", "size", F.filter("all", lambda one: ~beaten(one)).alias("kept"))
    covered = F.aggregate("kept", F.lit(0), lambda total, one: total + one["end"] - one["first"])
    return notices.select("text_id", F.array_distinct(F.transform("kept", lambda one: one["licence"])).alias("notices"),
                          (covered >= ONLY_NOTICES * F.col("size")).alias("only_notices"))


def nearest_holders(folders: DataFrame, holders: DataFrame) -> DataFrame:
    """``nearest`` of the ``holders`` (folder, inherited, origin) at or above each folder that has any, one row a folder.

    Folders are looked up once each, however many files they hold, so that no table of files is broadcast,
    and merged, as packed paths look small enough for that too.
    """
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.when(n == 0, "").otherwise(
        F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))))
    return (folders.filter("folder is not null").distinct()
            .select(F.col("folder").alias("of"), F.explode(above).alias("folder")).join(holders.hint("merge"), "folder")
            .groupBy(F.col("of").alias("folder"))
            .agg(F.max_by(F.struct("inherited", "origin"), F.length("folder")).alias("nearest")))


def find_licences(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``licences`` of every file (path, text) and ``origin``, the file that states them.

    Windows of words in each text are compared with known notices and full
    licence texts. A file without a notice inherits from the licence files in
    the nearest directory above it that has any; a licence file is one that is
    named so or holds hardly anything but notices. Without those either,
    ``licences`` is empty and ``origin`` NULL. NULL texts and paths have no
    notice; a NULL path inherits nothing. Rows with equal paths share their
    notices and count once.
    """
    text = F.coalesce("text", F.lit(""))
    marked = text.rlike(MARKERS)
    rows = files.groupBy("path").agg(F.bool_or(~marked & (F.trim(text) != "")).alias("unmarked"))
    stated = keep(files.filter(marked & F.col("path").isNotNull()).select("path", F.sha2("text", 256).alias("text_id"), "text"),
                  "licence-mentions")
    matched = keep(match_templates(stated.groupBy("text_id").agg(F.first("text").alias("text")), similarity),
                   "licence-notices")
    own = stated.select("path", "text_id").join(matched, "text_id", "left").groupBy("path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("notices")))).alias("own"),
        F.bool_and(F.coalesce("only_notices", F.lit(False))).alias("only_notices")).filter(F.size("own") > 0)
    rows = keep(rows.join(own, "path", "left").withColumn("only_notices", F.col("only_notices") & ~F.col("unmarked")),
                "licence-own")

    folder = F.regexp_extract("path", r"^(.*/)?[^/]*$", 1)
    holders = (rows.filter(F.col("own").isNotNull() & (F.col("path").rlike(LICENCE_FILE) | F.col("only_notices")))
               .select(folder.alias("folder"), "path", F.explode("own").alias("licence")).groupBy("folder")
               .agg(F.array_sort(F.collect_set("licence")).alias("inherited"), F.min("path").alias("origin")))
    nearest = nearest_holders(rows.filter("own is null").select(folder.alias("folder")), holders)
    return rows.withColumn("folder", folder).join(nearest.hint("merge"), "folder", "left").select(
        "path", F.coalesce("own", "nearest.inherited", F.array().cast("array<string>")).alias("licences"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.origin")).alias("origin"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of every document, filed by source and language, and the document that states them."""
    name = F.col("doc_id").cast("string")
    docs = read_documents(spark, base_dir).select(
        F.concat_ws("/", F.coalesce("source", F.lit("-")), F.coalesce("lang", F.lit("-")), name).alias("path"), "text")
    found = find_licences(docs)
    number = lambda path: F.substring_index(path, "/", -1).cast("bigint")
    return found.select(number(F.col("path")).alias("doc_id"), "path", F.array_join("licences", ",").alias("licences"),
                        number(F.col("origin")).alias("origin_doc_id"))
