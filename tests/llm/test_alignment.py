"""Token alignment against a version that compares all tokens of a text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carebase.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
# Made-up texts: repeated words, special tokens as text, odd white space, other scripts, a mark that pieces use for spaces.
TEXTS = [None, "", " ", "x", "Internationalisation isn't cheap.\n\n  Naïve café — 12345 <|endoftext|></s>", "日本語 🙂 é‍ \t end  ",
         "under▁score", "the cat and the dog and the cat", "the cat and the dog and the cat", "ha" * 4000, "\x00\x01 nul", "\n" * 600_000]
TEXTS += [" ".join(f"word{i * k % 17}" for k in range(30)) for i in range(20)]


def plain_alignment(texts):
    a_model = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_LEVEL))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECES))
    spelled = alignment.byte_level_tokens(os.path.join(FOLDER, alignment.BYTE_LEVEL)).spelled
    found = []
    for text in texts:
        ids_a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b_model.encode(text) if text else []
        pieces = [b_model.id_to_piece(i) for i in ids_b]
        sides = [[(i, spelled[i]) for i in ids_a],
                 [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(ids_b, pieces)]]
        if not text or any(b"".join(s for _, s in side) != b" " + text.encode() for side in sides):
            found.append(([], [], [], []))
            continue
        spans = []
        for side in sides:
            ends = np.cumsum([len(s) for _, s in side]).tolist()
            spans.append([(i, start, end) for (i, _), start, end in zip(side, [0, *ends], ends)])
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, at = [], [0, 0]
        for end in ends:
            part = []
            for side in (0, 1):
                first = at[side]
                while at[side] < len(spans[side]) and spans[side][at[side]][2] <= end:
                    at[side] += 1
                part.append(spans[side][first:at[side]])
            groups.append(part)
        links = [(a[0], b[0]) for left, right in groups for a in left for b in right if a[1] < b[2] and b[1] < a[2]]
        found.append((ids_a, ids_b, groups, links))
    times = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, b), n in times.items():
        most[b] = max(n, most.get(b, 0))
    rows = []
    for ids_a, ids_b, groups, links in found:
        text = ";".join("|".join(",".join(str(t[0]) for t in side) for side in group) for group in groups)
        rows.append((len(ids_a), len(ids_b), len(groups), len(links), sum(times[x] == most[x[1]] for x in links),
                     sum(times[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    docs = Counter(link for *_, links in found for link in set(links))
    return rows, {(a, b): (docs[a, b], n, n == most[b]) for (a, b), n in times.items()}


def test_alignment_equals_the_comparison_of_all_tokens(spark):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, planes string")
    aligned, counts = alignment.align_tokenizers(docs.repartition(3))
    rows, pairs = plain_alignment(TEXTS)
    found = {r.doc_id: tuple(r)[1:] for r in aligned.collect()}
    assert [found[i] for i in range(len(TEXTS))] == rows
    assert {(r.a, r.b): (r.n_docs, r.n_links, r.best) for r in counts.collect()} == pairs


def test_bitmaps_hold_every_link():
    path = [os.path.join(FOLDER, name) for name in (alignment.BYTE_LEVEL, alignment.PIECES)]
    aligner = alignment.Aligner(alignment.byte_level_tokens(path[0]), alignment.piece_tokens(path[1]))
    made = aligner.align(TEXTS[12:])
    back = Counter()
    for rows in alignment._postings(9, [(made.doc, made.pair, made.times)], 32_000):
        for a, b, planes in zip(rows["a"].tolist(), rows["b"].tolist(), rows["planes"]):
            for k, plane in enumerate(planes):
                for doc in alignment.unpack_bitmap(plane).tolist():
                    back[doc, a * 32_000 + b] += 1 << k
    assert back == dict(zip(zip(made.doc.tolist(), made.pair.tolist()), made.times.tolist()))


@pytest.mark.parametrize("members", [[], [0], [5, 32_767], range(0, 32_768, 3), range(2048), range(2047)])
def test_bitmaps_round_trip(members):
    assert alignment.unpack_bitmap(alignment.pack_bitmap(np.array(members, np.int64))).tolist() == list(members)


def test_no_documents_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_a, r.count_sum) for r in alignment.align_tokenizers(docs)[0].collect())
    assert found == [("3", 0, 0), ("None", 2, 4), ("None", 2, 4)]
    assert alignment.align_tokenizers(docs.limit(0))[0].count() == 0
