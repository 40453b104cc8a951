"""Find credentials in documents: fixed patterns, and strings that follow the formats of known credentials."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebase.llm.automata import Automaton, ordinary_bits, symbols
from carebase.llm.text import add_from_text, keep, read_documents

KINDS = ("assign", "access", "hex", "format")
SAMPLE_ROWS = 1_000   # credentials of each kind, and ordinary strings, that the automata learn from
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LONG = 16             # other strings from this length on are always scored, shorter ones if labelled credentials are
LIKELIER_BITS = 10    # a credential format must make a string about a thousand times likelier than ordinary text does
_REMEMBERED = 100_000
MASK = "[SECRET]"


def base_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of what the fixed patterns find."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(*m.span(), "assign", m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access", m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if len(max(text.split(), key=len, default="")) >= 24:
        spans += [(*m.span(), "hex", m[0]) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


@cache
def _strings(shortest: int) -> tuple[re.Pattern, re.Pattern]:
    return re.compile(rf"[^\s]{{{shortest},}}"), re.compile(rf"[A-Za-z0-9+/_.=-]{{{shortest},}}")


def other_strings(text: str, spans: list, shortest: int = LONG) -> list[tuple[int, int, str]]:
    """Further strings that could be credentials: ``shortest`` characters or more, outside the sorted ``spans``."""
    if len(max(text.split(), key=len, default="")) < shortest:
        return []
    found, at, reach = [], 0, 0
    long, string = _strings(shortest)
    for part in long.finditer(text):
        for m in string.finditer(text, *part.span()):
            while at < len(spans) and spans[at][0] < m.end():
                reach = max(reach, spans[at][1])
                at += 1
            if reach <= m.start():
                found.append((*m.span(), m[0]))
    return found


@dataclass
class Formats:
    """One automaton for each kind of credential, and one for ordinary strings if there are enough of them."""

    known: dict[str, Automaton]
    ordinary: Automaton | None = None
    margin: float = 0.0
    shortest: int = LONG

    def lead(self, text: str) -> float:
        """Bits by which the likeliest credential format beats ordinary strings."""
        ordinary = ordinary_bits(text)
        if self.ordinary:
            ordinary = min(ordinary, self.ordinary.bits(text))
        return ordinary - min(a.bits(text) for a in self.known.values())

    def fits(self, text: str) -> bool:
        lead = self.lead(text)
        return lead >= LIKELIER_BITS and lead >= self.margin * len(text)


def learn_formats(examples: dict[str, list[str]], ordinary: list[str], shortest: int = LONG) -> Formats | None:
    """Learn automata from half of the examples; the margin comes from the other half.

    Nineteen in twenty held-out credentials of each kind reach it. Credentials may
    hide among the ``ordinary`` strings, so those that a format explains much
    better than plain text are left out of what the ordinary automaton learns.
    """
    examples = {kind: values for kind, values in examples.items() if len(values) >= 20}
    if not examples:
        return None
    formats = Formats({kind: Automaton.learn(values[::2]) for kind, values in sorted(examples.items())},
                      shortest=min(shortest, LONG))
    plain = [text for text in ordinary if formats.lead(text) < LIKELIER_BITS]
    if len(plain) >= 20:
        formats.ordinary = Automaton.learn(plain)
    leads = [sorted(formats.lead(v) / len(v) for v in values[1::2]) for values in examples.values()]
    formats.margin = max(0.0, min(known[len(known) // 20] for known in leads))
    return formats


_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                      T.StructField("kind", T.StringType())])


def _samples(docs: DataFrame, rows: int) -> tuple[dict[str, list[str]], int]:
    """Distinct values with the smallest hashes, and the length of the shortest credential.

    The values are those of each pattern, and other strings as ``ordinary``.
    """
    value = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])

    def find() -> object:
        def run(texts: list) -> list:
            out = []
            for text in texts:
                spans = base_spans(text or "")
                out.append([{"kind": s[2], "value": s[3]} for s in spans]
                           + [{"kind": "ordinary", "value": s[2]} for s in other_strings(text or "", spans)])
            return [out]
        return run

    found = (add_from_text(docs.select("text"), find, [T.StructField("found", T.ArrayType(value))])
             .select(F.inline("found")).distinct())
    found = keep(found, "credentials")
    shortest = found.filter("kind != 'ordinary'").agg(F.min(F.length("value"))).first()[0]
    return {kind: [r.value for r in found.filter(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value")
                   .limit(rows).select("value").collect()] for kind in ("assign", "access", "hex", "ordinary")}, shortest or LONG


def find_secrets(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``secrets`` to documents: start, end (code points, end exclusive) and kind of each credential.

    What the fixed patterns find in all documents serves as labelled examples of
    credential formats. An automaton learned for each format, and models of
    ordinary strings, score every other string as long as the shortest example;
    those likelier under a format by the learned margin are added as kind
    ``format``. With too few examples only the patterns decide. NULL and empty
    texts have no secrets.
    """
    samples, shortest = _samples(docs, sample_rows)
    formats = docs.sparkSession.sparkContext.broadcast(learn_formats(samples, samples.pop("ordinary"), shortest))

    def find() -> object:
        judged: dict[str, bool] = {}

        def fits(known: Formats, value: str) -> bool:
            form = symbols(value)
            if form not in judged:
                if len(judged) >= _REMEMBERED:
                    judged.clear()
                judged[form] = known.fits(value)
            return judged[form]

        def run(texts: list) -> list:
            out, known = [], formats.value
            for text in texts:
                spans = base_spans(text or "")
                more = [(s, e, "format") for s, e, value in other_strings(text or "", spans, known.shortest)
                        if fits(known, value)] if known else []
                found = sorted([s[:3] for s in spans] + more, key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"start": s, "end": e, "kind": kind} for s, e, kind in found])
            return [out]
        return run

    return add_from_text(docs, find, [T.StructField("secrets", T.ArrayType(_SPAN))])


def _listed(spans: str | F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of each kind in every document, and where they are."""
    found = find_secrets(read_documents(spark, base_dir).select("doc_id", "text")).drop("text")
    kinds = F.transform("secrets", lambda s: s["kind"])
    number = {kind: (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in KINDS}
    base = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select("doc_id", *[number[k] for k in KINDS[:3]], F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"), number["format"])


def mask(text: str | None, spans: list) -> str | None:
    """The text with each run of secrets replaced by one mark."""
    if not spans:
        return text
    out, at = [], 0
    for start, end in ((s["start"], s["end"]) for s in spans):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents with their secrets masked; rows and columns stay as they are."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"] or [F.lit(0)]).alias("_others")
    found = find_secrets(docs.select("text", others), sample_rows)
    masked = add_from_text(found, lambda: lambda texts, spans: [list(map(mask, texts, spans))],
                           [T.StructField("text", T.StringType())], also=("secrets",))
    return masked.select(*["text" if c == "text" else F.col(f"_others.`{c}`") for c in docs.columns])
