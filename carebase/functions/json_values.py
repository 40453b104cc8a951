"""Questions about JSON documents that concern every level of them or compare whole values.

SQL functions read known paths; these walk documents of any shape. Spark hands
the texts to Python workers in Arrow batches. The functions travel with the job,
so workers need not have this package installed.
"""

from __future__ import annotations

import json
import sys
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {dict: "object", list: "array", str: "string", tuple: "number", bool: "boolean", type(None): "null"}


def _number(text: str) -> tuple:
    """A number as a tuple of its exact value: 10 equals 10.0 and 1e1, but not true."""
    try:
        return (Decimal(text).normalize() if len(text) < 28 else Decimal(text),)
    except ArithmeticError:  # an exponent beyond any decimal
        return (text,)


def _refuse(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def read_json(text: str | None):
    """The value of a JSON text; ValueError if it is none. Of a repeated key the last value counts."""
    try:
        return json.loads(text, parse_float=_number, parse_int=_number, parse_constant=_refuse)
    except (TypeError, RecursionError) as e:
        raise ValueError("no readable JSON") from e


def paths(text: str | None) -> set[tuple[str, str]]:
    """Path and type of every value: ``$``, ``$.key``, ``$.list[*]``; ``$`` and ``invalid`` for a text that isn't JSON."""
    try:
        waiting = [("$", read_json(text))]
    except ValueError:
        return {("$", "invalid")}
    found = set()
    while waiting:
        path, value = waiting.pop()
        found.add((path.encode("utf-8", "replace").decode(), JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[*]", inner) for inner in value]
    return found


def changed_keys(before: str | None, after: str | None) -> list[str] | None:
    """Top-level keys whose values differ between two objects, sorted; None if either text is no JSON object."""
    try:
        old, new = read_json(before), read_json(after)
        if not (isinstance(old, dict) and isinstance(new, dict)):
            return None
        differing = [k for k in old.keys() | new.keys() if k not in old or k not in new or old[k] != new[k]]
    except (ValueError, RecursionError):
        return None
    return sorted(k.encode("utf-8", "replace").decode() for k in differing)


@F.arrow_udf(T.ArrayType(T.StructType().add("path", "string").add("json_type", "string")))
def json_paths(documents: pa.Array) -> pa.Array:
    """``paths`` of each document."""
    rows = [[{"path": p, "json_type": t} for p, t in paths(text)] for text in documents.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())])))


@F.arrow_udf(T.ArrayType(T.StringType()))
def json_changes(before: pa.Array, after: pa.Array) -> pa.Array:
    """``changed_keys`` of each pair of documents."""
    return pa.array(map(changed_keys, before.to_pylist(), after.to_pylist()), pa.list_(pa.string()))
