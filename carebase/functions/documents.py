"""Access to JSON documents stored as text.

Documents are parsed once into Spark's VARIANT type; every path lookup after
that is a binary navigation, not a re-parse. Three facts drive the helpers:

* invalid JSON parses to NULL (``try_parse_json``), so it can be reported
  instead of failing the job;
* a key holding JSON null is present (the VARIANT node is a JSON-null value),
  while a missing key gives SQL NULL;
* reading a node as text yields strings as they are, numbers and booleans in
  their JSON spelling and nested values as compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carebase.functions.text import col_of

# A valid JSON text is an object exactly when its first non-blank character is "{".
_OBJECT_START = r"^[ \t\n\r]*\{"
_DIGITS = r"^[0-9]+$"
_END_MARK = "end of document"


def parse(text: str | Column) -> Column:
    """Parse JSON text to VARIANT; NULL for NULL or invalid text.

    Spark's parser ignores whatever follows the first value. Reading the text
    as the first of two array elements, the second being a known end mark, makes
    any such rest show.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit(f',"{_END_MARK}"]')))
    complete = F.try_variant_get(framed, "$[1]", "string") == _END_MARK
    return F.when(complete, F.variant_get(framed, "$[0]", "variant"))


def is_object(text: str | Column, parsed: str | Column) -> Column:
    """True when the text is valid JSON whose top level is an object."""
    return col_of(parsed).isNotNull() & col_of(text).rlike(_OBJECT_START)


def node(doc: str | Column, path: str) -> Column:
    """The sub-document at ``path``: SQL NULL when missing, a JSON-null node when null."""
    return F.variant_get(col_of(doc), path, "variant")


def has_key(doc: str | Column, path: str) -> Column:
    """True if ``path`` exists in the document, even when its value is JSON null."""
    return node(doc, path).isNotNull()


def text_at(doc: str | Column, path: str) -> Column:
    """Text at ``path``: a string as is, other scalars in JSON spelling, nested values
    as JSON text; NULL when missing, JSON null or the document is invalid."""
    return value_text(node(doc, path))


def value_text(value: Column) -> Column:
    """Text of a VARIANT value, with numbers in JSON spelling.

    VARIANT keeps a number with a fraction as an exact decimal and drops
    trailing zeros (10.0 becomes 10), so a short decimal without a fraction gets
    its zero back. Integers too long for a bigint are decimals as well; they have
    more than 18 digits and stay as they are.
    """
    as_text = F.try_variant_get(value, "$", "string")
    lost_zero = kind(value).startswith("DECIMAL") & as_text.rlike(r"^-?[0-9]{1,18}$")
    return F.when(lost_zero, F.concat(as_text, F.lit(".0"))).otherwise(as_text)


def kind(value: Column) -> Column:
    """The JSON kind of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, OBJECT<...>, ARRAY<...> or VOID (JSON null)."""
    return F.schema_of_variant(value)


def is_integer_kind(value: Column) -> Column:
    return kind(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def integer_at(doc: str | Column, path: str, allow_negative: bool = True, to: str = "int") -> Column:
    """An integer read from ``path`` when the value is a JSON integer or a string of
    digits only; NULL otherwise (decimals, other text, null, out of range). ``to``
    is the width of the column it is for: int or bigint."""
    value = node(doc, path)
    as_text = F.try_variant_get(value, "$", "string")
    from_integer = F.try_variant_get(value, "$", "bigint")
    if not allow_negative:
        from_integer = F.when(from_integer >= 0, from_integer)
    from_digits = F.when(as_text.rlike(_DIGITS), as_text).try_cast(to)
    return (F.when(is_integer_kind(value), from_integer.try_cast(to))
            .when(kind(value) == "STRING", from_digits))


def flag_at(doc: str | Column, path: str) -> Column:
    """1 when the value at ``path`` is boolean true or the string "true", else 0."""
    return F.when(text_at(doc, path) == "true", F.lit(1)).otherwise(F.lit(0))


def length_at(doc: str | Column, path: str) -> Column:
    """Elements of an array, keys of an object, 1 for any other present value
    (JSON null included), NULL when missing."""
    value = node(doc, path)
    as_array = F.size(F.try_variant_get(value, "$", "array<variant>"))
    as_object = F.size(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.when(value.isNotNull(),
                  F.coalesce(F.when(as_array >= 0, as_array), F.when(as_object >= 0, as_object),
                             F.lit(1))).cast("int")


def json_text(value: Column) -> Column:
    """Compact JSON text of a VARIANT value (NULL stays NULL)."""
    return F.to_json(value)


def to_json_value(c: Column) -> Column:
    """A column as a VARIANT value; SQL NULL becomes JSON null."""
    return F.coalesce(c.cast("variant"), F.parse_json(F.lit("null")))


def set_keys(doc: str | Column, updates: dict[str, Column]) -> Column:
    """Add or replace top-level keys of an object document, keeping the others.

    ``updates`` maps a key to a VARIANT column; a SQL NULL update leaves the
    key as it was. Returns VARIANT; NULL when the document is not an object.
    """
    current = F.try_variant_get(col_of(doc), "$", "map<string,variant>")
    result = current
    for key, value in updates.items():
        replaced = F.map_concat(F.map_filter(result, _other_keys(key)), F.create_map(F.lit(key), value))
        result = F.when(value.isNotNull(), replaced).otherwise(result)
    return F.when(current.isNotNull(), F.to_variant_object(result))


def _other_keys(key: str):
    def keep(k: Column, _value: Column) -> Column:
        return k != F.lit(key)
    return keep


def build_object(fields: dict[str, Column]) -> Column:
    """A JSON object (VARIANT) with the given fields; NULL fields are kept as JSON null."""
    return F.to_variant_object(F.struct(*[to_json_value(c).alias(k) for k, c in fields.items()]))
