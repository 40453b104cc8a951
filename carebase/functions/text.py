"""Text canon: enumerations, clock times, names and collated comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which names and emails compare: case, accents and trailing
# spaces are ignored, leading and inner spaces count.
FOLDED = "UNICODE_CI_AI_RTRIM"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canon_enum(c: str | Column, allowed: list[str]) -> Column:
    """The canonical spelling of ``c`` if it matches an allowed value ignoring case
    and surrounding spaces, else NULL."""
    folded = F.lower(F.trim(col_of(c)))
    expr = None
    for value in allowed:
        cond = folded == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def status_is(c: str | Column, value: str) -> Column:
    """True when ``c`` equals ``value`` ignoring case and surrounding spaces (NULL stays NULL)."""
    return F.lower(F.trim(col_of(c))) == F.lit(value.lower())


_CLOCK = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


def clock_time(c: str | Column) -> Column:
    """Read H:mm, HH:mm, H:mm:ss or HH:mm:ss and write zero-padded HH:mm:ss.

    Hours must be 0-23, minutes and seconds 0-59; anything else is NULL.
    """
    c = col_of(c)
    matched = c.rlike(_CLOCK)
    hours = F.regexp_extract(c, _CLOCK, 1).cast("int")
    minutes = F.regexp_extract(c, _CLOCK, 2).cast("int")
    secs_text = F.regexp_extract(c, _CLOCK, 4)
    seconds = F.when(secs_text == "", F.lit(0)).otherwise(secs_text.cast("int"))
    valid = matched & (hours <= 23) & (minutes <= 59) & (seconds <= 59)
    return F.when(valid, F.format_string("%02d:%02d:%02d", hours, minutes, seconds))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name, as stored; NULL if a part is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def folded(c: str | Column) -> Column:
    """``c`` under the case-, accent- and trailing-space-insensitive collation.

    Grouping and joining on this column compare values the way the unique
    constraints of the store do.
    """
    return F.collate(col_of(c), FOLDED)


def key_text(c: str | Column) -> Column:
    """A key as text: integers in decimal, strings unchanged."""
    return col_of(c).cast("string")
