"""Text cleaning and parsing expressions.

Raw files are landed as text: cells may be padded with spaces and empty cells mean
"no value". Only the space character U+0020 is trimmed; tabs and no-break spaces are
data and stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A base-10 integer: optional sign, ASCII digits only (no decimal point or exponent).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing spaces (U+0020 only); empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def clean_upper(c: str | Column) -> Column:
    """``clean_text`` and then upper-case, used for period codes."""
    return F.upper(clean_text(c))


def parse_int(c: str | Column) -> Column:
    """Trimmed text read as a base-10 integer, else NULL (also on overflow)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_int(c: str | Column, what: str, sentinel: str | None = "-") -> Column:
    """Trimmed text read as an integer; NULL for empty text or the sentinel, and a job
    failure naming ``what`` for anything else that is not an integer."""
    t = clean_text(c)
    missing = t.isNull() if sentinel is None else (t.isNull() | (t == F.lit(sentinel)))
    return (
        F.when(missing, F.lit(None).cast("int"))
        .when(t.rlike(INTEGER_PATTERN) & t.try_cast("int").isNotNull(), t.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), t, F.lit("'"))).cast("int"))
    )


def parse_double(c: str | Column) -> Column:
    """Trimmed text read as a double, else NULL. ``NaN`` and ``Infinity`` are numbers."""
    return F.trim(_col(c)).try_cast("double")


def slug(c: str | Column) -> Column:
    """Lower-case, every run of characters other than a-z and 0-9 turned into one ``_``,
    leading and trailing ``_`` removed."""
    s = F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def year_of(as_of: dt.date | str) -> int:
    """Calendar year of an ``as_of`` date, given as a date or ISO text."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    return as_of.year
