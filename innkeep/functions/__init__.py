"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date string is year-month-day: four-digit year, one- or two-digit month
# and day, '-' separators and nothing else.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """Parse a year-month-day string; NULL unless it names a real calendar day."""
    s = col_(c)
    return F.when(s.rlike(DAY_PATTERN), F.try_to_date(s, "yyyy-M-d"))


def display_price(c: str | Column) -> Column:
    """A price as double for display; zero and NULL both give NULL."""
    p = col_(c)
    return F.when(p != 0, p.cast("double"))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; a NULL part is skipped."""
    return F.concat_ws(" ", col_(first), col_(last))


def staff_name(first: str | Column, last: str | Column) -> Column:
    """An employee's display name; NULL when the first name is NULL or empty."""
    f = col_(first)
    return F.when(f.isNotNull() & (f != ""), F.concat_ws(" ", f, col_(last)))


def normal_text(c: str | Column) -> Column:
    """Trimmed, inner white-space runs made one space, Unicode lower case."""
    return F.lower(F.trim(F.regexp_replace(col_(c), r"(?U)\s+", " ")))


def contains_pattern(arg: str | Column) -> Column:
    """An ILIKE pattern matching values that contain ``arg``.

    ``%`` and ``_`` in the argument keep their wildcard meaning; a backslash
    is matched literally.
    """
    a = F.regexp_replace(col_(arg), r"\\", r"\\\\")
    return F.concat(F.lit("%"), a, F.lit("%"))


def contains_text(value: str | Column, arg: str | Column) -> Column:
    """Case-insensitive "value contains arg", where ``%`` and ``_`` in ``arg``
    match any run of characters and any one character.

    Arguments without wildcards use a plain substring test on lower-case
    text; only arguments with wildcards are matched as ILIKE patterns, which
    saves compiling a pattern per row when the argument varies by row.
    """
    v, a = col_(value), col_(arg)
    plain = F.instr(F.lower(v), F.lower(a)) > 0
    return F.when(a.contains("%") | a.contains("_"), F.ilike(v, contains_pattern(a))).otherwise(plain)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))


def monday_of(day: str | Column) -> Column:
    """The Monday that starts the ISO week containing ``day``."""
    d = col_(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_start(day: str | Column) -> Column:
    return F.trunc(col_(day), "month")


def positive_nights(start: str | Column, end: str | Column) -> Column:
    """Nights between two days when positive, else 0."""
    n = F.datediff(col_(end), col_(start))
    return F.when(n > 0, n).otherwise(F.lit(0))


def price_label(c: str | Column) -> Column:
    """'$<price>/night' without trailing zeros; NULL or zero gives '$null/night'."""
    p = col_(c)
    text = F.regexp_replace(F.regexp_replace(p.cast("string"), r"0+$", ""), r"\.$", "")
    has_point = p.cast("string").contains(".")
    plain = F.when(has_point, text).otherwise(p.cast("string"))
    shown = F.when(p.isNull() | (p == 0), F.lit("null")).otherwise(plain)
    return F.concat(F.lit("$"), shown, F.lit("/night"))


def view_label(c: str | Column) -> Column:
    v = col_(c)
    return F.when(v.isNull() | (v == ""), F.lit("Not specified")).otherwise(v)


def iso_day(c: str | Column) -> Column:
    """An instant's UTC calendar day as YYYY-MM-DD text."""
    return F.date_format(utc_day(c), "yyyy-MM-dd")


def skip_empty(value):
    """Python-side: a filter argument of None, 0 or '' means 'no filter'."""
    return value is None or value == 0 or value == ""
