"""JVM-side text expressions: white-space trimming, blank tests, percentages and week starts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a Java regex character class:
# tab, line feed, vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def unicode_trim(c: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def is_unicode_blank(c: Column) -> Column:
    """True when the text is empty or only Unicode white space; NULL stays NULL."""
    return c.rlike(f"^{UNICODE_SPACE_CLASS}*$")


def space_trim(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.btrim(c, F.lit(" "))


def is_space_blank(c: Column) -> Column:
    """True when nothing but U+0020 spaces is left; a tab or no-break space is not blank."""
    return space_trim(c) == F.lit("")


def status_is(c: Column, value: str) -> Column:
    """Status comparison that ignores surrounding Unicode white space and letter case."""
    return F.upper(unicode_trim(c)) == F.lit(value.upper())


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs."""
    return ((a - a % b) / b).cast("long")


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to one decimal, halves away from zero, exactly.

    Integer arithmetic gives the exact tenths, floor((2000*part + whole) / (2*whole)); it holds
    for the non-negative counts it is used on.
    """
    part = part.cast("long")
    whole = whole.cast("long")
    return (_floor_div(part * 2000 + whole, whole * 2) / F.lit(10.0)).cast("double")


def ratio_one_decimal(part: Column, whole: Column) -> Column:
    """``part / whole`` rounded to one decimal, halves away from zero, exactly (non-negative)."""
    part = part.cast("long")
    whole = whole.cast("long")
    return (_floor_div(part * 20 + whole, whole * 2) / F.lit(10.0)).cast("double")


def week_start(c: Column) -> Column:
    """Monday on or before a date, as a date."""
    return F.trunc(F.to_date(c), "week")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_week_start(ts: Column) -> Column:
    """Monday (UTC) on or before an instant, as a date, whatever the session time zone."""
    return F.trunc(utc_date(ts), "week")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often and in whatever lambda it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
