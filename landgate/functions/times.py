"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in fractional hours."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("long")


def parse_utc(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text that is known to be UTC; malformed text gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def as_timestamp(value) -> Column:
    """A timestamp literal from a ``datetime`` or ISO text (naive values are UTC)."""
    if isinstance(value, Column):
        return value
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    text = text.replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    if len(text) >= 19 and ("+" in text[19:] or "-" in text[19:]):
        return F.to_timestamp(F.lit(text))
    return F.to_timestamp(F.concat(F.lit(text), F.lit("+00:00")))


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO text."""
    if isinstance(value, Column):
        return value
    return F.to_date(F.lit(str(value)[:10]))
