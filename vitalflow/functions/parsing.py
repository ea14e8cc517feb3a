"""Text parsing that never fails a row: unreadable input becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number, optionally signed and with an exponent, with surrounding
# white space allowed. Words such as NaN or Infinity, decimal commas, hex and type
# suffixes are not numbers here.
DECIMAL_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def parse_decimal(text: Column) -> Column:
    """Text -> double, or null unless the text is a finite decimal number."""
    # Without a match the text is empty, which is no number. Standing in an array, the number
    # is read once a row, not once for each use.
    number = F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double")
    return F.get(F.filter(F.array(number), lambda x: F.abs(x) < F.lit(float("inf"))), F.lit(0))


def parse_timestamp(text: Column) -> Column:
    """ISO 8601 text -> timestamp; null when unreadable."""
    return F.try_to_timestamp(text)


def parse_date(text: Column) -> Column:
    """ISO date text -> date; null when unreadable or not a real calendar day."""
    return text.try_cast("date")


def wall_clock_utc(ts: Column) -> Column:
    """A zoned timestamp -> its wall-clock time in UTC, without zone, in any session zone."""
    # Counted from the epoch: the session's local time skips or repeats an hour in some zones.
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.unix_micros(ts) * F.expr("INTERVAL '0.000001' SECOND")
