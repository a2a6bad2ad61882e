"""Helpers for timezone-naive timestamps. No expression here depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 local date-time in the years 0001 to 9999; seconds and fractional seconds are optional.
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?\z"
# The same format, restricted to timestamps that are valid in any year, which excludes 29 February.
VALID_LOCAL_TIME_PATTERN = (
    r"(?!0000)\d{4}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:[12]\d|0[1-9]|3[01])"
    r"T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
)


def parse_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm[:ss[.f]]``, truncating to microseconds. Return null if invalid."""
    return F.when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_local_time(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss`` plus any fractional seconds, without trailing zeros."""
    return F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))


def local_time_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: str) -> Column:
    """Create an interval literal from a window duration string such as ``"30 minutes"``."""
    return F.expr(f"INTERVAL {duration}")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month").alias("month_start")


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return F.trunc(F.col(timestamp_col).cast("date"), "week").alias("week_start")
