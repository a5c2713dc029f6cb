"""Strict date parsing that is independent of the session's time zone and ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_MICROS_PER_HOUR = 3_600_000_000


def strict_date(text: Column) -> Column:
    """Parse a date in exact YYYY-MM-DD format, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def strict_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in exact YYYY-MM-DD format with optional HH:MM:SS, returning null if it is invalid."""
    suffix = F.when(F.length(text) == 10, " 00:00:00Z").otherwise("Z")
    return F.when(
        text.rlike(_DATE_PATTERN + r"([ T]\d\d:\d\d:\d\d)?\z"),
        F.concat(text, suffix).try_cast("timestamp"),
    )


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
