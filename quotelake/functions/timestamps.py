"""Capture times and trading days read from landed file names.

A snapshot file carries its capture time only in its name (``YYYY-MM-DD HH:MM:SS.f`` with 1 to 6
fraction digits); a listing file carries its trading day as the first ``YYYY-MM-DD`` of its
name. Both are parsed with regexp_extract and try_cast, so an invalid date gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.util import as_column

CAPTURE_TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}"
TRADING_DAY_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def capture_time(file_name: Column | str) -> Column:
    """Wall-clock capture time from the first ``YYYY-MM-DD HH:MM:SS.f`` in a file name.

    The fraction is required and read as sub-seconds (``.5`` is 500 ms). No match, or a match
    that is not a valid date and time, gives null.
    """
    # No match extracts '' and an invalid date or clock time does not parse: both give null.
    return F.regexp_extract(as_column(file_name), CAPTURE_TIME_PATTERN, 0).try_cast("timestamp_ntz")


def trading_day(file_name: Column | str) -> Column:
    """Midnight of the first ``YYYY-MM-DD`` in a file name, or null if absent or invalid."""
    found = F.regexp_extract(as_column(file_name), TRADING_DAY_PATTERN, 0)
    return found.try_cast("date").cast("timestamp_ntz")


def midnight(day) -> Column:
    """A calendar date (``date``/``datetime``/``'YYYY-MM-DD'``) as a midnight literal."""
    text = day if isinstance(day, str) else day.strftime("%Y-%m-%d")
    return F.lit(text[:10]).cast("date").cast("timestamp_ntz")
