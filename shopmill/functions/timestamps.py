"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert such values to the session time
zone, which shifts any that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a naive ``datetime`` as a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return call_function("div", timestamp - timestamp_literal(datetime.min), lit(width))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the first day (Monday) of the timestamp's week as a date."""
    return trunc(to_date(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(to_date(timestamp), "month")
