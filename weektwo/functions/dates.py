"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weektwo.settings import DayRange


def in_day_range(days: DayRange) -> Column:
    """Check whether `day_no` (days since install) is within `days`, inclusive."""
    return F.expr(f"day_no BETWEEN {days.first} AND {days.last}")


def start_of_day(day_no: int) -> Column:
    """Return the midnight timestamp `day_no` days after the install date."""
    return F.date_add("install_date", day_no).cast("timestamp_ntz")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact signed seconds from `start` to `end`, as a decimal with six places."""
    return F.expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def format_timestamp(column: str) -> Column:
    """Format a timestamp as a string such as `2024-01-12 08:30:00.250000`.

    Avoids `date_format`, which converts through the session time zone and would shift
    timestamps that fall in a daylight saving gap.
    """
    text = F.col(column).cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )
