"""Expressions for finding the last known value with `max`, breaking ties by greatest value.

Unlike a window function, `max` is combined map-side and its results can be merged incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds since midnight need 37 bits, leaving 26 bits of a positive 64-bit integer.
_LOW_BITS = 26
_LOW_MASK = 2**_LOW_BITS - 1
_MIDNIGHT = "CAST(event_date AS TIMESTAMP_NTZ)"


def timestamped_value(value: str, ts: str = "ts") -> Column:
    """Return a struct of `ts` and `value`, or null if `value` is null."""
    return F.expr(f"IF({value} IS NULL, NULL, struct({ts} AS ts, {value} AS value))")


def pack_timestamped_value(value: str) -> tuple[Column, Column]:
    """Bit-pack an integer value and its time of day into two integers, `(band, code)`.

    Spark uses sort aggregation for the `max` of a struct but hash aggregation for an integer, which
    is about twice as fast. Within an `event_date` and band, the maximum code is the latest value.
    The band holds the value's high bits and is almost always 0, so it adds few groups.
    """
    micros = f"bigint((ts - {_MIDNIGHT}) * 1000000)"
    band = F.expr(f"nvl(shiftright({value}, {_LOW_BITS}), 0)")
    return band, F.expr(f"shiftleft({micros}, {_LOW_BITS}) + ({value} & {_LOW_MASK})")


def unpack_timestamped_value(band: str, code: str) -> Column:
    """Decode the output of `pack_timestamped_value` into a `timestamped_value` struct."""
    value = f"shiftleft({band}, {_LOW_BITS}) + ({code} & {_LOW_MASK})"
    time_of_day = f"shiftright({code}, {_LOW_BITS}) * INTERVAL '0.000001' SECOND"
    return timestamped_value(value, f"{_MIDNIGHT} + {time_of_day}")
