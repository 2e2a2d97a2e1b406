"""Sessionize events without sorting all of a player's events in a single task.

Two events in the same 30-minute bucket always belong to the same session. Events are therefore
pre-aggregated map-side to at most 48 *spans* per player and date, and only the spans are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from weektwo.schemas import PLAYER_KEY

# An inactivity gap longer than this ends a session.
GAP_MINUTES = 30


def time_bucket(minutes: int) -> Column:
    """Return `span_no`, the index of the time bucket that contains `ts` within its date."""
    minute_of_day = (
        "CAST(CAST(ts - CAST(event_date AS TIMESTAMP_NTZ) AS INTERVAL MINUTE) AS INT)"
    )
    return F.expr(f"{minute_of_day} DIV {minutes} AS span_no")


def group_by_time_bucket(
    events: DataFrame, gap_minutes: int = GAP_MINUTES
) -> GroupedData:
    """Group events by player, date and time bucket no longer than the session gap."""
    return events.groupBy(*PLAYER_KEY, "event_date", time_bucket(gap_minutes))


def assign_session_numbers(
    spans: DataFrame, group_by: Sequence[str], gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Add a 1-based `session_no` to spans with a `session_start` and `session_end`.

    Spans may overlap or contain each other, so stored sessions can be merged with new spans.
    """
    window_spec = Window.partitionBy(*group_by).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("session_start") <= max_previous_end + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        spans.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(window_spec))
        .drop("_opens")
    )
