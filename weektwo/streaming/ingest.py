"""Ingest the event streams into a single deduplicated activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.operators.date_ranges import observe_date_sizes
from weektwo.operators.events import EVENT_COLUMNS, broken_events, filter_counted_events
from weektwo.schemas import (
    BIGINT,
    DATE,
    INT,
    PLAYER_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from weektwo.streaming.runner import StreamJob

ACTIVITY_SCHEMA = build_schema(
    PLAYER_SCHEMA,
    ts=TIMESTAMP,
    level=INT,
    challenge_date=DATE,
    coin_after=BIGINT,
    name=STRING,
    type=STRING,
    event_date=DATE,
)
QUARANTINE_SCHEMA = build_schema(
    source=STRING,
    verdict=STRING,
    received_ts=TIMESTAMP,
    raw_row=STRING,
    batch_id=BIGINT,
)


class EventIngest(StreamJob):
    """Writes counted events to `events` and malformed rows to `quarantine`.

    `events` is partitioned by date and `quarantine` by batch. A redelivered event has the same
    date as the original, so deduplication only scans that partition.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.events = self._table("events", ACTIVITY_SCHEMA, "event_date")
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA, "batch_id")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_date_expr = "IF(is_counted AND defect IS NULL, event_date, NULL)"
        observed_df, get_date_sizes = observe_date_sizes(batch_df, partition_date_expr)
        self.quarantine.replace(
            broken_events(observed_df).withColumn("batch_id", F.lit(batch_id))
        )
        events = filter_counted_events(batch_df).select(ACTIVITY_SCHEMA.names)
        self.events.append_distinct(events, EVENT_COLUMNS, get_date_sizes())
