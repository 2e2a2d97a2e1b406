"""Maintain a current-state table with one row per player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weektwo.functions.columns import alias_columns
from weektwo.operators.events import filter_counted_events
from weektwo.operators.joins import filter_by_players, user_bucket
from weektwo.operators.report import build_event_facts, merge_facts, with_last_values
from weektwo.schemas import (
    BIGINT,
    INT,
    PLAYER_KEY,
    PLAYER_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from weektwo.sources.folders import materialized
from weektwo.sources.partitioned import SubpartitionSpec
from weektwo.streaming.runner import StreamJob

STATE_TABLES = ("play_levels", "coin_gains", "coin_costs", "sys_new_taps")

STATE_SCHEMA = build_schema(
    PLAYER_SCHEMA,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    level_max=INT,
    last_balance=build_schema(ts=TIMESTAMP, value=BIGINT),
    last_tap=build_schema(ts=TIMESTAMP, value=STRING),
    bucket=INT,
)
_LAST_SEEN_MONTH_SUBPARTITION = SubpartitionSpec(
    "last_seen", "string(trunc(date(last_ts), 'month'))"
)


class PlayerState(StreamJob):
    """Tracks each player's first and last event time, max level, and latest balance and response.

    Values are stored with their timestamps and merged by min or max, so late and replayed rows are
    safe. The table is hash-partitioned by user, so a batch reads only the buckets it affects, and
    subpartitioned by last-seen month, so churned players are rarely rewritten.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.state = self._table(
            "state", STATE_SCHEMA, "bucket", _LAST_SEEN_MONTH_SUBPARTITION
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        facts = with_last_values(
            merge_facts(build_event_facts(filter_counted_events(batch_df)))
        )
        with materialized(_merge(facts)) as updates:
            existing = filter_by_players(
                self.state.read(self.state.partitions_of(updates)), updates
            )
            self.state.upsert(
                _merge(updates.unionByName(existing)), PLAYER_KEY, withdrawn=existing
            )

    def current(self) -> DataFrame:
        """Return one row per player, with values extracted from the timestamped structs."""
        latest_values = alias_columns(
            coin_after="last_balance.value", enjoy_status="last_tap.value"
        )
        return self.state.read().select(
            *PLAYER_KEY, "first_ts", "last_ts", "level_max", *latest_values
        )


def _merge(df: DataFrame) -> DataFrame:
    agg_exprs = alias_columns(
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        level_max="max(level_max)",
        last_balance="max(last_balance)",
        last_tap="max(last_tap)",
        bucket=user_bucket(),
    )
    return df.groupBy(PLAYER_KEY).agg(*agg_exprs)
