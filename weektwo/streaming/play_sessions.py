"""Incrementally sessionize plays, merging sessions when a late play bridges the gap between them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.operators.events import filter_counted_events
from weektwo.operators.joins import prefilter_by_users
from weektwo.operators.sessions import (
    GAP_MINUTES,
    group_by_time_bucket,
    assign_session_numbers,
)
from weektwo.schemas import (
    BIGINT,
    DATE,
    INT,
    PLAY_COLUMNS,
    PLAY_SCHEMA,
    PLAYER_KEY,
    PLAYER_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from weektwo.sources.folders import materialized
from weektwo.streaming.runner import StreamJob

SESSION_SCHEMA = build_schema(
    PLAYER_SCHEMA,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    n_plays=BIGINT,
    level_max=INT,
    batch_id=BIGINT,
    start_date=DATE,
)
# Sentinel partition for the rare sessions that extend past the day after they start. It bounds the
# number of partitions scanned for a play's adjacent sessions, regardless of session length.
_LONG_SESSIONS_PARTITION = date.max


class PlaySessions(StreamJob):
    """Stores deduplicated `plays` and merges new ones into adjacent `sessions`.

    Each play records the batch that first delivered it, and each session the batch that last
    updated it. A replayed batch therefore identifies the same new plays and can tell which
    sessions already include them.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_minutes: int = GAP_MINUTES
    ) -> None:
        super().__init__(spark, path)
        self._gap_minutes = gap_minutes
        self.plays = self._table(
            "plays", build_schema(PLAY_SCHEMA, batch_id=BIGINT), "event_date"
        )
        self.sessions = self._table("sessions", SESSION_SCHEMA, "start_date")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        plays = filter_counted_events(batch_df).select(PLAY_SCHEMA.names).distinct()
        dates = self.plays.append_new(
            plays.withColumn("batch_id", F.lit(batch_id)), PLAY_COLUMNS
        )
        new_plays = self.plays.read(dates).filter(F.col("batch_id") == batch_id)
        agg_exprs = alias_columns(
            session_start="min(ts)",
            session_end="max(ts)",
            n_plays="count(*)",
            level_max="max(level)",
        )
        with materialized(
            group_by_time_bucket(new_plays, self._gap_minutes).agg(*agg_exprs)
        ) as intervals:
            adjacent_sessions = self._sessions_near(intervals, dates)
            merged = self._merge(
                intervals.unionByName(adjacent_sessions, allowMissingColumns=True),
                batch_id,
            )
            self.sessions.upsert(
                merged, [*PLAYER_KEY, "session_start"], withdrawn=adjacent_sessions
            )

    def current(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return self.sessions.read().drop("batch_id", "start_date")

    def _sessions_near(self, intervals: DataFrame, dates: set[str]) -> DataFrame:
        gap_days = -timedelta(minutes=-self._gap_minutes).days
        offsets = [timedelta(days) for days in range(-gap_days - 1, gap_days + 1)]
        start_dates = {
            date.fromisoformat(day) + offset for day in dates for offset in offsets
        }
        gap = f"INTERVAL {self._gap_minutes} MINUTES"
        bounds = alias_columns(
            since=f"min(session_start) - {gap}", until=f"max(session_end) + {gap}"
        )
        return (
            prefilter_by_users(
                self.sessions.read(
                    set(map(str, {*start_dates, _LONG_SESSIONS_PARTITION}))
                ),
                intervals,
            )
            .join(intervals.groupBy(PLAYER_KEY).agg(*bounds), PLAYER_KEY)
            .filter("session_end >= since AND session_start <= until")
            .select(SESSION_SCHEMA.names)
        )

    def _merge(self, intervals: DataFrame, batch_id: int) -> DataFrame:
        is_long = F.datediff(F.max("session_end"), F.min("session_start")) > 1
        agg_exprs = alias_columns(
            session_start="min(session_start)",
            session_end="max(session_end)",
            n_plays=f"coalesce(max(IF(batch_id = {batch_id}, n_plays, NULL)), sum(n_plays))",
            level_max="max(level_max)",
            batch_id=F.lit(batch_id),
            start_date=F.when(is_long, _LONG_SESSIONS_PARTITION).otherwise(
                F.expr("date(min(session_start))")
            ),
        )
        sessionized = assign_session_numbers(intervals, PLAYER_KEY, self._gap_minutes)
        return sessionized.groupBy(*PLAYER_KEY, "session_no").agg(*agg_exprs)
