"""Incrementally maintain daily play and active player counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.operators.events import filter_counted_events
from weektwo.operators.joins import with_install_days, in_any_install_window
from weektwo.schemas import (
    BIGINT,
    DATE,
    PLAY_COLUMNS,
    PLAY_SCHEMA,
    PLAYER_KEY,
    PLAYER_SCHEMA,
    STRING,
    build_schema,
)
from weektwo.settings import Windows
from weektwo.streaming.runner import InstallReader, StreamJob

_DAILY_COUNTS_KEY = ["event_date", "app_name", "platform"]
_PLAYER_DAY_KEY = [*PLAYER_KEY, "event_date"]
_PLAYER_DAY_SCHEMA = build_schema(
    PLAYER_SCHEMA, event_date=DATE, batch_id=BIGINT, n_plays=BIGINT
)
COUNTS_SCHEMA = build_schema(
    event_date=DATE,
    app_name=STRING,
    platform=STRING,
    n_plays=BIGINT,
    n_players=BIGINT,
    n_first_week=BIGINT,
    month=DATE,
)


class DailyActivity(StreamJob):
    """Aggregates `player_days` (new play counts per player, date and batch) into `counts`.

    The `plays` table is used only for deduplication. Each play records the batch that first
    delivered it, so a replayed batch identifies the same new plays and is not double-counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        installs: InstallReader,
        windows: Windows = Windows(),
    ) -> None:
        super().__init__(spark, path)
        self._installs, self._windows = installs, windows
        self.plays = self._table(
            "plays", build_schema(PLAY_SCHEMA, batch_id=BIGINT), "event_date"
        )
        self.player_days = self._table("player_days", _PLAYER_DAY_SCHEMA, "event_date")
        self.counts = self._table("counts", COUNTS_SCHEMA, "month")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        plays = filter_counted_events(batch_df).select(PLAY_SCHEMA.names)
        dates = self.plays.append_distinct(
            plays.withColumn("batch_id", F.lit(batch_id)), PLAY_COLUMNS
        )
        new_plays = self.plays.read(dates).filter(F.col("batch_id") == batch_id)
        batch_counts = new_plays.groupBy(*_PLAYER_DAY_KEY, "batch_id").agg(
            F.count("*").alias("n_plays")
        )
        dates = self.player_days.append_new(
            batch_counts, [*_PLAYER_DAY_KEY, "batch_id"]
        )
        self.counts.upsert(self._count(dates), _DAILY_COUNTS_KEY)

    def current(self) -> DataFrame:
        """Return the counts per date, app and platform."""
        return self.counts.read().drop("month")

    def _count(self, dates: set[str]) -> DataFrame:
        # Count each player only in their first batch for each date. Repartitioning by player lets
        # the window and the join share one shuffle.
        is_first = (
            F.row_number().over(Window.partitionBy(_PLAYER_DAY_KEY).orderBy("batch_id"))
            == 1
        )
        by_player = self.player_days.read(dates).repartition(*PLAYER_KEY)
        player_days = by_player.withColumn("is_first", is_first)
        observation_dates = F.sequence(
            *(F.date_add("install_date", n) for n in self._windows.observation)
        )
        overlaps_dates = F.arrays_overlap(
            observation_dates, F.lit(sorted(dates)).cast("array<date>")
        )
        agg_exprs = alias_columns(
            n_plays="sum(n_plays)",
            n_players="count_if(is_first)",
            n_first_week=f"count_if(is_first AND {in_any_install_window(self._windows.observation)})",
        )
        return (
            with_install_days(player_days, self._installs().filter(overlaps_dates))
            .groupBy(_DAILY_COUNTS_KEY)
            .agg(*agg_exprs)
            .withColumn("month", F.trunc("event_date", "month"))
        )
