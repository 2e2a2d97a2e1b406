"""Raise player inactivity alerts, and update or retract them as more plays arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.operators.events import filter_counted_events
from weektwo.operators.joins import filter_by_players, user_bucket
from weektwo.schemas import DATE, INT, PLAYER_KEY, PLAYER_SCHEMA, build_schema
from weektwo.sources.folders import materialized
from weektwo.sources.run_log import RunLog
from weektwo.streaming.runner import StreamJob

_ACTIVE_DAY_KEY = [*PLAYER_KEY, "event_date"]
_ALERT_KEY = [*PLAYER_KEY, "last_active_date"]
_DAY_SCHEMA = build_schema(PLAYER_SCHEMA, event_date=DATE, bucket=INT)
ALERT_SCHEMA = build_schema(
    PLAYER_SCHEMA, last_active_date=DATE, alert_date=DATE, return_date=DATE
)


class LapseAlerts(StreamJob):
    """Maintains one alert per player and active day followed by `inactivity_days` without a play.

    Plays before `first_date` are dropped as device clock errors, and plays dated `today()` or later
    are deferred until that day ends. An active day that is new, or whose inactivity period has
    elapsed since the last batch, can only affect its own alert and that of the previous active day.
    These are looked up in `days`, which is hash-partitioned by user, and no other alerts are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        first_date: date,
        today: Callable[[], date] = date.today,
        inactivity_days: int = 7,
    ) -> None:
        super().__init__(spark, path)
        self._first_date = first_date
        self._today = today
        self._quiet_days = inactivity_days
        self._clock_log = RunLog(spark, f"{path}/clock")
        self.days = self._table("days", _DAY_SCHEMA, "bucket")
        self.alerts = self._table("alerts", ALERT_SCHEMA, "last_active_date")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        plays = filter_counted_events(batch_df).filter(
            F.col("event_date") >= self._first_date
        )
        active_days = (
            plays.select(_ACTIVE_DAY_KEY).distinct().withColumn("bucket", user_bucket())
        )
        with materialized(active_days) as batch_days:
            self.days.compact(self.days.append_new(batch_days, _ACTIVE_DAY_KEY))
            self._revise(batch_days)

    def catch_up(self, stream: DataFrame) -> None:
        """Process available files, then raise alerts that became due even without new plays."""
        super().catch_up(stream)
        if self._last_revised() != self._today():
            self._revise(self.days.read([]))

    def _last_revised(self) -> date | None:
        entry = self._clock_log.last()
        return date.fromisoformat(entry["today"]) if entry else None

    def _revise(self, changed_days: DataFrame) -> None:
        today = self._today()
        last_revised = self._last_revised()
        if last_revised != today:
            since = (last_revised or self._first_date) - timedelta(self._quiet_days)
            changed_days = changed_days.unionByName(
                self.days.read().filter(F.col("event_date") >= since)
            )
        with (
            materialized(changed_days.distinct()) as changed_days,
            materialized(self._affected_by(changed_days, today)) as candidates,
        ):
            has_lapsed = F.coalesce("return_date", F.lit(today)) >= F.col("alert_date")
            due = candidates.filter(has_lapsed)
            existing = self.alerts.matching(
                candidates, _ALERT_KEY, self.alerts.partitions_of(candidates)
            )
            self.alerts.upsert(
                due.subtract(existing), _ALERT_KEY, withdrawn=existing.subtract(due)
            )
        if last_revised != today:
            self._clock_log.record({"today": today})

    def _affected_by(self, changed_days: DataFrame, today: date) -> DataFrame:
        """Return candidate alerts for each changed day and the player's previous active day."""
        active_days = filter_by_players(
            self.days.read(self.days.partitions_of(changed_days)), changed_days
        )
        change_flags = changed_days.select(
            *_ACTIVE_DAY_KEY, F.lit(True).alias("changed")
        )
        player_window = Window.partitionBy(PLAYER_KEY).orderBy("event_date")
        alert_columns = alias_columns(
            last_active_date="event_date",
            alert_date=F.date_add("event_date", self._quiet_days + 1),
            return_date=F.lead("event_date").over(player_window),
            affected=F.col("changed") | F.lead("changed").over(player_window),
        )
        flagged_days = active_days.filter(F.col("event_date") < today).join(
            change_flags, _ACTIVE_DAY_KEY, "left"
        )
        return (
            flagged_days.select(*PLAYER_KEY, *alert_columns)
            .filter("affected")
            .drop("affected")
        )
