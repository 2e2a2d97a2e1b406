"""Build the report's intermediate tables, for tracing a row back to its source events.

`attach_retention(user_features(days), days)` is equivalent to `report.build_report`. The jobs use
the latter, which produces the same rows in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.functions.dates import in_day_range
from weektwo.operators.events import EVENT_TYPES, EVENT_VALUE_COLUMNS
from weektwo.operators.joins import join_daily_summaries, observation_join
from weektwo.operators.report import feature_columns
from weektwo.schemas import INSTALL_KEY, PLAYER_KEY, REPORT_SCHEMA
from weektwo.settings import Windows

LOG_COLUMNS = [
    *PLAYER_KEY,
    *EVENT_VALUE_COLUMNS,
    "install_date",
    "first_nation",
    "first_iap_date",
    "type",
]
_FEATURE_ROW_COLUMNS = [
    name for name in REPORT_SCHEMA.names if not name.startswith("retention_")
]


def build_observation_log(
    events: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Return the counted events in each install's observation window, deduplicated per install."""
    # The date and salt derive from `ts`. Including them lets `distinct` reuse the join's shuffle.
    observed_events = observation_join(events, installs, windows)
    return (
        observed_events.select(*LOG_COLUMNS, "event_date", "salt")
        .distinct()
        .select(LOG_COLUMNS)
    )


def count_events_by_type(event_log: DataFrame) -> DataFrame:
    """Count logged events per install, with one column per event type."""
    counts = (F.count_if(F.col("type") == name).alias(name) for name in EVENT_TYPES)
    return event_log.groupBy(INSTALL_KEY).agg(*counts)


def user_features(install_days: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Aggregate `install_days` into activity totals and last known state per observed install."""
    observed_days = install_days.filter(
        in_day_range(windows.observation) & F.col("is_counted")
    )
    by_install = observed_days.groupBy(*INSTALL_KEY, "first_nation", "first_iap_date")
    return by_install.agg(*feature_columns(F.lit(True))).select(_FEATURE_ROW_COLUMNS)


def first_return_by_source(
    events: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Find each install's first outcome-window return event per source and flag the earliest overall."""
    daily_summaries = events.groupBy(*PLAYER_KEY, "event_date", "source").agg(
        F.min("ts").alias("first_ts")
    )
    earliest_ts = F.min("retention_ts").over(Window.partitionBy(INSTALL_KEY))
    return (
        join_daily_summaries(daily_summaries, installs, windows.outcome)
        .groupBy(*INSTALL_KEY, "source")
        .agg(*alias_columns(retention_status="'true'", retention_ts="min(first_ts)"))
        .withColumn("is_first", F.col("retention_ts") == earliest_ts)
    )


def first_return(returns_by_source: DataFrame) -> DataFrame:
    """Find each install's earliest return across all source tables."""
    return returns_by_source.groupBy(*INSTALL_KEY, "retention_status").agg(
        F.min("retention_ts").alias("retention_ts")
    )


def attach_retention(
    features: DataFrame, install_days: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Join retention outcomes from `install_days`. No return means churn; predictions are left null."""
    retention_ts = F.min("first_ts").alias("retention_ts")
    retained = (
        install_days.filter(in_day_range(windows.outcome))
        .groupBy(INSTALL_KEY)
        .agg(retention_ts)
    )
    report = features.join(retained, INSTALL_KEY, "left")
    return report.withColumn("retention_predict", F.expr("int(NULL)")).select(
        REPORT_SCHEMA.names
    )
