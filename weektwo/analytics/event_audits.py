"""Data quality audits for raw events: unusable, duplicate or late-arriving rows, and bots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns, total
from weektwo.functions.dates import seconds_between, in_day_range
from weektwo.operators.events import (
    EventTables,
    normalize_events,
    return_events,
    filter_events_to_scope,
)
from weektwo.operators.installs import IS_BASE_LANGUAGE, IS_STORE_PLATFORM
from weektwo.operators.joins import (
    join_daily_summaries,
    with_install_days,
    in_any_install_window,
)
from weektwo.operators.quantiles import approx_quantiles
from weektwo.schemas import COHORT_KEY, INSTALL_KEY, PLAYER_KEY
from weektwo.settings import Windows


def count_events_by_status(
    events: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Count each table's normalized events by status: used in the report, or the exclusion reason."""
    status_expr = f"""CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN NOT {IS_STORE_PLATFORM} THEN 'other_platform'
        WHEN NOT {IS_BASE_LANGUAGE} THEN 'language_variant'
        WHEN install_days IS NULL THEN 'no_install'
        WHEN unix_date(event_date) < array_min(install_days) THEN 'before_install'
        WHEN is_counted AND {in_any_install_window(windows.observation)} THEN 'used'
        WHEN is_return AND {in_any_install_window(windows.outcome)} THEN 'used'
        WHEN {in_any_install_window(windows.both)} THEN 'not_counted'
        ELSE 'outside_windows' END"""
    grouped_events = events.groupBy(
        *PLAYER_KEY, "event_date", "source", "defect", "is_counted", "is_return"
    )
    return (
        with_install_days(grouped_events.count(), installs)
        .groupBy("source", F.expr(status_expr).alias("verdict"))
        .agg(F.sum("count").alias("n_rows"))
    )


def deduplicate_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate a raw event table, keeping each event's earliest `received_ts`."""
    delivery_aggs = alias_columns(
        received_ts="min(received_ts)",
        was_resent="max(received_ts) > min(received_ts)",
        n_deliveries="count(*)",
    )
    return raw_events.groupBy(
        [c for c in raw_events.columns if c != "received_ts"]
    ).agg(*delivery_aggs)


def duplicate_event_audit(tables: EventTables) -> DataFrame:
    """Count events delivered more than once, per table and first delivery date."""
    deduplicated_tables = (
        deduplicate_events(df).selectExpr(
            f"'{name}' AS source",
            "date(received_ts) AS load_date",
            "was_resent",
            "n_deliveries",
        )
        for name, df in tables.items()
    )
    metrics = alias_columns(
        n_events="count(*)",
        n_rows="sum(n_deliveries)",
        n_repeated="count_if(n_deliveries > 1)",
        n_resent="count_if(was_resent)",
        max_deliveries="max(n_deliveries)",
    )
    return (
        reduce(DataFrame.union, deduplicated_tables)
        .groupBy("source", "load_date")
        .agg(*metrics)
    )


def late_event_cohorts(
    tables: EventTables, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Find cohorts that need a backfill because relevant events arrived after their evaluation."""
    events = normalize_events(
        {name: deduplicate_events(df) for name, df in tables.items()}
    )
    # Filter early: an event can only be late if its delay spans the gap between the last
    # window day and evaluation, which rules out most events.
    grace_days = windows.evaluate_age - windows.both.last
    delayed_counts = (
        filter_events_to_scope(return_events(events))
        .withColumn("arrival_date", F.to_date("received_ts"))
        .filter(F.datediff("arrival_date", "event_date") >= grace_days)
        .groupBy(*PLAYER_KEY, "event_date", "arrival_date", "is_counted")
        .agg(*alias_columns(n_events="count(*)", last_arrival="max(received_ts)"))
    )
    is_feature = in_day_range(windows.observation) & F.col("is_counted")
    is_return = in_day_range(windows.outcome)
    metrics = alias_columns(
        n_late_features=total("n_events", is_feature),
        n_late_returns=total("n_events", is_return),
        n_installs=F.count_distinct(
            *(column for column in INSTALL_KEY if column not in COHORT_KEY)
        ),
        last_arrival="max(last_arrival)",
    )
    return (
        join_daily_summaries(delayed_counts, installs, windows.both)
        .filter(F.datediff("arrival_date", "install_date") >= windows.evaluate_age)
        .filter(is_feature | is_return)
        .groupBy(COHORT_KEY)
        .agg(*metrics)
    )


def arrival_delays(
    events: DataFrame, permilles: Sequence[int] = (500, 900, 950, 990, 999)
) -> DataFrame:
    """Compute per-table quantiles of the delay from `ts` to `received_ts`, in whole seconds."""
    delay = F.floor(seconds_between("ts", "received_ts")).cast("bigint")
    delays = events.filter("ts IS NOT NULL").withColumn("delay", delay)
    quantiles = approx_quantiles(
        delays, ["source"], "delay", permilles, 1_000, accuracy=10_000
    )
    return quantiles.toDF("source", "permille", "n_rows", "delay_seconds")


def heavy_users(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find users with more than `min_share` of a table's rows, such as bots and test accounts.

    Counts are exact. Map-side aggregation reduces the most skewed keys the most, and only one
    row per table is broadcast.
    """
    grouped_by_user = events.filter("user_id IS NOT NULL").groupBy("source", "user_id")
    user_counts = grouped_by_user.agg(F.count("*").alias("n_rows"))
    # Summing the per-user counts reuses their shuffle, so each table is scanned once.
    table_counts = user_counts.groupBy("source").agg(
        F.sum("n_rows").alias("table_rows")
    )
    return (
        user_counts.join(F.broadcast(table_counts), "source")
        .filter(F.col("n_rows") > F.col("table_rows") * min_share)
        .select("source", "user_id", "table_rows", "n_rows")
    )
