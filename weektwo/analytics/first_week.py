"""New player behavior during the observation window and its relationship to retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.functions.dates import seconds_between, in_day_range
from weektwo.operators.events import SOURCES, player_days
from weektwo.operators.joins import join_daily_summaries
from weektwo.operators.sessions import (
    group_by_time_bucket,
    assign_session_numbers,
    time_bucket,
)
from weektwo.schemas import EDITION_KEY, INSTALL_KEY, LABEL_COLUMN, PLAYER_KEY
from weektwo.session import repartition_by_size
from weektwo.settings import Windows

_TIME_BUCKET_MINUTES = 10


def level_dropoff(
    return_events: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Count the installs that played each level, stopped there, and churned after stopping there."""
    is_play = "source = 'play_levels'"
    plays = (
        return_events.filter(is_play)
        .select(*PLAYER_KEY, "event_date", "level", "ts")
        .distinct()
    )
    # Other events get a null level and are only used to determine whether the player returned.
    other_events = return_events.filter(f"NOT ({is_play})").select(
        *PLAYER_KEY, "event_date"
    )
    daily_plays = (
        plays.unionByName(other_events, allowMissingColumns=True)
        .groupBy(*PLAYER_KEY, "event_date", "level")
        .agg(F.count("ts").alias("n_plays"))
    )
    install_window = Window.partitionBy(INSTALL_KEY)
    status_flags = alias_columns(
        stopped=F.col("level") == F.max("level").over(install_window),
        came_back=F.bool_or("is_return").over(install_window),
    )
    metrics = alias_columns(
        n_installs="count(*)",
        n_plays="sum(n_plays)",
        n_stopped="count_if(stopped)",
        n_churned="count_if(stopped AND NOT came_back)",
    )
    return (
        join_daily_summaries(daily_plays, installs, windows.both)
        .groupBy(
            *INSTALL_KEY,
            F.when(in_day_range(windows.observation), F.col("level")).alias("level"),
        )
        .agg(
            *alias_columns(
                n_plays="sum(n_plays)",
                is_return=F.bool_or(in_day_range(windows.outcome)),
            )
        )
        .select("*", *status_flags)
        .filter("level IS NOT NULL")
        .groupBy(*EDITION_KEY, "level")
        .agg(*metrics)
        .withColumn("dropoff", F.expr("n_churned / n_installs"))
    )


def first_week_sessions(
    return_events: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compute the session count, session durations and retention label of each observed install."""
    counted_ts = "IF(is_counted, ts, NULL)"
    bucket_bounds = group_by_time_bucket(return_events).agg(
        *alias_columns(
            session_start=f"min({counted_ts})", session_end=f"max({counted_ts})"
        )
    )
    is_retained = F.bool_or(in_day_range(windows.outcome)).over(
        Window.partitionBy(INSTALL_KEY)
    )
    observed_buckets = (
        join_daily_summaries(bucket_bounds, installs, windows.both)
        .withColumn(LABEL_COLUMN, is_retained.cast("int"))
        .filter(in_day_range(windows.observation) & F.isnotnull("session_start"))
    )
    duration_seconds = seconds_between("min(session_start)", "max(session_end)")
    session_aggs = alias_columns(
        n_sessions="count(*)",
        total_micros="sum(micros)",
        longest_micros="max(micros)",
        second_session_ts="min(IF(session_no = 2, start, NULL))",
    )
    return (
        assign_session_numbers(observed_buckets, INSTALL_KEY)
        .groupBy(*INSTALL_KEY, LABEL_COLUMN, "session_no")
        .agg(
            *alias_columns(
                start="min(session_start)",
                micros=(duration_seconds * 1_000_000).cast("bigint"),
            )
        )
        .groupBy(INSTALL_KEY)
        .agg(*session_aggs, F.max(LABEL_COLUMN).alias(LABEL_COLUMN))
    )


def activity_mix_retention(
    return_events: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compute retention and lift by the set of event tables in which an install was observed."""
    source_bits = {name: 1 << position for position, name in enumerate(sorted(SOURCES))}
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {bit}" for name, bit in source_bits.items()
    )
    source_names = ", ".join(
        f"IF(tried & {bit} > 0, '{name}', NULL)" for name, bit in source_bits.items()
    )
    daily_activity = player_days(
        return_events,
        tried=f"bit_or(IF(is_counted, CASE source {when_clauses} END, 0))",
    )
    install_aggs = alias_columns(
        tried=F.bit_or(F.when(in_day_range(windows.observation), F.col("tried"))),
        returned=F.bool_or(in_day_range(windows.outcome)),
    )
    edition_window = Window.partitionBy(EDITION_KEY)
    overall_share = F.sum("n_retained").over(edition_window) / F.sum("n_installs").over(
        edition_window
    )
    return (
        join_daily_summaries(daily_activity, installs, windows.both)
        .groupBy(INSTALL_KEY)
        .agg(*install_aggs)
        .filter("tried > 0")
        .groupBy(*EDITION_KEY, "tried")
        .agg(*alias_columns(n_installs="count(*)", n_retained="count_if(returned)"))
        .selectExpr(
            *EDITION_KEY,
            f"concat_ws('+', {source_names}) AS mix",
            "n_installs",
            "n_retained",
        )
        .withColumn("retained_share", F.expr("n_retained / n_installs"))
        .withColumn("lift", F.try_divide("retained_share", overall_share))
    )


def event_paths(event_log: DataFrame, labeled_installs: DataFrame) -> DataFrame:
    """Count transitions between event types per label, including the `start` and `end` states.

    Events are sorted only within short time buckets. Each bucket is then reduced to its transition
    counts and last event, so no task sorts the whole week of a very active player.
    """
    bucket_key = [*INSTALL_KEY, "event_date", "span_no"]
    bucket_window = Window.partitionBy(bucket_key).orderBy("ts", "type")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sequence_columns = alias_columns(
        before=F.lag("type").over(bucket_window), last=F.last("type").over(full_window)
    )
    dated_events = event_log.withColumn("event_date", F.expr("date(ts)"))
    transition_counts = (
        repartition_by_size(
            dated_events.select("*", time_bucket(_TIME_BUCKET_MINUTES)), *bucket_key
        )
        .select(*bucket_key, "type", *sequence_columns)
        .groupBy(*bucket_key, "last", "before", "type")
        .agg(F.count("*").alias("n"))
    )
    # A bucket's first event has a null `before`, so it sorts directly after the previous bucket.
    install_window = Window.partitionBy(INSTALL_KEY).orderBy(
        "event_date", "span_no", "before", "type"
    )
    boundary_columns = alias_columns(
        origin=F.coalesce("before", F.lag("last").over(install_window), F.lit("start")),
        ends=F.lead("last").over(install_window).isNull().cast("bigint"),
    )
    transitions_expr = (
        "stack(2, origin, type, n, last, 'end', ends) AS (from_type, to_type, n_steps)"
    )
    origin_key = [*EDITION_KEY, LABEL_COLUMN, "from_type"]
    return (
        repartition_by_size(transition_counts, *INSTALL_KEY)
        .select("*", *boundary_columns)
        # The window leaves the rows sorted by install, so the join need not sort them again.
        .join(labeled_installs.select(*INSTALL_KEY, LABEL_COLUMN), INSTALL_KEY)
        .selectExpr(*INSTALL_KEY, LABEL_COLUMN, transitions_expr)
        .filter("n_steps > 0")
        .groupBy(*INSTALL_KEY, LABEL_COLUMN, "from_type", "to_type")
        .agg(*alias_columns(n_steps="sum(n_steps)"))
        .groupBy(*origin_key, "to_type")
        .agg(*alias_columns(n_steps="sum(n_steps)", n_installs="count(*)"))
        .withColumn(
            "share",
            F.col("n_steps") / F.sum("n_steps").over(Window.partitionBy(origin_key)),
        )
    )
