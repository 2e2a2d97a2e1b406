"""Active player counts and growth accounting per app, covering both new and existing players."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.schemas import PLAYER_KEY

# 16,384 registers: a sketch of at most 16 KB with a standard error below 1%.
_SKETCH_BITS = 14


def weekly_player_flow(activity_df: DataFrame, start: date, end: date) -> DataFrame:
    """Count active, new, retained, reactivated and churned players per app and week (from Monday)."""
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy(PLAYER_KEY).orderBy("week_start")
    )
    count_exprs = {
        "n_active": "count(*)",
        "n_new": "count_if(days_away IS NULL)",
        "n_kept": "count_if(days_away = 7)",
        "n_returned": "count_if(days_away > 7)",
    }
    weekly_counts_df = (
        activity_df.filter(F.col("event_date").between(start, end))
        .select(*PLAYER_KEY, F.trunc("event_date", "week").alias("week_start"))
        .distinct()
        .withColumn("days_away", F.datediff("week_start", previous_active_week))
        .groupBy("app_name", "week_start")
        .agg(F.struct(*alias_columns(**count_exprs)).alias("flow"))
    )
    week_starts = F.sequence(
        F.trunc(F.lit(start), "week"), F.lit(end), F.expr("INTERVAL 7 DAYS")
    )
    return (
        weekly_counts_df.groupBy("app_name")
        .agg(
            F.expr("map_from_entries(collect_list(struct(week_start, flow))) AS weeks")
        )
        .withColumn("week_start", F.explode(week_starts))
        .selectExpr(
            "app_name",
            "week_start",
            *(f"nvl(weeks[week_start].{name}, 0) AS {name}" for name in count_exprs),
            "nvl(weeks[date_sub(week_start, 7)].n_active, 0) - n_kept AS n_lost",
        )
    )


def daily_player_sketches(activity_df: DataFrame, start: date, end: date) -> DataFrame:
    """Build a HyperLogLog sketch of active players for each app and date."""
    sketch = F.hll_sketch_agg(F.xxhash64(*PLAYER_KEY), _SKETCH_BITS).alias("sketch")
    in_range_df = activity_df.filter(F.col("event_date").between(start, end))
    return in_range_df.groupBy("app_name", "event_date").agg(sketch)


def active_players(
    sketches_df: DataFrame,
    start: date,
    end: date,
    window_days: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Estimate distinct players in rolling windows ending on each date by merging daily sketches."""
    key_columns = ["app_name", "end_date", "window_days"]
    window_lengths = F.explode(F.lit(list(window_days)))
    window_end_dates = F.expr(
        "sequence(event_date, date_add(event_date, window_days - 1))"
    )
    estimates_df = (
        sketches_df.withColumn("window_days", window_lengths)
        .withColumn("end_date", F.explode(window_end_dates))
        .groupBy(key_columns)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_players"))
    )
    return (
        sketches_df.select("app_name")
        .distinct()
        .withColumn("end_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .withColumn("window_days", window_lengths)
        .join(estimates_df, key_columns, "left")
        .fillna(0, ["n_players"])
    )
