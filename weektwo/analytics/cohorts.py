"""Cohort retention metrics. `installs` is expected to contain only eligible installs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.functions.dates import in_day_range
from weektwo.operators.events import player_days
from weektwo.operators.inputs import DEFAULTS
from weektwo.operators.installs import is_eligible
from weektwo.operators.joins import join_daily_summaries
from weektwo.schemas import COHORT_KEY, EDITION_KEY, INSTALL_KEY, PLAYER_KEY
from weektwo.settings import DayRange, Windows

CUBE_DIMENSIONS = [*EDITION_KEY, "platform", "first_nation", "install_month"]


def retention_curve(
    return_events: DataFrame, installs: DataFrame, today: date, last_day: int = 30
) -> DataFrame:
    """Compute each cohort's share of active installs for every complete day before `today`."""
    active_counts = (
        join_daily_summaries(
            player_days(return_events), installs, DayRange(0, last_day)
        )
        .groupBy(*COHORT_KEY, "day_no")
        .agg(F.count("*").alias("n_active"))
    )
    max_day_no = F.least(F.datediff(F.lit(today), "install_date") - 1, F.lit(last_day))
    return (
        installs.filter(F.col("install_date") < today)
        .groupBy(COHORT_KEY)
        .agg(F.count("*").alias("n_installs"))
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), max_day_no)))
        .join(active_counts, [*COHORT_KEY, "day_no"], "left")
        .fillna(0, ["n_active"])
        .withColumn("active_share", F.expr("n_active / n_installs"))
    )


def cohort_funnel(
    return_events: DataFrame, install_records: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Count the recorded, eligible, observed and retained installs per install date.

    `n_unobserved_returns` counts returning players excluded from the report for lack of features.
    """
    installs = (
        install_records.dropna(subset=INSTALL_KEY)
        .groupBy(INSTALL_KEY)
        .agg(F.bool_or(is_eligible()).alias("eligible"))
    )
    stage_flags = alias_columns(
        observed=F.count_if(in_day_range(windows.observation) & F.col("is_counted"))
        > 0,
        returned=F.count_if(in_day_range(windows.outcome)) > 0,
    )
    funnel_aggs = alias_columns(
        n_installs="count(*)",
        n_eligible="count_if(eligible)",
        n_observed="count_if(eligible AND observed)",
        n_retained="count_if(eligible AND observed AND returned)",
        n_unobserved_returns="count_if(eligible AND returned AND NOT observed)",
    )
    return (
        join_daily_summaries(
            player_days(return_events), installs, windows.both, keep_inactive=True
        )
        .groupBy(*INSTALL_KEY, "eligible")
        .agg(*stage_flags)
        .groupBy("install_date")
        .agg(*funnel_aggs)
    )


def window_length_sweep(
    return_events: DataFrame, installs: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Compute observation and retention of the same installs per window length, using one join."""
    install_aggs = {}
    for n in lengths:
        windows = Windows(n)
        install_aggs[f"days_{n}"] = F.count_if(
            in_day_range(windows.observation) & F.col("is_counted")
        )
        install_aggs[f"returned_{n}"] = F.count_if(in_day_range(windows.outcome)) > 0
    stack_args = ", ".join(f"{n}, days_{n}, returned_{n}" for n in lengths)
    metrics = alias_columns(
        n_installs="count(*)",
        n_observed="count_if(load_days > 0)",
        n_retained="count_if(load_days > 0 AND returned)",
        retained_share="avg(int(returned)) FILTER (WHERE load_days > 0)",
        mean_load_days="avg(load_days) FILTER (WHERE load_days > 0)",
    )
    return (
        join_daily_summaries(
            player_days(return_events),
            installs,
            Windows(max(lengths)).both,
            keep_inactive=True,
        )
        .groupBy(INSTALL_KEY)
        .agg(*alias_columns(**install_aggs))
        .selectExpr(
            "*",
            f"stack({len(lengths)}, {stack_args}) AS (window_days, load_days, returned)",
        )
        .groupBy(*EDITION_KEY, "window_days")
        .agg(*metrics)
    )


def lifetime_survival(
    return_events: DataFrame, installs: DataFrame, today: date, inactivity_days: int = 7
) -> DataFrame:
    """Compute each edition's Kaplan-Meier curve of days from install to last activity.

    A player seen in the last `inactivity_days` days may still be playing and is censored.
    """
    last_seen = (
        return_events.filter(F.col("event_date") < today)
        .groupBy(PLAYER_KEY)
        .agg(F.max("event_date").alias("last_date"))
    )
    is_churned = F.col("last_date") < today - timedelta(inactivity_days)
    edition_window = Window.partitionBy(EDITION_KEY)
    at_risk = F.sum(F.expr("n_churned + n_censored")).over(
        edition_window.orderBy(F.desc("lifetime_days"))
    )
    survival = F.product(F.expr("1 - n_churned / n_at_risk")).over(
        edition_window.orderBy("lifetime_days")
    )
    return (
        installs.join(last_seen, PLAYER_KEY)
        .filter("last_date >= install_date")
        .groupBy(
            *EDITION_KEY, F.datediff("last_date", "install_date").alias("lifetime_days")
        )
        .agg(
            *alias_columns(
                n_churned=F.count_if(is_churned), n_censored=F.count_if(~is_churned)
            )
        )
        .select(
            *EDITION_KEY,
            "lifetime_days",
            at_risk.alias("n_at_risk"),
            "n_churned",
            "n_censored",
        )
        .withColumn("survival", survival)
    )


def retention_cube(report: DataFrame) -> DataFrame:
    """Aggregate stored retention over every subset of `CUBE_DIMENSIONS`; null means all values.

    A cube with a distinct count would shuffle every user 32 times. A user who appears in only
    one finest-grain group counts once in each of its subtotals, so those users are
    pre-aggregated. Only the few who appear in several groups need a distinct count by ID.
    """
    base_aggs = {
        "n_rows": "count(*)",
        "n_retained": "count(retention_ts)",
        "n_payers": "count(first_iap_date)",
        "n_with_days": "count(load_days)",
        "load_days": "sum(double(load_days))",
    }
    sum_aggs = [F.sum(name).alias(name) for name in base_aggs]
    shared_id = F.expr("IF(count(*) OVER (PARTITION BY user_id) > 1, user_id, NULL)")
    metrics = alias_columns(
        n_rows="sum(n_rows)",
        n_users="sum(n_lone_users) + count(DISTINCT shared_id)",
        n_retained="sum(n_retained)",
        n_payers="sum(n_payers)",
        retained_share="sum(n_retained) / sum(n_rows)",
        mean_load_days="try_divide(sum(load_days), sum(n_with_days))",
    )
    return (
        report.fillna(DEFAULTS["first_nation"], ["first_nation"])
        .withColumn("install_month", F.trunc("install_date", "month"))
        .groupBy("user_id", *CUBE_DIMENSIONS)
        .agg(*alias_columns(**base_aggs))
        .withColumn("shared_id", shared_id)
        .groupBy("shared_id", *CUBE_DIMENSIONS)
        .agg(*sum_aggs, F.expr("count_if(shared_id IS NULL) AS n_lone_users"))
        .cube(CUBE_DIMENSIONS)
        .agg(*metrics)
    )
