"""Data quality audits for the report's rows and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns, total
from weektwo.functions.dates import in_day_range
from weektwo.operators.events import player_days
from weektwo.operators.joins import (
    join_daily_summaries,
    join_null_safe,
    prefilter_by_users,
)
from weektwo.schemas import BUILT_COLUMNS, EDITION_KEY, INSTALL_KEY, PLAYER_KEY
from weektwo.settings import Windows

# Limited by the 64-bit mask that tracks which salts an install uses.
_NUM_SALT_BUCKETS = 64


def _validation_rules(windows: Windows) -> dict[str, str]:
    """Map each rule name to a SQL predicate that matches invalid rows."""
    first_day, last_day = windows.outcome
    return {
        "null_count": "load_days IS NULL OR challenge_gids IS NULL OR challenge_games IS NULL",
        "load_days_range": f"load_days NOT BETWEEN 1 AND {windows.observation.last + 1}",
        "challenge_order": "challenge_gids > challenge_games",
        "return_outside_window": (
            f"datediff(date(retention_ts), install_date) NOT BETWEEN {first_day} AND {last_day}"
        ),
        "repeated_install": "n_variants IS NOT NULL",
        "conflicting_install": "n_variants > 1",
    }


def rule_violations(report: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return the distinct invalid report rows, with their `n_copies` and violated `rules`.

    To handle heavy skew on the install key, rows are deduplicated first and the join that finds
    duplicate installs is salted. Each install is replicated only for the salts it uses.
    """
    distinct_rows = (
        report.groupBy(report.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumn("salt", F.pmod(F.hash(*report.columns), F.lit(_NUM_SALT_BUCKETS)))
    )
    install_aggs = alias_columns(
        n_stored="sum(n_copies)",
        n_variants="count(*)",
        salts="bit_or(shiftleft(1L, salt))",
    )
    used_salts = (
        f"filter(sequence(0, {_NUM_SALT_BUCKETS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    duplicate_installs = (
        distinct_rows.groupBy(INSTALL_KEY)
        .agg(*install_aggs)
        .filter("n_stored > 1")
        .selectExpr(*INSTALL_KEY, "n_variants", f"explode({used_salts}) AS salt")
    )
    rule_checks = ", ".join(
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in _validation_rules(windows).items()
    )
    return (
        join_null_safe(
            distinct_rows, duplicate_installs, [*INSTALL_KEY, "salt"], "left"
        )
        .filter(" OR ".join(_validation_rules(windows).values()))
        .selectExpr(
            *report.columns, "n_copies", f"array_compact(array({rule_checks})) AS rules"
        )
    )


def rule_counts(report: DataFrame, violations: DataFrame) -> DataFrame:
    """Count total and violating rows per edition and rule."""
    violation_counts = (
        violations.withColumn("rule", F.explode("rules"))
        .groupBy(*EDITION_KEY, "rule")
        .agg(F.sum("n_copies").alias("n_broken"))
    )
    return (
        report.groupBy(EDITION_KEY)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("rule", F.explode(F.lit(list(_validation_rules(Windows())))))
        .join(violation_counts, [*EDITION_KEY, "rule"], "left")
        .fillna(0, ["n_broken"])
    )


def reconcile(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Compare stored rows with freshly built rows by install key.

    Uses a union and aggregation instead of a join, so duplicates of an install are combined
    map-side. A column counts as changed if any of its values differ, including null vs. non-null.
    """

    def changed_column_expr(name: str) -> str:
        differs = f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        return f"IF({differs}, '{name}', NULL)"

    status = """CASE
        WHEN n_stored = 0 THEN 'missing'
        WHEN NOT is_built THEN 'orphan'
        WHEN changed != '' THEN 'differs'
        ELSE 'same' END"""
    comparison_aggs = alias_columns(
        n_stored="count_if(NOT is_built)",
        is_built="bool_or(is_built)",
        changed=f"concat_ws(',', {', '.join(map(changed_column_expr, BUILT_COLUMNS))})",
    )
    return (
        stored.withColumn("is_built", F.lit(False))
        .unionByName(built.withColumn("is_built", F.lit(True)))
        .groupBy(INSTALL_KEY)
        .agg(*comparison_aggs)
        .selectExpr(
            *INSTALL_KEY,
            "n_stored",
            f"{status} AS status",
            "IF(status = 'differs', changed, NULL) AS changed_columns",
        )
    )


def unfinished_label_audit(
    returns: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Compute the share of retained installs an early build would label churned, by cohort age."""
    arrival_age = F.datediff(F.to_date("first_received"), "install_date")
    install_aggs = alias_columns(
        observed=F.bool_or(in_day_range(windows.observation) & F.col("is_counted")),
        known_age=F.min(F.when(in_day_range(windows.outcome), arrival_age)) + 1,
    )
    ages = F.sequence(F.lit(windows.predict_age), F.lit(windows.evaluate_age))
    count_aggs = alias_columns(
        n_installs=total("count"),
        n_retained=total("count", F.isnotnull("known_age")),
        n_known=total("count", F.expr("known_age <= age_days")),
    )
    return (
        join_daily_summaries(player_days(returns), installs, windows.both)
        .groupBy(INSTALL_KEY)
        .agg(*install_aggs)
        .filter("observed")
        .groupBy(*EDITION_KEY, "known_age")
        .count()
        .withColumn("age_days", F.explode(ages))
        .groupBy(*EDITION_KEY, "age_days")
        .agg(*count_aggs)
        .withColumn(
            "missed_share", F.expr("try_divide(n_retained - n_known, n_retained)")
        )
    )


def reinstall_overlaps(
    returns: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Find installs followed by a reinstall, flagging first returns on or after its date."""
    player_window = Window.partitionBy(PLAYER_KEY).orderBy("install_date")
    sequence_columns = alias_columns(
        install_no=F.row_number().over(player_window),
        next_install_date=F.lead("install_date").over(player_window),
    )
    reinstalled = (
        installs.select(*INSTALL_KEY, *sequence_columns)
        .filter("next_install_date IS NOT NULL")
        .withColumn("gap_days", F.datediff("next_install_date", "install_date"))
        .withColumn("windows_overlap", F.col("gap_days") <= windows.both.last)
    )
    daily_activity = player_days(prefilter_by_users(returns, reinstalled))
    return (
        join_daily_summaries(
            daily_activity, reinstalled, windows.outcome, keep_inactive=True
        )
        .groupBy(reinstalled.columns)
        .agg(F.min("first_ts").alias("retention_ts"))
        .selectExpr(
            "*",
            "(date(retention_ts) >= next_install_date) IS TRUE return_after_reinstall",
        )
    )


def false_churn(
    returns: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """For each churned install, find the user's outcome-window activity under other player keys.

    Returns one row per `relation` of those players to the install, or a single `none` row if there
    are none. Events are aggregated per player and date, then joined to installs once on `user_id`.
    """
    _, *dimensions = PLAYER_KEY
    daily_activity = player_days(returns).withColumnsRenamed(
        {name: f"other_{name}" for name in dimensions}
    )
    relation = """CASE
        WHEN other_app_name != app_name THEN 'other_app'
        WHEN other_platform != platform THEN 'other_platform'
        WHEN other_puzzle_language = puzzle_language THEN 'none'
        WHEN left(other_puzzle_language, 2) != puzzle_language THEN 'other_language'
        ELSE 'language_variant' END"""
    is_same_player = F.col("relation") == "none"
    in_outcome = in_day_range(windows.outcome)
    activity_aggs = alias_columns(
        n_players=F.size(
            F.collect_set(F.struct(*(f"other_{name}" for name in dimensions)))
        ),
        n_days=F.size(F.collect_set("event_date")),
        first_ts="min(first_ts)",
        is_churn=is_same_player & ~F.bool_or(in_outcome),
    )
    install_window = Window.partitionBy(INSTALL_KEY)
    install_aggs = alias_columns(
        churned=F.bool_or("is_churn").over(install_window),
        n=F.count("*").over(install_window),
    )
    return (
        installs.join(daily_activity, "user_id")
        .select(
            "*",
            *alias_columns(
                day_no="datediff(event_date, install_date)", relation=relation
            ),
        )
        .filter(
            in_outcome
            | is_same_player & F.col("is_counted") & in_day_range(windows.observation)
        )
        .groupBy(*INSTALL_KEY, "relation")
        .agg(*activity_aggs)
        .select("*", *install_aggs)
        .filter("churned AND (n = 1 OR NOT is_churn)")
        .selectExpr(
            *INSTALL_KEY,
            "relation",
            "IF(is_churn, 0L, n_players) AS n_players",
            "IF(is_churn, 0L, n_days) AS n_days",
            "IF(is_churn, NULL, first_ts) AS first_ts",
        )
    )
