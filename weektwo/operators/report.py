"""Build the retention report: each new player's observation-window features and outcome-window return.

Events are converted to *facts*, partial aggregates that can be merged in any order. Facts are
aggregated per player and date before the join with installs, and per install after it. Each event
table is scanned once, there is one join, and no task ever holds all events of one player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns, total
from weektwo.functions.dates import in_day_range
from weektwo.functions.last_known import (
    pack_timestamped_value,
    timestamped_value,
    unpack_timestamped_value,
)
from weektwo.operators.events import (
    normalize_events,
    return_events,
    filter_events_to_scope,
)
from weektwo.operators.inputs import has_purchase_leakage
from weektwo.operators.installs import select_cohort
from weektwo.operators.joins import join_daily_summaries, prefilter_by_users
from weektwo.schemas import INSTALL_KEY, PLAYER_KEY, REPORT_SCHEMA
from weektwo.settings import DayRange, CohortScope, Windows
from weektwo.sources.tables import GameTables

# Challenges, enjoyment answers and balance bands have low cardinality. Grouping by them leaves only
# fixed-width values to aggregate, so Spark uses hash aggregation instead of sorting the events.
_DAILY_KEY = [*PLAYER_KEY, "event_date", "challenge_date", "name", "balance_band"]
# Challenge plays are counted, so their identifying columns stay in the key until deduplication.
FACT_KEY = [*_DAILY_KEY, "is_challenge", "challenge_ts", "challenge_level"]
# Optional event column. When present, facts keep it to support point-in-time reports.
RECEIVED_DATE = "received_date"
_MERGE_AGGREGATES = {
    "is_counted": "bool_or(is_counted)",
    "first_ts": "min(first_ts)",
    "last_ts": "max(last_ts)",
    "level_max": "max(level_max)",
    "balance_code": "max(balance_code)",
}


def build_event_facts(returns: DataFrame) -> DataFrame:
    """Convert each return event to a fact row with the values the report needs."""
    is_challenge = "source = 'challenge_play_levels'"
    band, code = pack_timestamped_value("coin_after")
    derived_columns = alias_columns(
        is_challenge=is_challenge,
        challenge_ts=f"IF({is_challenge}, ts, NULL)",
        challenge_level=f"IF({is_challenge}, level, NULL)",
        first_ts="ts",
        last_ts="ts",
        level_max="IF(source = 'play_levels', level, NULL)",
        balance_band=band,
        balance_code=code,
    )
    base_columns = [
        *PLAYER_KEY,
        "event_date",
        "challenge_date",
        "name",
        "is_counted",
        *_received_date_columns(returns),
    ]
    return returns.select(*base_columns, *derived_columns)


def _received_date_columns(df: DataFrame) -> list[str]:
    return [RECEIVED_DATE] if RECEIVED_DATE in df.columns else []


def merge_facts(facts: DataFrame) -> DataFrame:
    """Compact facts by key. Repeated merges and duplicate facts do not change the report."""
    return facts.groupBy(*FACT_KEY, *_received_date_columns(facts)).agg(
        *alias_columns(**_MERGE_AGGREGATES)
    )


def build_arrival_facts(returns: DataFrame, is_late: Column) -> DataFrame:
    """Like `build_event_facts`, but keep `received_ts` and add the `is_late` condition as a column."""
    facts = build_event_facts(returns.withColumnRenamed("received_ts", RECEIVED_DATE))
    return facts.withColumnRenamed(RECEIVED_DATE, "received_ts").withColumn(
        "is_late", is_late
    )


def merge_arrivals(facts: DataFrame) -> DataFrame:
    """Merge late and on-time `build_arrival_facts` rows separately, keeping the latest `received_ts`.

    Challenge plays pass through, as merging would barely reduce them and the report merges them anyway.
    """
    daily_key = [column for column in _DAILY_KEY if column != "challenge_date"]
    aggregates = alias_columns(
        **_MERGE_AGGREGATES, received_ts="max(received_ts)", is_challenge="false"
    )
    non_challenges = (
        facts.filter("NOT is_challenge").groupBy(*daily_key, "is_late").agg(*aggregates)
    )
    return non_challenges.unionByName(
        facts.filter("is_challenge"), allowMissingColumns=True
    )


def with_last_values(facts: DataFrame) -> DataFrame:
    """Add `last_balance` and `last_tap` as timestamped values that are comparable across dates."""
    balance = unpack_timestamped_value("balance_band", "balance_code")
    tap = timestamped_value("name", "last_ts")
    return facts.withColumns({"last_balance": balance, "last_tap": tap})


def aggregate_daily_facts(facts: DataFrame, are_merged: bool = False) -> DataFrame:
    """Aggregate to a few rows per player and date, counting distinct challenge plays as `challenge_games`.

    Set `are_merged` for facts already compacted by `merge_facts` to shuffle only the challenge plays.
    """
    first_arrival = {name: f"min({name})" for name in _received_date_columns(facts)}
    challenges = (
        facts.filter("is_challenge")
        .groupBy(FACT_KEY)
        .agg(*alias_columns(**_MERGE_AGGREGATES, **first_arrival))
    )
    non_challenges = facts.filter("NOT is_challenge")
    daily_key = [*_DAILY_KEY, *first_arrival]
    aggregates = alias_columns(
        **_MERGE_AGGREGATES, challenge_games="count(challenge_date)"
    )
    if are_merged:
        non_challenges = non_challenges.selectExpr(
            *daily_key, *_MERGE_AGGREGATES, "0L AS challenge_games"
        )
        return with_last_values(
            non_challenges.unionByName(challenges.groupBy(daily_key).agg(*aggregates))
        )
    return with_last_values(
        non_challenges.unionByName(challenges).groupBy(daily_key).agg(*aggregates)
    )


def install_days(
    facts: DataFrame, installs: DataFrame, days: DayRange, are_merged: bool = False
) -> DataFrame:
    """Join each install to its daily facts within `days`."""
    # A sort-merge join is faster here even when the installs could be broadcast: its output is
    # partitioned by player, so the expensive final aggregation needs no shuffle.
    return join_daily_summaries(
        aggregate_daily_facts(facts, are_merged), installs.hint("merge"), days
    )


def feature_columns(is_observed: Column) -> list[Column]:
    """Return the six feature aggregates over the daily facts that match `is_observed`."""

    def when_observed(column: str) -> Column:
        return F.when(is_observed, F.col(column))

    return alias_columns(
        level_max=F.max(when_observed("level_max")),
        load_days=F.size(F.collect_set(when_observed("event_date"))).cast("bigint"),
        challenge_gids=F.size(F.collect_set(when_observed("challenge_date"))).cast(
            "bigint"
        ),
        challenge_games=total(when_observed("challenge_games")),
        coin_after=F.max(when_observed("last_balance"))["value"],
        enjoy_status=F.max(when_observed("last_tap"))["value"],
    )


def build_report_from_facts(
    facts: DataFrame,
    installs: DataFrame,
    windows: Windows = Windows(),
    cutoff_date: Column | None = None,
    are_merged: bool = False,
) -> DataFrame:
    """Build one unscored report row per install with a counted event in its observation window.

    With `cutoff_date`, which may vary by install, only facts received before that date are used.
    `are_merged` avoids a shuffle for facts from `merge_facts` and never changes the result.
    """
    if windows.hide_late_purchases:
        masked_iap_date = F.when(
            ~has_purchase_leakage(windows), F.col("first_iap_date")
        )
        installs = installs.withColumn("first_iap_date", masked_iap_date)
    is_observed = in_day_range(windows.observation) & F.col("is_counted")
    first_return = F.min(F.when(in_day_range(windows.outcome), F.col("first_ts")))
    return (
        install_days(facts, installs, windows.both, are_merged)
        .filter(
            F.lit(True) if cutoff_date is None else F.col(RECEIVED_DATE) < cutoff_date
        )
        .groupBy(*INSTALL_KEY, "first_nation", "first_iap_date")
        .agg(
            *feature_columns(is_observed),
            *alias_columns(retention_ts=first_return, retention_predict="int(NULL)"),
        )
        .filter("load_days > 0")
        .select(REPORT_SCHEMA.names)
    )


def read_facts(tables: GameTables, scope: CohortScope, windows: Windows) -> DataFrame:
    """Read the seven event tables and build the facts relevant to the cohorts in scope."""
    returns = return_events(normalize_events(tables.events()))
    return build_event_facts(filter_events_to_scope(returns, scope, windows))


def build_report(
    tables: GameTables, scope: CohortScope = CohortScope(), windows: Windows = Windows()
) -> DataFrame:
    """Build the report for every cohort in scope from the eight raw tables."""
    facts = read_facts(tables, scope, windows)
    installs = select_cohort(tables.installs(), scope)
    # For a short range of install dates, most scanned events belong to other cohorts.
    if (
        scope.start
        and scope.end
        and (scope.end - scope.start).days <= windows.both.last
    ):
        facts = prefilter_by_users(facts, tables.installs().filter(scope.holds()))
    return build_report_from_facts(facts, installs, windows)


def daily_feature_snapshots(
    returns: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Return each install's cumulative features per observation day, starting at its first active day."""
    return (
        install_days(
            build_event_facts(returns.filter("is_counted")),
            installs,
            windows.observation,
        )
        .withColumn(
            "day_no", F.expr(f"explode(sequence(day_no, {windows.observation.last}))")
        )
        .groupBy(*INSTALL_KEY, "day_no")
        .agg(*feature_columns(F.lit(True)))
    )
