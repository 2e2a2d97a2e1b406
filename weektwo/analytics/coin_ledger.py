"""Detect coin balance mismatches between events, which make the last-balance feature unreliable.

Each gain or cost reports a starting balance in `coin_before` (the `claim` column), which is
reconciled with the player's previous balance. The lookup has two stages so that no window
partition holds a player's full event history: first within each hour, then over hourly
summaries for events with no earlier balance in their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.operators.events import EventTables
from weektwo.schemas import PLAYER_KEY

# SQL expressions per table: (reported starting balance, amount, resulting balance).
_ENTRIES = {
    "play_levels": ("NULL", "coin_after", "amount"),
    "coin_gains": ("coin_before", "coin_award", "claim + amount"),
    "coin_costs": ("coin_before", "cost", "claim - amount"),
}
LEDGER_TABLES = tuple(_ENTRIES)
# Null placeholder that cannot collide with any 32-bit value.
_NULL_SENTINEL = 2**40


def find_balance_mismatches(tables: EventTables) -> DataFrame:
    """Return check and mismatch counts, net difference and first mismatch time per affected player."""
    prior_hours_window = (
        Window.partitionBy(PLAYER_KEY)
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_closing_balance = F.max_by("closing_balance", "closing_ts").over(
        prior_hours_window
    )
    # Opening balances are checked via `jump`; other summaries were already checked within the hour.
    player_aggs = alias_columns(
        n_checked="sum(IF(jump IS NULL, n_checked, n_moments))",
        n_breaks="sum(IF(jump != 0, n_moments, n_breaks))",
        net_difference="sum(coalesce(jump * n_moments, difference))",
        first_break_ts="min(IF(jump != 0, first_ts, first_break_ts))",
    )
    return (
        _hourly_summaries(_balances_by_timestamp(tables))
        .withColumn("jump", F.col("opening_claim") - prior_closing_balance)
        .groupBy(PLAYER_KEY)
        .agg(*player_aggs)
        .filter("n_breaks > 0")
    )


def _balances_by_timestamp(tables: EventTables) -> DataFrame:
    """Return the starting balance (`claim`) and resulting `balance` per player and timestamp.

    Distinct rows with the same timestamp cannot be ordered, so their `claim` is null.
    """
    plays, gains, costs = (
        tables[name].select(
            *PLAYER_KEY,
            "ts",
            "level",
            *alias_columns(
                kind=str(kind),
                claim=f"bigint({balance_before})",
                amount=amount,
                balance=balance_after,
            ),
        )
        for kind, (name, (balance_before, amount, balance_after)) in enumerate(
            _ENTRIES.items()
        )
    )
    null_safe_values = [
        f"nvl({column}, {_NULL_SENTINEL})"
        for column in ("kind", "level", "claim", "amount")
    ]
    all_equal = " AND ".join(
        f"min({value}) = max({value})" for value in null_safe_values
    )
    timestamp_aggs = alias_columns(
        balance="max(balance)",
        claim=f"IF({all_equal}, max(claim), NULL)",
        hour="unix_date(date(ts)) * 24L + hour(ts)",
    )
    entries = plays.union(gains).union(costs).dropna(subset=[*PLAYER_KEY, "ts"])
    return entries.groupBy(*PLAYER_KEY, "ts").agg(*timestamp_aggs)


def _hourly_summaries(balances: DataFrame) -> DataFrame:
    """Reconcile balances within each hour, grouping rows with no previous balance by `claim`."""
    prior_rows_window = (
        Window.partitionBy(*PLAYER_KEY, "hour")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    balance_ts = "IF(balance IS NULL, NULL, ts)"
    hourly_aggs = alias_columns(
        closing_balance=f"max_by(balance, {balance_ts})",
        closing_ts=f"max({balance_ts})",
        n_moments="count(*)",
        first_ts="min(ts)",
        n_checked="count(claim - previous)",
        n_breaks="count_if(claim != previous)",
        difference="sum(claim - previous)",
        first_break_ts="min(IF(claim != previous, ts, NULL))",
    )
    return (
        balances.withColumn(
            "previous", F.last("balance", ignorenulls=True).over(prior_rows_window)
        )
        .groupBy(
            *PLAYER_KEY,
            "hour",
            F.expr("IF(previous IS NULL, claim, NULL) AS opening_claim"),
        )
        .agg(*hourly_aggs)
    )
