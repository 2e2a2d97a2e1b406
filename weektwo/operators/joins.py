"""Join helpers, mainly for matching player activity to install windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.schemas import PLAYER_KEY
from weektwo.session import repartition_by_size
from weektwo.settings import DayRange, Windows

# A broadcast key's size is estimated as its string length plus the hash table entry overhead.
MAX_BROADCAST_BYTES = 128 * 2**20
_ENTRY_BYTES = 32

# Accounts with more events than this are salted. Beyond the largest few thousand, an account has
# too small a share of the events to cause a straggler task.
HEAVY_ACCOUNT_EVENTS = 20_000
_MAX_HEAVY_ACCOUNTS = 4096
_NUM_SALTS = 64

USER_BUCKETS = 32


def user_bucket() -> Column:
    """Return the hash bucket used to partition tables that are looked up by user."""
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")


def fits_broadcast(keys: DataFrame) -> bool:
    """Return whether the estimated size of `keys` is within the broadcast limit."""
    key_string = F.concat_ws("", *(F.col(name).cast("string") for name in keys.columns))
    [(size_bytes,)] = keys.agg(
        F.sum(F.octet_length(key_string) + _ENTRY_BYTES)
    ).collect()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def prefilter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Filter `df` to `users` with a broadcast semi join, if their ids fit in a broadcast.

    This is only an optimization ahead of a join with `users`. If they do not fit, all rows are kept.
    """
    user_ids = users.select("user_id").distinct()
    if not fits_broadcast(user_ids):
        return df
    return df.join(F.broadcast(user_ids), "user_id", "left_semi")


def filter_by_players(df: DataFrame, players: DataFrame) -> DataFrame:
    """Filter `df` to `players`. For a small player set, other rows are dropped before any shuffle."""
    return prefilter_by_users(df, players).join(players, PLAYER_KEY, "left_semi")


def join_events(events: DataFrame, installs: DataFrame, days: DayRange) -> DataFrame:
    """Join individual events to installs, adding `day_no` and `salt`.

    Installs are exploded to one row per day of the window, which makes the date part of the join
    key. Skewed accounts, found by a count that reads only `user_id`, are also salted with a hash of
    `ts`. The exploded side grows with the data, so it is never broadcast.
    """
    heavy_counts = (
        events.groupBy("user_id").count().filter(F.col("count") > HEAVY_ACCOUNT_EVENTS)
    )
    hot_keys = (
        heavy_counts.orderBy(F.desc("count"), "user_id")
        .limit(_MAX_HEAVY_ACCOUNTS)
        .collect()
    )
    num_salts = F.when(
        F.col("user_id").isin([row.user_id for row in hot_keys]), _NUM_SALTS
    ).otherwise(1)
    exploded_installs = (
        installs.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .withColumn("day_no", F.expr(f"explode(sequence({days.first}, {days.last}))"))
        .withColumn("event_date", F.expr("date_add(install_date, day_no)"))
    )
    salted_events = events.withColumn("salt", F.pmod(F.hash("ts"), num_salts))
    join_key = [*PLAYER_KEY, "event_date", "salt"]
    return repartition_by_size(salted_events, *join_key).join(
        exploded_installs.hint("merge"), join_key
    )


def observation_join(
    returns: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Join each install to the counted events in its observation window."""
    return join_events(returns.filter("is_counted"), installs, windows.observation)


def outcome_join(
    returns: DataFrame, installs: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Join each install to the return events in its outcome window."""
    return join_events(returns, installs, windows.outcome)


def join_daily_summaries(
    summaries: DataFrame,
    installs: DataFrame,
    days: DayRange,
    keep_inactive: bool = False,
) -> DataFrame:
    """Join rows pre-aggregated by player and `event_date` to installs, adding `day_no`.

    Summaries have no hot keys, so the join key is the player alone, and grouping the result by
    install needs no further shuffle. With `keep_inactive`, an install without activity in the
    window is kept as one row with nulls.
    """
    activity = summaries.withColumnsRenamed(
        {column: f"_{column}" for column in PLAYER_KEY}
    )
    same_player = " AND ".join(f"{column} = _{column}" for column in PLAYER_KEY)
    day_no = "datediff(event_date, install_date)"
    join_condition = F.expr(
        f"{same_player} AND {day_no} >= {days.first} AND {day_no} <= {days.last}"
    )
    joined = installs.join(
        activity, join_condition, "left" if keep_inactive else "inner"
    )
    summary_columns = [
        column for column in summaries.columns if column not in PLAYER_KEY
    ]
    return joined.selectExpr(*installs.columns, *summary_columns, f"{day_no} AS day_no")


def with_install_days(summaries: DataFrame, installs: DataFrame) -> DataFrame:
    """Add `install_days`, the player's install dates as epoch days, or null if there are none.

    Unlike `join_daily_summaries`, this does not fan out rows that match multiple installs.
    """
    install_days = F.collect_set(F.unix_date("install_date")).alias("install_days")
    return summaries.join(
        installs.groupBy(PLAYER_KEY).agg(install_days), PLAYER_KEY, "left"
    )


def in_any_install_window(days: DayRange) -> str:
    """Return a SQL predicate for `event_date` falling within `days` of any of the `install_days`."""
    event_day = "unix_date(event_date)"
    return f"arrays_overlap(install_days, sequence({event_day} - {days.last}, {event_day} - {days.first}))"


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a left, semi or anti join on `key` using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def anti_join_keys(df: DataFrame, excluded: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows whose key is in `excluded`, broadcasting small key sets to avoid shuffling `df`."""
    keys = excluded.select(*key)
    return join_null_safe(
        df, F.broadcast(keys) if fits_broadcast(keys) else keys, key, "left_anti"
    )
