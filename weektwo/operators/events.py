"""Normalize the seven event tables to a common schema. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.operators.installs import (
    HAS_PLAYER_KEY,
    IS_BASE_LANGUAGE,
    IS_STORE_PLATFORM,
)
from weektwo.schemas import PLAYER_KEY
from weektwo.settings import CohortScope, Windows

EventTables = Mapping[str, DataFrame]

EVENT_VALUE_COLUMNS = ["ts", "level", "challenge_date", "coin_after", "name"]
# Deduplication key: rows that match on these columns are the same event.
EVENT_COLUMNS = [*PLAYER_KEY, *EVENT_VALUE_COLUMNS, "type"]


@dataclass(frozen=True)
class EventSource:
    """SQL expressions that map one event table to the common schema.

    A row that satisfies `is_return` indicates that the player returned. If it also has a `type`,
    it is a counted event and is used to compute features.
    """

    type: str
    is_return: str = "true"
    level: str = "level"
    challenge_date: str = "NULL"
    coin_after: str = "NULL"
    name: str = "NULL"


# The game's event definitions. Consumers match on the type tags, so the `challege` typo must stay.
SOURCES = {
    "play_levels": EventSource("'play_level'", coin_after="coin_after"),
    "challenge_play_levels": EventSource(
        "'challege_play_level'",
        level="coalesce(level, challenge_level)",
        challenge_date="challenge_date",
    ),
    "coin_gains": EventSource(
        "'coin_gain'", coin_after="bigint(coin_before) + coin_award"
    ),
    "coin_costs": EventSource("'coin_cost'", coin_after="bigint(coin_before) - cost"),
    "item_use": EventSource(
        "CASE item_type WHEN 'hint' THEN 'item_use_hint'"
        " WHEN 'video_hint' THEN 'item_use_videohint' END"
    ),
    "reward_videos": EventSource(
        "'reward_video'", is_return="slot IN ('coin', 'hint')"
    ),
    "sys_new_taps": EventSource(
        "'sys_new_tap'", is_return="contains(name, 'enjoy')", name="name"
    ),
}
EVENT_TYPES = (
    "play_level",
    "challege_play_level",
    "coin_gain",
    "coin_cost",
    "item_use_hint",
    "item_use_videohint",
    "reward_video",
    "sys_new_tap",
)

_DEFECT_EXPR = f"CASE WHEN NOT ({HAS_PLAYER_KEY}) THEN 'null_player' WHEN ts IS NULL THEN 'null_ts' END"
_IS_VALID = f"{HAS_PLAYER_KEY} AND ts IS NOT NULL"
_AS_JSON = "to_json(struct(*), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"


def _normalize(table_name: str, df: DataFrame) -> DataFrame:
    source = SOURCES[table_name]
    event_type = f"IF({source.is_return}, {source.type}, NULL)"
    return df.selectExpr(
        *PLAYER_KEY,
        "ts",
        f"{source.level} AS level",
        f"date({source.challenge_date}) AS challenge_date",
        f"bigint({source.coin_after}) AS coin_after",
        f"string({source.name}) AS name",
        f"{event_type} AS type",
        "event_date" if "event_date" in df.columns else "date(ts) AS event_date",
        "received_ts",
        f"'{table_name}' AS source",
        f"{source.is_return} AS is_return",
        f"{event_type} IS NOT NULL AS is_counted",
        f"{_DEFECT_EXPR} AS defect",
        f"IF({_IS_VALID}, NULL, {_AS_JSON}) AS raw_row",
    )


def normalize_events(tables: EventTables) -> DataFrame:
    """Union the tables into rows with `EVENT_COLUMNS` and classification flags, keeping duplicates.

    Rows with an incomplete player key or null timestamp get a `defect` and keep the original in `raw_row`.
    """
    return reduce(
        DataFrame.union,
        (_normalize(table_name, df) for table_name, df in tables.items()),
    )


def return_events(events: DataFrame) -> DataFrame:
    """Keep valid events that indicate player activity: counted events and any item use."""
    return events.filter(f"is_return AND {_IS_VALID}").drop(
        "is_return", "defect", "raw_row"
    )


def filter_counted_events(events: DataFrame) -> DataFrame:
    """Keep the valid events used to compute features."""
    return return_events(events).filter("is_counted")


def broken_events(events: DataFrame) -> DataFrame:
    """Return rows with an incomplete player key or null timestamp, in the quarantine schema."""
    invalid_events = events.filter(f"NOT ({_IS_VALID})")
    return invalid_events.selectExpr(
        "source", "defect AS verdict", "received_ts", "raw_row"
    )


def filter_events_to_scope(
    events: DataFrame, scope: CohortScope = CohortScope(), windows: Windows = Windows()
) -> DataFrame:
    """Drop events that no cohort in scope can use. The filters are pushed down to the table scans."""
    in_date_range = scope.holds("event_date", days_after=windows.both.last)
    return events.filter(
        F.expr(f"{IS_STORE_PLATFORM} AND {IS_BASE_LANGUAGE}") & in_date_range
    )


def player_days(events: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate return events to one row per player and date; `extra_aggs` adds SQL aggregates.

    Partial aggregation runs map-side, so an account with billions of events is reduced to one row
    per date before any downstream join. Spark prunes the columns that the caller does not use.
    """
    agg_exprs = alias_columns(
        is_counted="bool_or(is_counted)",
        first_ts="min(ts)",
        first_received="min(received_ts)",
        **extra_aggs,
    )
    return events.groupBy(*PLAYER_KEY, "event_date").agg(*agg_exprs)
