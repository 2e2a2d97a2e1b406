"""Factories for small test tables. All players, events and models are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from weektwo.schemas import EVENT_SCHEMAS, FEATURE_COLUMNS, REPORT_SCHEMA, TABLE_SCHEMAS
from weektwo.session import create_small_df
from weektwo.sources.tables import GameTables

INT_MAX = 2**31 - 1
EDGE_CASE_TEXTS = [
    "",
    "NA",
    "unknown",
    " US ",
    "日本",
    "𝒜",
    "ｚ",
    'a|"b"',
    "two\nlines",
    "cr\r\n",
    "\\N",
]


def player(user_id: int | None, **changes) -> dict:
    return (
        dict(user_id=user_id, app_name="word", platform="ios", puzzle_language="En")
        | changes
    )


def install(user_id: int | None, day: str | date = "2024-01-01", **changes) -> dict:
    fields = dict(
        install_date=date.fromisoformat(str(day)), bias="true", first_nation="US"
    )
    return player(user_id, **fields) | changes


def event(user_id: int | None, ts: str | datetime, **changes) -> dict:
    event_ts = datetime.fromisoformat(str(ts))
    return player(user_id, ts=event_ts, received_ts=event_ts) | changes


def report_row(
    user_id: int, day: str | date = "2024-01-01", retained=False, **changes
) -> dict:
    install_ts = datetime.fromisoformat(str(day))
    fields = dict(
        install_date=install_ts.date(), load_days=1, challenge_gids=0, challenge_games=0
    )
    retention_ts = install_ts + timedelta(8) if retained else None
    return player(user_id, **fields, retention_ts=retention_ts) | changes


def saved_model(model_id: int, version: int = 1, **changes) -> dict:
    return {
        "model_id": model_id,
        "app_name": "word",
        "puzzle_language": "En",
        "model_version": version,
        "model_name": "2023-12-01(56)",
        "train_end": date(2023, 12, 1),
        "saved_ts": datetime(2023, 12, 17),
        "max_depth": 4,
        "max_leaf_nodes": 80,
    } | changes


def node(model_id: int, node_no: int, churned: int, retained: int, *split) -> dict:
    """Build a leaf row, or an internal node row if given `feature, threshold, left_no, right_no`."""
    split_columns = ("feature", "threshold", "left_no", "right_no")
    fields = dict(
        model_id=model_id, node_no=node_no, n_churned=churned, n_retained=retained
    )
    return fields | dict(zip(split_columns, split or ("", 0.0, -1, -1)))


def stump(
    model_id: int, feature: str = "load_days", threshold: float = 4.5
) -> list[dict]:
    """Build a decision stump that predicts 0.125 at or below the threshold and 0.75 above it."""
    root = node(model_id, 0, 8, 4, feature, threshold, 1, 2)
    return [root, node(model_id, 1, 7, 1), node(model_id, 2, 1, 3)]


def create_game_tables(
    spark: SparkSession, **rows_by_table: Iterable[dict]
) -> GameTables:
    """Create `GameTables` from the given rows. Omitted tables are empty."""
    return GameTables(
        spark,
        lambda name: create_small_df(
            spark, rows_by_table.get(name, []), TABLE_SCHEMAS[name]
        ),
    )


def create_report_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_small_df(spark, rows, REPORT_SCHEMA)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Append one Parquet file to each table directory. Omitted tables get a file with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / ".draft")
        (table_dir / ".draft").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables from low-cardinality values to force ties, duplicates and boundary cases.

    The data is skewed: one player has a third of the events, and one duplicated row makes up a
    third of the report.
    """
    rng = random.Random(seed)
    players = [_random_player(rng, user_id) for user_id in range(45)]
    players[0] = player(0)
    install_dates = [
        date(2024, 3, 1) + timedelta(n)
        for n in (0, 0, 0, 3, 9, 32, 33, 46, 47, 53, 54, 63)
    ]
    installs = [install(0, "2024-03-01")] + [
        _with_random_nulls(
            rng,
            rng.choice(players)
            | dict(
                install_date=day,
                bias=rng.choice(["true"] * 9 + ["TRUE", "true ", "false"]),
            )
            | dict(
                first_nation=rng.choice([None, *EDGE_CASE_TEXTS]),
                first_iap_date=_random_nearby_date(rng, day),
            ),
        )
        for day in rng.choices(install_dates, k=150)
    ]
    tables = {"player_install_date": installs + rng.choices(installs, k=15)}
    for name in EVENT_SCHEMAS:
        sampled_installs = [installs[0]] * 250 + rng.choices(installs[:110], k=500)
        events = [_random_event(rng, install_row) for install_row in sampled_installs]
        late_duplicates = [
            e | {"received_ts": e["received_ts"] + timedelta(9)} for e in events[::12]
        ]
        tables[name] = events + late_duplicates + rng.choices(events, k=40)
    for name, rows in _churned_players().items():
        tables[name] += rows
    report = [_random_report_row(rng) for _ in range(500)]
    report += [row | {"first_nation": "other"} for row in report[:20]] + report[10:40]
    tables["stored_report"] = (
        report + [report_row(1, "2024-01-20", retained=True)] * 275
    )
    return tables | _random_models(rng)


def _churned_players() -> dict[str, list[dict]]:
    """Build two churned players. The second one's user ID returns under four other player keys."""
    key_overrides = [dict(app_name="Word"), dict(platform="web")]
    key_overrides += [dict(puzzle_language=language) for language in ("De", "En_v2")]
    plays = [event(user_id, "2024-03-04 12:00") for user_id in (50, 51)]
    plays += [
        event(51, f"2024-03-{day}", **override)
        for override in key_overrides
        for day in (10, 11, 17, 18)
    ]
    return dict(
        player_install_date=[install(u, "2024-03-04") for u in (50, 51)],
        play_levels=plays,
    )


def _random_player(rng: random.Random, user_id: int) -> dict:
    return player(
        user_id % 40,
        app_name=rng.choice(["word"] * 6 + ["word__lite", "word ", ""]),
        platform=rng.choice(["ios", "googleplay"] * 5 + ["web", "iOS"]),
        puzzle_language=rng.choice(["En"] * 7 + ["De", "De", "en", "En_v2", "𝒜𝒜"]),
    )


def _random_nearby_date(rng: random.Random, day: date) -> date | None:
    return rng.choice([None, None, *(day + timedelta(n) for n in (-3, 2, 3, 6, 7))])


def _with_random_nulls(rng: random.Random, row: dict, keep: Iterable[str] = ()) -> dict:
    return {
        k: None if k not in keep and rng.random() < 0.02 else v for k, v in row.items()
    }


def _random_event(rng: random.Random, install_row: dict) -> dict:
    day_offset = rng.choice(
        [-1, 0, 0, 0, 1, 2, 3, 6, 6, 7, 9, 13, 14, 22, 27, 28, 30, 31]
    )
    day = (install_row["install_date"] or date(2024, 3, 1)) + timedelta(day_offset)
    day = rng.choice(
        [day] * 60 + [date(1970, 1, 1), date(1969, 12, 31), date(2036, 2, 7)]
    )
    times_of_day = [
        time(),
        time(0, 30),
        time(1, 0, 0, 1),
        time(2, 15),
        time(2, 45),
        time(3, 10),
        time.max,
    ]
    ts = datetime.combine(day, rng.choice(times_of_day))
    delay = timedelta(rng.choice([0] * 6 + [-0.25, 1, 2, 9, 20]))
    received_ts = min(max(ts + delay, datetime(2024, 3, 1)), datetime(2024, 4, 30, 23))
    coins = [None, 0, 50, 100, 100, 150, 200, -20, INT_MAX, -INT_MAX - 1]
    fields = dict(
        ts=ts,
        received_ts=received_ts,
        level=rng.choice([None, 1, 2, 3, 40, -1]),
        challenge_level=rng.choice([None, 1, 2]),
        challenge_date=rng.choice([None, day, day, day - timedelta(1)]),
        item_type=rng.choice(["hint", "video_hint", "shuffle", "Hint", None]),
        slot=rng.choice(["coin", "hint", "spin", "coin ", None]),
        name=rng.choice(
            ["enjoy-yes", "enjoy-no", "ｚenjoy", "𝒜enjoy", "Enjoy-Yes", "menu", None]
        ),
        **{
            name: rng.choice(coins)
            for name in ("coin_after", "coin_before", "coin_award", "cost")
        },
    )
    return _with_random_nulls(rng, install_row | fields, keep=["received_ts"])


def _random_report_row(rng: random.Random) -> dict:
    day = date(2024, 3, 1) - timedelta(
        rng.choice([-3, 0, 1, 14, 28, 29, 30, 41, 56, 57, 63, 90])
    )
    load_days = rng.choice([0, 1, 1, 2, 3, 4, 5, 6, 7, 9])
    retention_ts = datetime.combine(
        day + timedelta(rng.choice([6, 7, 9, 13, 14])), time(2, 30)
    )
    fields = dict(
        first_nation=rng.choice([None, "US", *EDGE_CASE_TEXTS]),
        level_max=rng.choice([None, -7, *range(60)]),
        load_days=load_days,
        challenge_gids=rng.randrange(3),
        challenge_games=rng.randrange(12),
        coin_after=rng.choice([None, -120, 2 * INT_MAX, *range(0, 600, 25)]),
        enjoy_status=rng.choice([None, "enjoy-yes", "enjoy-yes ", "enjoy-no", ""]),
        first_iap_date=_random_nearby_date(rng, day),
        retention_ts=retention_ts if rng.random() < load_days / 8 else None,
        retention_predict=rng.choice([None, 2, *[int(load_days > 3)] * 6]),
    )
    return (
        _random_player(rng, rng.randrange(99))
        | {"install_date": day}
        | _with_random_nulls(rng, fields)
    )


def _random_models(rng: random.Random) -> dict[str, list[dict]]:
    """Generate models with sparse node numbers, a single-leaf tree and versions out of date order."""
    editions = [("word", "En")] * 4 + [
        ("word", "De"),
        ("", "En"),
        ("word", "xx"),
        ("word", "xx"),
    ]
    models, nodes = [], []

    def build_subtree(
        model_id: int, unused_node_nos: list[int], node_no: int, depth: int
    ) -> tuple[int, int]:
        split: tuple = ()
        counts = rng.choice(
            [(1, 1), (0, 3), (3, 0), (7, 3), (3, 7), (71, 29), (43, 57), (5, 1)]
        )
        if depth:
            feature = rng.choice(FEATURE_COLUMNS)
            upper_bound = {"level_max": 100, "coin_after": 1000, "load_days": 14}.get(
                feature, 3
            )
            split = (
                feature,
                rng.randrange(-1, upper_bound) / 2,
                unused_node_nos.pop(),
                unused_node_nos.pop(),
            )
            child_depths = rng.sample([depth - 1, rng.randrange(min(depth, 4))], 2)
            child_counts = [
                build_subtree(model_id, unused_node_nos, *child)
                for child in zip(split[2:], child_depths)
            ]
            counts = tuple(map(sum, zip(*child_counts)))
        nodes.append(node(model_id, node_no, *counts, *split))
        return counts

    for index, ((app, language), depth) in enumerate(
        zip(editions, [3, 5, 2, 11, 6, 0, 1, 2])
    ):
        model_id = 100 - index
        train_end = date(2024, 1, rng.choice([4, 5, 20, 31]))
        saved_ts = datetime(2024, 1, 28) + timedelta(rng.choice([-16, 0, 11, 12, 25.5]))
        metadata = dict(
            app_name=app,
            puzzle_language=language,
            train_end=train_end,
            saved_ts=saved_ts,
        )
        models.append(saved_model(model_id, 2 * index + 1, **metadata))
        build_subtree(model_id, rng.sample(range(1, 5000), 400), 0, depth)
    return {"saved_models": models, "tree_nodes": nodes}
