"""Tests for the retention report logic, using hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, tuples
from tests.made_up import INT_MAX, event, create_game_tables, install
from weektwo.operators.inputs import prepare_model_inputs
from weektwo.operators.installs import rejected_installs
from weektwo.operators.report import build_report
from weektwo.schemas import FEATURE_COLUMNS, LABEL_COLUMN, REPORT_SCHEMA, SchemaError
from weektwo.settings import CohortMode, CohortScope, TrainingConfig, Windows
from weektwo.sources.tables import GameTables

JAN_2 = date(2024, 1, 2)
FEATURES = ["level_max", "load_days", "challenge_gids", "challenge_games", "coin_after"]

SAMPLE_TABLES = dict(
    player_install_date=[
        *(install(user_id) for user_id in (1, 3, 4, 7, 8)),
        install(2, first_nation=None, first_iap_date=date(2024, 1, 20)),
        install(5, bias="false"),
        install(6, platform="web"),
    ],
    play_levels=[
        event(1, "2023-12-31 23:59:59", level=99, coin_after=1),
        event(1, "2024-01-01 00:00:00", level=3, coin_after=210),
        event(1, "2024-01-08 00:00:00", level=9, coin_after=5),
        event(3, "2024-01-15 00:00:00", level=1, coin_after=200),
        event(4, "2024-01-09 08:00:00", level=1, coin_after=200),
        event(5, "2024-01-01 08:00:00", level=1, coin_after=200),
        event(6, "2024-01-01 08:00:00", level=1, coin_after=200, platform="web"),
        event(
            7, "2024-01-01 08:00:00", level=1, coin_after=200, puzzle_language="En_v2"
        ),
        event(8, "2024-01-01 10:00:00", level=1, coin_after=200),
    ],
    challenge_play_levels=[
        event(1, "2024-01-02 10:00:00", challenge_level=50, challenge_date=JAN_2),
        event(1, "2024-01-02 10:00:00", level=50, challenge_date=JAN_2),
        event(1, "2024-01-02 11:00:00", challenge_level=51, challenge_date=JAN_2),
    ],
    coin_gains=[
        event(1, "2024-01-03 09:00:00", coin_before=210, coin_award=40),
        event(8, "2024-01-01 10:00:00", coin_before=200, coin_award=25),
        event(8, "2024-01-09 10:00:00", coin_before=225, coin_award=5),
    ],
    coin_costs=[
        event(1, "2024-01-03 10:00:00", coin_before=250, cost=60),
        event(8, "2024-01-10 10:00:00", coin_before=230, cost=30),
    ],
    item_use=[
        event(2, "2024-01-01 12:00:00", item_type="hint"),
        event(2, "2024-01-14 23:59:59", item_type="shuffle"),
        event(3, "2024-01-04 08:00:00", item_type="shuffle"),
        event(3, "2024-01-05 08:00:00", item_type="video_hint"),
    ],
    reward_videos=[
        event(3, "2024-01-03 08:00:00", slot="coin"),
        event(3, "2024-01-09 08:00:00", slot="spin"),
    ],
    sys_new_taps=[
        event(1, "2024-01-07 23:59:59", name="enjoy-yes"),
        event(3, "2024-01-01 08:00:00", name="enjoy-yes"),
        event(3, "2024-01-02 08:00:00", name="enjoy-later"),
        event(3, "2024-01-10 08:00:00", name="settings"),
    ],
)


def test_report_computes_features_and_retention_for_sample_cohort(spark):
    report_df = build_report(create_game_tables(spark, **SAMPLE_TABLES))
    assert report_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in REPORT_SCHEMA
    ]
    assert sorted(
        tuples(report_df.select("user_id", *FEATURES, "enjoy_status", "retention_ts"))
    ) == [
        (1, 3, 4, 1, 2, 190, "enjoy-yes", datetime(2024, 1, 8)),
        (2, None, 1, 0, 0, None, None, datetime(2024, 1, 14, 23, 59, 59)),
        (3, None, 4, 0, 0, None, "enjoy-later", None),
        (8, 1, 1, 0, 0, 225, None, datetime(2024, 1, 9, 10)),
    ]


def test_prepares_model_inputs_for_sample_cohort(spark):
    report_df = build_report(create_game_tables(spark, **SAMPLE_TABLES))
    assert sorted(
        tuples(
            prepare_model_inputs(report_df).select(
                "user_id", *FEATURE_COLUMNS, LABEL_COLUMN
            )
        )
    ) == [
        (1, 3, 4, 1, 2, 190, 1, 0, 1),
        (2, 0, 1, 0, 0, 200, -1, 1, 1),
        (3, 0, 4, 0, 0, 200, 0, 0, 0),
        (8, 1, 1, 0, 0, 225, -1, 0, 1),
    ]
    no_leakage_df = build_report(
        create_game_tables(spark, **SAMPLE_TABLES),
        windows=Windows(hide_late_purchases=True),
    )
    assert no_leakage_df.filter("first_iap_date IS NOT NULL").isEmpty()


def test_reinstall_uses_separate_windows_and_balances_do_not_overflow(spark):
    tables = create_game_tables(
        spark,
        player_install_date=[
            install(1),
            install(1, first_nation="DE"),
            install(1, "2024-01-09"),
        ],
        play_levels=[
            event(1, "2024-01-01 09:00", level=2),
            event(1, "2024-01-10 09:00", level=5),
        ],
        coin_gains=[
            event(1, "2024-01-11 09:00", coin_before=INT_MAX, coin_award=INT_MAX)
        ],
    )
    columns = [
        "install_date",
        "first_nation",
        "level_max",
        "coin_after",
        "retention_ts",
    ]
    assert sorted(tuples(build_report(tables).select(columns))) == [
        (date(2024, 1, 1), "DE", 2, None, datetime(2024, 1, 10, 9)),
        (date(2024, 1, 9), "US", 5, 2 * INT_MAX, None),
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    days=st.sampled_from([1, 2, 7, 70]),
    plays=st.lists(
        st.tuples(
            st.integers(1, 3),
            st.integers(-2, 30) | st.integers(120, 290),
            st.none() | st.integers(-INT_MAX - 1, INT_MAX),
        ),
        min_size=25,
        max_size=60,
    ),
)
def test_report_matches_python_reference_for_any_window_length(spark, days, plays):
    start = datetime(2024, 1, 1)
    rows = [
        event(user_id, start + timedelta(half_days / 2), coin_after=coins)
        for user_id, half_days, coins in plays
    ]
    tables = create_game_tables(
        spark,
        player_install_date=list(map(install, (1, 2, 3))),
        play_levels=rows + rows[::-2],
    )
    expected = []
    for user_id in (1, 2, 3):
        user_plays = [
            (half_days, coins)
            for play_user_id, half_days, coins in plays
            if play_user_id == user_id
        ]
        observed_plays = [
            (half_days, coins)
            for half_days, coins in user_plays
            if 0 <= half_days < 2 * days
        ]
        return_times = [
            start + timedelta(half_days / 2)
            for half_days, _ in user_plays
            if 2 * days <= half_days < 4 * days
        ]
        balance = max(
            (play for play in observed_plays if play[1] is not None), default=(0, None)
        )[1]
        if observed_plays:
            n_days = len({half_days // 2 for half_days, _ in observed_plays})
            expected.append((user_id, n_days, balance, min(return_times, default=None)))
    report_df = build_report(tables, windows=Windows(days))
    columns = ["user_id", "load_days", "coin_after", "retention_ts"]
    assert_same_rows(tuples(report_df.select(columns)), expected)


def test_scoped_build_matches_filtered_full_build(spark, awkward_dir):
    tables = GameTables.from_parquet(spark, awkward_dir)
    scope = CohortScope("word", "En", date(2024, 3, 4), date(2024, 4, 2))
    all_rows = build_report(tables).toArrow().to_pylist()
    expected = [
        tuple(row.values())
        for row in all_rows
        if (row["app_name"], row["puzzle_language"]) == ("word", "En")
        and scope.start <= row["install_date"] <= scope.end
    ]
    assert 0 < len(expected) < len(all_rows)
    assert_same_rows(tuples(build_report(tables, scope)), expected)


def test_scope_supports_calendar_boundary_dates(spark):
    days = [date.min, date(1582, 10, 10), date.max]
    installs_df = create_game_tables(
        spark, player_install_date=[install(1, day) for day in days]
    ).installs()
    for day, span in zip(days, CohortScope().spans(days), strict=True):
        assert tuples(
            installs_df.filter(span.holds(days_after=13)).select("install_date")
        ) == [(day,)]


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    valid_tables = create_game_tables(spark, **SAMPLE_TABLES)
    invalid_df = (
        valid_tables.table("coin_costs").drop("cost").withColumn("level", F.lit("3"))
    )
    tables = GameTables(
        spark,
        lambda name: invalid_df if name == "coin_costs" else valid_tables.table(name),
    )
    message = "coin_costs: column level is string, expected int; column cost is missing"
    with pytest.raises(SchemaError, match=message):
        build_report(tables)


def test_columns_resolve_by_name_and_accept_narrower_types(spark):
    base_tables = create_game_tables(spark, **SAMPLE_TABLES)
    installs_df = base_tables.installs().withColumns(
        {
            "bias": F.col("bias") == "true",
            "user_id": F.expr("int(user_id)"),
            "extra": F.lit(1),
        }
    )
    installs_df = installs_df.select(installs_df.columns[::-1])
    tables = GameTables(
        spark,
        lambda name: (
            installs_df if name == "player_install_date" else base_tables.table(name)
        ),
    )
    assert_same_rows(tuples(build_report(tables)), tuples(build_report(base_tables)))


def test_rejected_installs_report_first_rejection_reason(spark):
    records = [
        install(0),
        install(1, app_name=None, bias="false"),
        install(2, install_date=None),
        install(3, platform="iOS"),
        install(4, puzzle_language="Pt_BR"),
        install(5, bias=None),
    ]
    rejected_df = rejected_installs(
        create_game_tables(spark, player_install_date=records).installs()
    )
    assert dict(tuples(rejected_df.select("user_id", "reason"))) == {
        1: "null_player",
        2: "null_install_date",
        3: "other_platform",
        4: "language_variant",
        5: "not_flagged",
    }


@pytest.mark.parametrize(
    ("age", "mode"),
    [
        (-1, CohortMode.SKIP),
        (7, CohortMode.SKIP),
        (8, CohortMode.PREDICT),
        (14, CohortMode.PREDICT),
        (15, CohortMode.EVALUATE),
    ],
)
def test_cohort_mode_depends_on_age(age, mode):
    today = date(2024, 1, 18)
    assert Windows().mode(today - timedelta(age), today) == mode


def test_training_history_ends_one_day_before_cohort():
    history = TrainingConfig().history("word", "En", date(2024, 3, 1))
    assert (history.start, history.end) == (date(2024, 1, 5), date(2024, 2, 29))
    assert TrainingConfig().model_name(date(2024, 3, 1)) == "2024-02-29(56)"
    assert len(TrainingConfig().candidates) == 64


@pytest.mark.parametrize(
    "make",
    [
        lambda: Windows(0),
        lambda: Windows(7, observed_days=8),
        lambda: CohortScope(start="2024-01-01"),
        lambda: CohortScope(start=date(2024, 1, 2), end=date(2024, 1, 1)),
        lambda: TrainingConfig(scoring="luck"),
        lambda: TrainingConfig(depths=(31,)),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises((ValueError, TypeError)):
        make()
