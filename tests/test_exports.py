"""Text exports, model inputs, parameterized SQL and quarantine tables."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.comparison import assert_same_rows, tuples
from tests.made_up import (
    EDGE_CASE_TEXTS,
    event,
    create_game_tables,
    create_report_df,
    report_row,
)
from weektwo.operators.ordering import REPORT_ORDER, with_position
from weektwo.plans.exports import export_report, read_export, write_model_inputs
from weektwo.plans.screening import validate_events, validate_report
from weektwo.schemas import BIGINT, INT, SchemaError, build_schema
from weektwo.session import create_small_df
from weektwo.sources.run_log import RunLog
from weektwo.sources.tables import run_query


def test_export_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic text: every short combination of the characters that can break CSV parsing.
    special_chars = ['"', "|", "\n", "\r", "\\", " ", "\t", "\0", "\ufeff", "#", "a"]
    texts = [None, *EDGE_CASE_TEXTS, "x" * 70_000]
    texts += [
        "".join(chars) for n in (1, 2, 3) for chars in product(special_chars, repeat=n)
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        report_row(n, first_nation=text, enjoy_status=text, retention_ts=timestamp)
        for n, text in enumerate(texts)
    ]
    export_report(create_report_df(spark, rows), str(tmp_path / "export"))
    actual_df = read_export(spark, str(tmp_path / "export")).drop("position")
    assert_same_rows(tuples(actual_df), tuples(create_report_df(spark, rows)))


def test_export_is_sorted_and_distributes_duplicates_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [report_row(n % 50, app_name="ab"[n % 2]) for n in range(600)] + [
        report_row(7)
    ] * 300
    export_report(
        create_report_df(session, rows).repartition(8), str(tmp_path / "export")
    )

    keys_per_file = []
    for file in sorted((tmp_path / "export").glob("*.csv")):
        reader = csv.DictReader(file.read_text().splitlines(), delimiter="|")
        records = (record | {"user_id": int(record["user_id"])} for record in reader)
        keys_per_file.append(
            [tuple(map(record.get, REPORT_ORDER)) for record in records]
        )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys) == 900 and keys == sorted(keys)
    assert max(map(len, keys_per_file)) < 300
    positions = [
        row.position for row in read_export(session, str(tmp_path / "export")).collect()
    ]
    assert sorted(positions) == [keys.index(key) + 1 for key in keys]


def test_read_export_orders_part_files_numerically(spark, tmp_path):
    export_report(create_report_df(spark, [report_row(777)]), str(tmp_path / "one"))
    [text] = [file.read_text() for file in (tmp_path / "one").glob("*.csv")]
    (tmp_path / "many").mkdir()
    for user_id, (part, chunk) in enumerate(
        [(99999, 0), (100000, 999), (100000, 1000)], 1
    ):
        file = tmp_path / "many" / f"part-{part}-0c12-c{chunk:03d}.csv"
        file.write_text(text.replace("777", str(user_id)))
    df = read_export(spark, str(tmp_path / "many")).select("user_id", "position")
    assert sorted(tuples(df)) == [(1, 1), (2, 2), (3, 3)]


def test_ties_across_sorted_runs_share_a_position(spark):
    runs = [[1, 2, 2], [2, 2], [2, 3, 4], [4], [5, 5]]
    records = [
        {"run": run, "key": key} for run, keys in enumerate(runs) for key in keys
    ]
    df = create_small_df(spark, records, build_schema(run=INT, key=INT))
    positions = set(tuples(with_position(df, ["key"], "run").select("key", "position")))
    assert positions == {(1, 1), (2, 2), (3, 7), (4, 8), (5, 10)}


@pytest.mark.parametrize(
    "damage",
    [
        lambda text: text + "1|word\n",
        lambda text: text.replace("2024-01-01", "soon"),
        lambda text: text.replace("level_max", "level"),
    ],
)
def test_read_export_fails_on_malformed_file(spark, tmp_path, damage):
    export_report(create_report_df(spark, [report_row(1)]), str(tmp_path / "export"))
    [file] = (tmp_path / "export").glob("*.csv")
    (tmp_path / "damaged").mkdir()
    # The file is corrupted on purpose for this test.
    (tmp_path / "damaged" / file.name).write_text(damage(file.read_text()))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_export(spark, str(tmp_path / "damaged")).collect()


def test_write_model_inputs_logs_dropped_row_count(spark, tmp_path):
    rows = [report_row(1), report_row(1), report_row(2, challenge_gids=None)]
    assert (
        write_model_inputs(
            create_report_df(spark, rows), str(tmp_path / "inputs")
        ).count()
        == 2
    )
    assert RunLog(spark, str(tmp_path / "inputs" / "_runs")).last() == {
        "n_read": 3,
        "n_dropped": 1,
    }


# Synthetic SQL injection strings: each must match only the row containing that exact text.
INJECTION_STRINGS = [
    "En' OR '1'='1",
    "\\' --",
    "'; DROP TABLE x; --",
    ":language",
    "{report}",
    "${env:HOME}",
]


@pytest.mark.parametrize("language", INJECTION_STRINGS)
def test_query_parameters_are_bound_as_literals(spark, language):
    report_df = create_report_df(
        spark, [report_row(1), report_row(2, puzzle_language=language)]
    )
    sql = "SELECT user_id FROM {report} WHERE puzzle_language = :language"
    assert tuples(run_query(spark, sql, {"language": language}, report=report_df)) == [
        (2,)
    ]


def test_unbound_parameters_and_missing_result_columns_are_errors(spark):
    for params in ({}, {"other": 1}):
        with pytest.raises(PySparkException, match="UNBOUND_SQL_PARAMETER"):
            run_query(spark, "SELECT :n AS n", params)
    with pytest.raises(SchemaError, match="column total is missing"):
        run_query(spark, "SELECT :n AS n", {"n": 1}, build_schema(total=BIGINT))


def test_invalid_events_are_quarantined_with_raw_row(spark, tmp_path):
    null_ts_event = event(1, "2024-01-01") | {"ts": None}
    costs = [event(None, "2024-01-01 10:00:00.000001", cost=5), null_ts_event]
    tables = create_game_tables(
        spark, coin_costs=[*costs, costs[1], event(1, "2024-01-01")]
    )
    validate_events(tables, str(tmp_path / "quarantine"))
    rows = spark.read.parquet(str(tmp_path / "quarantine")).orderBy("verdict").collect()
    assert [row.verdict for row in rows] == ["null_player", "null_ts", "null_ts"]
    original = json.loads(rows[0].raw_row)
    assert (rows[0].source, original["cost"]) == ("coin_costs", 5)
    assert original["ts"] == "2024-01-01 10:00:00.000001"


def test_invalid_report_rows_are_quarantined_with_all_violated_rules(
    spark, tmp_path: Path
):
    rows = [report_row(1), report_row(2, load_days=8, challenge_gids=1)] + [
        report_row(3)
    ] * 2
    validate_report(create_report_df(spark, rows), str(tmp_path / "quarantine"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted(tuples(quarantine_df.select("user_id", "n_copies", "rules"))) == [
        (2, 1, ["load_days_range", "challenge_order"]),
        (3, 2, ["repeated_install"]),
    ]
