"""Properties of the physical plans that determine whether the jobs scale."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, tuples
from tests.made_up import event, install, write_tables
from weektwo.operators import joins
from weektwo.operators.report import (
    build_report,
    merge_facts,
    read_facts,
    build_report_from_facts,
)
from weektwo.queries import evaluation, get_queries
from weektwo.queries.snapshot import FIRST_COHORT, Snapshot
from weektwo.schemas import TABLE_SCHEMAS
from weektwo.session import estimate_input_bytes
from weektwo.settings import CohortScope, Windows
from weektwo.sources.folders import materialize
from weektwo.sources.tables import GameTables


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def get_physical_plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_report_scans_each_table_once_with_predicate_pushdown(large, sample_dir):
    march_scope = CohortScope("word", "En", date(2024, 3, 1), date(2024, 3, 31))
    plan = get_physical_plan(
        build_report(GameTables.from_parquet(large, sample_dir), march_scope)
    )
    scans = [line.partition("PushedFilters")[2] for line in plan if "FileScan" in line]
    assert len(scans) == 8
    assert all(
        "EqualTo(app_name,word)" in scan and "received_ts" not in scan for scan in scans
    )
    for bound in (
        "GreaterThanOrEqual(ts,2024-03-01T00:00)",
        "LessThan(ts,2024-04-14T00:00)",
    ):
        assert sum(bound in scan for scan in scans) == 7


def test_event_tables_partitioned_by_date_are_pruned(large, awkward_dir, tmp_path):
    unpartitioned = GameTables.from_parquet(large, awkward_dir)
    path = str(tmp_path / "plays")
    plays_df = unpartitioned.table("play_levels").selectExpr(
        "*", "date(ts) AS event_date"
    )
    plays_df.write.partitionBy("event_date").parquet(path)
    partitioned = GameTables(
        large,
        lambda name: (
            large.read.parquet(path)
            if name == "play_levels"
            else unpartitioned.table(name)
        ),
    )
    report_df = build_report(partitioned, FIRST_COHORT)
    pruning_pattern = r"PartitionFilters: \[[^]]*>= 2024-03-01[^]]*<= 2024-03-14"
    assert any(
        re.search(pruning_pattern, line) for line in get_physical_plan(report_df)
    )
    assert_same_rows(
        tuples(report_df), tuples(build_report(unpartitioned, FIRST_COHORT))
    )


def test_events_are_hash_aggregated_before_single_join(large, sample_dir):
    plan = get_physical_plan(build_report(GameTables.from_parquet(large, sample_dir)))
    [join_index] = [i for i, line in enumerate(plan) if "Join" in line]
    [union_index] = [i for i, line in enumerate(plan) if "Union" in line]
    assert not any("Exchange" in line for line in plan[:join_index])
    assert re.search(
        r"- HashAggregate\(keys=\[.*event_date.*partial_", plan[union_index - 1]
    )


def test_merged_facts_produce_same_report_without_reaggregation(large, awkward_dir):
    snapshot = Snapshot(large, awkward_dir)
    facts_df = materialize(
        merge_facts(read_facts(snapshot.tables, CohortScope(), Windows())), "facts"
    )
    plan = get_physical_plan(
        build_report_from_facts(facts_df, snapshot.installs(), are_merged=True)
    )
    [union_index] = [i for i, line in enumerate(plan) if "Union" in line]
    assert (
        "Exchange" in plan[union_index - 1]
        and "event_date" not in plan[union_index - 1]
    )
    report_df = build_report_from_facts(
        facts_df.union(facts_df), snapshot.installs(), are_merged=True
    )
    assert_same_rows(tuples(report_df), tuples(build_report(snapshot.tables)))


@pytest.mark.parametrize(
    "name",
    [
        "observation_event_log",
        "observation_join",
        "outcome_join",
        "max_level",
        "active_days",
    ]
    + ["challenge_counts", "last_known_state", "user_features", "attach_retention"],
)
def test_no_step_scans_a_table_twice_or_shuffles_events_after_the_join(
    large, sample_dir, name
):
    plan = get_physical_plan(get_queries()[name](large, sample_dir))
    assert sum("FileScan" in line for line in plan) <= 8
    [join_index] = [i for i, line in enumerate(plan) if "Join" in line]
    assert not any("Exchange" in line for line in plan[:join_index])


def test_single_date_of_skewed_account_is_distributed_across_tasks(
    large, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "HEAVY_ACCOUNT_EVENTS", 100)
    large.conf.set("spark.sql.adaptive.enabled", "false")
    plays = [event(1, datetime(2024, 1, 1) + timedelta(seconds=n)) for n in range(3000)]
    data_dir = write_tables(
        tmp_path, player_install_date=[install(1)], play_levels=plays * 2
    )
    events_df = get_queries()["observation_event_log"](large, data_dir)
    row_counts = [
        count for _, count in tuples(events_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(row_counts) == 3000 and max(row_counts) < 900


def test_first_week_paths_task_count_scales_with_input_size(
    large, awkward_dir, monkeypatch
):
    paths_query = get_queries()["first_week_paths"]
    expected = tuples(paths_query(large, awkward_dir))
    input_bytes = estimate_input_bytes(Snapshot(large, awkward_dir).events())
    for n_tasks in (40, 10):
        monkeypatch.setattr("weektwo.session.TASK_INPUT_BYTES", input_bytes // n_tasks)
        paths_df = paths_query(large, awkward_dir)
        counts = re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", "\n".join(get_physical_plan(paths_df))
        )
        assert len(counts) == 3 and all(
            n_tasks <= int(count) < 2 * n_tasks for count in counts
        )
    assert_same_rows(tuples(paths_df), expected)


def test_scoring_avoids_player_shuffle_and_python_udfs(large, sample_dir):
    plan = get_physical_plan(evaluation.score_players(large, sample_dir))
    [scan_index] = [i for i, line in enumerate(plan) if "stored_report" in line]
    assert not any("Exchange" in line for line in plan[:scan_index])
    assert not any("Python" in line for line in plan)


def test_cohort_too_large_to_broadcast_produces_same_rows(
    large, awkward_dir, monkeypatch
):
    tables = GameTables.from_parquet(large, awkward_dir)
    broadcast_df = build_report(tables, FIRST_COHORT)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    shuffled_df = build_report(tables, FIRST_COHORT)
    assert [
        any("Broadcast" in line for line in get_physical_plan(df))
        for df in (broadcast_df, shuffled_df)
    ] == [1, 0]
    assert_same_rows(tuples(shuffled_df), tuples(broadcast_df))


def test_catalog_tables_produce_same_report_as_files(spark, awkward_dir):
    spark.sql("CREATE DATABASE game")
    for name in TABLE_SCHEMAS:
        spark.catalog.createTable(f"game.{name}", f"{awkward_dir}/{name}.parquet")
    sources = GameTables.from_catalog(spark, "game"), GameTables.from_parquet(
        spark, awkward_dir
    )
    assert_same_rows(*(tuples(build_report(tables)) for tables in sources))
