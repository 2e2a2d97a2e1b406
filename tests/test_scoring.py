"""Tests for scoring with saved decision trees, evaluation metrics and model analysis queries."""

from __future__ import annotations

import math

import pytest
from tests.brute_force import path
from tests.comparison import assert_same_rows, tuples
from tests.made_up import (
    create_game_tables,
    node,
    create_report_df,
    report_row,
    saved_model,
    stump,
)
from weektwo.operators import forest
from weektwo.operators.metrics import (
    CONFUSION_CELLS,
    GATE_COLUMNS,
    apply_quality_gate,
    roc_auc,
)
from weektwo.operators.scoring import Models, score, with_predictions
from weektwo.queries import evaluation
from weektwo.schemas import BIGINT, build_schema
from weektwo.session import create_small_df
from weektwo.settings import CohortScope


def load(spark, catalog, nodes) -> Models:
    tables = create_game_tables(spark, saved_models=catalog, tree_nodes=nodes)
    return Models.load(tables.table("saved_models"), tables.table("tree_nodes"))


def make_unbalanced_tree(model_id: int, depth: int) -> list[dict]:
    """Build a tree that routes level k to leaf 100 + k, or to the deepest leaf if k >= depth."""
    split_nodes = [
        node(model_id, k, 1, 1, "level_max", k + 0.5, 100 + k, k + 1)
        for k in range(depth)
    ]
    leaf_nodes = [node(model_id, 100 + k, 1, 0) for k in range(depth)]
    return [*split_nodes, *leaf_nodes, node(model_id, depth, 0, 1)]


def test_scoring_uses_latest_version_and_routes_threshold_ties_left(spark):
    catalog = [saved_model(9, version=1), saved_model(3, version=2)]
    models = load(spark, catalog, stump(9, threshold=0.5) + stump(3, threshold=4.0))
    rows = [
        report_row(4, load_days=4),
        report_row(5, load_days=5),
        report_row(6, app_name="other"),
    ]
    scored_df = score(create_report_df(spark, rows), models).select(
        "user_id", "model_id", "probability"
    )
    assert sorted(tuples(scored_df)) == [(4, 3, 0.125), (5, 3, 0.75)]


def test_predictions_update_only_scorable_rows_in_scope(spark):
    catalog = [saved_model(1), saved_model(2, puzzle_language="De")]
    rows_to_update = [
        report_row(1, load_days=7),
        report_row(1, load_days=1, retention_predict=1),
    ]
    unchanged_rows = [
        report_row(2, load_days=None, retention_predict=1),
        report_row(3, puzzle_language="De", retention_predict=1),
        report_row(4, app_name="other"),
    ]
    models = load(spark, catalog, stump(1) + stump(2))
    result_df = with_predictions(
        create_report_df(spark, rows_to_update + unchanged_rows),
        models,
        CohortScope(language="En"),
    )
    expected = [
        row | {"retention_predict": prediction}
        for row, prediction in zip(rows_to_update, (1, 0))
    ] + unchanged_rows
    assert_same_rows(tuples(result_df), tuples(create_report_df(spark, expected)))


def test_tree_traversal_honors_declared_depth_and_raises_instead_of_truncating(spark):
    report_df = create_report_df(
        spark, [report_row(1, level_max=13), report_row(2, level_max=50)]
    )
    scored_df = score(
        report_df,
        load(spark, [saved_model(1, max_depth=14)], make_unbalanced_tree(1, 14)),
    )
    assert sorted(tuples(scored_df.select("user_id", "leaf_no"))) == [(1, 113), (2, 14)]
    with pytest.raises(Exception, match="more than 11 splits deep"):
        score(
            report_df,
            load(spark, [saved_model(1, max_depth=4)], make_unbalanced_tree(1, 14)),
        ).collect()


def test_forest_above_broadcast_limit_returns_same_rows(
    spark, awkward_dir, monkeypatch
):
    expected = tuples(evaluation.prediction_reasons(spark, awkward_dir))
    monkeypatch.setattr(forest, "MAX_BROADCAST_NODES", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_join_df = evaluation.prediction_reasons(session, awkward_dir)
    assert (
        "Broadcast"
        not in shuffle_join_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(tuples(shuffle_join_df), expected)


def test_quality_gate_edge_cases(spark):
    cases = {
        (4, 1, 1, 4): (0.8, 0.2, True),
        (2, 0, 1, 7): (0.9, 0.3333, False),
        (0, 1, 0, 9): (0.9, None, False),
        (31, 0, 1, 0): (0.9688, 0.0312, True),
        (79_996, 20_004, 0, 0): (0.8, 0.0, True),
        (0, 0, 0, 0): (None, None, False),
    }
    schema = build_schema(**dict.fromkeys(CONFUSION_CELLS, BIGINT))
    confusion_df = create_small_df(
        spark, (dict(zip(CONFUSION_CELLS, case)) for case in cases), schema
    )
    rows = tuples(
        apply_quality_gate(confusion_df).select(*CONFUSION_CELLS, *GATE_COLUMNS)
    )
    assert {row[:4]: row[4:] for row in rows} == cases


def test_auc_counts_ties_as_half(spark):
    samples = [(7, True), (7, True), (7, False), (1, True), (1, False), (1, False)]
    rows = [
        report_row(user_id, retained=retained, load_days=days)
        for user_id, (days, retained) in enumerate(samples)
    ]
    scored_df = score(
        create_report_df(spark, rows), load(spark, [saved_model(1)], stump(1))
    )
    assert tuples(roc_auc(scored_df)) == [(3, 3, pytest.approx(6 / 9))]


def test_bootstrap_intervals_are_deterministic_and_close_to_normal_approximation(
    spark, sample_dir
):
    cohorts = evaluation.gate_bootstrap(spark, sample_dir).collect()
    assert sorted(cohorts) == sorted(
        evaluation.gate_bootstrap(spark, sample_dir).collect()
    )
    assert any(cohort.n_rows >= 30 for cohort in cohorts)
    for cohort in cohorts:
        *_, n_rows, accuracy, ci_lower, ci_upper, clearly_failing = cohort
        assert 0 <= ci_lower <= accuracy <= ci_upper <= 1 and clearly_failing == (
            ci_upper < 0.8
        )
        if n_rows >= 30:
            std_error = math.sqrt(accuracy * (1 - accuracy) / n_rows)
            normal_ci = (accuracy - 1.96 * std_error, accuracy + 1.96 * std_error)
            assert (ci_lower, ci_upper) == pytest.approx(
                normal_ci, abs=std_error / 2 + 1 / n_rows
            )
