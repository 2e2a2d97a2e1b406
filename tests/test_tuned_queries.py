"""Tests for built-in queries that run a full grid search, checked against SQL where possible."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests import brute_force
from tests.brute_force import edition
from weektwo.queries import get_queries
from weektwo.queries.snapshot import APP, LANGUAGE
from weektwo.queries.sql import expected_sql
from weektwo.schemas import COHORT_KEY

QUERY_NAMES = [
    "date_range_refresh",
    "stream_retrain_loop",
    "daily_refresh",
    "first_model_training",
    "retrain_and_publish",
    "top_candidates_holdout",
    "grid_search",
    "custom_grid_tuning",
]
METRICS = ["score", "right_in_predictwrong"]


@pytest.fixture(scope="module")
def result(spark, sample_dir, larger_dir):
    """Run the queries concurrently, since each spends most of its time between small Spark jobs."""

    def run_query(name, data_dir=sample_dir):
        return get_queries()[name](spark, data_dir).toArrow().to_pylist()

    with ThreadPoolExecutor(len(QUERY_NAMES) + 1) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERY_NAMES}
        futures["larger_daily_refresh"] = pool.submit(
            run_query, "daily_refresh", larger_dir
        )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def gates(sample_dir):
    """Return each mature cohort's quality gate result using the previously saved models."""
    rows = brute_force.query(sample_dir, expected_sql("mature_cohort_gate"))
    return {select_values(row, COHORT_KEY): row for row in rows}


@pytest.fixture(scope="module")
def saved_versions(sample_dir):
    models = brute_force.query(sample_dir, expected_sql("latest_model"))
    return {edition(model): model["model_version"] for model in models}


def select_values(row, columns):
    return tuple(row[column] for column in columns)


def test_backlog_is_reviewed_in_date_order_and_retrained_models_are_evaluated(
    result, saved_versions
):
    decisions_by_review = defaultdict(list)
    for decision in sorted(
        result("stream_retrain_loop"), key=lambda row: row["install_date"]
    ):
        decisions_by_review[edition(decision), decision["review_on"]].append(decision)
    versions = dict(saved_versions)
    for (edition_key, review_date), decisions in decisions_by_review.items():
        if edition_key in versions:
            assert {decision["model_version"] for decision in decisions} == {
                versions[edition_key]
            }
            review_completed = review_date <= date(2024, 4, 30)
            versions[edition_key] += review_completed and not all(
                decision["passed"] for decision in decisions
            )
            for decision in decisions:
                should_retrain = review_completed and not decision["passed"]
                assert decision["retrained_version"] == (
                    versions[edition_key] if should_retrain else None
                )
    assert versions[APP, LANGUAGE] >= saved_versions[APP, LANGUAGE] + 2
