"""Test connected components via graph contraction, and salted joins on skewed keys."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import tuples
from tests.llm.brute_force import component_labels
from tests.llm.made_up import create_df
from weektwo.llm.components import connected_components
from weektwo.llm.skew import salted_lookup_join, with_group_totals


def group_by_component(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("links_per_task", [30, 10_000])
def test_finds_chains_stars_and_pairs_with_and_without_contraction(
    spark, links_per_task
):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(120)] + [(200, n) for n in range(201, 400)]
    edges += [tuple(rng.sample(range(400, 700), 2)) for _ in range(140)] * 2
    result_df = connected_components(
        create_df(spark, "key long, other long", edges), links_per_task
    )
    labels = component_labels(700, edges)
    nodes = {node for edge in edges for node in edge}
    assert group_by_component(tuples(result_df)) == group_by_component(
        (node, labels[node]) for node in nodes
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(6000).selectExpr("id", "IF(id < 5000, 0, id) AS key")
    joined_df = salted_lookup_join(
        skewed_df, session.range(1).selectExpr("id key", "5000 n"), "key", "id"
    )
    totals_df = with_group_totals(skewed_df, "key", "id", n=(F.sum, F.lit(1)))
    for result_df in (joined_df, totals_df):
        counts_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("n") == 5000)
        )
        hot_key_counts = [count for _, count in tuples(counts_df)]
        assert sum(hot_key_counts) == 5000 and max(hot_key_counts) < 1000
