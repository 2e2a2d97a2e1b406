"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektwo.llm.skew import salted_lookup_join, with_group_totals
from weektwo.llm.tasks import map_batches, workspace
from weektwo.sources.folders import materialize

LINKS_PER_TASK = 500_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component labels after adding edges between `left` and `right`.

    Each node's label is the smallest node in its component, in both the input and the result.
    """
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


def connected_components(
    edges: DataFrame, max_edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `key` and `component` for each node of an edge list with columns `key` and `other`.

    A component is identified by one of its keys. Each iteration merges every node into its
    minimum-hash neighbour, which shrinks even long chains by a constant factor. Once at most
    `max_edges_per_task` edges remain, a single task finishes the computation in memory.
    """
    with workspace(edges.sparkSession) as checkpoint:
        return materialize(
            _contract_graph(edges, max_edges_per_task, checkpoint, 0), "components"
        )


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add `component_id`, the smallest id among the members whose `key`s are connected.

    Members that share a key are connected. A member with a null key forms its own component.
    """
    labelled = salted_lookup_join(
        members, connected_components(edges), "key", id_column
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "key"))
    min_ids = with_group_totals(
        labelled, "component", id_column, component_id=(F.min, id_column)
    )
    return min_ids.select(
        *members.columns, F.coalesce("component_id", id_column).alias("component_id")
    )


def _contract_graph(
    edges: DataFrame,
    max_edges_per_task: int,
    checkpoint: Callable[[DataFrame], DataFrame],
    step: int,
) -> DataFrame:
    endpoints = F.least("key", "other").alias("key"), F.greatest("key", "other").alias(
        "other"
    )
    edges = checkpoint(edges.filter("key != other").select(*endpoints).distinct())
    if edges.count() <= max_edges_per_task:
        dtype = dict(edges.dtypes)["key"]
        return map_batches(
            edges.coalesce(1), _find_local_components, f"key {dtype}, component {dtype}"
        )

    adjacency_expr = (
        "stack(4, key, key, key, other, other, key, other, other) AS (key, neighbour)"
    )
    priority = F.struct(F.xxhash64(F.lit(step), "neighbour"), "neighbour")
    clusters = checkpoint(
        edges.selectExpr(adjacency_expr)
        .groupBy("key")
        .agg(F.min(priority)["neighbour"].alias("cluster"))
    )
    for _ in ("key", "other"):
        edges = salted_lookup_join(edges, clusters, "key", "other")
        edges = checkpoint(
            edges.selectExpr("other AS key", "cluster AS other").distinct()
        )
    components = _contract_graph(edges, max_edges_per_task, checkpoint, step + 1)
    joined = salted_lookup_join(
        clusters, components.withColumnRenamed("key", "cluster"), "cluster", "key"
    )
    return checkpoint(
        joined.select("key", F.coalesce("component", "cluster").alias("component"))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("key", "other") for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        keys = encoded.dictionary
        labels = merge_labels(
            np.arange(len(keys)), *encoded.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch({"key": keys, "component": keys.take(labels)})
