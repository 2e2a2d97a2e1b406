"""Labelled examples for the text classifiers."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXAMPLES_PER_TASK = 2500


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% evaluation holdout; false for a null id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return (F.crc32(doc_id.cast("string").cast("binary")) % 5).eqNullSafe(0)


@dataclass(frozen=True)
class Examples:
    """Sampled `rows` (`doc_id`, `label`, `text`) and the id count per label before sampling."""

    rows: DataFrame
    totals: Mapping[int, int]

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights with mean 1 that restore the original class proportions."""
        priors = np.array([self.totals.get(0, 0), self.totals.get(1, 0)]) / sum(
            self.totals.values()
        )
        return (priors * len(labels) / np.maximum(np.bincount(labels, minlength=2), 1))[
            labels
        ]

    def positive_share(self, default: float) -> float:
        return (
            self.totals.get(1, 0) / sum(self.totals.values())
            if self.totals
            else default
        )


def _consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    label = F.col(label_column).cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def deduplicate_labels(
    documents: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Deduplicate by text and label, returning the lowest `doc_id` and the `label` of each group.

    Ids with no matching document are dropped, as are those that `sample_examples` treats as
    invalid. Only digests of the texts are shuffled.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return (
        documents.select("doc_id", digest.alias("digest"))
        .join(_consistent_labels(labels, label_column), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.sort_array(F.collect_set("digest")).alias("digests"))
        .groupBy("digests", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
        .coalesce(documents.sparkSession.sparkContext.defaultParallelism)
    )


def sample_examples(
    documents: DataFrame, labels: DataFrame, label_column: str, per_class: int
) -> Examples:
    """Sample up to `per_class` documents for each of labels 0 and 1, selected by id hash.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are dropped. Null text
    becomes an empty string. If an id has several texts, the lexicographically greatest is used.
    """
    valid_labels = _consistent_labels(labels, label_column)
    negative, positive = (
        valid_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for value in (0, 1)
    )
    sample_df = (
        documents.select("doc_id", "text")
        .join(F.broadcast(negative.union(positive)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    )
    # Shuffle partitions are sized for the full corpus; coalesce to avoid many small files.
    sample_df = sample_df.coalesce(
        max(1, math.ceil(2 * per_class / _EXAMPLES_PER_TASK))
    )
    return Examples(sample_df, dict(valid_labels.groupBy("label").count().collect()))
