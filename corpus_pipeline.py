"""Corpus pipeline: filter toxic and low-quality documents, deduplicate, and pack training sequences.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
Both classifiers are trained on the `documents` and `labels` tables in that directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weektwo.llm.jaccard import drop_near_duplicates
from weektwo.llm.quality import fit_quality
from weektwo.llm.queries import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    read_documents,
    read_table,
    read_training_labels,
    pack_training_sequences,
)
from weektwo.llm.tasks import spread, workspace
from weektwo.llm.toxicity import fit_toxicity
from weektwo.sources.folders import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents, scoring the text after normalizing obfuscated words.

    Null or empty text gets the lowest score. Duplicate rows are all kept or all dropped.
    """
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return spread(docs).filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose compression-based quality score is below the threshold.

    Null or empty text gets a typical score. Duplicate rows are all kept or all dropped.
    """
    model = fit_quality(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return spread(docs).filter(model.score("text") >= QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(spread(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed document piece, with its token ids, sequence, step and rank."""
    return pack_training_sequences(spread(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with workspace(spark) as write_intermediate:
        for _, stage in filter_stages:
            docs = write_intermediate(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
