"""Tests for the predefined corpus queries and the pipeline, using the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_same_rows, tuples
from tests.llm.brute_force import jaccard_rows, packed
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    with_conflicting_columns,
    create_documents_df,
)
from weektwo.llm import queries, sql
from weektwo.llm.examples import is_held_out
from weektwo.llm.queries import read_table
from weektwo.llm.tokens import tokenizer_path
from weektwo.sources.folders import materialize

CLASSIFIERS = [
    (queries.compression_quality, "quality"),
    (queries.deobfuscated_toxicity, "toxic"),
]


def token_ids(spark, data_dir, tokenizer_name):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    rows = tuples(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return [
        (doc_id, text, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.warc_round_trip, sql.PAGE_RECORDS_SQL),
        (queries.license_scan, sql.LICENSE_NAME_PLACES_SQL),
        (queries.ngram_jaccard_join, sql.SHINGLE_COMPONENTS_SQL),
        (queries.embedding_near_dedup, sql.COSINE_COMPONENTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_agrees_with_sql(query(spark, sample_dir), statement, sample_dir)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (packed(ids), text.encode())),
        )
        for doc_id, text, ids in token_ids(spark, sample_dir, queries.BYTE_TOKENIZER)
    ]
    assert_same_rows(tuples(queries.bpe_round_trip(spark, sample_dir)), expected)


def test_packing_covers_all_tokens_with_little_padding(spark, sample_dir):
    ids_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, _, ids in token_ids(spark, sample_dir, queries.WORD_TOKENIZER)
    }
    token_counts = Counter()
    for chunk in queries.tiered_packing(spark, sample_dir).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            packed(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        )
        token_counts[chunk.sequence_id, chunk.tier] += chunk.length
    assert (
        token_counts.total()
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * sum(tier for _, tier in token_counts)
    )


@pytest.mark.parametrize("query, label", CLASSIFIERS)
def test_held_out_accuracy_and_per_class_recall(spark, sample_dir, query, label):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = (
        query(spark, large_sample_dir)
        .join(read_table(spark, large_sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row[label], row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.97 * confusion_matrix.total()
    )
    assert all(
        confusion_matrix[n, n]
        >= 0.85 * (confusion_matrix[n, 0] + confusion_matrix[n, 1])
        for n in (0, 1)
    )


@pytest.mark.parametrize("query, label", CLASSIFIERS)
def test_scores_do_not_depend_on_held_out_labels_or_extra_columns(
    spark, sample_dir, tmp_path, query, label
):
    flipped_label = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels_df = read_table(spark, sample_dir, "labels").withColumn(label, flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        tuples(query(spark, str(tmp_path))), tuples(query(spark, sample_dir))
    )


def test_each_stage_consumes_previous_stage_output(spark, sample_dir):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir), "stage"))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs)
    raw, non_toxic, high_quality, deduplicated = (set(tuples(df)) for df in stage_dfs)
    assert raw > non_toxic > high_quality > deduplicated and len(
        deduplicated
    ) > 0.6 * len(raw)

    sorted_rows = sorted(high_quality)
    representative_indices = {
        index for _, _, index in jaccard_rows([text for _, text, *_ in sorted_rows])
    }
    assert deduplicated == {sorted_rows[index] for index in representative_indices}
    packed_df = corpus_pipeline.run(spark, sample_dir)
    assert set(tuples(packed_df.select("doc_id"))) == {row[:1] for row in deduplicated}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "x"), (3, "y")]
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "key", "component_id", "length"
    )
    result_df = stage(spark, input_df, sample_dir)
    assert {0, 1, None} <= {row.doc_id for row in result_df.collect()}
    assert name == "packing" or result_df.columns == input_df.columns
    assert stage(spark, input_df.limit(0), sample_dir).collect() == []
