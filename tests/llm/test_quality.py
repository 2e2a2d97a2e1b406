"""Tests for the compression-based text quality classifier."""

from __future__ import annotations

import random
from statistics import fmean

import pytest

from tests.comparison import assert_same_rows, tuples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    create_df,
    random_text,
    create_documents_df,
    random_words,
)
from weektwo.llm.examples import sample_examples
from weektwo.llm.quality import fit_quality

LABELS = "doc_id long, quality int"


def generate_text(rng: random.Random, is_good: bool, length: int = 200) -> str:
    """Generate clean prose, or low-quality text with menu separators, all caps or repeated words."""
    if is_good:
        return random_text(rng, length)
    corrupt_word = rng.choice(
        [lambda w: f"{w} |", lambda w: f"{w.upper()}!!", lambda w: f"{w} " * 6]
    )
    return " ".join(map(corrupt_word, random_words(rng, length)))


def scores(spark, model, texts):
    return [
        score
        for (score,) in tuples(documents(spark, texts).select(model.score("text")))
    ]


def fit_model(spark, count, wrong_share=0.0):
    rng = random.Random(1)
    texts = [generate_text(rng, n % 3 > 0) for n in range(count)] + EDGE_CASE_TEXTS[:2]
    labels = [
        (n, int((n % 3 > 0) != (rng.random() < wrong_share))) for n in range(len(texts))
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, texts), "label", "draw", "quality", "sizes"
    )
    return fit_quality(corpus_df, create_df(spark, LABELS, labels))


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, 900)


@pytest.mark.parametrize("length, count", [(100, 300), (30_000, 12)])
def test_classifies_unseen_short_and_long_texts(spark, model, length, count):
    rng = random.Random(2)
    labels = [n % 2 == 0 for n in range(count)]
    actual = scores(
        spark, model, [generate_text(rng, is_good, length) for is_good in labels]
    )
    assert (
        fmean((score >= 0.3) == is_good for score, is_good in zip(actual, labels))
        >= 0.97
    )


def test_low_quality_suffix_lowers_score_of_long_text(spark, model):
    rng = random.Random(3)
    prefix = random_text(rng, 20_000)
    clean_score, corrupted_score = scores(
        spark, model, [prefix, prefix + generate_text(rng, False, 60_000)]
    )
    assert clean_score > 0.9 and corrupted_score < 0.3


def test_scores_are_calibrated_to_noisy_labels(spark):
    rng = random.Random(4)
    noisy_model = fit_model(spark, 1800, wrong_share=0.15)
    good_texts, bad_texts = (
        [generate_text(rng, is_good) for _ in range(200)] for is_good in (True, False)
    )
    assert fmean(scores(spark, noisy_model, good_texts)) == pytest.approx(
        0.85, abs=0.07
    )
    assert fmean(scores(spark, noisy_model, bad_texts)) == pytest.approx(0.15, abs=0.1)


def test_score_handles_edge_cases_duplicates_and_empty_input(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS * 2)
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert all(0 <= score <= 1 for score in actual) and actual[0] == actual[1] > 0.5
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(
    "labels, expected", [([], 1.0), ([(0, 0)], 0.0), ([(0, 0), (1, 1)], 0.5)]
)
def test_falls_back_to_base_rate_with_too_few_examples(spark, labels, expected):
    corpus_df = documents(spark, ["a", "b"][: len(labels)])
    assert scores(
        spark, fit_quality(corpus_df, create_df(spark, LABELS, labels)), ["c"]
    ) == [expected]


def test_sampling_caps_class_size_and_drops_invalid_or_conflicting_labels(spark):
    labels = [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1)]
    corpus_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    examples = sample_examples(
        corpus_df, create_df(spark, LABELS, labels), "quality", per_class=5
    )
    assert_same_rows(tuples(examples.rows), [(1, 1, "b"), (2, 0, "")])

    imbalanced_labels_df = create_df(
        spark, LABELS, ((n, int(n < 90)) for n in range(100))
    )
    examples = sample_examples(
        documents(spark, ["x"] * 100), imbalanced_labels_df, "quality", per_class=5
    )
    sampled_labels = examples.rows.toArrow()["label"].to_numpy()
    assert len(sampled_labels) == 10 and examples.weights(
        sampled_labels
    ) @ sampled_labels == pytest.approx(9)
