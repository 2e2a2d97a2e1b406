"""Check trees and other models against brute-force references and baselines on held-out players."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, pstdev

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, tuples
from tests.made_up import create_report_df, report_row
from weektwo.learning import challengers, experiments, growth, splits
from weektwo.learning.tuning import fold_examples, tune
from weektwo.operators.inputs import prepare_model_inputs, aggregate_by_inputs
from weektwo.operators.sampling import (
    split_by_date,
    split_train_test,
    aggregate_by_fold,
)
from weektwo.queries import training as queries
from weektwo.queries.snapshot import Snapshot
from weektwo.queries.training import TEST_START
from weektwo.schemas import LABEL_COLUMN, PREDICTION_COLUMN
from weektwo.settings import TreeLimits, TrainingConfig


def build_examples(prepared_df):
    return aggregate_by_inputs(
        prepared_df.selectExpr("*", "0L AS model_id"), ["model_id"]
    )


def tree_to_node_dicts(tree):
    return {
        node_no: {"node_no": node_no, **node._asdict()}
        for node_no, node in tree.nodes.items()
    }


def test_zero_gain_split_is_used_when_no_better_split_exists(spark):
    xor_inputs = [(a, b) for a in (0, 1) for b in (0, 1)]
    rows = [
        report_row(1, retained=a != b, level_max=a, coin_after=b) for a, b in xor_inputs
    ]
    tree = growth.grow_trees(
        build_examples(prepare_model_inputs(create_report_df(spark, rows))),
        TreeLimits(5),
    )[0]
    assert [tree.nodes[node_no].feature for node_no in range(3)] == [
        "level_max",
        "coin_after",
        "coin_after",
    ]
    assert [tree.nodes[leaf].impurity for leaf in tree.leaves()] == [0, 0, 0, 0]


@pytest.mark.parametrize(
    "scoring, more",
    [
        ("roc_auc", {}),
        ("accuracy", {}),
        ("f1", {"fold_by": "user_id", "min_split_permilles": (1, 150, 300)}),
    ],
)
def test_tuning_matches_brute_force_grid_search(spark, awkward_dir, scoring, more):
    config = TrainingConfig(
        folds=3, depths=(2, 4), leaf_caps=(3, 4, 9), scoring=scoring, **more
    )
    df = split_by_date(Snapshot(spark, awkward_dir).prepared(), TEST_START)
    df = df.selectExpr("*", "0 AS study")
    folds = defaultdict(list)
    for example in fold_examples(df, config).collect():
        labels = [int(n < example.n_retained) for n in range(example.n_rows)]
        fold_key = example.fold if example.side == "train" else None
        folds[fold_key] += [
            example.asDict() | {LABEL_COLUMN: label} for label in labels
        ]
    test_rows = folds.pop(None)
    train_rows = [row for fold in folds.values() for row in fold]

    def compute_score(tree, rows):
        if scoring != "roc_auc":
            return getattr(brute_force, scoring)(tree, rows)
        probabilities = [brute_force.probability(tree, row) for row in rows]
        return brute_force.auc(probabilities, [row[LABEL_COLUMN] for row in rows])

    candidates = tune(df, config, n=len(config.candidates))
    assert sorted(candidate.limits for candidate in candidates) == config.candidates
    mean_scores = [candidate.scores["mean_test_score"] for candidate in candidates]
    sort_keys = [
        (-mean, candidate.limits) for mean, candidate in zip(mean_scores, candidates)
    ]
    assert sort_keys == sorted(sort_keys)
    for candidate, mean in zip(candidates, mean_scores):
        validation_scores, train_scores = [], []
        for fold, validation_rows in folds.items():
            fold_train_rows = [row for row in train_rows if row["fold"] != fold]
            tree = brute_force.grow_tree(fold_train_rows, *candidate.limits)
            validation_scores.append(compute_score(tree, validation_rows))
            train_scores.append(compute_score(tree, fold_train_rows))
        refit_tree = brute_force.grow_tree(train_rows, *candidate.limits)
        expected = dict(
            n_train=len(train_rows),
            n_test=len(test_rows),
            rank_test_score=mean_scores.index(mean) + 1,
            mean_test_score=fmean(validation_scores),
            std_test_score=pstdev(validation_scores),
            mean_train_score=fmean(train_scores),
            std_train_score=pstdev(train_scores),
            all_train_score=brute_force.accuracy(refit_tree, train_rows),
            all_test_score=brute_force.accuracy(refit_tree, test_rows),
        )
        assert {name: candidate.scores[name] for name in expected} == pytest.approx(
            expected
        )
        assert tree_to_node_dicts(candidate.tree) == refit_tree


def test_user_id_folds_must_be_non_empty_and_invalid_settings_are_rejected(spark):
    config = TrainingConfig(
        folds=3, depths=(1,), leaf_caps=(2,), scoring="recall", fold_by="user_id"
    )
    df = prepare_model_inputs(
        create_report_df(spark, [report_row(n, retained=n > 0) for n in (-1, 3, 4)])
    )
    results_df = experiments.cross_validate(df, config)
    assert config.only(experiments.best_limits(results_df)) == config
    assert experiments.cross_validate(df.filter("user_id > 0"), config).isEmpty()
    for invalid_kwargs in (
        {"scoring": "luck"},
        {"fold_by": "date"},
        {"min_split_permilles": (1001,)},
    ):
        with pytest.raises(ValueError):
            TrainingConfig(**invalid_kwargs)


def test_too_few_rows_of_one_class_produce_no_candidates(spark):
    df = prepare_model_inputs(
        create_report_df(spark, [report_row(n, retained=n < 4) for n in range(30)])
    )
    assert experiments.cross_validate(df).isEmpty()
    assert experiments.top_candidates_holdout(
        split_by_date(df, TEST_START), TrainingConfig()
    ).isEmpty()
    assert experiments.fit_and_score(
        split_by_date(df, date(2020, 1, 1)), TreeLimits(3)
    ).isEmpty()


def test_challenger_models_require_both_classes(spark, tmp_path):
    df = prepare_model_inputs(
        create_report_df(spark, [report_row(n, level_max=n) for n in range(5)])
    )
    assert challengers.LogisticChallenger.fit(df) is None
    assert challengers.ForestChallenger.fit(df, str(tmp_path / "ensemble")) is None
    assert (
        challengers.predict(None, df).select("probability", PREDICTION_COLUMN).isEmpty()
    )


def test_train_test_assignment_is_independent_of_other_rows(spark, sample_dir):
    split_df = queries.train_test_split(spark, sample_dir)
    assignments = {row[:5]: row.side for row in split_df.collect()}
    assert fmean(split == "test" for split in assignments.values()) == pytest.approx(
        0.25, abs=0.02
    )
    subset_df = split_df.drop("side").filter("platform = 'ios'").repartition(3)
    assert all(
        assignments[row[:5]] == row.side
        for row in split_train_test(subset_df).collect()
    )
    reseeded_rows = split_train_test(subset_df, TrainingConfig(seed=1)).collect()
    assert any(assignments[row[:5]] != row.side for row in reseeded_rows)


def test_folds_are_balanced_in_every_stratum(spark, sample_dir):
    strata = defaultdict(Counter)
    for row in queries.stratified_folds(spark, sample_dir).collect():
        strata[row.app_name, row.puzzle_language, row[LABEL_COLUMN], row.stratum_size][
            row.fold
        ] += 1
    for (*_, stratum_size), fold_counts in strata.items():
        sizes = [fold_counts[fold] for fold in range(5)]
        assert sum(sizes) == stratum_size and max(sizes) - min(sizes) <= 1


def test_aggregated_folds_are_balanced_and_independent_of_row_order(spark):
    rows = [
        report_row(n % 150, retained=n % 3 == 0, level_max=n % 4) for n in range(200)
    ]
    rows += [rows[0]] * 101
    aggregated_dfs = [
        aggregate_by_fold(
            prepare_model_inputs(create_report_df(spark, input_rows)).repartition(
                n_partitions
            ),
            [],
            TrainingConfig(),
        )
        for input_rows, n_partitions in (
            (rows, 1),
            (random.Random(1).sample(rows, len(rows)), 5),
        )
    ]
    assert_same_rows(*map(tuples, aggregated_dfs))
    sizes = tuples(aggregated_dfs[0].groupBy("fold").sum("n_rows", "n_retained"))
    assert sorted(retained for _, _, retained in sizes) == [33, 33, 34, 34, 34]
    assert sorted(n_rows - retained for _, n_rows, retained in sizes) == [
        26,
        26,
        27,
        27,
        27,
    ]
