"""Training data profiling and model comparison experiments. No models are published."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from weektwo.analytics import input_profiles
from weektwo.learning import challengers, experiments, splits
from weektwo.learning.growth import fit_trees
from weektwo.operators import event_log, sampling
from weektwo.operators.events import EVENT_TYPES
from weektwo.operators.forest import IS_LEAF, NODE_CLASS
from weektwo.operators.inputs import prepare_model_inputs, aggregate_by_inputs
from weektwo.operators.report import build_report
from weektwo.queries.snapshot import MATURE_COHORTS, Snapshot
from weektwo.schemas import EDITION_KEY, INSTALL_KEY, LABEL_COLUMN, PREDICTION_COLUMN
from weektwo.settings import TreeLimits, TrainingConfig
from weektwo.sources.folders import materialize, make_scratch_path

# Train/test cutoff for stored installs: earlier dates are used for training, the rest for testing.
TEST_START = date(2024, 2, 1)
# Train/test cutoff for cohorts built from raw events.
FRESH_TEST_START = date(2024, 4, 1)
SHALLOW_TREE_LIMITS = TreeLimits(max_depth=6)


def _split_at_test_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_by_date(Snapshot(spark, data_dir).prepared(), TEST_START)


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the training history that retraining would use for each stored cohort."""
    return input_profiles.training_windows(Snapshot(spark, data_dir).report())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each cohort and its training history."""
    return input_profiles.feature_drift(Snapshot(spark, data_dir).prepared())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the seven features and the retention label."""
    return input_profiles.feature_correlations(Snapshot(spark, data_dir).prepared())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of features with wide value ranges, for retained and churned players."""
    return input_profiles.feature_quantiles(Snapshot(spark, data_dir).prepared())


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold per feature that best separates retained from churned players."""
    return splits.best_split_per_feature(
        Snapshot(spark, data_dir).prepared(), EDITION_KEY
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of stored installs into training and holdout sets."""
    installs_df = sampling.labelled_installs(Snapshot(spark, data_dir).prepared())
    return sampling.split_train_test(installs_df)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stored installs to five folds, stratified by edition and label."""
    installs_df = sampling.labelled_installs(Snapshot(spark, data_dir).prepared())
    return sampling.assign_stratified_folds(installs_df, [*EDITION_KEY, LABEL_COLUMN])


def exact_tree_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of an exact tree fit on all stored players. Node k has children 2k, 2k + 1."""
    train_df = Snapshot(spark, data_dir).prepared().selectExpr("*", "0L AS model_id")
    return fit_trees(
        aggregate_by_inputs(train_df, ["model_id"]), SHALLOW_TREE_LIMITS
    ).nodes.selectExpr(
        "node_no + 1 AS node_no",
        "length(bin(node_no + 1)) - 1 AS depth",
        f"IF({IS_LEAF}, NULL, feature) AS feature",
        f"IF({IS_LEAF}, NULL, threshold) AS threshold",
        "n_churned + n_retained AS n_rows",
        "n_retained",
        f"{NODE_CLASS} AS node_class",
    )


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree with depth and leaf limits, and score the training and test sets."""
    scored_df = experiments.fit_and_score(
        _split_at_test_start(spark, data_dir), TreeLimits(8, 80)
    )
    return scored_df.select(
        *INSTALL_KEY,
        "is_train",
        LABEL_COLUMN,
        "leaf_no",
        "probability",
        PREDICTION_COLUMN,
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all combinations of depth and leaf limits, scored by ROC AUC."""
    cv_results_df = experiments.cross_validate(Snapshot(spark, data_dir).prepared())
    return cv_results_df.drop("min_split_permille")


def custom_grid_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a wider grid with minimum split sizes, using F1 and folds grouped by user."""
    config = TrainingConfig(
        scoring="f1",
        min_split_permilles=tuple(range(1, 20, 2)),
        fold_by="user_id",
        tie_tolerance=1e-9,
    )
    return experiments.cross_validate(
        Snapshot(spark, data_dir).prepared(), config
    ).drop("n_rows")


def top_candidates_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five most accurate candidates for overfitting on an out-of-time holdout set."""
    split_df = _split_at_test_start(spark, data_dir)
    return experiments.top_candidates_holdout(
        split_df, TrainingConfig(scoring="accuracy")
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a tree every two weeks on the labels available then, and test on the next period."""
    start_dates = [date(2024, 1, 5) + timedelta(weeks=2 * i) for i in range(4)]
    return experiments.walk_forward_validate(
        Snapshot(spark, data_dir).prepared(), start_dates, 14, SHALLOW_TREE_LIMITS
    )


def own_versus_pooled_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-edition trees with a single tree pooled across all apps and languages."""
    return experiments.compare_edition_and_pooled_models(
        _split_at_test_start(spark, data_dir), SHALLOW_TREE_LIMITS
    )


def early_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict second-week retention from the first three days of raw events."""
    scored_df = experiments.early_churn_model(
        Snapshot(spark, data_dir).tables,
        MATURE_COHORTS,
        observed_days=3,
        test_start=FRESH_TEST_START,
        limits=SHALLOW_TREE_LIMITS,
    )
    return scored_df.select(
        *INSTALL_KEY,
        "load_days",
        LABEL_COLUMN,
        "is_train",
        "probability",
        PREDICTION_COLUMN,
    )


def candidate_feature_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether adding each event type's first-week count improves the model."""
    snapshot = Snapshot(spark, data_dir)
    counts_df = event_log.count_events_by_type(
        event_log.build_observation_log(*snapshot.activity(MATURE_COHORTS))
    )
    report_df = materialize(
        build_report(snapshot.tables, MATURE_COHORTS).join(counts_df, INSTALL_KEY),
        "trial",
    )
    split_df = sampling.split_by_date(prepare_model_inputs(report_df), FRESH_TEST_START)
    return experiments.evaluate_candidate_features(
        split_df, EVENT_TYPES, SHALLOW_TREE_LIMITS
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression as the baseline for the tree models, and score the test set."""
    split_df = _split_at_test_start(spark, data_dir)
    model = challengers.LogisticChallenger.fit(split_df.filter("side = 'train'"))
    scored_df = challengers.predict(model, split_df.filter("side = 'test'"))
    return scored_df.select(*INSTALL_KEY, LABEL_COLUMN, "probability")


def ensemble_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a tree ensemble, and score the test set."""
    split_df = _split_at_test_start(spark, data_dir)
    model = challengers.ForestChallenger.fit(
        split_df.filter("side = 'train'"), make_scratch_path(spark, "ensemble")
    )
    scored_df = challengers.predict(model, split_df.filter("side = 'test'"))
    return scored_df.select(
        *INSTALL_KEY, LABEL_COLUMN, "probability", PREDICTION_COLUMN
    )
