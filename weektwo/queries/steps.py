"""Intermediate results of the daily job, exposed as standalone queries for debugging."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.learning import challengers
from weektwo.operators import (
    event_log,
    events,
    inputs,
    joins,
    metrics,
    ordering,
    report,
)
from weektwo.plans import retraining
from weektwo.queries.snapshot import APP, FIRST_DATE, LANGUAGE, YESTERDAY, Snapshot
from weektwo.schemas import (
    EDITION_KEY,
    FEATURE_COLUMNS,
    INSTALL_KEY,
    LABEL_COLUMN,
    PLAYER_KEY,
)
from weektwo.settings import CohortScope, Windows
from weektwo.sources.folders import materialize

_RETURN_COLUMNS = [*PLAYER_KEY, "ts", "source", "is_counted"]


def _load_counted_events(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return events.filter_counted_events(
        Snapshot(spark, data_dir).events(table_name)
    ).select(events.EVENT_COLUMNS)


def _load_install_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return_events_df, installs_df = Snapshot(spark, data_dir).activity()
    return report.install_days(
        report.build_event_facts(return_events_df), installs_df, Windows().both
    )


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible installs for all cohorts."""
    return Snapshot(spark, data_dir).installs()


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return main-game plays in the common event schema."""
    return _load_counted_events(spark, data_dir, "play_levels")


def challenge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return challenge plays, falling back to the challenge level when the level is missing."""
    return _load_counted_events(spark, data_dir, "challenge_play_levels")


def coin_gain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin gain events with the resulting balance."""
    return _load_counted_events(spark, data_dir, "coin_gains")


def coin_cost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin spend events with the resulting balance."""
    return _load_counted_events(spark, data_dir, "coin_costs")


def hint_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage events for standard hints."""
    return _load_counted_events(spark, data_dir, "item_use").filter(
        "type = 'item_use_hint'"
    )


def video_hint_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage events for hints earned by watching a video."""
    return _load_counted_events(spark, data_dir, "item_use").filter(
        "type = 'item_use_videohint'"
    )


def reward_video_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for rewarded videos watched for coins or hints."""
    return _load_counted_events(spark, data_dir, "reward_videos")


def enjoy_tap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses to the prompt asking whether the player enjoys the game."""
    return _load_counted_events(spark, data_dir, "sys_new_taps")


def return_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all events that qualify as a player returning."""
    return Snapshot(spark, data_dir).returns().select(_RETURN_COLUMNS)


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events needed to build all cohorts that have raw events."""
    return_events_df, _ = Snapshot(spark, data_dir).activity(
        CohortScope(start=FIRST_DATE, end=YESTERDAY)
    )
    return return_events_df.select(_RETURN_COLUMNS)


def observation_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join installs to their first-week counted events, keeping duplicate deliveries."""
    observations_df = joins.observation_join(*Snapshot(spark, data_dir).activity())
    return observations_df.select(*INSTALL_KEY, "day_no", "ts", "type")


def outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join installs to their second-week return events, keeping duplicate deliveries."""
    outcomes_df = joins.outcome_join(*Snapshot(spark, data_dir).activity())
    return outcomes_df.select(*INSTALL_KEY, "day_no", "ts", "source")


def max_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new player's highest main-game level in the first week."""
    return user_features(spark, data_dir).select(*INSTALL_KEY, "level_max")


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each new player's active days in the first week."""
    return user_features(spark, data_dir).select(*INSTALL_KEY, "load_days")


def challenge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each new player's distinct challenges and challenge plays in the first week."""
    return user_features(spark, data_dir).select(
        *INSTALL_KEY, "challenge_gids", "challenge_games"
    )


def last_known_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new player's balance and enjoyment response at the end of the first week."""
    state_columns = ["coin_after", "enjoy_status", "first_iap_date"]
    return user_features(spark, data_dir).select(*INSTALL_KEY, *state_columns)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new player's first-week features, without the label."""
    return event_log.user_features(_load_install_days(spark, data_dir))


def first_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each install's earliest second-week return, regardless of first-week activity."""
    activity = Snapshot(spark, data_dir).activity()
    return event_log.first_return(event_log.first_return_by_source(*activity))


def attach_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from the individual steps, for comparison with the single-pass build."""
    install_days_df = materialize(_load_install_days(spark, data_dir), "install-days")
    return event_log.attach_retention(
        event_log.user_features(install_days_df), install_days_df
    )


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report in its standard sort order."""
    return ordering.sort_report(Snapshot(spark, data_dir).report())


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows used to train a model for the first cohort with raw events."""
    cohorts = [retraining.Cohort(APP, LANGUAGE, FIRST_DATE)]
    return retraining.select_training_history(
        Snapshot(spark, data_dir).report(), cohorts
    ).drop("study")


def impute_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report with defaults imputed for a missing nation, level or balance."""
    return inputs.impute_defaults(Snapshot(spark, data_dir).report())


def encode_enjoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report with the enjoyment response numerically encoded."""
    return inputs.encode_enjoy(Snapshot(spark, data_dir).report())


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report with the purchase flag and retention label added."""
    return inputs.add_presence_flags(Snapshot(spark, data_dir).report())


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report with the install date and retention timestamp cast to strings."""
    return inputs.cast_dates_to_string(Snapshot(spark, data_dir).report())


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows where all three count columns are non-null."""
    return inputs.drop_incomplete(Snapshot(spark, data_dir).report())


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row's MLlib feature vector, expanded to one column per feature."""
    vectors_df = challengers.assemble_features(Snapshot(spark, data_dir).prepared())
    arrays_df = vectors_df.withColumn("features", vector_to_array(F.col("features")))
    feature_exprs = (
        f"features[{index}] AS {name}" for index, name in enumerate(FEATURE_COLUMNS)
    )
    return arrays_df.selectExpr(*INSTALL_KEY, *feature_exprs, LABEL_COLUMN)


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog row for each edition's latest model."""
    return Snapshot(spark, data_dir).models().latest.catalog


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edition's accuracy and false omission rate over all its stored rows."""
    confusion_df = (
        Snapshot(spark, data_dir)
        .scored()
        .groupBy(EDITION_KEY)
        .agg(*metrics.confusion_counts())
    )
    return metrics.with_prediction_metrics(confusion_df)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest model passes the quality gate on each stored cohort."""
    return metrics.gate_cohorts(Snapshot(spark, data_dir).scored())


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players by stored prediction."""
    return metrics.prediction_counts(Snapshot(spark, data_dir).report())
