"""Clean and encode report rows into the seven model inputs and the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.functions.dates import format_timestamp
from weektwo.schemas import FEATURE_COLUMNS, LABEL_COLUMN
from weektwo.settings import Windows

# Imputation defaults for missing values, and the only tap that counts as a positive enjoyment answer.
DEFAULTS = {"first_nation": "unknown", "level_max": 0, "coin_after": 200}
ENJOY_YES = "enjoy-yes"


def is_usable() -> Column:
    """Check whether a report row has all inputs that have no default."""
    required_cols = ("load_days", "challenge_gids", "challenge_games")
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def has_purchase_leakage(windows: Windows = Windows()) -> Column:
    """Flag first purchases made after the observation window, which are unknown at prediction time."""
    return F.expr(
        f"(datediff(first_iap_date, install_date) > {windows.observation.last}) IS TRUE"
    )


def drop_incomplete(report: DataFrame) -> DataFrame:
    """Drop rows that are missing a required input."""
    return report.filter(is_usable())


def impute_defaults(report: DataFrame) -> DataFrame:
    """Fill a missing nation, level or balance from `DEFAULTS`."""
    return report.fillna(DEFAULTS)


def encode_enjoy(report: DataFrame) -> DataFrame:
    """Add `enjoy_status_m`: 1 for yes, 0 for any other answer and -1 for no answer."""
    return report.selectExpr(
        "*", f"nvl(int(enjoy_status = '{ENJOY_YES}'), -1) AS enjoy_status_m"
    )


def add_presence_flags(report: DataFrame) -> DataFrame:
    """Add `iap_status_m` (1 if the player made a purchase) and the label (1 if they returned)."""
    return report.selectExpr(
        "*",
        "int(first_iap_date IS NOT NULL) AS iap_status_m",
        f"int(retention_ts IS NOT NULL) AS {LABEL_COLUMN}",
    )


def encode(report: DataFrame) -> DataFrame:
    """Encode the model inputs and label for all report rows, including incomplete ones."""
    return add_presence_flags(encode_enjoy(impute_defaults(report)))


def prepare_model_inputs(report: DataFrame) -> DataFrame:
    """Drop incomplete rows and encode the model inputs and label for training and scoring."""
    return encode(drop_incomplete(report))


def cast_dates_to_string(report: DataFrame) -> DataFrame:
    """Cast the install date and return time to strings, for tools that accept only text or numbers."""
    return report.withColumns(
        {
            "install_date": F.col("install_date").cast("string"),
            "retention_ts": format_timestamp("retention_ts"),
        }
    )


def label_counts() -> list[Column]:
    """Return the `n_rows` and `n_retained` aggregate expressions for labelled rows."""
    return alias_columns(n_rows="count(*)", n_retained=f"count_if({LABEL_COLUMN} = 1)")


def summed_label_counts() -> list[Column]:
    """Return expressions that sum pre-aggregated `n_rows` and `n_retained` counts."""
    return alias_columns(n_rows="sum(n_rows)", n_retained="sum(n_retained)")


def aggregate_by_inputs(
    model_inputs: DataFrame, group_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Compute `n_rows` and `n_retained` for each distinct combination of `group_cols` and inputs.

    A tree cannot distinguish players with identical inputs, so the aggregation is lossless, and
    its row count grows far more slowly than the number of players.
    """
    return model_inputs.groupBy(*group_cols, *FEATURE_COLUMNS).agg(*label_counts())
