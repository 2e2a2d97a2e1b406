"""Profile the stored model inputs: training set size, distributions, drift and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.operators.inputs import is_usable
from weektwo.operators.quantiles import approx_quantiles
from weektwo.schemas import COHORT_KEY, EDITION_KEY, FEATURE_COLUMNS, LABEL_COLUMN
from weektwo.settings import TrainingConfig

DRIFT_BINS = 10
# Binning expressions for features that are not binned by their raw value.
_DRIFT_SCALES = {
    "level_max": "level_max DIV 5",
    "coin_after": "coin_after DIV 50",
    "enjoy_status_m": "enjoy_status_m + 1",
}
WIDE_INPUTS = ["level_max", "challenge_games", "coin_after"]


def training_windows(
    report: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Compute the size and class balance of each stored cohort's training lookback window."""
    count_aggs = {
        "n_rows": "count(*)",
        "n_usable": F.count_if(is_usable()),
        "n_retained": F.count_if(is_usable() & F.isnotnull("retention_ts")),
        "n_dates": "1",
    }
    history_window = _training_history_window(config)
    history_columns = alias_columns(
        window_start=F.date_sub("install_date", config.lookback_days),
        window_end="date_sub(install_date, 1)",
        model_name=f"concat(date_sub(install_date, 1), '({config.lookback_days})')",
        **{
            name: F.coalesce(F.sum(name).over(history_window), F.lit(0))
            for name in count_aggs
        },
    )
    return (
        report.groupBy(COHORT_KEY)
        .agg(*alias_columns(**count_aggs))
        .select(*COHORT_KEY, *history_columns)
        .withColumn("retained_share", F.try_divide("n_retained", "n_usable"))
    )


def feature_drift(
    model_inputs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between a cohort and its history.

    Bin counts are smoothed by adding 0.5, so that an empty bin does not make the index infinite.
    """
    bins = range(DRIFT_BINS)
    stack_args = ", ".join(
        f"'{x}', int(least(greatest({_DRIFT_SCALES.get(x, x)}, 0), {bins[-1]}))"
        for x in FEATURE_COLUMNS
    )
    count_aggs = {
        "n_rows": "count(*)",
        **{f"own_{b}": f"count_if(bin = {b})" for b in bins},
    }
    history_window = _training_history_window(config, "feature")
    history_sources = {"n_history": "n_rows", **{f"past_{b}": f"own_{b}" for b in bins}}

    def build_psi_term(bin_no: int) -> str:
        p = f"((own_{bin_no} + 0.5D) / (n_rows + {DRIFT_BINS / 2}D))"
        q = f"((past_{bin_no} + 0.5D) / (n_history + {DRIFT_BINS / 2}D))"
        return f"({p} - {q}) * ln({p} / {q})"

    return (
        model_inputs.selectExpr(
            *COHORT_KEY,
            f"stack({len(FEATURE_COLUMNS)}, {stack_args}) AS (feature, bin)",
        )
        .groupBy(*COHORT_KEY, "feature")
        .agg(*alias_columns(**count_aggs))
        .withColumns(
            {
                name: F.sum(source).over(history_window)
                for name, source in history_sources.items()
            }
        )
        .filter("n_history > 0")
        .selectExpr(
            *COHORT_KEY,
            "feature",
            "n_rows",
            "n_history",
            f"{' + '.join(map(build_psi_term, bins))} psi",
        )
    )


def feature_correlations(model_inputs: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the label for each edition."""
    variables = [*FEATURE_COLUMNS, LABEL_COLUMN]
    pairs = list(combinations(variables, 2))
    moments = alias_columns(
        n_rows="count(*)",
        **{f"mean_{x}": f"avg({x})" for x in variables},
        **{
            f"spread_{x}": f"IF(min({x}) < max({x}), stddev_pop({x}), NULL)"
            for x in variables
        },
        **{f"{a}_with_{b}": f"covar_pop({a}, {b})" for a, b in pairs},
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', n_rows, mean_{a}, mean_{b},"
        f" try_divide({a}_with_{b}, spread_{a} * spread_{b})"
        for a, b in pairs
    )
    output_columns = "variable_a, variable_b, n_rows, mean_a, mean_b, correlation"
    return (
        model_inputs.groupBy(EDITION_KEY)
        .agg(*moments)
        .selectExpr(
            *EDITION_KEY, f"stack({len(pairs)}, {stack_args}) AS ({output_columns})"
        )
    )


def feature_quantiles(
    model_inputs: DataFrame, percentiles: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Estimate quantiles of the wide-range features per edition and label, within 0.1% rank error."""
    stack_args = ", ".join(f"'{name}', bigint({name})" for name in WIDE_INPUTS)
    group_keys = [*EDITION_KEY, LABEL_COLUMN, "feature"]
    unpivoted = model_inputs.selectExpr(
        "*", f"stack({len(WIDE_INPUTS)}, {stack_args}) AS (feature, value)"
    )
    quantiles = approx_quantiles(
        unpivoted, group_keys, "value", percentiles, out_of=100, accuracy=1_000
    )
    return quantiles.toDF(*group_keys, "pct", "n_rows", "quantile")


def _training_history_window(config: TrainingConfig, *extra_keys: str) -> WindowSpec:
    """Build a per-edition window over the training lookback period. Expects one row per cohort."""
    date_window = Window.partitionBy(*EDITION_KEY, *extra_keys).orderBy(
        F.unix_date("install_date")
    )
    return date_window.rangeBetween(-config.lookback_days, -1)
