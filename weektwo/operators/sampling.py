"""Deterministic holdout splits and cross-validation folds, based on a hash of the install key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.operators.ordering import running_totals
from weektwo.schemas import FEATURE_COLUMNS, INSTALL_KEY, LABEL_COLUMN
from weektwo.settings import TrainingConfig

# Each stratum is split into 4,096 blocks by the top bits of the hash.
_BLOCK_BITS = 12


def _draw(purpose: str, seed: int) -> Column:
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *INSTALL_KEY)


def _block(config: TrainingConfig) -> Column:
    return F.shiftright(_draw("folds", config.seed), 64 - _BLOCK_BITS)


def labelled_installs(model_inputs: DataFrame) -> DataFrame:
    """Return one row per install, labelled as retained if any of its rows is."""
    return model_inputs.groupBy(INSTALL_KEY).agg(
        F.max(LABEL_COLUMN).alias(LABEL_COLUMN)
    )


def split_train_test(
    df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Add `side` (`train` or `test`) from a hash of only the seed and the install key."""
    uniform = F.shiftrightunsigned(_draw("holdout", config.seed), 11) / 2**53
    return df.withColumn(
        "side", F.when(uniform < config.test_share, "test").otherwise("train")
    )


def assign_stratified_folds(
    installs: DataFrame,
    strata: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Add `stratum_size` and `fold` to distinct installs.

    Folds are assigned round-robin in hash order, so fold sizes within a stratum differ by at most
    one and the result is independent of row order and file layout.
    """
    hashed = installs.withColumns(
        {"_draw": _draw("folds", config.seed), "_n": F.lit(1)}
    )
    ranked = running_totals(
        hashed, strata, ["_draw", *INSTALL_KEY], ["_n"], _block(config)
    )
    return ranked.selectExpr(
        *installs.columns,
        "_n_total AS stratum_size",
        f"int(_n_before % {config.folds}) AS fold",
    )


def aggregate_by_fold(
    model_inputs: DataFrame, group_by: Sequence[str], config: TrainingConfig
) -> DataFrame:
    """Like `aggregate_by_inputs`, but also split each group evenly by `fold`, stratified by label.

    Rows with identical features in a block are counted first and the counts divided among the
    folds, so that large numbers of duplicates never have to be sorted.
    """
    num_folds = config.folds
    strata = [*group_by, LABEL_COLUMN]
    block_counts = (
        model_inputs.groupBy(*strata, *FEATURE_COLUMNS, _block(config).alias("block"))
        .agg(F.count("*").alias("n"))
        .withColumn("_draw", F.xxhash64("block", *FEATURE_COLUMNS))
    )
    rows_in_fold = f"(n - turn + {num_folds - 1}) DIV {num_folds}"
    return (
        running_totals(
            block_counts,
            strata,
            ["block", "_draw", *FEATURE_COLUMNS],
            ["n"],
            F.col("block"),
        )
        .withColumn("turn", F.expr(f"explode(sequence(0, least(n, {num_folds}) - 1))"))
        .groupBy(
            *group_by,
            F.expr(f"int((n_before + turn) % {num_folds}) AS fold"),
            *FEATURE_COLUMNS,
        )
        .agg(
            *alias_columns(
                n_rows=f"sum({rows_in_fold})",
                n_retained=f"sum({LABEL_COLUMN} * ({rows_in_fold}))",
            )
        )
    )


def split_by_date(df: DataFrame, test_start: date) -> DataFrame:
    """Add `side`: `train` for installs before `test_start`, otherwise `test`."""
    split = F.when(F.col("install_date") < test_start, "train").otherwise("test")
    return df.withColumn("side", split)
