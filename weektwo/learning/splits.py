"""Find the exact best Gini splits by evaluating every threshold of every feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.functions.scores import impurity
from weektwo.operators.inputs import summed_label_counts, aggregate_by_inputs
from weektwo.operators.ordering import running_totals
from weektwo.schemas import FEATURE_COLUMNS

# Splits whose mean impurities are within this tolerance are treated as tied.
GINI_TOLERANCE = 1e-12
# Features are integers, so a block of this width contains at most this many distinct values.
BLOCK_WIDTH = 2**20


def value_counts(
    examples_df: DataFrame,
    group_cols: Sequence[str],
    inputs: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Aggregate label counts by group, `input_no` and `value`."""
    explode_expr = (
        f"posexplode(array({', '.join(f'double({name})' for name in inputs)}))"
    )
    values_df = examples_df.selectExpr(
        *group_cols, "n_rows", "n_retained", f"{explode_expr} AS (input_no, value)"
    )
    return values_df.groupBy(*group_cols, "input_no", "value").agg(
        *summed_label_counts()
    )


def best_cuts(
    examples_df: DataFrame,
    group_cols: Sequence[str],
    in_blocks: bool,
    inputs: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Return the splits tied for the lowest `gini` per feature and group of aggregated examples.

    With `in_blocks`, each feature's values are partitioned across many tasks, at the cost of two
    extra shuffles of the counts.
    """
    partition_cols = [*group_cols, "input_no"]
    block = F.expr(f"floor(value / {BLOCK_WIDTH})")
    cumulative_df = running_totals(
        value_counts(examples_df, group_cols, inputs),
        partition_cols,
        ["value"],
        ["n_rows", "n_retained"],
        block if in_blocks else None,
    )
    midpoint = "(value_before + value) / 2"
    split_cols = alias_columns(
        block=block,
        threshold=f"IF({midpoint} < value, {midpoint}, value_before)",
        n_left="n_rows_before",
        retained_left="n_retained_before",
        n_right="n_rows_total - n_rows_before",
        retained_right="n_retained_total - n_retained_before",
    )
    total_impurity = impurity("n_left", "retained_left") + impurity(
        "n_right", "retained_right"
    )
    splits_df = (
        cumulative_df.filter("value_before IS NOT NULL")
        .select(*partition_cols, *split_cols)
        .withColumn("gini", total_impurity / F.expr("n_left + n_right"))
    )
    if in_blocks:
        splits_df = _min_impurity_cuts(splits_df, [*partition_cols, "block"])
    return _min_impurity_cuts(splits_df, partition_cols)


def _min_impurity_cuts(
    splits_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    # Exact impurity ties go to the lowest threshold, which also has the smallest left-side counts.
    tie_break_aggs = alias_columns(
        threshold="min(threshold)",
        n_left="min(n_left)",
        retained_left="min(retained_left)",
        n_right="max(n_right)",
        retained_right="max(retained_right)",
    )
    return (
        splits_df.selectExpr(
            "*", f"min(gini) OVER (PARTITION BY {', '.join(partition_cols)}) AS least"
        )
        .filter(f"gini <= least + {GINI_TOLERANCE}")
        .groupBy(*partition_cols, "gini")
        .agg(*tie_break_aggs)
    )


def best_split_per_feature(
    prepared_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the lowest-impurity split for each non-constant feature in each group."""
    split_struct = (
        "struct(threshold, gini, n_left, retained_left, n_right, retained_right)"
    )
    return (
        best_cuts(
            aggregate_by_inputs(prepared_df, group_cols), group_cols, in_blocks=True
        )
        .groupBy(*group_cols, "input_no")
        .agg(F.expr(f"min({split_struct}) AS cut"))
        .select(
            *group_cols,
            F.lit(FEATURE_COLUMNS)[F.col("input_no")].alias("feature"),
            "cut.*",
        )
    )
