"""Decision tree explainability: decision rules, feature importance and feature contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns, total
from weektwo.functions.scores import impurity
from weektwo.operators.forest import IS_LEAF, Forest
from weektwo.operators.inputs import (
    label_counts,
    prepare_model_inputs,
    aggregate_by_inputs,
)
from weektwo.operators.scoring import Models, score
from weektwo.schemas import EDITION_KEY, FEATURE_COLUMNS, INSTALL_KEY

NODE_KEY = ["model_id", "node_no"]


def count_rows_per_node(report: DataFrame, models: Models) -> DataFrame:
    """Return every node of the latest trees with its `path` and counts of report rows reaching it."""
    return _count_along_paths(score(report, models), models.latest.forest)


def _count_along_paths(scored: DataFrame, forest: Forest) -> DataFrame:
    """Return every node with its `path` and counts of the scored rows that reach it.

    `n_rows` and `n_retained` count those rows; `n_left` and `retained_left` count the ones sent to
    the left child. Rows are aggregated once per leaf, and the counts are rolled up to its ancestors.
    """
    grouped_by_leaf = scored.groupBy("model_id", F.col("leaf_no").alias("node_no"))
    paths = forest.paths()
    path_nodes = """array_append(
        transform(path, step -> struct(step.node_no AS stop_no, step.went_left AS went_left)),
        struct(node_no AS stop_no, boolean(NULL) AS went_left))"""
    node_aggs = alias_columns(
        node=F.first(
            F.when(F.isnull("went_left"), F.struct(*paths.columns)), ignorenulls=True
        ),
        n_rows=total("n_rows"),
        n_retained=total("n_retained"),
        n_left=total("n_rows", F.col("went_left")),
        retained_left=total("n_retained", F.col("went_left")),
    )
    return (
        paths.join(grouped_by_leaf.agg(*label_counts()), NODE_KEY, "left")
        .selectExpr("*", f"inline({path_nodes})")
        .groupBy("model_id", "stop_no")
        .agg(*node_aggs)
        .select("node.*", "n_rows", "n_retained", "n_left", "retained_left")
    )


def tree_segments(report: DataFrame, models: Models) -> DataFrame:
    """Describe each node of the latest trees as a player segment: rule, size and Gini impurity."""
    condition = "format_string('%s %s %.1f', s.feature, IF(s.went_left, '<=', '>'), s.threshold)"
    segment_columns = alias_columns(
        depth="size(path)",
        is_leaf=IS_LEAF,
        rule=f"array_join(transform(path, s -> {condition}), ' and ')",
        n_rows="n_rows",
        n_retained="n_retained",
        gini=F.try_divide(impurity("n_rows", "n_retained"), "n_rows"),
        node_class="node_class",
    )
    return count_rows_per_node(report, models).select(*NODE_KEY, *segment_columns)


def tree_outlines(report: DataFrame, models: Models) -> DataFrame:
    """List each version's simplified rules depth-first, with retention on post-training installs."""
    holdout = models.assign(prepare_model_inputs(report), "train_end").filter(
        "install_date > train_end"
    )

    def format_bound(feature: str, went_left: bool) -> str:
        array_func, operator = ("array_min", "<=") if went_left else ("array_max", ">")
        splits = (
            f"filter(path, s -> s.feature = '{feature}' AND s.went_left = {went_left})"
        )
        threshold = f"{array_func}({splits}.threshold)"
        return f"nvl2({threshold}, format_string('{feature} {operator} %.1f', {threshold}), NULL)"

    bounds = ", ".join(
        format_bound(name, went_left)
        for name in FEATURE_COLUMNS
        for went_left in (False, True)
    )
    preorder_key = F.expr("transform(path, step -> NOT step.went_left)")
    outline_columns = alias_columns(
        line_no=F.row_number().over(
            Window.partitionBy("model_id").orderBy(preorder_key)
        ),
        depth="size(path)",
        is_leaf=IS_LEAF,
        rule=f"concat_ws(' and ', {bounds})",
        n_samples="n_samples",
        probability="probability",
        node_class="node_class",
        gini="2 * probability * (1 - probability)",
        n_later="n_rows",
        later_share="try_divide(n_retained, n_rows)",
    )
    return (
        _count_along_paths(models.forest.predict(holdout), models.forest)
        .join(
            models.forest.nodes.selectExpr(
                *NODE_KEY, "n_churned + n_retained AS n_samples"
            ),
            NODE_KEY,
        )
        .join(models.forest.lookup(models.catalog), "model_id")
        .select(
            *NODE_KEY, *EDITION_KEY, "model_version", "model_name", *outline_columns
        )
    )


def feature_importance(report: DataFrame, models: Models) -> DataFrame:
    """Compute each feature's impurity decrease on the report rows and its share of the model total."""
    # Equal to the node's impurity minus its children's, but exactly 0 for an uninformative split.
    gain = """try_divide(
        2 * pow(double(retained_left) * n_rows - double(n_retained) * n_left, 2),
        double(n_rows) * n_left * (n_rows - n_left))"""
    is_split_feature = F.col("feature") == F.col("input")
    total_gain = F.sum("gain").over(Window.partitionBy("model_id"))
    return (
        count_rows_per_node(report, models)
        .withColumn("input", F.explode(F.lit(FEATURE_COLUMNS)))
        .groupBy("model_id", "input")
        .agg(
            *alias_columns(
                n_splits=F.count_if(is_split_feature),
                gain=total(F.expr(gain), is_split_feature),
            )
        )
        .withColumnRenamed("input", "feature")
        .withColumn("importance", F.try_divide("gain", total_gain))
    )


def prediction_reasons(report: DataFrame, models: Models) -> DataFrame:
    """Decompose each row's probability into the root probability plus per-feature contributions.

    Contributions depend only on the leaf, so they are computed once per leaf and joined to the rows.
    """

    def build_contribution(feature: str) -> str:
        deltas = f"transform(path, (s, i) -> IF(s.feature = '{feature}', stops[i + 1] - stops[i], 0))"
        return f"aggregate({deltas}, 0D, (sum, change) -> sum + change)"

    contributions = {
        "base_probability": "stops[0]",
        **{f"by_{x}": build_contribution(x) for x in FEATURE_COLUMNS},
    }
    leaf_contributions = (
        _leaves(models)
        .selectExpr("*", "array_append(path.probability, probability) AS stops")
        .select("model_id", *alias_columns(leaf_no="node_no", **contributions))
    )
    leaf_contributions = models.latest.forest.lookup(leaf_contributions)
    explained = score(report, models).join(leaf_contributions, ["model_id", "leaf_no"])
    return explained.select(*INSTALL_KEY, *contributions, "probability")


def permutation_importance(report: DataFrame, models: Models) -> DataFrame:
    """Compute each latest model's expected accuracy when one feature is permuted across its rows.

    The expectation is exact. A leaf defines one interval per feature. A row within the intervals
    of all other features reaches that leaf with the probability that a random row is within the
    permuted feature's interval. Joining distinct feature vectors to their tree's leaves therefore
    replaces random sampling.
    """

    def get_thresholds(feature: str, went_left: str) -> str:
        return f"filter(path, s -> s.feature = '{feature}' AND s.went_left = {went_left}).threshold"

    leaf_bounds = _leaves(models).selectExpr(
        *NODE_KEY,
        "node_class",
        *(
            f"nvl(array_max({get_thresholds(x, 'false')}), double('-inf')) AS above_{x}"
            for x in FEATURE_COLUMNS
        ),
        *(
            f"nvl(array_min({get_thresholds(x, 'true')}), double('inf')) AS up_to_{x}"
            for x in FEATURE_COLUMNS
        ),
    )
    examples = aggregate_by_inputs(
        models.latest.assign(prepare_model_inputs(report)), ["model_id"]
    )
    bound_checks = examples.join(
        models.latest.forest.lookup(leaf_bounds), "model_id"
    ).selectExpr(
        *NODE_KEY,
        "n_rows",
        "IF(node_class = 1, n_retained, n_rows - n_retained) AS n_right",
        *(
            f"int({x} <= above_{x} OR {x} > up_to_{x}) AS misses_{x}"
            for x in FEATURE_COLUMNS
        ),
        f"{' + '.join(f'misses_{x}' for x in FEATURE_COLUMNS)} AS misses",
    )
    leaf_stats = bound_checks.groupBy(NODE_KEY).agg(
        *alias_columns(n_rows="sum(n_rows)", n_right="sum(IF(misses = 0, n_right, 0))"),
        *(
            F.expr(f"sum(IF(misses_{x} = 0, n_rows, 0)) / sum(n_rows) AS fits_{x}")
            for x in FEATURE_COLUMNS
        ),
        *(
            F.expr(f"sum(IF(misses = misses_{x}, n_right, 0)) AS right_but_{x}")
            for x in FEATURE_COLUMNS
        ),
    )
    stack_args = ", ".join(f"'{x}', fits_{x} * right_but_{x}" for x in FEATURE_COLUMNS)
    # Sum in sorted order so the floating-point result is deterministic across runs.
    expected_correct = (
        "aggregate(sort_array(collect_list(n_expected)), 0D, (sum, n) -> sum + n)"
    )
    accuracies = alias_columns(
        accuracy="sum(n_right) / n_rows",
        shuffled_accuracy=f"{expected_correct} / n_rows",
    )
    return (
        leaf_stats.selectExpr(
            "*", f"stack({len(FEATURE_COLUMNS)}, {stack_args}) AS (feature, n_expected)"
        )
        .groupBy("model_id", "feature", "n_rows")
        .agg(*accuracies)
    )


def _leaves(models: Models) -> DataFrame:
    return models.latest.forest.paths().filter(IS_LEAF)
