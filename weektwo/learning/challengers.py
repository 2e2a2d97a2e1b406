"""MLlib challenger models for benchmarking the decision tree on the same features.

Both are fitted on deduplicated examples weighted by row count. This optimizes the same objective
as fitting on every row, while each of the many training passes reads far less data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.schemas import FEATURE_COLUMNS, LABEL_COLUMN, PREDICTION_COLUMN
from weektwo.sources.folders import materialized

_EXAMPLES_PER_TASK = 100_000
_COLUMN_PARAMS = {"labelCol": LABEL_COLUMN, "weightCol": "weight"}
_RAW_FEATURES = [f"double({name})" for name in FEATURE_COLUMNS]
# Log scaling keeps very large coin balances from dominating a linear model.
_LOG_SCALED_FEATURES = [
    f"signum({feature}) * log1p(abs({feature}))" for feature in _RAW_FEATURES
]


def assemble_features(
    prepared: DataFrame, feature_exprs: Sequence[str] = _RAW_FEATURES
) -> DataFrame:
    """Assemble the seven features into the `features` vector column that MLlib expects."""
    return prepared.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )


@dataclass(frozen=True)
class LogisticChallenger:
    """Logistic regression on features scaled as sign(x) ln(1 + |x|)."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, train: DataFrame, penalty: float = 0.005) -> LogisticChallenger | None:
        """Minimize mean log loss plus an L2 `penalty`; return None unless both classes occur."""
        estimator = LogisticRegression(
            **_COLUMN_PARAMS,
            regParam=2 * penalty,
            standardization=False,
            tol=1e-12,
            maxIter=500,
        )
        with _weighted_examples(train) as examples:
            if examples is None:
                return None
            model = estimator.fit(assemble_features(examples, _LOG_SCALED_FEATURES))
            initial_fit = cls(
                model.intercept, tuple(model.coefficients.toArray().tolist())
            )
            return initial_fit._refined(examples, penalty)

    def score(self, prepared: DataFrame) -> DataFrame:
        """Add the predicted retention probability as `probability`."""
        terms = (
            F.expr(feature) * weight
            for feature, weight in zip(_LOG_SCALED_FEATURES, self.weights)
        )
        margin: Column = sum(terms, F.lit(self.intercept))
        return prepared.withColumn("probability", 1 / (1 + F.exp(-margin)))

    def _refined(self, examples: DataFrame, penalty: float) -> LogisticChallenger:
        """Take one Newton step from MLlib's approximate solution to converge on the optimum."""
        features = ["1", *_LOG_SCALED_FEATURES]

        def weighted_means_expr(factor: str) -> str:
            return f"array({', '.join(f'sum(weight * {factor} * {x}) / sum(weight)' for x in features)})"

        moments = [weighted_means_expr(f"(probability - {LABEL_COLUMN})")]
        moments += [
            weighted_means_expr(f"probability * (1 - probability) * {x}")
            for x in features
        ]
        gradient, *hessian = self.score(examples).selectExpr(moments).first()
        coefficients = np.array([self.intercept, *self.weights])
        ridge = np.diag([0.0] + [2 * penalty] * len(FEATURE_COLUMNS))
        step = np.linalg.solve(ridge + hessian, ridge @ coefficients + gradient)
        intercept, *weights = (coefficients - step).tolist()
        return LogisticChallenger(intercept, tuple(weights))


@dataclass(frozen=True)
class ForestChallenger:
    """A saved random forest whose trees differ through per-split feature subsampling."""

    model: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        path: str,
        n_trees: int = 30,
        max_depth: int = 6,
        seed: int = 42,
    ) -> ForestChallenger | None:
        """Fit, save to a new directory and reload the model; return None unless both classes occur.

        Bootstrapping is disabled because one weighted example can represent a large share of rows.
        """
        estimator = RandomForestClassifier(
            **_COLUMN_PARAMS,
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="sqrt",
            minWeightFractionPerNode=0.002,
            bootstrap=False,
            seed=seed,
        )
        with _weighted_examples(train) as examples:
            if examples is None:
                return None
            estimator.fit(assemble_features(examples)).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> ForestChallenger:
        return cls(RandomForestClassificationModel.load(path))

    def score(self, prepared: DataFrame) -> DataFrame:
        """Add the predicted retention probability as `probability`."""
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        return self.model.transform(assemble_features(prepared)).select(
            *prepared.columns, probability
        )


def predict(
    model: LogisticChallenger | ForestChallenger | None, prepared: DataFrame
) -> DataFrame:
    """Add `probability` and the predicted class; return an empty DataFrame if `model` is None."""
    if model is None:
        scored = prepared.filter("false").selectExpr("*", "double(NULL) AS probability")
    else:
        scored = model.score(prepared)
    return scored.selectExpr("*", f"int(probability > 0.5) AS {PREDICTION_COLUMN}")


@contextmanager
def _weighted_examples(train: DataFrame) -> Iterator[DataFrame | None]:
    """Yield distinct examples with their row count as `weight`, or None if a class is missing."""
    example_columns = [*FEATURE_COLUMNS, LABEL_COLUMN]
    with materialized(
        train.groupBy(example_columns).agg(F.count("*").alias("weight"))
    ) as examples:
        class_counts = [
            count for _, count in examples.groupBy(LABEL_COLUMN).count().collect()
        ]
        # MLlib samples by position, so reproducible fits need fixed partitioning and row order.
        n_partitions = sum(class_counts) // _EXAMPLES_PER_TASK + 1
        partitioned = examples.repartition(
            n_partitions, *example_columns
        ).sortWithinPartitions(example_columns)
        yield partitioned if len(class_counts) == 2 else None
