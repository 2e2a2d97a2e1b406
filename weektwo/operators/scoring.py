"""Score report rows with the saved models for their app and language."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weektwo.operators.forest import Forest
from weektwo.operators.inputs import DEFAULTS, encode, is_usable, prepare_model_inputs
from weektwo.schemas import EDITION_KEY, PREDICTION_COLUMN
from weektwo.settings import DEPTH_LIMIT, CohortScope, TrainingConfig


@dataclass(frozen=True)
class Models:
    """Saved models: a catalog with one row per model, and their trees."""

    catalog: DataFrame
    forest: Forest

    @classmethod
    def load(cls, catalog: DataFrame, nodes: DataFrame) -> Models:
        """Load models, computing the row count that controls broadcasting and the traversal depth."""
        combined = nodes.selectExpr("0 AS max_depth").union(catalog.select("max_depth"))
        [(n_rows, declared_depth)] = combined.selectExpr(
            "count(*)", "nvl(max(max_depth), 0)"
        ).collect()
        depth = min(max(declared_depth, *TrainingConfig().depths), DEPTH_LIMIT)
        return cls(catalog, Forest(nodes, n_rows, depth))

    @cached_property
    def latest(self) -> Models:
        """The highest model version for each edition, regardless of name, id or date."""
        version_window = Window.partitionBy(EDITION_KEY).orderBy(
            F.desc("model_version")
        )
        ranked = self.catalog.withColumn("_age", F.row_number().over(version_window))
        catalog = ranked.filter("_age = 1").drop("_age")
        return Models(catalog, self.forest.only(catalog))

    def assign(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Join rows to each model of their edition, adding `model_id` and the given catalog columns."""
        models = self.catalog.select(*EDITION_KEY, "model_id", *columns)
        return df.join(self.forest.lookup(models), EDITION_KEY, how)


def score(report: DataFrame, models: Models) -> DataFrame:
    """Prepare and score usable rows with their edition's latest model, dropping rows without one."""
    return models.latest.forest.predict(
        models.latest.assign(prepare_model_inputs(report))
    )


def with_predictions(
    report: DataFrame, models: Models, scope: CohortScope = CohortScope()
) -> DataFrame:
    """Return all report rows, setting `retention_predict` on those in scope that can be scored.

    Each row is scored from its own values, so duplicate installs need no join back and nothing
    is shuffled. Defaults imputed for scoring do not appear in the result.
    """
    assigned = models.latest.assign(report, how="left")
    scoped = assigned.withColumn("model_id", F.when(scope.holds(), F.col("model_id")))
    return with_assigned_predictions(scoped, models.latest.forest).select(
        report.columns
    )


def with_assigned_predictions(df: DataFrame, forest: Forest) -> DataFrame:
    """Like `with_predictions`, for report rows that already have a `model_id` (null to skip scoring)."""
    with_originals = df.selectExpr(
        "*", *(f"{name} AS _stored_{name}" for name in DEFAULTS)
    )
    model_id = F.when(is_usable(), F.col("model_id"))
    scored = forest.predict(encode(with_originals).withColumn("model_id", model_id))
    output_exprs = {name: f"_stored_{name}" for name in DEFAULTS}
    output_exprs["retention_predict"] = (
        f"coalesce({PREDICTION_COLUMN}, retention_predict)"
    )
    return scored.selectExpr(
        *(f"{output_exprs.get(name, name)} AS {name}" for name in df.columns)
    )
