"""Storage for published models: a catalog table and a node table, both append-only."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.learning.tree import Tree
from weektwo.operators.forest import Forest
from weektwo.operators.scoring import Models
from weektwo.schemas import (
    CATALOG_SCHEMA,
    EDITION_KEY,
    NODE_SCHEMA,
    TABLE_SCHEMAS,
    conform_to_schema,
)
from weektwo.session import create_small_df
from weektwo.settings import TreeLimits, CohortScope
from weektwo.sources.folders import Folder
from weektwo.sources.run_log import Entry, RunLog


@dataclass(frozen=True)
class FittedModel:
    """A fitted tree and its training metadata, ready to be published."""

    app_name: str
    puzzle_language: str
    model_name: str
    train_end: date
    limits: TreeLimits
    tree: Tree
    record: Entry = field(default_factory=dict)

    def catalog_row(self, model_id: int, version: int) -> SavedModel:
        return SavedModel(
            model_id=model_id,
            app_name=self.app_name,
            puzzle_language=self.puzzle_language,
            model_version=version,
            model_name=self.model_name,
            train_end=self.train_end,
            saved_ts=datetime.now(UTC).replace(tzinfo=None),
            max_depth=self.limits.max_depth,
            max_leaf_nodes=self.limits.max_leaf_nodes,
        )


@dataclass(frozen=True)
class SavedModel:
    """A row in the model catalog."""

    model_id: int
    app_name: str
    puzzle_language: str
    model_version: int
    model_name: str
    train_end: date
    saved_ts: datetime
    max_depth: int
    max_leaf_nodes: int


class ModelStore:
    """A single-writer model store backed by `saved_models.parquet` and `tree_nodes.parquet`.

    The catalog row is written last and commits the model. A failure before then leaves only
    orphaned nodes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def catalog(self) -> DataFrame:
        return self._read("saved_models")

    def models(self) -> Models:
        """Load all published models for scoring."""
        return Models.load(self.catalog(), self._read("tree_nodes"))

    def latest(self, app: str, language: str) -> SavedModel | None:
        """Return the edition's latest model version, or None if it has no models."""
        return self.latest_by_edition(CohortScope(app, language)).get((app, language))

    def latest_by_edition(
        self, scope: CohortScope = CohortScope()
    ) -> dict[tuple[str, str], SavedModel]:
        """Return the latest model version for each (app, language) in scope that has a model."""
        versions_df = self.catalog().filter(
            CohortScope(scope.app, scope.language).holds()
        )
        latest_df = versions_df.groupBy(EDITION_KEY).agg(
            F.max_by(F.struct("*"), "model_version")
        )
        return {row[:2]: SavedModel(**row[2].asDict()) for row in latest_df.collect()}

    def record(self, model_id: int) -> Entry | None:
        """Return a model's training metadata, or None if it was not published by this store."""
        return self._records(model_id).last()

    def store_outlines(self, outlines_df: DataFrame) -> DataFrame:
        """Save human-readable tree outlines, overwriting by model ID, and read the table back."""
        outlines_dir = self.folder.child("outlines.parquet")
        outlines_dir.create()
        writer = outlines_df.repartition("model_id").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(outlines_dir.path, "overwrite", partitionBy="model_id")
        return (
            self.spark.read.schema(outlines_df.schema)
            .parquet(outlines_dir.path)
            .select(outlines_df.columns)
        )

    def forest(self, model_ids: Collection[int | None]) -> Forest:
        """Load only the trees for `model_ids`, regardless of the store's size."""
        model_filter = F.col("model_id").isin(
            [model_id for model_id in model_ids if model_id is not None]
        )
        nodes_df = self._read("tree_nodes").filter(model_filter)
        return Models.load(self.catalog().filter(model_filter), nodes_df).forest

    def add(self, catalog_df: DataFrame, nodes_df: DataFrame) -> None:
        """Import models that already have IDs and versions, such as those from another store."""
        self._append("tree_nodes", nodes_df)
        self._append("saved_models", catalog_df)

    def publish(self, fitted_models: Sequence[FittedModel]) -> list[SavedModel]:
        """Publish each model as its edition's next version after verifying its tree round-trips."""
        if not fitted_models:
            return []
        max_id, versions = self._highest_numbers()
        saved_models, nodes = [], []
        for model_id, model in enumerate(fitted_models, start=max_id + 1):
            edition = (model.app_name, model.puzzle_language)
            versions[edition] = versions.get(edition, 0) + 1
            saved_models.append(model.catalog_row(model_id, versions[edition]))
            nodes += model.tree.records(model_id)

        self._append("tree_nodes", create_small_df(self.spark, nodes, NODE_SCHEMA))
        reloaded_nodes = (
            self._read("tree_nodes").filter(F.col("model_id") > max_id).collect()
        )
        if [node.asDict() for node in sorted(reloaded_nodes)] != nodes:
            raise OSError(
                f"the trees written to {self.folder.path} do not read back as fitted"
            )
        for row, model in zip(saved_models, fitted_models):
            self._records(row.model_id).record(model.record)
        self._append(
            "saved_models",
            create_small_df(self.spark, map(asdict, saved_models), CATALOG_SCHEMA),
        )
        return saved_models

    def _highest_numbers(self) -> tuple[int, dict[tuple[str, str], int]]:
        """Return the max model ID, including uncommitted models, and the max version per edition."""
        node_model_ids_df = self._read("tree_nodes").select("model_id")
        editions = (
            self.catalog()
            .unionByName(node_model_ids_df, allowMissingColumns=True)
            .groupBy("app_name", "puzzle_language")
            .agg(F.max("model_id").alias("id"), F.max("model_version").alias("version"))
            .collect()
        )
        versions = {
            (row.app_name, row.puzzle_language): row.version for row in editions
        }
        return max((row.id for row in editions), default=0), versions

    def _records(self, model_id: int) -> RunLog:
        return RunLog(self.spark, f"{self.folder.path}/records/{model_id}")

    def _read(self, table_name: str) -> DataFrame:
        table_dir = self.folder.child(f"{table_name}.parquet")
        schema = TABLE_SCHEMAS[table_name]
        if not table_dir.exists():
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(table_dir.path)

    def _append(self, table_name: str, df: DataFrame) -> None:
        conformed_df = conform_to_schema(
            df, TABLE_SCHEMAS[table_name], table_name
        ).hint("rebalance")
        conformed_df.write.parquet(
            self.folder.child(f"{table_name}.parquet").path, "append"
        )
