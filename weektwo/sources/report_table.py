"""The report table, with one row per observed install. It is both job output and training data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce
from hashlib import md5
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.schemas import (
    EDITION_KEY,
    INSTALL_KEY,
    PREDICTION_COLUMN,
    REPORT_SCHEMA,
    STRING,
    conform_to_schema,
    build_schema,
)
from weektwo.settings import CohortScope
from weektwo.sources.partitioned import (
    Transform,
    PartitionedTable,
    SubpartitionSpec,
    WriteResult,
)
from weektwo.sources.run_log import RunLog

# App and language are free text, so partition values use the sanitized names plus a hash of both.
_UNSAFE = "[^A-Za-z0-9_]"
_NAME_CHARS = 32
_HASH_CHARS = 16
_ALL_EDITIONS = "all"


def _build_edition_partition_value(app: str, language: str) -> str:
    digest = md5((md5(app.encode()).hexdigest() + language).encode()).hexdigest()
    sanitized_names = (
        re.sub(_UNSAFE, "", name)[:_NAME_CHARS] for name in (app, language)
    )
    return "-".join([*sanitized_names, digest[:_HASH_CHARS]])


def _build_edition_subpartition_spec(start_date: date) -> SubpartitionSpec:
    digest_expr = f"left(md5(md5(app_name) || puzzle_language), {_HASH_CHARS})"
    name_exprs = (
        f"left(regexp_replace({name}, '{_UNSAFE}', ''), {_NAME_CHARS})"
        for name in EDITION_KEY
    )
    edition_expr = f"concat_ws('-', {', '.join(name_exprs)}, {digest_expr})"
    return SubpartitionSpec(
        "edition",
        f"IF(install_date < DATE '{start_date}', '{_ALL_EDITIONS}', {edition_expr})",
    )


class ReportTable(PartitionedTable):
    """A table partitioned by install date and edition, so a job touches only its own cohorts.

    Dates before `editions_apart_from`, or all dates if it is None, store all editions together in
    fewer files. This suits historical data that is never rebuilt because its raw events are gone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        editions_apart_from: date | None = date.min,
    ) -> None:
        subpartition_spec = (
            _build_edition_subpartition_spec(editions_apart_from)
            if editions_apart_from
            else None
        )
        super().__init__(
            spark, path, REPORT_SCHEMA, "install_date", split=subpartition_spec
        )

    def log(self, job_name: str) -> RunLog:
        """Return the given job's run log for this table."""
        return RunLog(self.spark, f"{self.folder.path}/_runs/{job_name}")

    def partitions_in(self, scope: CohortScope) -> set[str]:
        """Return the date partitions in scope or, for one edition, its candidate subpartitions."""
        start = str(scope.start or date.min)
        end = str(scope.end or date.max)
        dates = {day for day in self.partitions() if start <= day <= end}
        if not (self.split and scope.one_edition):
            return dates
        editions = (
            _ALL_EDITIONS,
            _build_edition_partition_value(scope.app, scope.language),
        )
        return {f"{day}/edition={edition}" for day in dates for edition in editions}

    def cohorts(self, scope: CohortScope) -> DataFrame:
        """Read the rows in scope, across all platforms."""
        return self.read(self.partitions_in(scope)).filter(scope.holds())

    def replace_cohorts(self, scope: CohortScope, df: DataFrame) -> None:
        """Overwrite the rows in scope with `df`, preserving other editions on the same dates.

        Cohorts with no new rows are emptied. An out-of-scope row fails the job before any
        existing data is modified.
        """
        self.replace_together([scope], df)

    def replace_together(self, scopes: Sequence[CohortScope], df: DataFrame) -> None:
        """Like `replace_cohorts`, but overwrite multiple scopes in a single write."""
        in_scope = reduce(or_, (scope.holds() for scope in scopes))
        out_of_scope_error = F.raise_error(
            F.lit(f"a replacement row lies outside {', '.join(map(str, scopes))}")
        )
        df = conform_to_schema(df, self.schema, "report rows").withColumn(
            "install_date",
            F.when(in_scope, F.col("install_date")).otherwise(out_of_scope_error),
        )
        self._finish_stopped_rewrites()
        partitions = set().union(*map(self.partitions_in, scopes))
        if all(
            scope.every_edition or self._hold_only(scope, partitions)
            for scope in scopes
        ):
            self.replace(df, partitions)
        else:
            self.settle_layout(df)
            self.rewrite(
                partitions,
                lambda existing_df: existing_df.filter(~in_scope).unionByName(df),
            )

    def change_cohorts(self, scope: CohortScope, transform: Transform) -> None:
        """Rewrite the rows in scope with `transform`, with no data loss if the job is interrupted."""

        def transform_in_scope(existing_df: DataFrame) -> DataFrame:
            return existing_df.filter(~scope.holds()).unionByName(
                transform(existing_df.filter(scope.holds()))
            )

        self.rewrite(self.partitions_in(scope), transform_in_scope)

    def write_predictions(self, scope: CohortScope, scored_df: DataFrame) -> None:
        """Update the predicted class of each scored install in scope, leaving other rows unchanged.

        Rows are joined on player and install date, so a reinstall keeps its own prediction. An
        install scored more than once gets its lowest class, so the join never duplicates rows.
        """
        predictions_df = scored_df.groupBy(INSTALL_KEY).agg(
            F.min(PREDICTION_COLUMN).alias(PREDICTION_COLUMN)
        )
        updates = {
            "retention_predict": F.coalesce(PREDICTION_COLUMN, "retention_predict")
        }
        self.change_cohorts(
            scope,
            lambda existing_df: existing_df.join(predictions_df, INSTALL_KEY, "left")
            .withColumns(updates)
            .drop(PREDICTION_COLUMN),
        )

    def register(self, name: str) -> CatalogReport:
        """Enter the table in Spark's catalog as `name`, such as `reports.retention`."""
        table_schema = (
            build_schema(self.schema, edition=STRING) if self.split else self.schema
        )
        partition_columns = "install_date, edition" if self.split else "install_date"
        location = re.sub(r"(['\\])", r"\\\1", self.folder.qualified())
        self.folder.create()
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({table_schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({partition_columns}) LOCATION '{location}'",
            {"name": name},
        )
        self.spark.catalog.recoverPartitions(name)
        return CatalogReport(self.spark, name)

    def _hold_only(self, scope: CohortScope, partitions: set[str]) -> bool:
        if not (self.split and scope.one_edition):
            return False
        return not self._parts(
            {name for name in partitions if name.endswith(f"={_ALL_EDITIONS}")}
        )


class CatalogReport(ReportTable):
    """A report table opened by its catalog name. Every write also updates the catalog."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        partition_columns = [
            column.name
            for column in spark.catalog.listColumns(name)
            if column.isPartition
        ]
        metadata_df = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
        )
        metadata = {row.col_name: row.data_type for row in metadata_df.collect()}
        is_parquet = metadata.get("Provider", "").lower() == "parquet"
        if not is_parquet or partition_columns not in (
            ["install_date"],
            ["install_date", "edition"],
        ):
            raise ValueError(
                f"{name} is not a Parquet table partitioned by install_date"
            )
        super().__init__(
            spark,
            metadata["Location"],
            date.min if "edition" in partition_columns else None,
        )
        self.name = name

    def _write(self, df: DataFrame, mode: str) -> WriteResult:
        write_result = super()._write(df, mode)
        values = (
            part.replace("/edition=", "', edition = '")
            for part in write_result.partitions
        )
        if partition_clauses := " ".join(
            f"PARTITION (install_date = '{value}')" for value in values
        ):
            statement = (
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_clauses}"
            )
            self.spark.sql(statement, {"name": self.name})
        self.spark.catalog.refreshTable(self.name)
        return write_result
