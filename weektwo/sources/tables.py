"""Read the game tables from any source and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weektwo.schemas import (
    DATE,
    EVENT_SCHEMAS,
    INSTALL_TABLE,
    TABLE_SCHEMAS,
    SchemaError,
    conform_to_schema,
    has_string_ids,
    build_schema,
)
from weektwo.session import run_in_parallel


class GameTables:
    """Lazily loads and validates game tables. `table_reader` maps a table name to a DataFrame."""

    def __init__(
        self, spark: SparkSession, table_reader: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = table_reader
        self._opened: dict[str, DataFrame] = {}
        self._text_ids: set[bool] = set()

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> GameTables:
        """Read tables from `<folder>/<name>.parquet`, which may be a file or a directory."""
        return cls(spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str | None = None, **overrides: str
    ) -> GameTables:
        """Read catalog tables from `database`, unless `overrides` gives a table's identifier."""
        if unknown := sorted(overrides.keys() - TABLE_SCHEMAS.keys()):
            raise ValueError(f"the game has no table called {', '.join(unknown)}")
        prefix = f"{database}." if database else ""
        return cls(
            spark, lambda name: spark.read.table(overrides.get(name, prefix + name))
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table, raising `SchemaError` on a missing column or type mismatch.

        An event table may be partitioned by `event_date`, the date of `ts`. If present, that
        column is retained to allow partition pruning.
        """
        if name not in self._opened:
            df = self._open_table(name)
            schema = TABLE_SCHEMAS[name]
            if name in EVENT_SCHEMAS and "event_date" in df.columns:
                schema = build_schema(schema, event_date=DATE)
            df = conform_to_schema(df, schema, name)
            if "user_id" in schema.names:
                self._text_ids.add(has_string_ids(df.schema))
            if len(self._text_ids) > 1:
                raise SchemaError(
                    f"{name}: user ids must be text in all tables or in none"
                )
            self._opened[name] = df
        return self._opened[name]

    def several(self, *names: str) -> dict[str, DataFrame]:
        """Return the named tables, listing their files in parallel."""
        dfs = run_in_parallel(
            self.spark, *(partial(self.table, name) for name in names)
        )
        return dict(zip(names, dfs))

    def installs(self) -> DataFrame:
        return self.table(INSTALL_TABLE)

    def events(self, *names: str) -> dict[str, DataFrame]:
        """Return the named event tables, or all seven by default."""
        return self.several(*(names or EVENT_SCHEMAS))


def run_query(
    spark: SparkSession,
    query: str,
    params: Mapping[str, Any],
    schema: StructType | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run parameterized SQL, binding `:name` from `params` and `{name}` from `tables`.

    Spark binds the parameters, so they are never parsed as SQL, and raises if one is unbound.
    If `schema` is given, the result is conformed to it by column name.
    """
    result = spark.sql(query, args=dict(params), **tables)
    return (
        result if schema is None else conform_to_schema(result, schema, "query result")
    )
