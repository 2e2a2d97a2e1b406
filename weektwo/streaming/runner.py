"""Streaming table readers and the base class for micro-batch jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weektwo.operators.events import normalize_events
from weektwo.operators.installs import select_cohort
from weektwo.schemas import (
    INSTALL_TABLE,
    TABLE_SCHEMAS,
    conform_to_schema,
    has_string_ids,
    with_string_ids,
)
from weektwo.sources.folders import Folder
from weektwo.sources.partitioned import PartitionedTable, SubpartitionSpec
from weektwo.sources.tables import GameTables

# Returns the current eligible installs. Jobs call it for every micro-batch.
InstallReader = Callable[[], DataFrame]

_RATE_LIMITED = "rationed"


def make_install_reader(spark: SparkSession, folder: str) -> InstallReader:
    """Return a reader that reloads the install table on each call, so running jobs see new installs."""
    return lambda: select_cohort(GameTables.from_parquet(spark, folder).installs())


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a stream with the table's declared schema.

    The directory may be empty, but any files in it must match the schema. The user ID type is
    taken from those files, falling back to the install table. Each micro-batch reads all new
    files, up to `files_per_batch` if set.
    """
    schema = TABLE_SCHEMAS[name]
    location = Folder(spark, f"{folder}/{name}.parquet")
    stored_schema = _read_stored_schema(spark, folder, name) or _read_stored_schema(
        spark, folder, INSTALL_TABLE
    )
    reader = spark.readStream.schema(
        with_string_ids(schema) if has_string_ids(stored_schema) else schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark's file source needs a directory or glob, so pass a single file as a glob matching itself.
    return reader.parquet(
        f"{folder}/{{{name}.parquet}}" if location.is_file() else location.path
    )


def event_stream(
    spark: SparkSession, folder: str, *names: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the named event tables (all seven by default) as one stream of normalized events."""
    streams = GameTables(
        spark, lambda name: read_table_stream(spark, folder, name, files_per_batch)
    )
    events = normalize_events(streams.events(*names))
    return (
        events.withMetadata("received_ts", {_RATE_LIMITED: True})
        if files_per_batch
        else events
    )


def is_rate_limited(events: DataFrame) -> bool:
    """Return whether an `event_stream` may defer some tables' files to later micro-batches."""
    return _RATE_LIMITED in events.schema["received_ts"].metadata


def _read_stored_schema(spark: SparkSession, folder: str, name: str) -> StructType:
    """Return the validated schema of a table's files, or an empty schema if there are none."""
    location = Folder(spark, f"{folder}/{name}.parquet")
    try:
        if location.exists():
            return conform_to_schema(
                spark.read.parquet(location.path), TABLE_SCHEMAS[name], name
            ).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return StructType()


class StreamJob(ABC):
    """Base streaming job. Its tables and checkpoint share a directory and must be kept together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._tables: list[PartitionedTable] = []

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables. An interrupted batch is replayed on restart."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 hour`), or `availableNow` if unset."""
        for table in self._tables:
            table.settle_layout(stream)
        writer = stream.writeStream.foreachBatch(self.absorb)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.path}/checkpoint"
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def _table(
        self,
        name: str,
        schema: StructType,
        partition_by: str,
        subpartition: SubpartitionSpec | None = None,
    ) -> PartitionedTable:
        path = f"{self.path}/{name}"
        repartition = partition_by != "batch_id"
        self._tables.append(
            PartitionedTable(
                self.spark, path, schema, partition_by, repartition, subpartition
            )
        )
        return self._tables[-1]
