"""A partitioned Parquet table that is updated by rewriting only the affected partitions."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Sequence
from copy import copy
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weektwo.functions.columns import alias_columns
from weektwo.operators.date_ranges import DateSizes, repartition_by_date
from weektwo.operators.joins import join_null_safe, prefilter_by_users, anti_join_keys
from weektwo.schemas import (
    SchemaError,
    conform_to_schema,
    has_string_ids,
    with_string_ids,
)
from weektwo.session import (
    run_in_parallel,
    estimate_input_bytes,
    create_small_df,
    estimate_num_partitions,
)
from weektwo.sources.folders import Folder, materialized

_SMALL_WRITE_BYTES = 16 * 2**20
_SMALL_WRITE_TASKS = 8
_APPENDS_BEFORE_COMPACTION = 16
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

_LAYOUT_FILE = "_layout.json"
_STAGING_DIR = "_staging"
_READY_MARKER = "ready.json"
_APPLIED_MARKER = "applied.json"

Transform = Callable[[DataFrame], DataFrame]


class WriteResult(NamedTuple):
    n_rows: int
    partitions: set[str]


class SubpartitionSpec(NamedTuple):
    """A second-level partition column, defined by a SQL expression that yields path-safe values."""

    name: str
    expression: str


class PartitionedTable:
    """A Hive-style Parquet table, partitioned by one non-null date or integer column.

    Only one writer at a time is supported. Reads have no side effects, and the table can be read
    directly with `spark.read.parquet`. A partition is identified by its value as a string, and a
    subpartition (see `split`) by its relative path, such as `2024-03-01/edition=all`.

    The first write permanently sets the subpartition spec and whether user IDs are strings.

    Rows are repartitioned before each write, so a small partition gets one file and a large one is
    spread across tasks. Set `regroup=False` if every write targets a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        regroup: bool = True,
        split: SubpartitionSpec | None = None,
    ) -> None:
        self.spark = spark
        self.column = column
        self.folder = Folder(spark, path)
        self._schema = schema
        self._regroup = regroup
        self._split = split
        self._is_settled = False

    @property
    def schema(self) -> StructType:
        self._load_layout()
        return self._schema

    @property
    def split(self) -> SubpartitionSpec | None:
        self._load_layout()
        return self._split

    def settle_layout(self, df: DataFrame) -> None:
        """Initialize a new table's layout from `df`, and reject a mismatched user ID type."""
        uses_string_ids = "user_id" in self.schema.names and has_string_ids(df.schema)
        if not self._is_settled:
            layout = {"text_ids": uses_string_ids, "split": self._split}
            self.folder.write_text(_LAYOUT_FILE, json.dumps(layout))
        if uses_string_ids != has_string_ids(self.schema):
            raise SchemaError(
                f"{self.folder.path}: user ids must be all text or all numbers"
            )

    def partitions(self) -> set[str]:
        """Return the table's partitions, including those staged by a pending rewrite."""
        staged_parts = (part for _, parts in self._staged() for part in parts)
        return self._listed() | set(map(_get_top_level_partition, staged_parts))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return _collect_distinct_values(df, F.col(self.column).cast("string"))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, skip file listing for all other partitions.

        For in-progress or interrupted rewrites, the staged rows are read instead of the old ones.
        """
        pending_rewrites = self._staged()
        if not pending_rewrites and not any("/" in name for name in partitions or ()):
            existing = self._listed()
            selected = (
                existing if partitions is None else existing.intersection(partitions)
            )
            return self._open(selected, is_everything=selected == existing)
        df = self._open(
            self._parts(partitions).difference(
                *(parts for _, parts in pending_rewrites)
            )
        )
        for staging_dir, parts in pending_rewrites:
            is_selected = self._part_name().isin(
                [part for part in parts if _is_partition_selected(part, partitions)]
            )
            df = df.union(self._staged_rows(staging_dir).filter(is_selected))
        return df

    def append(self, df: DataFrame) -> WriteResult:
        """Append `df` and return the row count and the partitions written."""
        self._finish_stopped_rewrites()
        n_rows, parts = self._write(df, "append")
        return WriteResult(n_rows, set(map(_get_top_level_partition, parts)))

    def append_new(self, df: DataFrame, key: Sequence[str]) -> set[str]:
        """Append rows whose key is not yet in the table, and return all partitions in `df`.

        The key must determine the partition. Key comparison is null-safe.
        """
        if not self.partitions():
            return self.append(df).partitions
        with materialized(df) as batch_df:
            partitions = self.partitions_of(batch_df)
            existing_df = self.matching(batch_df, key, partitions)
            self.append(join_null_safe(batch_df, existing_df, key, "left_anti"))
        return partitions

    def append_distinct(
        self, df: DataFrame, key: Sequence[str], date_sizes: DateSizes | None = None
    ) -> set[str]:
        """Like `append_new`, but also remove exact duplicates from `df`.

        The initial load needs no join, so a single range shuffle both co-locates duplicates and
        repartitions the rows for the write. A large partition or account spans several ranges.
        Computing the range bounds takes an extra pass over `df`, unless `date_sizes` is provided.
        """
        if self.partitions():
            return self.append_new(df.distinct(), key)
        sort_columns = [self.column, *key]
        if date_sizes:
            repartitioned_df = repartition_by_date(df, self.column, key, date_sizes)
            sort_columns.append("task")
        else:
            repartitioned_df = df.repartitionByRange(
                estimate_num_partitions(df), *sort_columns
            )
        no_shuffle_table = copy(self)
        no_shuffle_table._regroup = False
        return no_shuffle_table.append_new(
            _sort_and_deduplicate(repartitioned_df, sort_columns).select(df.columns),
            key,
        )

    def matching(
        self, df: DataFrame, key: Sequence[str], partitions: set[str]
    ) -> DataFrame:
        """Return existing rows whose key appears in `df`, without shuffling other users' rows."""
        existing_df = self.read(partitions)
        if "user_id" in key:
            existing_df = prefilter_by_users(existing_df, df)
        return join_null_safe(existing_df, df, key, "left_semi")

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the leaf partitions present in `df`, and truncate the rest of `partitions`.

        Old files are replaced only after all new files are written. `df` must not be derived from
        this table, so that it can be recomputed after a failure; otherwise use `rewrite`.
        """
        self._finish_stopped_rewrites()
        self._overwrite(df, self._parts(partitions))

    def rewrite(self, partitions: Collection[str], transform: Transform) -> None:
        """Rewrite `partitions` by applying `transform`, with no data loss if the job is interrupted.

        The result is fully staged first. If the overwrite is then interrupted, the next write to
        the table replays it from the staged copy.
        """
        self._finish_stopped_rewrites()
        existing_parts = self._parts(partitions)
        df = self._checked(transform(self.read(partitions)))
        if not existing_parts:
            self.replace(df)
            return
        with self.folder.child(_STAGING_DIR).temporary_child() as staging_dir:
            observed_df, get_write_result = self._observe(df)
            observed_df.write.parquet(f"{staging_dir.path}/rows")
            staging_dir.write_text(
                _READY_MARKER,
                json.dumps(sorted(existing_parts | get_write_result().partitions)),
            )
            self._finish_stopped_rewrites()

    def upsert(
        self, df: DataFrame, key: Sequence[str], withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert `df` by `key`, and delete the rows in `withdrawn`.

        Only the leaf partitions of those rows are scanned, so a row that moves to another
        partition must have its old version in `withdrawn`.
        """
        if not self.partitions():
            self.replace(df)
            return
        changes_df = self._checked(df).withColumn("_kept", F.lit(True))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(withdrawn, allowMissingColumns=True)
        with materialized(changes_df) as changes_df:
            upserts_df = changes_df.filter("_kept").select(self.schema.names)
            self.rewrite(
                _collect_distinct_values(changes_df, self._part_name()),
                lambda existing_df: anti_join_keys(
                    existing_df, changes_df, key
                ).unionByName(upserts_df),
            )

    def compact(
        self, partitions: Collection[str], merge: Transform = lambda df: df
    ) -> None:
        """Compact any of `partitions` fragmented by many appends, applying `merge` to their rows."""

        def count_appends(part: str) -> int:
            file_names = " ".join(Folder(self.spark, self._path_of(part)).names())
            return len(set(_WRITE_ID_PATTERN.findall(file_names)))

        if fragmented_parts := {
            p
            for p in self._parts(partitions)
            if count_appends(p) > _APPENDS_BEFORE_COMPACTION
        }:
            self.rewrite(fragmented_parts, merge)

    def _load_layout(self) -> None:
        if self._is_settled:
            return
        if self.folder.child(_LAYOUT_FILE).exists():
            layout = json.loads(self.folder.read_text(_LAYOUT_FILE))
        elif self._listed():
            # Legacy tables that predate the layout file all use this layout.
            layout = {"text_ids": False, "split": None}
        else:
            return
        self._schema = (
            with_string_ids(self._schema) if layout["text_ids"] else self._schema
        )
        self._split = SubpartitionSpec(*layout["split"]) if layout["split"] else None
        self._is_settled = True

    def _checked(self, df: DataFrame) -> DataFrame:
        self.settle_layout(df)
        return conform_to_schema(df, self.schema, self.folder.path)

    def _listed(self) -> set[str]:
        prefix = f"{self.column}="
        return {
            n.removeprefix(prefix) for n in self.folder.names() if n.startswith(prefix)
        }

    def _parts(self, partitions: Collection[str] | None) -> set[str]:
        """Return the existing leaf partitions in `partitions` (subpartitions, if `split` is set)."""
        top_level = (
            self._listed()
            if partitions is None
            else self._listed() & set(map(_get_top_level_partition, partitions))
        )
        if not self.split:
            return top_level
        parts = (
            f"{parent}/{name}"
            for parent in top_level
            for name in Folder(self.spark, self._path_of(parent)).names()
        )
        return {
            part
            for part in parts
            if f"/{self.split.name}=" in part
            and _is_partition_selected(part, partitions)
        }

    def _part_name(self) -> Column:
        partition_value = F.col(self.column).cast("string")
        if not self.split:
            return partition_value
        return F.concat(
            partition_value,
            F.lit(f"/{self.split.name}="),
            F.expr(self.split.expression),
        )

    def _path_of(self, partition: str) -> str:
        return f"{self.folder.path}/{self.column}={partition}"

    def _open(self, partitions: set[str], is_everything: bool = False) -> DataFrame:
        if not partitions:
            return create_small_df(self.spark, [], self.schema)
        paths = (
            [self.folder.path]
            if is_everything
            else map(self._path_of, sorted(partitions))
        )
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(self.schema.names)

    def _observe(self, df: DataFrame) -> tuple[DataFrame, Callable[[], WriteResult]]:
        observation = Observation()
        parts = F.array_join(F.collect_set(self._part_name()), " ")
        observed_df = df.observe(
            observation, *alias_columns(n_rows="count(*)", parts=parts)
        )
        return observed_df, lambda: WriteResult(
            observation.get["n_rows"], set(observation.get["parts"].split())
        )

    def _write(self, df: DataFrame, mode: str) -> WriteResult:
        df = self._checked(df)
        partition_columns = [self.column]
        if self.split:
            df = df.withColumn(self.split.name, F.expr(self.split.expression))
            partition_columns.append(self.split.name)
        # Rebalancing would coalesce a small write into one task that creates every file serially.
        if self._regroup and estimate_input_bytes(df) <= _SMALL_WRITE_BYTES:
            df = df.repartition(_SMALL_WRITE_TASKS, *partition_columns)
        elif self._regroup:
            df = df.hint("rebalance", *partition_columns)
        observed_df, get_write_result = self._observe(df)
        writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.path, mode, partitionBy=partition_columns)
        return get_write_result()

    def _overwrite(self, df: DataFrame, stored: Collection[str]) -> None:
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them explicitly.
        stale_parts = set(stored) - self._write(df, "overwrite").partitions
        for parts in batched(stale_parts, _SMALL_WRITE_TASKS):
            run_in_parallel(self.spark, *(partial(self._empty, part) for part in parts))

    def _empty(self, part: str) -> None:
        empty_df = create_small_df(self.spark, [], self.schema).drop(self.column)
        empty_df.write.parquet(self._path_of(part), "overwrite")

    def _staged(self) -> list[tuple[Folder, list[str]]]:
        """Return the directory and target partitions of each fully staged, unapplied rewrite."""
        staging_root = self.folder.child(_STAGING_DIR)
        ready_dirs = (
            subdir
            for subdir in map(staging_root.child, staging_root.names())
            if _READY_MARKER in subdir.names()
        )
        return [
            (staging_dir, json.loads(staging_dir.read_text(_READY_MARKER)))
            for staging_dir in ready_dirs
        ]

    def _staged_rows(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_dir.path}/rows")

    def _finish_stopped_rewrites(self) -> None:
        for staging_dir, parts in self._staged():
            self._overwrite(self._staged_rows(staging_dir), parts)
            staging_dir.rename(_READY_MARKER, _APPLIED_MARKER)


def _get_top_level_partition(part: str) -> str:
    return part.partition("/")[0]


def _is_partition_selected(part: str, partitions: Collection[str] | None) -> bool:
    return (
        partitions is None
        or part in partitions
        or _get_top_level_partition(part) in partitions
    )


def _sort_and_deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`. This shares the write's sort; `distinct` would add two hash tables."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0)))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def _collect_distinct_values(df: DataFrame, name: Column) -> set[str]:
    return {value for (value,) in df.select(name).distinct().collect()}
