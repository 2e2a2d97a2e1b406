"""Partition rows by date range without the extra scan that `repartitionByRange` requires."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.session import estimate_num_partitions

# Estimated row counts by date (days since the Unix epoch). They affect partition balance, not results.
DateSizes = Mapping[int, int]

_LARGEST_DATES = 1000


def observe_date_sizes(
    df: DataFrame, date: str
) -> tuple[DataFrame, Callable[[], DateSizes]]:
    """Estimate row counts for the most frequent values of the SQL expression `date` as `df` is read.

    Do not shuffle afterwards: Spark discards observed metrics from a stage that turns out empty.
    """
    observation = Observation()
    top_dates_expr = f"to_json(approx_top_k(unix_date({date}), {_LARGEST_DATES}))"

    def get_sizes() -> DateSizes:
        return {
            entry["item"]: entry["count"]
            for entry in json.loads(observation.get["dates"])
            if "item" in entry
        }

    return df.observe(observation, *alias_columns(dates=top_dates_expr)), get_sizes


def repartition_by_date(
    df: DataFrame, date_col: str, key_cols: Sequence[str], sizes: DateSizes
) -> DataFrame:
    """Repartition `df` into date ranges of similar row count, adding the partition ID as `task`.

    A date with many rows is spread over several partitions by hashing `key_cols`. A date missing
    from `sizes` is hashed to a single partition.
    """

    def build_date_lookup(values: Iterable[int]) -> str:
        entries = ", ".join(f"{day}, {value}L" for day, value in zip(sizes, values))
        return f"map({entries})[unix_date({date_col})]"

    num_partitions = estimate_num_partitions(df)
    start = build_date_lookup(accumulate(sizes.values(), initial=0))
    size = build_date_lookup(sizes.values())
    position = f"{start} + pmod(xxhash64({', '.join(key_cols)}), {size})"
    range_id = f"int(({position}) * {num_partitions} div {sum(sizes.values())})"
    partition_id = F.expr(
        f"coalesce({range_id}, pmod(hash({date_col}), {num_partitions}))"
    )
    return df.withColumn("task", partition_id).repartitionById(num_partitions, "task")
