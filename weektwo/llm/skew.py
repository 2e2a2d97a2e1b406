"""Salted joins and aggregations that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def salt(spark: SparkSession, *columns: Column | str) -> Column:
    """Return a hash of the columns modulo the number of shuffle partitions."""
    return F.pmod(
        F.xxhash64(*columns), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key by `salt_by`.

    Lookup rows are replicated only for salts that occur with their key, so rare keys add no cost.
    """
    salted_df = df.withColumn("_salt", salt(df.sparkSession, salt_by))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-key aggregate columns, specified as `name=(F.sum or F.min or F.max, column)`.

    Rows are salted by `salt_by` and only partial aggregates are merged. Null keys get null results.
    """
    salted_df = df.withColumn("_salt", salt(df.sparkSession, salt_by))
    partial_df = salted_df.groupBy(key, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    totals = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggregations.items()
    }
    return salted_df.join(partial_df.withColumns(totals), [key, "_salt"], "left").drop(
        "_salt"
    )
