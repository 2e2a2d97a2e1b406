"""Export the report for downstream tools, as sorted delimited files or as prepared model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.operators.inputs import (
    cast_dates_to_string,
    is_usable,
    prepare_model_inputs,
)
from weektwo.operators.ordering import REPORT_ORDER, sort_report, with_position
from weektwo.schemas import REPORT_SCHEMA, conform_to_schema, with_string_ids
from weektwo.sources.delimited import read_delimited, write_delimited
from weektwo.sources.folders import write_and_read
from weektwo.sources.run_log import RunLog

_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\.csv"


def export_report(report: DataFrame, path: str) -> None:
    """Write the report to a new folder as pipe-delimited files, sorted by `REPORT_ORDER`."""
    write_delimited(
        sort_report(conform_to_schema(report, REPORT_SCHEMA, "report")), path
    )


def read_export(spark: SparkSession, path: str, text_ids: bool = False) -> DataFrame:
    """Read an exported report, adding `position`, each row's rank by `REPORT_ORDER`."""
    # Both numbers in a part file name can exceed Spark's zero padding, so sort them numerically.
    file_name = F.col("_metadata.file_name")
    file_numbers = (
        F.regexp_extract(file_name, _PART_FILE_PATTERN, group).cast("bigint")
        for group in (1, 2)
    )
    schema = with_string_ids(REPORT_SCHEMA) if text_ids else REPORT_SCHEMA
    df = read_delimited(spark, path, schema).withColumn("file", F.array(*file_numbers))
    return with_position(df, REPORT_ORDER, "file").drop("file")


def write_model_inputs(report: DataFrame, path: str) -> DataFrame:
    """Write the cleaned and encoded report to a new folder and read it back.

    Input and dropped row counts are collected in the same pass and logged in `_runs`.
    """
    counts = Observation()
    observed = report.observe(
        counts, *alias_columns(n_read="count(*)", n_dropped=F.count_if(~is_usable()))
    )
    model_inputs = write_and_read(
        cast_dates_to_string(prepare_model_inputs(observed)), path
    )
    RunLog(report.sparkSession, f"{path}/_runs").record(counts.get)
    return model_inputs
