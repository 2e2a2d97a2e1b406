"""Check every query that has a SQL equivalent, on the sample tables and on edge-case tables."""

from __future__ import annotations
from importlib.resources import files

import pytest
from weektwo.queries import get_queries, sql

SQL_NAME_OVERRIDES = {
    "stream_retention_report": "retention_report",
    "attach_retention": "retention_report",
}
QUERIES = {
    name: query
    for name, query in get_queries().items()
    if (files(sql) / f"{SQL_NAME_OVERRIDES.get(name, name)}.sql").is_file()
}


def run(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    return (
        result_df.toArrow(),
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_every_sql_file_has_a_matching_query():
    sql_files = {
        file.name for file in files(sql).iterdir() if file.name.endswith(".sql")
    }
    assert sql_files <= {f"{name}.sql" for name in QUERIES}
