"""Tests that string user IDs produce the same results as numeric user IDs."""

from __future__ import annotations

from uuid import UUID

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, tuples
from weektwo.operators.report import build_report
from weektwo.operators.scoring import score
from weektwo.plans.exports import export_report, read_export
from weektwo.queries import get_queries
from weektwo.queries.snapshot import FIRST_COHORT, Snapshot
from weektwo.schemas import TABLE_SCHEMAS, SchemaError
from weektwo.sources.report_table import ReportTable
from weektwo.sources.tables import GameTables

# Synthetic IDs. The first few differ only in case, whitespace or leading zeros.
IDS = ["7", "07", "7 ", "a", "A", "", *(str(UUID(int=n**19)) for n in range(94))]


@pytest.fixture(scope="module")
def text_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("text")
    tables = GameTables.from_parquet(spark, awkward_dir)
    for name, df in tables.several(*TABLE_SCHEMAS).items():
        if "user_id" in df.columns:
            df = df.withColumn(
                "user_id", F.get(F.lit(IDS), F.col("user_id").cast("int"))
            )
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_reopened_table_preserves_string_ids_through_write_back_and_export(
    spark, text_dir, tmp_path
):
    snapshot = Snapshot(spark, text_dir)
    report_table = ReportTable(spark, snapshot.report_copy(by_edition=True).folder.path)
    scored_df = score(snapshot.report().filter(FIRST_COHORT.holds()), snapshot.models())
    report_table.write_predictions(
        FIRST_COHORT, scored_df.withColumn("retention_predict_m", F.lit(5))
    )
    updated_df = report_table.read().filter("retention_predict = 5")
    assert (
        set(tuples(updated_df.select("user_id")))
        == set(tuples(scored_df.select("user_id")))
        != set()
    )

    export_report(report_table.read(), str(tmp_path / "export"))
    exported_df = read_export(spark, str(tmp_path / "export"), text_ids=True).drop(
        "position"
    )
    assert_same_rows(tuples(exported_df), tuples(report_table.read()))


def test_split_holds_out_about_a_quarter_of_installs(spark, text_dir):
    splits = [
        row.side for row in get_queries()["train_test_split"](spark, text_dir).collect()
    ]
    assert splits.count("test") / len(splits) == pytest.approx(0.25, abs=0.07)


def test_rejects_mixed_string_and_numeric_ids(spark, text_dir, awkward_dir):
    string_snapshot = Snapshot(spark, text_dir)
    numeric_snapshot = Snapshot(spark, awkward_dir)
    mixed_tables = GameTables(
        spark,
        lambda name: (
            string_snapshot if name == "item_use" else numeric_snapshot
        ).tables.table(name),
    )
    with pytest.raises(SchemaError, match="in all tables or in none"):
        build_report(mixed_tables)
    with pytest.raises(SchemaError, match="all text or all numbers"):
        numeric_snapshot.report_copy().append(string_snapshot.report())
