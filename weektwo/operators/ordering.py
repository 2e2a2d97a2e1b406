"""Running totals and ranks over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns

REPORT_ORDER = ["app_name", "platform", "puzzle_language", "install_date", "user_id"]


def _running_total_exprs(
    group_by: Sequence[str],
    order_by: Sequence[str],
    sort_key: str,
    measures: Sequence[str],
) -> dict[str, str]:
    """Build the `running_totals` columns as window expressions that share one sort."""
    partition_clause = f"PARTITION BY {', '.join(group_by) or 'true'}"
    window_spec = f"{partition_clause} ORDER BY {', '.join(order_by)}"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_window = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return {
        f"{sort_key}_before": f"max({sort_key}) OVER ({preceding_window})",
        **{
            f"{name}_before": f"nvl(sum({name}) OVER ({preceding_window}), 0)"
            for name in measures
        },
        **{f"{name}_total": f"sum({name}) OVER ({full_window})" for name in measures},
    }


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add `<measure>_before` (sum of preceding rows) and `<measure>_total` within each group.

    The first `order_by` column also gets a `_before` column, holding its value in the previous row.

    Without `block`, each group is one window partition, which suits groups known to be small. With
    it, each block is its own partition and only block totals are combined. `block` must be
    non-decreasing in the sort order, and neither it nor the group columns may be null.
    """
    sort_key = order_by[0]
    if block is None:
        return df.select(
            "*",
            *alias_columns(
                **_running_total_exprs(group_by, order_by, sort_key, measures)
            ),
        )

    with_block = df.withColumn("_block", block)
    across_blocks = _running_total_exprs(group_by, ["_block"], sort_key, measures)
    offsets = (
        with_block.groupBy(*group_by, "_block")
        .agg(
            F.max(sort_key).alias(sort_key),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(
            *group_by,
            "_block",
            F.struct(*alias_columns(**across_blocks)).alias("_offset"),
        )
    )
    within_block = _running_total_exprs(
        [*group_by, "_block"], order_by, sort_key, measures
    )
    combined = {
        f"{sort_key}_before": f"coalesce({within_block[f'{sort_key}_before']}, _offset.{sort_key}_before)",
        **{
            f"{name}_before": f"{within_block[f'{name}_before']} + _offset.{name}_before"
            for name in measures
        },
        **{f"{name}_total": f"_offset.{name}_total" for name in measures},
    }
    return with_block.join(offsets, [*group_by, "_block"]).select(
        *df.columns, *alias_columns(**combined)
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report by `REPORT_ORDER`.

    Ties are broken by input partition id, so that even a large number of identical rows
    is spread over several tasks.
    """
    tagged = report.withColumn("_split", F.spark_partition_id())
    return tagged.orderBy(*REPORT_ORDER, "_split").drop("_split")


def with_position(df: DataFrame, order_by: Sequence[str], run_column: str) -> DataFrame:
    """Add `position`, the global rank by `order_by`, to rows that come in sorted runs such as files.

    Each run is ranked independently, and a summary with one row per run supplies the offsets. Tied
    rows share a position even across run boundaries.
    """
    sort_key = F.struct(*order_by)
    ranked = df.withColumn(
        "_rank", F.rank().over(Window.partitionBy(run_column).orderBy(*order_by))
    )
    aggregates = alias_columns(
        size="count(*)",
        first=F.min(sort_key),
        last=F.max(sort_key),
        last_rank="max(_rank)",
    )
    run_stats = running_totals(
        ranked.groupBy(run_column).agg(*aggregates), [], [run_column], ["size"]
    )
    # A run's first key may also be the last key of earlier runs, so use its minimum position across runs.
    boundaries = "stack(2, true, first, 1, false, last, last_rank) AS (opens_run, edge, edge_rank)"
    offsets = (
        run_stats.selectExpr(run_column, "size_before AS _offset", boundaries)
        .withColumn(
            "_opening", F.expr("min(_offset + edge_rank) OVER (PARTITION BY edge)")
        )
        .filter("opens_run")
    )
    position = F.expr("IF(_rank = 1, _opening, _offset + _rank)")
    return ranked.join(offsets, run_column).select(
        *df.columns, position.alias("position")
    )
