"""Approximate quantiles from sketches that are merged across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weektwo.functions.columns import alias_columns


def approx_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    points: Sequence[int],
    out_of: int,
    accuracy: int,
) -> DataFrame:
    """Return the exact `n_rows` and the `quantile` at `point / out_of` per group and `point`.

    The quantile is a value from the data, with a relative rank error of at most about 1 / `accuracy`.
    """
    fractions = ", ".join(f"{point / out_of}D" for point in points)
    stack_args = ", ".join(
        f"{point}, n_rows, quantiles[{i}]" for i, point in enumerate(points)
    )
    aggregates = alias_columns(
        n_rows=f"count({column})",
        quantiles=f"percentile_approx({column}, array({fractions}), {accuracy})",
    )
    return (
        df.groupBy(*group_by)
        .agg(*aggregates)
        .selectExpr(
            *group_by,
            f"stack({len(points)}, {stack_args}) AS (point, n_rows, quantile)",
        )
    )
