"""Metric expressions for training and evaluating decision trees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_four_places(value: Column) -> Column:
    """Round half to even at four decimal places in floating point, matching NumPy.

    `round` and `bround` use decimal arithmetic, which can occasionally change whether a cohort
    passes the quality gate.
    """
    return F.rint(value * 10_000) / 10_000


def impurity(n_rows: str, n_retained: str) -> Column:
    """Return Gini impurity weighted by row count: 2ab / (a + b) for label counts a and b."""
    return F.expr(
        f"IF({n_rows} = 0, 0D, 2D * {n_retained} * ({n_rows} - {n_retained}) / {n_rows})"
    )
