"""Job configuration: cohort scope, time windows, model quality thresholds and training settings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date, timedelta
from enum import StrEnum
from itertools import batched, groupby, product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Node IDs are assigned in level order and stored in a 32-bit column, which limits tree depth.
DEPTH_LIMIT = 30

# Classification metrics as SQL over confusion matrix counts. Label 1 is the positive class.
CLASS_METRICS = {
    "accuracy": "(tp + tn) / (tp + tn + fp + fn)",
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
}
METRICS = ("roc_auc", *CLASS_METRICS)
FOLD_STRATEGIES = ("label", "user_id")


class DayRange(NamedTuple):
    """An inclusive range of calendar days since install. Day 0 is the install date."""

    first: int
    last: int


class CohortMode(StrEnum):
    """The processing mode for a cohort, determined by its age."""

    SKIP = "skip"
    PREDICT = "predict"
    EVALUATE = "evaluate"


@dataclass(frozen=True)
class Windows:
    """The observation (feature) window and the following outcome (label) window, each `days` long.

    `observed_days` shortens the observation window without moving the outcome window. By default,
    a first purchase is reported regardless of its date; `hide_late_purchases` excludes those after
    the observation window, which are not yet known when a recent cohort is scored.
    """

    days: int = 7
    observed_days: int | None = None
    hide_late_purchases: bool = False

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a window lasts at least one day, not {self.days}")
        if self.observed_days is not None and not 1 <= self.observed_days <= self.days:
            raise ValueError(f"observed_days must be between 1 and {self.days}")

    @property
    def observation(self) -> DayRange:
        return DayRange(0, (self.observed_days or self.days) - 1)

    @property
    def outcome(self) -> DayRange:
        return DayRange(self.days, 2 * self.days - 1)

    @property
    def both(self) -> DayRange:
        return DayRange(0, self.outcome.last)

    @property
    def predict_age(self) -> int:
        """The minimum cohort age for scoring: the observation window plus a day for late events."""
        return self.days + 1

    @property
    def evaluate_age(self) -> int:
        """The cohort age at which labels are considered complete."""
        return 2 * self.days + 1

    def last_predictable(self, today: date) -> date:
        """Return the latest install date that can be scored as of `today`."""
        return today - timedelta(self.predict_age)

    def last_evaluable(self, today: date) -> date:
        """Return the latest install date with complete labels as of `today`."""
        return today - timedelta(self.evaluate_age)

    def mode(self, install_date: date, today: date) -> CohortMode:
        if install_date <= self.last_evaluable(today):
            return CohortMode.EVALUATE
        return (
            CohortMode.PREDICT
            if install_date <= self.last_predictable(today)
            else CohortMode.SKIP
        )


@dataclass(frozen=True)
class CohortScope:
    """A cohort filter. Fields set to None are unrestricted, and both date bounds are inclusive."""

    app: str | None = None
    language: str | None = None
    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound is not None and type(bound) is not date:
                raise TypeError(f"expected a date, got {bound!r}")
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")

    @property
    def every_edition(self) -> bool:
        return self.app is None and self.language is None

    @property
    def one_edition(self) -> bool:
        return self.app is not None and self.language is not None

    def dates(self) -> list[date]:
        if self.start is None or self.end is None:
            raise ValueError("this job needs both a start date and an end date")
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def spans(
        self, dates: Iterable[date], max_days: int | None = None
    ) -> Iterator[CohortScope]:
        """Split `dates` into contiguous ranges and yield a scope for each, with the same editions."""
        for _, group in groupby(
            enumerate(sorted(dates)), lambda item: item[1].toordinal() - item[0]
        ):
            days = [day for _, day in group]
            for span in batched(days, max_days or len(days)):
                yield replace(self, start=span[0], end=span[-1])

    def holds(self, date_column: str = "install_date", days_after: int = 0) -> Column:
        """Build a filter predicate for this scope, extending the end date by `days_after` days."""
        condition = F.lit(True)
        if self.app is not None:
            condition &= F.col("app_name") == self.app
        if self.language is not None:
            condition &= F.col("puzzle_language") == self.language
        if self.start is not None:
            condition &= F.expr(f"{date_column} >= DATE '{self.start}'")
        if self.end is not None:
            condition &= F.expr(
                f"{date_column} <= date_add(DATE '{self.end}', {days_after})"
            )
        return condition


@dataclass(frozen=True)
class QualityGate:
    """The minimum accuracy and maximum false omission rate for a model to pass."""

    min_score: float = 0.8
    max_omission: float = 0.2


class TreeLimits(NamedTuple):
    """Hyperparameters that limit tree growth. If `max_leaf_nodes` is None, leaves are unlimited.

    A node is split only if it contains at least `min_split_permille` thousandths of the rows.
    """

    max_depth: int
    max_leaf_nodes: int | None = None
    min_split_permille: int = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Retraining settings: lookback, holdout, search grid, scoring metric and cross-validation.

    Folds by `label` are random and stratified. Folds by `user_id` keep each user's rows in the
    same fold. Candidates whose mean scores are within `tie_tolerance` share a rank.
    """

    lookback_days: int = 56
    test_share: float = 0.25
    seed: int = 42
    folds: int = 5
    depths: tuple[int, ...] = tuple(range(4, 12))
    leaf_caps: tuple[int, ...] = tuple(range(80, 151, 10))
    scoring: str = "roc_auc"
    min_split_permilles: tuple[int, ...] = (0,)
    fold_by: str = "label"
    tie_tolerance: float = 0.0

    def __post_init__(self) -> None:
        if self.scoring not in METRICS:
            raise ValueError(
                f"scoring must be one of {', '.join(METRICS)}, not {self.scoring!r}"
            )
        if self.fold_by not in FOLD_STRATEGIES:
            raise ValueError(
                f"folds go by {' or '.join(FOLD_STRATEGIES)}, not {self.fold_by!r}"
            )
        if not self.min_split_permilles or not set(self.min_split_permilles) <= set(
            range(1001)
        ):
            raise ValueError(
                "minimum split sizes must be whole thousandths from 0 to 1000"
            )
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if not 0 <= self.test_share < 1:
            raise ValueError("test_share must be at least 0 and below 1")
        if not self.depths or not all(
            1 <= depth <= DEPTH_LIMIT for depth in self.depths
        ):
            raise ValueError(f"depths must be between 1 and {DEPTH_LIMIT}")
        if not self.leaf_caps or min(self.leaf_caps) < 2:
            raise ValueError("leaf caps must be at least 2")

    @property
    def candidates(self) -> list[TreeLimits]:
        grid = product(self.depths, self.leaf_caps, self.min_split_permilles)
        return [TreeLimits(*values) for values in sorted(set(grid))]

    def only(self, limits: TreeLimits) -> TrainingConfig:
        """Return a copy with a single candidate, such as the best one from a grid search."""
        depths, leaf_caps, permilles = ((value,) for value in limits)
        return replace(
            self, depths=depths, leaf_caps=leaf_caps, min_split_permilles=permilles
        )

    def history(self, app: str, language: str, install_date: date) -> CohortScope:
        """Return the training scope: the `lookback_days` days immediately before `install_date`."""
        start = install_date - timedelta(self.lookback_days)
        return CohortScope(app, language, start, install_date - timedelta(1))

    def model_name(self, install_date: date) -> str:
        """The last date of the history and its length, such as `2024-02-29(56)`."""
        return f"{install_date - timedelta(1)}({self.lookback_days})"


@dataclass(frozen=True)
class Settings:
    """Configuration for the daily job, excluding its tables and dates."""

    windows: Windows = Windows()
    gate: QualityGate = QualityGate()
    training: TrainingConfig = TrainingConfig()
