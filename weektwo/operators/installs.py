"""Select eligible installs for cohorts and determine each cohort's mode from its age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektwo.functions.columns import alias_columns
from weektwo.schemas import COHORT_KEY, INSTALL_KEY, PLAYER_KEY
from weektwo.settings import CohortMode, CohortScope, Windows

HAS_PLAYER_KEY = " AND ".join(f"{column} IS NOT NULL" for column in PLAYER_KEY)
# Only the two mobile stores and base language codes (`En`, but not `En_v2`) are eligible.
IS_STORE_PLATFORM = "platform IN ('googleplay', 'ios')"
IS_BASE_LANGUAGE = "length(puzzle_language) <= 2"

# Predicates an install record must satisfy, keyed by rejection reason.
_ELIGIBILITY_RULES = {
    "null_player": HAS_PLAYER_KEY,
    "null_install_date": "install_date IS NOT NULL",
    "other_platform": IS_STORE_PLATFORM,
    "language_variant": IS_BASE_LANGUAGE,
    "not_flagged": "bias = 'true'",
}


def is_eligible() -> Column:
    """Return a predicate for install records that pass every eligibility rule."""
    return F.expr(" AND ".join(_ELIGIBILITY_RULES.values()))


def select_cohort(records: DataFrame, scope: CohortScope = CohortScope()) -> DataFrame:
    """Return one row per eligible install in scope, with its nation and first purchase date."""
    return merge_installs(records, scope).drop("n_records", "conflicting")


def merge_installs(records: DataFrame, scope: CohortScope = CohortScope()) -> DataFrame:
    """Deduplicate eligible records by install key, taking column minimums and flagging conflicts."""

    def has_conflict(column: str) -> str:
        return f"NOT min({column}) <=> max({column}) OR count({column}) NOT IN (0, count(*))"

    aggregates = alias_columns(
        first_nation="min(first_nation)",
        first_iap_date="min(first_iap_date)",
        n_records="count(*)",
        conflicting=f"{has_conflict('first_nation')} OR {has_conflict('first_iap_date')}",
    )
    return (
        records.filter(is_eligible() & scope.holds())
        .groupBy(INSTALL_KEY)
        .agg(*aggregates)
    )


def rejected_installs(records: DataFrame) -> DataFrame:
    """Return ineligible records, with the first failed rule as `reason`."""
    when_clauses = (
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in _ELIGIBILITY_RULES.items()
    )
    reason = F.expr(f"CASE {' '.join(when_clauses)} END")
    return records.withColumn("reason", reason).filter("reason IS NOT NULL")


def cohort_maturity(
    installs: DataFrame, report: DataFrame, today: date, windows: Windows = Windows()
) -> DataFrame:
    """Return each cohort's size, age, mode and number of stored report rows."""
    stored_counts = report.groupBy(COHORT_KEY).agg(F.count("*").alias("n_stored"))
    age = F.datediff(F.lit(today), "install_date")
    mode = (
        F.when(age >= windows.evaluate_age, CohortMode.EVALUATE.value)
        .when(age >= windows.predict_age, CohortMode.PREDICT.value)
        .otherwise(CohortMode.SKIP.value)
    )
    return (
        installs.groupBy(COHORT_KEY)
        .agg(F.count("*").alias("n_installs"))
        .join(stored_counts, COHORT_KEY, "left")
        .select(
            *COHORT_KEY,
            "n_installs",
            *alias_columns(
                age_days=age,
                days_of_data=age - 1,
                mode=mode,
                n_stored="nvl(n_stored, 0)",
            ),
        )
    )
