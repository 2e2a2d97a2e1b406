"""Score incoming report rows and incrementally update each cohort's quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektwo.operators.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    apply_quality_gate,
)
from weektwo.operators.scoring import Models, score
from weektwo.schemas import (
    BIGINT,
    BOOLEAN,
    COHORT_KEY,
    DATE,
    DOUBLE,
    INT,
    PLAYER_SCHEMA,
    STRING,
    build_schema,
)
from weektwo.settings import QualityGate
from weektwo.streaming.runner import StreamJob

PREDICTION_SCHEMA = build_schema(
    PLAYER_SCHEMA,
    install_date=DATE,
    model_id=BIGINT,
    probability=DOUBLE,
    retention_predict_m=INT,
    retention_status_m=INT,
    batch_id=BIGINT,
)
METRICS_SCHEMA = build_schema(
    app_name=STRING,
    puzzle_language=STRING,
    install_date=DATE,
    **dict.fromkeys(CONFUSION_CELLS, BIGINT),
    score=DOUBLE,
    right_in_predictwrong=DOUBLE,
    passed=BOOLEAN,
    batch_id=BIGINT,
    month=DATE,
)


class LiveQualityGate(StreamJob):
    """Maintains `predictions`, partitioned by batch, and `metrics`, with one row per cohort.

    Replays are idempotent: a batch overwrites its own predictions and skips any cohort whose
    metrics already have its batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        models: Models,
        gate: QualityGate = QualityGate(),
    ) -> None:
        super().__init__(spark, path)
        self._models, self._gate = models, gate
        self.predictions = self._table("predictions", PREDICTION_SCHEMA, "batch_id")
        self.metrics = self._table("metrics", METRICS_SCHEMA, "month")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).alias("batch_id")
        self.predictions.replace(
            score(batch_df, self._models).select("*", batch_id_col)
        )
        batch_counts = (
            self.predictions.read([str(batch_id)])
            .groupBy(COHORT_KEY)
            .agg(*confusion_counts())
        )
        existing = self.metrics.read().select(
            *COHORT_KEY, F.struct(*CONFUSION_CELLS, "batch_id").alias("so_far")
        )
        totals = (
            batch_counts.join(existing, COHORT_KEY, "left")
            .filter(f"NOT so_far.batch_id <=> {batch_id}")
            .selectExpr(
                *COHORT_KEY,
                *(
                    f"{cell} + nvl(so_far.{cell}, 0) AS {cell}"
                    for cell in CONFUSION_CELLS
                ),
            )
        )
        month_col = F.trunc("install_date", "month").alias("month")
        self.metrics.upsert(
            apply_quality_gate(totals, self._gate).select("*", batch_id_col, month_col),
            COHORT_KEY,
        )

    def current(self) -> DataFrame:
        """Return each cohort's confusion matrix counts, metrics and quality gate result."""
        return self.metrics.read().drop("batch_id", "month")
