"""Per-reading verdicts: warm-up, unscorable readings, detection, diagnosis
and remaining-life estimate, as one fixed struct of nullable fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplewatch.functions.display import round_half_even
from ripplewatch.schemas import RUL_FEATURES, WINDOW

BUFFERING = "Buffering"
PROCESSING = "Processing..."
FAULT = "Fault Detected"
HEALTHY = "Healthy"

VERDICT_COLUMNS = [
    "status",
    "color",
    "anomaly_score",
    "fault_type",
    "confidence",
    "RUL_prediction",
    "debug",
]


def unscorable_reason() -> Column:
    """Why a reading after warm-up cannot be scored, or NULL when it can.

    Expects ``feature_n`` and the four buffer statistics.
    """
    missing_stats = F.concat_ws(
        ", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in RUL_FEATURES]
    )
    return (
        F.when(F.col("feature_n").isNull(), F.lit("no complete feature row in the buffer"))
        .when(
            F.greatest(*[F.col(c).isNull() for c in RUL_FEATURES]),
            F.concat(F.lit("buffer statistic missing: "), missing_stats),
        )
    )


def verdict_columns(
    scored: DataFrame,
    pos_col: str = "n",
    window: int = WINDOW,
) -> DataFrame:
    """Turn scored readings into verdict fields.

    Expects ``feature_n``, the buffer statistics, ``_score`` (unrounded detector
    score), ``_fault`` and ``_confidence`` (top class) and ``_rul``.
    """
    buffering = F.col(pos_col) <= F.lit(window)
    reason = unscorable_reason()
    fault = F.col("_score") < F.lit(0.0)
    status = (
        F.when(buffering, F.lit(BUFFERING))
        .when(reason.isNotNull(), F.lit(PROCESSING))
        .when(fault, F.lit(FAULT))
        .otherwise(F.lit(HEALTHY))
    )
    s = scored.withColumn("status", status)
    scored_row = F.col("status").isin(FAULT, HEALTHY)
    is_fault = F.col("status") == F.lit(FAULT)
    return s.withColumns(
        {
            "color": F.when(F.col("status") == F.lit(FAULT), F.lit("red"))
            .when(F.col("status") == F.lit(HEALTHY), F.lit("green"))
            .otherwise(F.lit("gray")),
            "anomaly_score": F.when(scored_row, round_half_even("_score", 3)),
            "fault_type": F.when(is_fault, F.col("_fault")).when(scored_row, F.lit("None")),
            "confidence": F.when(is_fault, round_half_even("_confidence", 2)),
            "RUL_prediction": F.when(scored_row, round_half_even("_rul", 1)),
            "debug": F.when(F.col("status") == F.lit(PROCESSING), reason),
            # The reading that fills the window has features but no verdict yet.
            "feature_n": F.when(~buffering, F.col("feature_n")),
        }
    )
