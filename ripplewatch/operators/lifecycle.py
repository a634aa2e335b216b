"""Run-to-failure histories: failure cut, remaining-life labels, cycle
features and the life split.

Lives are bounded (at most ``max_cycles`` cycles of a few readings), so
per-life tables are small; readings only meet them through a join on
``life_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplewatch.operators.series import number_series

# A life fails when its capacitor ESR reaches this multiple of nominal.
FAILURE_RATIO = 4.0
MAX_CYCLES = 1000


def cycle_health(rows: DataFrame, unit_models: DataFrame) -> DataFrame:
    """Per (life, cycle): the largest ESR over nominal ESR of the unit's model."""
    cycles = rows.groupBy("life_id", "cycle_id").agg(
        F.first("unit_id").alias("unit_id"), F.max("ESR_internal_truth").alias("_esr")
    )
    return cycles.join(unit_models.select("unit_id", "nominal_esr_ohm"), "unit_id", "left").select(
        "life_id", "cycle_id", F.try_divide(F.col("_esr"), F.col("nominal_esr_ohm")).alias("health")
    )


def cut_at_failure(
    health: DataFrame, threshold: float = FAILURE_RATIO, max_cycles: int = MAX_CYCLES, cap_failed: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Kept cycles (before the first cycle at the threshold, below the cap) and
    one row per life with ``failure_cycle`` and ``failed``. Without
    ``cap_failed`` the cap holds only for lives that never fail."""
    lives = health.groupBy("life_id").agg(
        F.min(F.when(F.col("health") >= F.lit(threshold), F.col("cycle_id"))).alias("failure_cycle")
    ).withColumn("failed", F.col("failure_cycle").isNotNull())
    kept = (
        health.join(lives, "life_id")
        .where((F.col("cycle_id") < F.lit(max_cycles)) | (F.col("failed") & F.lit(not cap_failed)))
        .where(F.col("failure_cycle").isNull() | (F.col("cycle_id") < F.col("failure_cycle")))
    )
    return kept.select("life_id", "cycle_id", "health", "failed"), lives


def label_remaining_life(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Keep readings of kept cycles; ``RUL`` = last kept cycle of the life minus the cycle."""
    last = kept.groupBy("life_id").agg(F.max("cycle_id").alias("_last"), F.first("failed").alias("failed"))
    keep = kept.select("life_id", "cycle_id")
    return (
        rows.join(keep, ["life_id", "cycle_id"], "left_semi")
        .join(last, "life_id")
        .withColumn("RUL", (F.col("_last") - F.col("cycle_id")).cast("long"))
        .drop("_last")
    )


def backfill_rul(rows: DataFrame) -> DataFrame:
    """Per distinct (life, cycle): cycles left until the life's last recorded cycle."""
    cycles = rows.select("life_id", "cycle_id").distinct()
    last = cycles.groupBy("life_id").agg(F.max("cycle_id").alias("_last"))
    return cycles.join(last, "life_id").select(
        "life_id", "cycle_id", (F.col("_last") - F.col("cycle_id")).cast("long").alias("RUL")
    )


def cycle_features(labelled: DataFrame) -> DataFrame:
    """Per (life, cycle): readings, the four remaining-life features and the
    first non-NULL RUL in timestamp order."""
    return labelled.groupBy("life_id", "cycle_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("V_out").alias("V_out_mean"),
        F.stddev_samp("V_out").alias("V_out_std"),
        F.avg("V_ripple_pkpk").alias("V_ripple_pkpk_mean"),
        F.avg("Temp_heatsink").alias("Temp_heatsink_mean"),
        F.min_by("RUL", F.when(F.col("RUL").isNotNull(), F.col("timestamp"))).alias("RUL"),
    )


def survival(lives: DataFrame, group: str) -> DataFrame:
    """Share of lives of each ``group`` that outlast each cycle at which one failed.

    ``lives`` has a ``failure_cycle`` (NULL: stopped unfailed) and a
    ``last_cycle``. A stopped life is at risk up to its last cycle and never
    counts as a failure. Windows run over one row per group and cycle.
    """
    ends = lives.select(group, "failure_cycle", F.coalesce("failure_cycle", "last_cycle").alias("cycle_id"))
    steps = ends.groupBy(group, "cycle_id").agg(
        F.count(F.lit(1)).alias("_ended"), F.count("failure_cycle").alias("n_failed")
    )
    order = Window.partitionBy(group).orderBy("cycle_id")
    steps = steps.withColumn("at_risk", F.sum("_ended").over(order.rowsBetween(0, Window.unboundedFollowing)))
    left = F.product(F.lit(1.0) - F.col("n_failed") / F.col("at_risk"))
    return (
        steps.withColumn("survival", left.over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("n_failed") > 0)
        .select(group, "cycle_id", "at_risk", "n_failed", "survival")
    )


def order_lives(labelled: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Lives by first appearance (ties by id); the first ``floor(f * lives)`` train."""
    lives = labelled.groupBy("life_id").agg(F.min("event_time").alias("first_event_time"))
    by_day = F.floor(F.unix_micros("first_event_time") / F.lit(86_400_000_000))
    ordered = number_series(lives, [], ["first_event_time", "life_id"], by_day, "life_order")
    total = lives.agg(F.count(F.lit(1)).alias("_lives"))
    return ordered.crossJoin(total).select(
        "life_id",
        "first_event_time",
        "life_order",
        (F.col("life_order") <= F.floor(F.lit(train_fraction) * F.col("_lives"))).alias("in_train"),
    )
