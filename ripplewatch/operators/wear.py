"""Capacitor wear from measured ripple, without trained models, and its trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplewatch.functions.display import utc_day
from ripplewatch.operators.lifecycle import FAILURE_RATIO
from ripplewatch.operators.series import number_series

DEGRADED_RATIO = 1.5

# The constants of a product model that the ripple equations need.
DESIGN = ["duty", "capacitance_uf", "nominal_esr_ohm", "inductance_uh", "f_sw_khz"]


def esr_ratio() -> Column:
    """Series resistance of the output capacitor over its nominal value.

    The ripple voltage is the ripple current times the resistance, plus what
    charging the capacitor adds. NULL where no ripple current flows or an input
    is missing.
    """
    current = F.try_divide(
        (F.col("V_in") - F.col("V_out")) * F.col("duty") * F.lit(1000.0), F.col("inductance_uh") * F.col("f_sw_khz")
    )
    charging = F.try_divide(F.lit(125.0), F.col("capacitance_uf") * F.col("f_sw_khz"))
    esr = F.try_divide(F.col("V_ripple_pkpk"), current) - charging
    return F.when(current > 0, F.try_divide(esr, F.col("nominal_esr_ohm")))


def wear_by_day(readings: DataFrame, designs: DataFrame) -> DataFrame:
    """Per unit and UTC day: readings, how many could be used, and their mean wear.

    ``designs`` has one row per unit with its ``DESIGN`` constants; a unit
    without one keeps its rows with nothing used.
    """
    ratios = readings.join(designs, "unit_id", "left").select(
        "unit_id", utc_day("event_time").alias("day"), esr_ratio().alias("ratio")
    )
    days = ratios.groupBy("unit_id", "day").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count("ratio").alias("n_used"), F.avg("ratio").alias("esr_ratio")
    )
    return days.withColumn("degraded", F.col("esr_ratio") > F.lit(DEGRADED_RATIO)).withColumn(
        "failed", F.col("esr_ratio") >= F.lit(FAILURE_RATIO)
    )


def failure_forecast(wear: DataFrame) -> DataFrame:
    """Per unit: a straight line through its daily wear, the days until the line
    reaches the failure ratio, and the unit's place in order of urgency."""
    x = F.unix_date("day")
    lines = (
        wear.where(F.col("esr_ratio").isNotNull())
        .groupBy("unit_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.max("day").alias("last_day"),
            F.avg("esr_ratio").alias("_ratio"),
            F.avg(x).alias("_day"),
            F.regr_slope(F.col("esr_ratio"), x).alias("ratio_per_day"),
        )
        .withColumn(
            "ratio_now",
            F.col("_ratio") + F.coalesce(F.col("ratio_per_day") * (F.unix_date("last_day") - F.col("_day")), F.lit(0.0)),
        )
    )
    left = (F.lit(FAILURE_RATIO) - F.col("ratio_now")) / F.col("ratio_per_day")
    lines = lines.withColumn(
        "days_left", F.when(F.col("ratio_now") >= F.lit(FAILURE_RATIO), F.lit(0.0)).when(F.col("ratio_per_day") > 0, left)
    ).withColumn("_order", F.coalesce("days_left", F.lit(float("inf"))))
    # Whole days are counted first; units that never fail share one bucket, which
    # is split by unit where it is large.
    days = F.least(F.col("_order"), F.lit(1e9))
    whole_days = F.floor(days)
    never = F.when(F.col("days_left").isNull(), F.floor(F.col("unit_id") / F.lit(100_000))).otherwise(F.lit(-(1 << 62)))
    refine = [F.floor(days * F.lit(1e6)), never]
    ranked = number_series(lines, [], ["_order", "unit_id"], whole_days, "urgency", refine)
    return ranked.select(
        "unit_id", "n_days", "last_day", "ratio_now", "ratio_per_day", "days_left", F.col("urgency").cast("long").alias("urgency")
    )
