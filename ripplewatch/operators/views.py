"""Views of verdicts: alerts, display text and site keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplewatch.functions.display import fixed_decimals, fixed_with_unit, utc_day
from ripplewatch.operators.series import BLOCK_ROWS, READING_KEY, prefix_sum
from ripplewatch.operators.verdicts import FAULT

KEY = READING_KEY


def count_statuses(v: DataFrame) -> DataFrame:
    """Verdicts by status, and whether any fault was detected."""
    counts = v.groupBy("status").agg(F.count(F.lit(1)).alias("n_verdicts"))
    # At most four rows remain, so a global window over them is trivial.
    any_fault = F.max(F.col("status") == F.lit(FAULT)).over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("any_fault", any_fault)


def last_of_ticks(v: DataFrame, tick: int = 10) -> DataFrame:
    """The last verdict of every ``tick`` readings of each unit."""
    v = v.withColumn("tick", F.floor((F.col("n") - F.lit(1)) / F.lit(tick)).cast("long"))
    shown = ["seq_no", "status", "color", "fault_type", "anomaly_score", "confidence", "RUL_prediction"]
    last = v.groupBy("unit_id", "tick").agg(F.max_by(F.struct("n", *shown), "n").alias("v"))
    return last.select("unit_id", "tick", F.col("v.n").alias("last_n"), *[F.col(f"v.{c}").alias(c) for c in shown])


def newest_rul(v: DataFrame) -> DataFrame:
    """Newest remaining-life estimate of every unit that has one."""
    v = v.where(F.col("RUL_prediction").isNotNull())
    last = v.groupBy("unit_id").agg(F.max_by(F.struct("n", "event_time", "status", "RUL_prediction"), "n").alias("v"))
    return last.select("unit_id", "v.n", "v.event_time", "v.status", "v.RUL_prediction")


def alerts_by_site(alerts: DataFrame, converters: DataFrame) -> DataFrame:
    """Alerts per site, UTC day and fault type."""
    sites = converters.select("unit_id", site_key().alias("site_key"))
    return (
        alerts.join(sites, "unit_id", "left")
        .groupBy("site_key", utc_day("event_time").alias("day"), "fault_type")
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("unit_id").alias("n_units"))
    )


def incidents(v: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per spell of faults of a unit.

    A spell starts at a red verdict and lasts until the next green one; gray
    verdicts neither end it nor count. Red verdicts with the same number of
    green ones before them share a spell, and that number is a running sum over
    blocks of readings, so a long series is spread over many tasks.
    """
    decided = v.where(F.col("color").isin("red", "green")).withColumn("_green", (F.col("color") == F.lit("green")).cast("long"))
    block = F.floor((F.col("n") - F.lit(1)) / F.lit(block_rows))
    reds = prefix_sum(decided, ["unit_id"], ["n"], block, "_green", "_spell").where(F.col("color") == F.lit("red"))
    by_type = reds.groupBy("unit_id", "_spell", "fault_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("n", "event_time")).alias("_first"),
        F.max(F.struct("n", "event_time", "RUL_prediction")).alias("_last"),
        F.min("anomaly_score").alias("_worst"),
    )
    spells = by_type.groupBy("unit_id", "_spell").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_n").alias("n_alerts"),
        F.min(F.struct((-F.col("_n")).alias("rank"), "fault_type")).alias("_type"),
        F.min("_worst").alias("worst_score"),
    )
    greens = decided.groupBy("unit_id").agg(F.sum("_green").alias("_greens"))
    return spells.join(greens, "unit_id").select(
        "unit_id",
        F.col("_first.n").alias("start_n"),
        F.col("_last.n").alias("end_n"),
        F.col("_first.event_time").alias("start_time"),
        F.col("_last.event_time").alias("end_time"),
        "n_alerts",
        F.col("_type.fault_type").alias("fault_type"),
        "worst_score",
        F.col("_last.RUL_prediction").alias("last_rul"),
        (F.col("_spell") == F.col("_greens")).alias("is_open"),
    )


def alerts_from(v: DataFrame) -> DataFrame:
    """Red verdicts as alerts with a message."""
    message = F.concat(
        F.lit("ALERT: "),
        F.col("fault_type"),
        F.lit(" detected! Anomaly Score: "),
        fixed_decimals("anomaly_score", 3),
    )
    return v.where(F.col("color") == F.lit("red")).select(
        *KEY, "n", "event_time", "fault_type", "anomaly_score", message.alias("message")
    )


def summary_text(v: DataFrame) -> DataFrame:
    """Display text of each verdict and its reading."""
    ft = F.col("fault_type")
    status_text = F.when(ft.isNull() | (ft == F.lit("None")), F.col("status")).otherwise(
        F.concat(F.col("status"), F.lit(": "), ft)
    )
    return v.select(
        *KEY,
        status_text.alias("status_text"),
        F.coalesce(fixed_decimals("RUL_prediction", 1), F.lit("N/A")).alias("rul_text"),
        F.coalesce(fixed_decimals("confidence", 2), F.lit("")).alias("confidence_text"),
        fixed_with_unit("reading_V_out", 2, "V").alias("v_out_text"),
        fixed_with_unit("reading_I_load", 2, "A").alias("i_load_text"),
        fixed_with_unit("reading_Temp_heatsink", 1, "°C").alias("temp_text"),
    )


def site_key(col: str = "site") -> Column:
    """Site name with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))
