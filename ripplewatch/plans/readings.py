"""Jobs over the field reading series: features, views and delivery quality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplewatch.functions.sensors import input_power_proxy, output_power, temp_rise_per_watt
from ripplewatch.operators import features as feat
from ripplewatch.operators import quality
from ripplewatch.operators.series import READING_KEY, READING_ORDER, first_received
from ripplewatch.plans.inputs import readings_in_order
from ripplewatch.schemas import FEATURES, ROLLED, RUL_FEATURES, WINDOW
from ripplewatch.session import output_dir
from ripplewatch.sources import read_readings
from ripplewatch.sources.versions import replace_output

_log = logging.getLogger(__name__)

KEY = READING_KEY
SENSOR_COLS = ["V_in", "V_out", "I_load", "V_ripple_pkpk", "Temp_heatsink"]


def physics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input power proxy, output power and temperature rise per watt of every reading."""
    s = first_received(read_readings(spark, data_dir), KEY)
    return s.select(
        *KEY,
        input_power_proxy().alias("P_in"),
        output_power().alias("P_out"),
        temp_rise_per_watt().alias("Temp_Rise_per_Watt"),
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 10-reading mean, sample std and first difference of the four rolled channels."""
    s = readings_in_order(spark, data_dir, ROLLED)
    rolled = feat.rolling_features(s, ["unit_id"], "n", WINDOW)
    # The 12 rolling columns follow the six raw and physics features.
    return rolled.select(*KEY, "n", *FEATURES[6:])


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-feature table of complete rows of every unit's series."""
    return feat.extract_features(readings_in_order(spark, data_dir, SENSOR_COLS), ["unit_id"], KEY, "n", WINDOW)


def telemetry_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready telemetry: ripple in millivolts and the 85 degree warning flag."""
    s = readings_in_order(spark, data_dir, SENSOR_COLS)
    return s.select(
        *KEY,
        "n",
        "event_time",
        "V_in",
        "V_out",
        "I_load",
        (F.col("V_ripple_pkpk") * F.lit(1000.0)).alias("ripple_mv"),
        "Temp_heatsink",
        (F.col("Temp_heatsink") > F.lit(85.0)).alias("over_85"),
    )


def sequence_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based series position of every distinct reading."""
    return readings_in_order(spark, data_dir, []).select(*KEY, "event_time", "n")


def assign_cycles(spark: SparkSession, data_dir: str, burst: int = 10) -> DataFrame:
    """Consecutive cycles of ``burst`` readings per unit, numbered from 0."""
    s = readings_in_order(spark, data_dir, [])
    return s.select(*KEY, "n", F.floor((F.col("n") - F.lit(1)) / F.lit(burst)).cast("long").alias("cycle_id"))


def field_cycle_features(spark: SparkSession, data_dir: str, burst: int = 10) -> DataFrame:
    """The four remaining-life features of every 10-reading cycle of every unit."""
    s = readings_in_order(spark, data_dir, ["V_out", "V_ripple_pkpk", "Temp_heatsink"]).withColumn(
        "cycle_id", F.floor((F.col("n") - F.lit(1)) / F.lit(burst)).cast("long")
    )
    return s.groupBy("unit_id", "cycle_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.avg("V_out").alias("V_out_mean"),
        F.stddev_samp("V_out").alias("V_out_std"),
        F.avg("V_ripple_pkpk").alias("V_ripple_pkpk_mean"),
        F.avg("Temp_heatsink").alias("Temp_heatsink_mean"),
    )


def _monitor_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.monitor_features(readings_in_order(spark, data_dir, SENSOR_COLS), ["unit_id"], "n")


def buffer_rul_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining-life statistics over each reading's 20-reading buffer, after warm-up."""
    m = _monitor_view(spark, data_dir)
    return m.where(F.col("n") >= F.lit(WINDOW + 1)).select(*KEY, "n", *RUL_FEATURES)


def latest_valid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest complete feature row inside each reading's buffer, after warm-up."""
    m = _monitor_view(spark, data_dir)
    return m.where(F.col("n") >= F.lit(WINDOW + 1)).select(*KEY, "n", "feature_n", *FEATURES)


def warmup_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive before a unit's buffer can yield a verdict."""
    s = readings_in_order(spark, data_dir, [])
    return s.select(*KEY, "n", (F.col("n") <= F.lit(WINDOW)).alias("buffering"))


def flag_unscorable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings after warm-up that cannot be scored, with the reason."""
    from ripplewatch.operators.verdicts import unscorable_reason

    m = _monitor_view(spark, data_dir).where(F.col("n") >= F.lit(WINDOW + 1))
    reason = unscorable_reason()
    return m.select(*KEY, "n", reason.isNotNull().alias("unscorable"), reason.alias("reason"))


def recent_history(spark: SparkSession, data_dir: str, keep: int = 200) -> DataFrame:
    """The last ``keep`` readings of every unit for its live charts.

    A ranking filter per unit; Spark applies the limit on each map task before
    the shuffle, so a long series ships at most ``keep`` rows per task.
    """
    s = readings_in_order(spark, data_dir, SENSOR_COLS)
    newest_first = Window.partitionBy("unit_id").orderBy(F.col("n").desc())
    return (
        s.withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") <= F.lit(keep))
        .select(*KEY, "n", "event_time", "V_in", "V_out", "I_load", "V_ripple_pkpk", "Temp_heatsink")
    )


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest output voltage, load current and heatsink temperature of every unit,
    and the number of its readings, which is the place of the newest."""
    columns = ["event_time", "V_out", "I_load", "Temp_heatsink"]
    first = first_received(read_readings(spark, data_dir).select(*KEY, "received_at", *columns), KEY)
    newest = F.max_by(F.struct("boot_id", "seq_no", *columns), F.struct(*READING_ORDER)).alias("r")
    units = first.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n"), newest)
    return units.select("unit_id", "n", "r.boot_id", "r.seq_no", *[f"r.{c}" for c in columns])


def overheat_episodes(spark: SparkSession, data_dir: str, limit_c: float = 85.0) -> DataFrame:
    """Maximal runs of consecutive readings above the warning line."""
    return quality.overheat_episodes(readings_in_order(spark, data_dir, ["Temp_heatsink"]), limit_c)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each boot's reading counter."""
    return quality.reading_gaps(read_readings(spark, data_dir, normalise=False))


def late_readings(spark: SparkSession, data_dir: str, late_s: float = 3600.0) -> DataFrame:
    """Delivery delay per unit and UTC day."""
    first = first_received(read_readings(spark, data_dir).select(*KEY, "event_time", "received_at"), KEY)
    return quality.late_readings(first, late_s)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and retransmissions per unit."""
    return quality.delivery_copies(read_readings(spark, data_dir, normalise=False))


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reading table: declared schema, NaN/inf as NULL, one row per reading
    (earliest delivered copy); all-missing readings go to a quarantine table.

    Both are written in place of the earlier output; the row counts are logged
    and the clean table is returned.
    """
    results = []
    readings = read_readings(spark, data_dir)
    target = output_dir(spark, "clean_readings", data_dir)
    replace_output(spark, target, lambda path: results.append(quality.ingest(readings, path)))
    _log.info("ingest_readings: %d clean, %d quarantined", results[0].n_clean, results[0].n_quarantined)
    return results[0].clean(spark)
