"""Shared inputs of the jobs: the numbered reading series and bench series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.operators.series import bench_series, reading_series
from ripplewatch.sources import read_bench_runs, read_converter_models, read_converters, read_readings

HEALTHY_SCENARIO = "healthy_profile"
FAULT_SCENARIOS = ("capacitor_wear", "mosfet_wear", "hot_start")
DRIFT_SCENARIO = "drift_replay"


def readings_in_order(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct readings (earliest delivered copy), NaN/inf as NULL, with ``n``.

    ``columns`` names the payload columns a job needs beyond the key, event
    time and arrival time, so the scan reads only those.
    """
    raw = read_readings(spark, data_dir)
    if columns is not None:
        base = ["unit_id", "boot_id", "seq_no", "event_time", "received_at"]
        raw = raw.select(*base, *[c for c in columns if c not in base])
    return reading_series(raw)


def bench_in_order(spark: SparkSession, data_dir: str, scenarios: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct bench rows, NaN/inf as NULL, with ``seq`` within the run.

    A run has one scenario, so keeping only some scenarios keeps whole runs;
    the filter is applied at the scan, before any window.
    """
    raw = read_bench_runs(spark, data_dir)
    if scenarios is not None:
        raw = raw.where(F.col("scenario").isin(*scenarios))
    return bench_series(raw)


def unit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit with the nominal constants of its model (one row per unit)."""
    models = read_converter_models(spark, data_dir).select("model_code", "nominal_esr_ohm", "nominal_rds_ohm")
    units = read_converters(spark, data_dir).select("unit_id", "model_code")
    # The model table is a fixed, tiny catalogue; broadcasting it is size-safe.
    return units.join(F.broadcast(models), "model_code").select("unit_id", "nominal_esr_ohm", "nominal_rds_ohm")
