"""Jobs that measure wear in the field: of capacitors, from ripple and design constants,
and of switches and joints, from thermal load cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripplewatch.operators import thermal, wear
from ripplewatch.operators.series import READING_KEY, first_received
from ripplewatch.plans.inputs import readings_in_order
from ripplewatch.sources import read_converter_models, read_converters, read_readings


def capacitor_wear_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capacitor wear of every unit and UTC day, with degraded and failed flags."""
    columns = [*READING_KEY, "event_time", "received_at", "V_in", "V_out", "V_ripple_pkpk"]
    readings = first_received(read_readings(spark, data_dir).select(*columns), READING_KEY)
    units = read_converters(spark, data_dir).select("unit_id", "model_code").distinct()
    models = read_converter_models(spark, data_dir).select("model_code", *wear.DESIGN).distinct()
    return wear.wear_by_day(readings, units.join(models, "model_code").drop("model_code"))


def capacitor_failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each unit's capacitor will fail by its daily trend, most urgent first."""
    return wear.failure_forecast(capacitor_wear_by_day(spark, data_dir))


def thermal_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thermal load cycles of every unit by temperature range in whole degrees."""
    return thermal.thermal_cycles(readings_in_order(spark, data_dir, ["Temp_heatsink"]))
