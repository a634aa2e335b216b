"""Declared schemas and column names of the telemetry tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sensor channels delivered with every reading, in table order.
SENSORS = ["V_in", "V_out", "I_load", "V_ripple_pkpk", "Temp_heatsink"]

# Channels that get rolling statistics and a first difference.
ROLLED = ["V_out", "I_load", "V_ripple_pkpk", "Temp_heatsink"]

# Default rolling window (readings) and monitoring buffer (readings).
WINDOW = 10
BUFFER = 20


def feature_names(window: int = WINDOW) -> list[str]:
    """The 18 model features in their fixed order."""
    names = list(ROLLED) + ["P_out", "Temp_Rise_per_Watt"]
    for c in ROLLED:
        names += [f"{c}_mean_{window}", f"{c}_std_{window}", f"{c}_roc"]
    return names


FEATURES = feature_names()

# The four remaining-life features computed over a cycle or a buffer.
RUL_FEATURES = ["V_out_mean", "V_out_std", "V_ripple_pkpk_mean", "Temp_heatsink_mean"]

# Fault classes named by the labelling rule.
HEALTHY = "Healthy"
CAPACITOR = "Capacitor_Degradation"
MOSFET = "MOSFET_Degradation"
OVERHEAT = "Overheat"

_sensor_fields = [StructField(c, DoubleType()) for c in SENSORS]

READINGS = StructType(
    [
        StructField("unit_id", LongType()),
        StructField("boot_id", LongType()),
        StructField("seq_no", LongType()),
        StructField("timestamp", DoubleType()),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType()),
        *_sensor_fields,
        StructField("diag", StringType()),
    ]
)

BENCH_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("unit_id", LongType()),
        StructField("scenario", StringType()),
        StructField("started_at", TimestampType()),
        StructField("timestamp", DoubleType()),
        *_sensor_fields,
        StructField("ESR_internal_truth", DoubleType()),
        StructField("R_ds_internal_truth", DoubleType()),
        StructField("fault_label", StringType()),
    ]
)

WEAR_TESTS = StructType(
    [
        StructField("life_id", LongType()),
        StructField("unit_id", LongType()),
        StructField("cycle_id", LongType()),
        StructField("timestamp", DoubleType()),
        StructField("event_time", TimestampType()),
        *_sensor_fields,
        StructField("ESR_internal_truth", DoubleType()),
        StructField("R_ds_internal_truth", DoubleType()),
    ]
)

CONVERTERS = StructType(
    [
        StructField("unit_id", LongType()),
        StructField("serial_no", StringType()),
        StructField("model_code", StringType()),
        StructField("site", StringType()),
        StructField("role", StringType()),
        StructField("commissioned_at", TimestampType()),
        StructField("retired_at", TimestampType()),
        StructField("tags", ArrayType(StringType())),
        StructField("notes", StringType()),
    ]
)

CONVERTER_MODELS = StructType(
    [
        StructField("model_code", StringType()),
        StructField("family", StringType()),
        StructField("nominal_v_in", DoubleType()),
        StructField("duty", DoubleType()),
        StructField("load_ohm", DoubleType()),
        StructField("capacitance_uf", DoubleType()),
        StructField("nominal_esr_ohm", DoubleType()),
        StructField("nominal_rds_ohm", DoubleType()),
        StructField("inductance_uh", DoubleType()),
        StructField("f_sw_khz", DoubleType()),
        StructField("description", StringType()),
    ]
)

TABLES = {
    "readings": READINGS,
    "bench_runs": BENCH_RUNS,
    "wear_tests": WEAR_TESTS,
    "converters": CONVERTERS,
    "converter_models": CONVERTER_MODELS,
}
