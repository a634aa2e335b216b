"""Readers and writers for the telemetry tables."""

from ripplewatch.sources.tables import (
    read_bench_runs,
    read_converter_models,
    read_converters,
    read_readings,
    read_table,
    read_wear_tests,
    table_path,
)

__all__ = [
    "table_path",
    "read_table",
    "read_readings",
    "read_bench_runs",
    "read_wear_tests",
    "read_converters",
    "read_converter_models",
]
