"""Declared-schema Parquet readers for the fleet tables.

Every reader names its schema, so no job depends on inference, and stores
sensor NaN and infinities as NULL so that aggregates and comparisons treat them
as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripplewatch import schemas
from ripplewatch.functions.sensors import normalise_sensors


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, normalise: bool = True) -> DataFrame:
    """Read one table with its declared schema; optionally normalise sensors."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    return normalise_sensors(df) if normalise else df


def read_readings(spark: SparkSession, data_dir: str, normalise: bool = True) -> DataFrame:
    """Field telemetry in delivery order, copies included."""
    return read_table(spark, data_dir, "readings", normalise)


def read_bench_runs(spark: SparkSession, data_dir: str, normalise: bool = True) -> DataFrame:
    """Labelled bench recordings, copies included."""
    return read_table(spark, data_dir, "bench_runs", normalise)


def read_wear_tests(spark: SparkSession, data_dir: str, normalise: bool = True) -> DataFrame:
    """Accelerated run-to-failure recordings, copies included."""
    return read_table(spark, data_dir, "wear_tests", normalise)


def read_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of units."""
    return read_table(spark, data_dir, "converters", normalise=False)


def read_converter_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design constants per product."""
    return read_table(spark, data_dir, "converter_models", normalise=False)
