"""Streaming jobs over the stored readings, each run to completion.

The readings are read as a file stream (declared schema, bounded bytes per
trigger) and processed with an available-now trigger. Every job returns the
content of its sink once all readings are in. Sinks and checkpoints lie in lasting
folders, so a job that runs again, in this session or a later one, takes only the
files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.operators.series import READING_KEY, SEQ_BLOCK, number_series, time_bucket
from ripplewatch.operators.verdicts import FAULT
from ripplewatch.plans.health import VERDICT_OUTPUT, assess_health, bundle_for
from ripplewatch.schemas import BUFFER, FEATURES, READINGS, RUL_FEATURES, WINDOW
from ripplewatch.session import new_work_dir, output_dir
from ripplewatch.streaming.ingest import read_reading_stream, read_sink, start_ingest
from ripplewatch.streaming.monitor import LATEST, start_features, start_monitor, status_counts, unit_table

# A pattern that matches the table itself, so that a stream reads it whether it
# is one file or a folder of part files.
READINGS_TABLE = "readings.parque[t]"
FILES_PER_TRIGGER = 1
BYTES_PER_TRIGGER = 1 << 30

def replay_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row delivered once through a file stream, numbered in arrival order."""
    work = new_work_dir(spark, "replay")
    stream = read_reading_stream(spark, f"{data_dir}/{READINGS_TABLE}", FILES_PER_TRIGGER)
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .option("path", f"{work}/rows")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = spark.read.schema(READINGS).parquet(f"{work}/rows")
    # A collector may stamp a whole file with one arrival time; such a pile-up
    # is split by exact time, unit and counter block.
    refine = [F.unix_micros("received_at"), F.col("unit_id"), F.floor(F.col("seq_no") / F.lit(SEQ_BLOCK))]
    numbered = number_series(
        rows, [], ["received_at", "unit_id", "seq_no", "boot_id"], time_bucket("received_at", 1), "arrival_n", refine
    )
    return numbered.select(*[f.name for f in READINGS.fields], "arrival_n")


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reading_stream(spark, f"{data_dir}/{READINGS_TABLE}", max_bytes_per_trigger=BYTES_PER_TRIGGER)


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings appended by the streaming ingest, up to the newest there are."""
    work = output_dir(spark, "stream_ingest", data_dir)
    ingest = start_ingest(spark, _stream(spark, data_dir), f"{work}/clean", f"{work}/quarantine", f"{work}/checkpoint")
    ingest.awaitTermination()
    return read_sink(spark, f"{work}/clean").select(*[f.name for f in READINGS.fields])


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffered monitor columns of every streamed reading after warm-up."""
    work = output_dir(spark, "stream_features", data_dir)
    start_features(_stream(spark, data_dir), f"{work}/rows", f"{work}/checkpoint", WINDOW, BUFFER).awaitTermination()
    rows = spark.read.parquet(f"{work}/rows")
    return rows.where(F.col("n") >= F.lit(WINDOW + 1)).select(
        "unit_id", "boot_id", "seq_no", "n", "feature_n", *FEATURES, *RUL_FEATURES
    )


def monitored(spark: SparkSession, data_dir: str) -> str:
    """Let the live monitor take all readings that are there; returns its sink folder.

    The monitor goes on where an earlier session ended. Newly trained models
    start a monitor of their own, as its verdicts would not compare with the
    earlier ones."""
    bundle = bundle_for(spark, data_dir)
    work = f"{output_dir(spark, 'monitor', data_dir)}/{bundle.version}"
    start_monitor(_stream(spark, data_dir), bundle, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return f"{work}/out"


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts appended by the live monitor."""
    return read_sink(spark, f"{monitored(spark, data_dir)}/verdicts").select(*VERDICT_OUTPUT)


def reconcile_live_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live verdicts that no longer hold once late readings are in their place:
    false alerts to withdraw, missed ones to raise, and other changes."""
    fields = ["n", "status", "fault_type"]
    live = monitor_stream(spark, data_dir).select(*READING_KEY, *[F.col(c).alias(f"live_{c}") for c in fields])
    final = assess_health(spark, data_dir).select(
        *READING_KEY, "event_time", *[F.col(c).alias(f"final_{c}") for c in fields]
    )
    same = F.col("live_status").eqNullSafe(F.col("final_status")) & F.col("live_fault_type").eqNullSafe(
        F.col("final_fault_type")
    )
    was, now = (F.col(f"{side}_status") == F.lit(FAULT) for side in ("live", "final"))
    correction = F.when(was & ~now, "withdrawn").when(now & ~was, "missed").otherwise("changed")
    return live.join(final, READING_KEY).where(~same).select(
        *READING_KEY, "event_time", "live_n", "final_n",
        "live_status", "live_fault_type", "final_status", "final_fault_type", correction.alias("correction"),
    )


def stream_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts appended by the live monitor."""
    return read_sink(spark, f"{monitored(spark, data_dir)}/alerts")


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of each unit so far by status."""
    return status_counts(spark, monitored(spark, data_dir))


def live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current status of every unit."""
    units = unit_table(spark, monitored(spark, data_dir)).read()
    return units.select("unit_id", *[f.name for f in LATEST], "alert_count")
