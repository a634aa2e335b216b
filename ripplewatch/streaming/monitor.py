"""The live monitor: a stateful per-unit buffer, stateless scoring, and sinks.

Readings stream from their source straight into ``applyInPandasWithState`` keyed
by unit; its state drops repeats and keeps the buffer. Scoring reuses the batch
code on the streamed monitor columns. One ``foreachBatch`` sink appends verdicts
and alerts, one folder for each micro-batch, and updates two tables of current
rows: the status of each unit and its recent history.

Everything a micro-batch writes carries its number, and a micro-batch that is run
again after a failure reads the same files, starts from the same state and writes
over its own output. So every verdict and every alert is there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from ripplewatch.operators.models import ModelBundle
from ripplewatch.operators.scoring import score_monitor_rows
from ripplewatch.operators.verdicts import BUFFERING, FAULT, HEALTHY, PROCESSING
from ripplewatch.operators.views import alerts_from
from ripplewatch.schemas import SENSORS
from ripplewatch.streaming.buffer import INPUT_COLUMNS, OUTPUT_SCHEMA, STATE_SCHEMA, make_advance
from ripplewatch.streaming.ingest import batch_folder
from ripplewatch.streaming.upsert import BucketTable

HISTORY = 200  # readings kept for each unit's charts

# Verdicts of a unit so far, by status, as columns of its current row.
STATUS_COUNTS = {BUFFERING: "n_buffering", PROCESSING: "n_processing", HEALTHY: "n_healthy", FAULT: "alert_count"}

LATEST = [
    StructField("last_n", LongType()),
    StructField("last_event_time", TimestampType()),
    StructField("V_out", DoubleType()),
    StructField("I_load", DoubleType()),
    StructField("Temp_heatsink", DoubleType()),
    StructField("status", StringType()),
    StructField("fault_type", StringType()),
    StructField("RUL_prediction", DoubleType()),
]
UNIT_SCHEMA = StructType(
    [StructField("unit_id", LongType()), *LATEST, *[StructField(c, LongType()) for c in STATUS_COUNTS.values()]]
)
HISTORY_SCHEMA = StructType(
    [
        *[StructField(c, LongType()) for c in ("unit_id", "boot_id", "seq_no", "n")],
        StructField("event_time", TimestampType()),
        *[StructField(f"reading_{c}", DoubleType()) for c in SENSORS],
        StructField("status", StringType()),
        StructField("color", StringType()),
    ]
)


def buffered(readings: DataFrame, window: int, keep: int) -> DataFrame:
    """Monitor columns of every distinct streamed reading, from the per-unit state."""
    return readings.select(*INPUT_COLUMNS).groupBy("unit_id").applyInPandasWithState(
        make_advance(window, keep), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def live_verdicts(readings: DataFrame, bundle: ModelBundle) -> DataFrame:
    """The verdict of every distinct reading of a stream, as a stream.

    The state of a unit is in one task, but its readings are scored by many: one
    unit may send a large share of them."""
    rows = buffered(readings, bundle.window, bundle.keep)
    # As a column of its own, since rows straight from the state function cannot be shuffled.
    rows = rows.withColumn("_share", F.xxhash64("unit_id", "n")).repartition("_share").drop("_share")
    return score_monitor_rows(readings.sparkSession, rows, bundle)


def unit_table(spark: SparkSession, out: str) -> BucketTable:
    """The current status of every unit and its verdicts so far by status."""
    return BucketTable(spark, f"{out}/units", "unit_id", UNIT_SCHEMA)


def history_table(spark: SparkSession, out: str) -> BucketTable:
    """The last ``HISTORY`` readings of every unit."""
    return BucketTable(spark, f"{out}/history", "unit_id", HISTORY_SCHEMA)


def _units_of(verdicts: DataFrame) -> DataFrame:
    """A current row for each unit, from these verdicts alone."""
    named = {"last_n": "n", "last_event_time": "event_time"} | {
        c: f"reading_{c}" for c in ("V_out", "I_load", "Temp_heatsink")
    }
    latest = F.struct(*[F.col(named.get(f.name, f.name)).alias(f.name) for f in LATEST])
    counts = [F.count_if(F.col("status") == F.lit(status)).alias(c) for status, c in STATUS_COUNTS.items()]
    return verdicts.groupBy("unit_id").agg(F.max_by(latest, "n").alias("latest"), *counts).select(
        "unit_id", "latest.*", *STATUS_COUNTS.values()
    )


def _merge_units(current: DataFrame, verdicts: DataFrame) -> DataFrame:
    both = current.unionByName(_units_of(verdicts))
    latest = F.struct(*[f.name for f in LATEST])
    counts = [F.sum(c).alias(c) for c in STATUS_COUNTS.values()]
    return both.groupBy("unit_id").agg(F.max_by(latest, "last_n").alias("latest"), *counts).select(
        "unit_id", "latest.*", *STATUS_COUNTS.values()
    )


def _merge_history(current: DataFrame, verdicts: DataFrame) -> DataFrame:
    rows = current.unionByName(verdicts.select(*HISTORY_SCHEMA.names))
    newest_first = Window.partitionBy("unit_id").orderBy(F.col("n").desc())
    return rows.withColumn("_place", F.row_number().over(newest_first)).where(F.col("_place") <= HISTORY)


class MonitorSinks:
    """Everything that the monitor writes under one folder."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.out = out.rstrip("/")
        self.units, self.history = unit_table(spark, self.out), history_table(spark, self.out)

    def write(self, verdicts: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of verdicts into every sink.

        The verdicts are worked out once, for their own sink; the others read from
        there the few columns that they need."""
        folder = batch_folder(f"{self.out}/verdicts", batch_id)
        verdicts.write.mode("overwrite").parquet(folder)
        written = verdicts.sparkSession.read.schema(verdicts.schema).parquet(folder)
        alerts_from(written).write.mode("overwrite").parquet(batch_folder(f"{self.out}/alerts", batch_id))
        self.units.update(written, batch_id, _merge_units)
        self.history.update(written, batch_id, _merge_history)


def start_monitor(
    readings: DataFrame, bundle: ModelBundle, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the monitor over a stream of readings; ``available_now`` takes what
    is there and stops. Started again with the same folders, it goes on where it
    ended."""
    sinks = MonitorSinks(readings.sparkSession, out)
    writer = live_verdicts(readings, bundle).writeStream.foreachBatch(sinks.write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_features(readings: DataFrame, out: str, checkpoint: str, window: int, keep: int) -> StreamingQuery:
    """Stream only the monitor columns (no scoring) into an append sink."""
    return (
        buffered(readings, window, keep)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def status_counts(spark: SparkSession, out: str) -> DataFrame:
    """Verdicts of each unit so far by status: ``unit_id``, ``status``, ``n_verdicts``."""
    counts = F.array(*[F.struct(F.lit(s).alias("status"), F.col(c).alias("n_verdicts")) for s, c in STATUS_COUNTS.items()])
    rows = unit_table(spark, out).read().select("unit_id", F.inline(counts))
    return rows.where(F.col("n_verdicts") > 0)
