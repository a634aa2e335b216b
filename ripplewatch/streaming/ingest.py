"""Continuous ingest of readings.

Readings pass the state-store de-duplication (``streaming.dedupe``), so each
reading arrives once, as the earliest copy of the batch where it first
appeared. Each micro-batch then writes clean readings and all-missing readings
(quarantine) into per-batch folders. A batch rerun after a failure overwrites
its own folders, so the sinks hold every reading exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripplewatch.functions.sensors import normalise_sensors
from ripplewatch.schemas import READINGS, SENSORS
from ripplewatch.streaming.dedupe import first_seen_readings

QUARANTINE_REASON = "all five sensors missing"


def read_reading_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """File stream of readings with the declared schema; NaN/inf become NULL.

    A backlog is taken in micro-batches of so many files or bytes, whole files at
    a time, so a stream that was down for long does not take everything at once.
    Set one of the two."""
    reader = spark.readStream.schema(READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return normalise_sensors(reader.parquet(source))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_{batch_id:012d}"


def ingest_batch(batch: DataFrame, batch_id: int, clean_root: str, quarantine_root: str) -> None:
    """Write one micro-batch of first-seen readings into the clean and quarantine sinks."""
    first = batch
    all_missing = ~F.greatest(*[F.col(c).isNotNull() for c in SENSORS])
    first = first.withColumn("_quarantine", all_missing).persist()
    try:
        cols = [f.name for f in READINGS.fields]
        first.where(~F.col("_quarantine")).select(*cols).write.mode("overwrite").parquet(
            batch_folder(clean_root, batch_id)
        )
        first.where(F.col("_quarantine")).select(*cols, F.lit(QUARANTINE_REASON).alias("reason")).write.mode(
            "overwrite"
        ).parquet(batch_folder(quarantine_root, batch_id))
    finally:
        first.unpersist()


def start_ingest(
    spark: SparkSession,
    stream: DataFrame,
    clean_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest query; ``available_now`` processes what is there and stops."""
    writer = first_seen_readings(stream).writeStream.foreachBatch(
        lambda df, bid: ingest_batch(df, bid, clean_root, quarantine_root)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sink(spark: SparkSession, root: str) -> DataFrame:
    """Everything the batches of a sink wrote."""
    return spark.read.parquet(f"{root.rstrip('/')}/batch_*")
