"""Delivery-quality reports: lost readings, late delivery, copies and
overheating episodes.

Runs of consecutive values ("islands") are found by subtracting a value's rank
among the selected values from the value itself; the rank comes from
``number_series``, so a long series never sits in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ripplewatch.functions.display import utc_day
from ripplewatch.operators.series import READING_KEY, first_received, number_series
from ripplewatch.schemas import READINGS, SENSORS

QUARANTINE_REASON = "all five sensors missing"


INGESTED = StructType([*READINGS.fields, StructField("reason", StringType()), StructField("quarantined", BooleanType())])


@dataclass
class IngestResult:
    """Where the ingested readings are and how many of each kind there are. A
    kind without readings has no folder; ``clean`` then gives an empty table."""

    path: str
    n_clean: int
    n_quarantined: int

    @property
    def clean_path(self) -> str:
        return f"{self.path}/quarantined=false"

    @property
    def quarantine_path(self) -> str:
        return f"{self.path}/quarantined=true"

    def clean(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.schema(INGESTED).parquet(self.path)
        return rows.where(~F.col("quarantined")).select(*[f.name for f in READINGS.fields])


def ingest(readings: DataFrame, out_dir: str) -> IngestResult:
    """Keep the earliest delivered copy of each reading and split off readings
    with all five sensors missing. Copies are removed once: both kinds are
    written to ``out_dir``, apart by folder, and counted while writing."""
    first = first_received(readings, READING_KEY)
    all_missing = ~F.greatest(*[F.col(c).isNotNull() for c in SENSORS])
    rows = first.select(
        *[f.name for f in READINGS.fields],
        F.when(all_missing, F.lit(QUARANTINE_REASON)).alias("reason"),
        all_missing.alias("quarantined"),
    )
    counts = Observation("ingest")
    kinds = [F.count_if(~F.col("quarantined")).alias("clean"), F.count_if("quarantined").alias("quarantined")]
    rows.observe(counts, *kinds).write.partitionBy("quarantined").parquet(out_dir)
    return IngestResult(out_dir, int(counts.get["clean"]), int(counts.get["quarantined"]))


# Rows per counting bucket when ranking integer positions.
RANK_BUCKET = 100_000


def _islands(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Add ``_island`` = value minus its 1-based rank within the group.

    Consecutive integer values share an island; the island number grows by the
    number of values missing between two islands.
    """
    ranked = number_series(
        df, group_cols, [value_col], F.floor(F.col(value_col) / F.lit(RANK_BUCKET)), "_rank"
    )
    return ranked.withColumn("_island", F.col(value_col) - F.col("_rank")).drop("_rank")


def reading_gaps(readings: DataFrame) -> DataFrame:
    """One row per gap in a boot's reading counter, with 0 counted as present."""
    present = readings.select("unit_id", "boot_id", "seq_no").distinct()
    zeros = present.select("unit_id", "boot_id").distinct().withColumn("seq_no", F.lit(0).cast("long"))
    values = present.unionByName(zeros).distinct()
    islands = (
        _islands(values, ["unit_id", "boot_id"], "seq_no")
        .groupBy("unit_id", "boot_id", "_island")
        .agg(F.max("seq_no").alias("after_seq"))
    )
    # Pair each run of present counters with the next one by rank, so a boot
    # with very many gaps is still spread over many tasks.
    boot = ["unit_id", "boot_id"]
    ranked = number_series(islands, boot, ["_island"], F.floor(F.col("_island") / F.lit(RANK_BUCKET)), "_r")
    following = ranked.select(*boot, (F.col("_r") - F.lit(1)).alias("_r"), F.col("_island").alias("_next"))
    gaps = ranked.join(following, [*boot, "_r"]).withColumn("missing", F.col("_next") - F.col("_island"))
    return gaps.select(
        "unit_id",
        "boot_id",
        "after_seq",
        (F.col("after_seq") + F.col("missing") + F.lit(1)).alias("before_seq"),
        "missing",
    )


def late_readings(first_copies: DataFrame, late_s: float = 3600.0) -> DataFrame:
    """Per unit and UTC day of measurement: readings, late readings, worst delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        first_copies.withColumn("_delay", delay)
        .groupBy("unit_id", utc_day("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(F.col("_delay") > F.lit(late_s)).alias("n_late"),
            F.max("_delay").alias("max_delay_s"),
        )
    )


def delivery_copies(readings: DataFrame) -> DataFrame:
    """Per unit: delivered rows, distinct rows, distinct readings, exact repeats
    and retransmissions. Three chained aggregations, each combined map-side."""
    per_row = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_reading = per_row.groupBy("unit_id", "boot_id", "seq_no").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    per_unit = per_reading.groupBy("unit_id").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_distinct").cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return per_unit.select(
        "unit_id",
        "n_rows",
        "n_distinct_rows",
        "n_readings",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_exact_repeats"),
        (F.col("n_distinct_rows") - F.col("n_readings")).alias("n_retransmits"),
    )


def overheat_episodes(series: DataFrame, limit_c: float = 85.0, pos_col: str = "n") -> DataFrame:
    """Maximal runs of consecutive positions with temperature above ``limit_c``."""
    hot = series.where(F.col("Temp_heatsink") > F.lit(limit_c)).select(
        "unit_id", pos_col, "event_time", "Temp_heatsink"
    )
    episodes = _islands(hot, ["unit_id"], pos_col).groupBy("unit_id", "_island").agg(
        F.min(pos_col).alias("start_n"),
        F.max(pos_col).alias("end_n"),
        F.min_by("event_time", pos_col).alias("start_time"),
        F.max_by("event_time", pos_col).alias("end_time"),
        F.max("Temp_heatsink").alias("max_temp"),
    )
    return episodes.select(
        "unit_id",
        "start_n",
        "end_n",
        "start_time",
        "end_time",
        (F.col("end_n") - F.col("start_n") + F.lit(1)).alias("n_readings"),
        "max_temp",
    )
