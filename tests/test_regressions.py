"""Ties, late rows, part files and long lives."""

import pytest
from pyspark.sql import functions as F

from ripplewatch.operators.lifecycle import cut_at_failure
from ripplewatch.operators.quantiles import exact_percentile
from ripplewatch.plans.live import replay_readings_stream, stream_ingest_readings


@pytest.mark.parametrize("q, value", [(0.01, 1.0), (0.5, 1.0), (0.999, 2.0)])
def test_percentile_of_many_equal_values(spark, q, value):
    rows = spark.range(500_000).select(F.when(F.col("id") < 300_000, 1.0).otherwise(2.0).alias("x"))
    assert exact_percentile(rows, "x", q) == (500_000, value)


def test_percentile_of_one_value(spark):
    assert exact_percentile(spark.range(300_000).select(F.lit(0.5).alias("x")), "x", 0.01) == (300_000, 0.5)


def test_cap_only_for_lives_that_never_fail(spark):
    cycles = spark.range(1200).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("life_id"), F.col("id").alias("cycle_id"))
    health = cycles.withColumn("health", F.when((F.col("life_id") == 1) & (F.col("cycle_id") >= 1100), 4.0).otherwise(1.0))
    kept, _ = cut_at_failure(health, cap_failed=False)
    assert {r.life_id: r["count"] for r in kept.groupBy("life_id").count().collect()} == {1: 1100, 2: 1000}


def test_streams_read_part_files_that_arrive_out_of_order(spark, data_root, scratch):
    readings = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")
    # Five files that each span the whole time range, one for each trigger.
    readings.repartition(5, "seq_no").write.parquet(f"{scratch}/readings.parquet")
    assert replay_readings_stream(spark, scratch).count() == readings.count()
    # The stored table is one file, so one trigger takes all of it.
    key = ["unit_id", "boot_id", "seq_no"]
    expected = stream_ingest_readings(spark, f"{data_root}/sf0.001").select(*key)
    found = stream_ingest_readings(spark, scratch).select(*key)
    assert found.count() == found.distinct().count() == expected.count()
    assert found.exceptAll(expected).isEmpty()
