"""Results do not depend on input order, partitioning or block size."""

import os

import pytest
from pyspark.sql import functions as F

from compare import compare
from ripplewatch.operators import features as feat
from ripplewatch.operators import quality
from ripplewatch.operators.series import reading_series
from ripplewatch.schemas import FEATURES, RUL_FEATURES
from ripplewatch.sources import read_readings

KEY = ["unit_id", "boot_id", "seq_no"]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_tiny_blocks_equal_one_block(spark, small_dir):
    s = reading_series(read_readings(spark, small_dir))
    cols = [*KEY, "n", "feature_n", *FEATURES, *RUL_FEATURES]
    whole = feat.monitor_features(s, ["unit_id"], "n", block_rows=1_000_000).select(*cols).toPandas()
    tiny = feat.monitor_features(s, ["unit_id"], "n", block_rows=23).select(*cols).toPandas()
    assert compare(tiny, whole, KEY, rtol=1e-12, atol=1e-12) == []
    ex_whole = feat.extract_features(s, ["unit_id"], KEY, "n", block_rows=1_000_000).toPandas()
    ex_tiny = feat.extract_features(s, ["unit_id"], KEY, "n", block_rows=10).toPandas()
    assert compare(ex_tiny, ex_whole, KEY, rtol=1e-12, atol=1e-12) == []


def test_input_order_and_partitions_do_not_matter(spark, small_dir):
    raw = read_readings(spark, small_dir)
    shuffled = raw.orderBy(F.rand(3)).repartition(13)
    a = reading_series(raw).select(*KEY, "n").toPandas()
    b = reading_series(shuffled).select(*KEY, "n").toPandas()
    assert compare(b, a, KEY) == []


def test_units_do_not_affect_each_other(spark, small_dir):
    s = reading_series(read_readings(spark, small_dir))
    one = s.select("unit_id").distinct().orderBy("unit_id").first().unit_id
    alone = feat.extract_features(s.where(F.col("unit_id") == one), ["unit_id"], KEY).toPandas()
    together = feat.extract_features(s, ["unit_id"], KEY).where(F.col("unit_id") == one).toPandas()
    assert compare(alone, together, KEY, rtol=0, atol=0) == []


def test_positions_are_dense_and_follow_event_time(spark, small_dir):
    s = reading_series(read_readings(spark, small_dir)).toPandas()
    for _, g in s.groupby("unit_id"):
        g = g.sort_values("n")
        assert list(g["n"]) == list(range(1, len(g) + 1))
        assert g["event_time"].is_monotonic_increasing


def test_gap_counts_add_up(spark, small_dir):
    raw = read_readings(spark, small_dir, normalise=False)
    gaps = quality.reading_gaps(raw).groupBy("unit_id", "boot_id").agg(F.sum("missing").alias("m"))
    per_boot = raw.groupBy("unit_id", "boot_id").agg(
        (F.max("seq_no") - F.count_distinct("seq_no")).alias("expected")
    )
    joined = per_boot.join(gaps, ["unit_id", "boot_id"], "left").fillna(0, ["m"]).collect()
    assert all(r.m == r.expected for r in joined)


def test_hot_buckets_are_split_without_changing_positions(spark, small_dir):
    raw = read_readings(spark, small_dir)
    normal = reading_series(raw).select(*KEY, "n").toPandas()
    split = reading_series(raw, hot_rows=3).select(*KEY, "n").toPandas()
    assert compare(split, normal, KEY) == []
    # Made-up pile-up: every reading of a unit stamped with the same instant.
    stuck = raw.withColumn("event_time", F.to_timestamp(F.lit("2026-05-04 00:00:00")))
    a = reading_series(stuck).select(*KEY, "n").toPandas()
    b = reading_series(stuck, hot_rows=5).select(*KEY, "n").toPandas()
    assert compare(b, a, KEY) == []



def test_global_numbering_with_split_buckets(spark, small_dir):
    from ripplewatch.operators.series import number_series, time_bucket

    rows = read_readings(spark, small_dir)
    order = ["received_at", "unit_id", "seq_no", "boot_id"]
    refine = [F.unix_micros("received_at"), F.col("unit_id"), F.floor(F.col("seq_no") / F.lit(7))]
    plain = number_series(rows, [], order, time_bucket("received_at", 3600), "k").toPandas()
    split = number_series(rows, [], order, time_bucket("received_at", 3600), "k", refine, hot_rows=2).toPandas()
    assert sorted(plain["k"]) == list(range(1, len(plain) + 1))
    cols = [*KEY, "received_at", "k"]
    a = plain[cols].sort_values(cols).reset_index(drop=True)
    b = split[cols].sort_values(cols).reset_index(drop=True)
    assert a.equals(b)
