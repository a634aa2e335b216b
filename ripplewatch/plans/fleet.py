"""Field readings against the healthy bench baseline: z-scores, anomaly
scores and per-unit drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.functions.display import utc_day
from ripplewatch.operators import features as feat
from ripplewatch.operators.baseline import Baseline, baseline_stats, scale_by_group
from ripplewatch.operators.isolation_forest import score_column
from ripplewatch.operators.peers import distribution_drift, peer_deviation
from ripplewatch.operators.series import BENCH_KEY, READING_KEY, first_received
from ripplewatch.plans.diagnosis import bench_feature_rows, saved_diagnosis
from ripplewatch.plans.inputs import HEALTHY_SCENARIO, bench_in_order, readings_in_order
from ripplewatch.schemas import FEATURES, SENSORS, WINDOW
from ripplewatch.session import new_work_dir
from ripplewatch.sources import read_converters, read_readings, write_table


def _reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.extract_features(readings_in_order(spark, data_dir, SENSORS), ["unit_id"], READING_KEY, "n", WINDOW)


def healthy_baseline(spark: SparkSession, data_dir: str) -> Baseline:
    """Baseline statistics of the healthy bench runs (18 values each)."""
    healthy = bench_feature_rows(spark, data_dir, scenarios=(HEALTHY_SCENARIO,))
    return Baseline.from_frame(baseline_stats(healthy, FEATURES))


def healthy_baseline_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading feature row as z-scores against the healthy bench baseline."""
    return healthy_baseline(spark, data_dir).scale(_reading_features(spark, data_dir))


def model_baseline_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading feature row against the healthy bench runs of its unit's own
    product model, so that products with different outputs can be compared."""
    models = read_converters(spark, data_dir).select("unit_id", "model_code").distinct()
    bench = bench_in_order(spark, data_dir, (HEALTHY_SCENARIO,))
    healthy = feat.extract_features(bench, ["run_id"], BENCH_KEY, "seq", WINDOW, extra_cols=["unit_id"])
    rows = _reading_features(spark, data_dir).join(models, "unit_id", "left")
    scaled = scale_by_group(rows, healthy.join(models, "unit_id"), "model_code", FEATURES)
    return scaled.select(*READING_KEY, "n", "model_code", *FEATURES)


def score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score and flag of every reading feature row."""
    diag = saved_diagnosis(spark, data_dir)
    z = diag.baseline.scale(_reading_features(spark, data_dir))
    score = score_column(spark, diag.detector) - F.lit(diag.detector.offset)
    return z.select(*READING_KEY, "n", score.alias("score")).withColumn(
        "prediction", F.when(F.col("score") < F.lit(0.0), F.lit(-1)).otherwise(F.lit(1)).cast("int")
    )


def unit_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and feature: rows, mean z-score and largest absolute z-score.

    Aggregates per unit first (combined map-side), then unpivots the small
    per-unit result into one row per feature.
    """
    z = healthy_baseline_zscores(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(FEATURES):
        aggs += [F.avg(c).alias(f"m{i}"), F.max(F.abs(F.col(c))).alias(f"x{i}")]
    wide = z.groupBy("unit_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean_z"), F.col(f"x{i}").alias("max_abs_z"))
            for i, c in enumerate(FEATURES)
        ]
    )
    return wide.select("unit_id", "n_rows", F.inline(rows)).select("unit_id", "feature", "n_rows", "mean_z", "max_abs_z")


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each unit strays from the other units of its product on the same day,
    also for products that were never on the bench."""
    columns = [*READING_KEY, "event_time", "received_at", "V_out", "I_load", "V_ripple_pkpk", "Temp_heatsink"]
    readings = first_received(read_readings(spark, data_dir).select(*columns), READING_KEY)
    return peer_deviation(readings, read_converters(spark, data_dir).select("unit_id", "model_code").distinct())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, UTC day and feature: how far the field data has moved from the
    healthy bench data that the models learnt from.

    Feature rows are written first, as the comparison reads them more than once."""
    work = new_work_dir(spark, "feature_drift")
    series = readings_in_order(spark, data_dir, SENSORS)
    rows = feat.extract_features(series, ["unit_id"], READING_KEY, "n", WINDOW, extra_cols=["event_time"])
    models = read_converters(spark, data_dir).select("unit_id", "model_code").distinct()
    rows = rows.join(models, "unit_id").select("model_code", utc_day("event_time").alias("day"), *FEATURES)
    write_table(rows, f"{work}/field")
    write_table(bench_feature_rows(spark, data_dir, scenarios=(HEALTHY_SCENARIO,)).select(*FEATURES), f"{work}/training")
    field, training = (spark.read.parquet(f"{work}/{name}") for name in ("field", "training"))
    return distribution_drift(field, training, ["model_code", "day"], FEATURES)
