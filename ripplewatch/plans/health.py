"""Verdicts of stored readings and the views built on them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.functions.display import utc_hour
from ripplewatch.operators import features as feat
from ripplewatch.operators import labels as lab
from ripplewatch.operators.isolation_forest import pull_column
from ripplewatch.operators.models import (
    ARTEFACTS, ModelBundle, artefact_path, diagnosis_versions, load_bundle, regressor_versions,
)
from ripplewatch.operators.scoring import score_monitor_rows
from ripplewatch.operators.series import READING_KEY
from ripplewatch.operators.verdicts import BUFFERING, FAULT, HEALTHY, PROCESSING, VERDICT_COLUMNS
from ripplewatch.operators.views import (
    alerts_by_site, alerts_from, count_statuses, incidents, last_of_ticks, newest_rul, summary_text,
)
from ripplewatch.plans.diagnosis import models_dir, train_diagnosis
from ripplewatch.plans.inputs import DRIFT_SCENARIO, bench_in_order, readings_in_order, unit_models
from ripplewatch.plans.lifecycle import train_rul
from ripplewatch.schemas import SENSORS
from ripplewatch.session import new_work_dir
from ripplewatch.sources import read_converters, write_table

KEY = READING_KEY
VERDICT_OUTPUT = [*KEY, "event_time", "n", "feature_n", *VERDICT_COLUMNS]

# Bundles by application, store and version: they are loaded once.
_LOADED: dict[tuple[str, str, str], ModelBundle] = {}


def bundle_path(spark: SparkSession, data_dir: str) -> str:
    """The model store of a data folder, which holds every model.

    Models that were never saved are trained first; otherwise nothing is."""
    store = models_dir(spark, data_dir)
    jobs = ((diagnosis_versions, train_diagnosis), (regressor_versions, train_rul))
    missing = [train for versions, train in jobs if versions(spark, store).newest() is None]
    with ThreadPoolExecutor(max_workers=2) as pool:
        for job in [pool.submit(train, spark, data_dir) for train in missing]:
            job.result()
    return store


def bundle_for(spark: SparkSession, data_dir: str) -> ModelBundle:
    """The newest saved models of a data folder."""
    store = bundle_path(spark, data_dir)
    newest = f"{diagnosis_versions(spark, store).newest()}+{regressor_versions(spark, store).newest()}"
    key = (spark.sparkContext.applicationId, store, newest)
    if key not in _LOADED:
        _LOADED[key] = load_bundle(spark, store)
    return _LOADED[key]


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reading with its verdict and its raw sensors (``reading_*``)."""
    bundle = bundle_for(spark, data_dir)
    series = readings_in_order(spark, data_dir, SENSORS)
    monitor = feat.monitor_features(series, ["unit_id"], "n", bundle.window, bundle.keep)
    return score_monitor_rows(spark, monitor, bundle)


def assess_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per stored reading."""
    return verdicts(spark, data_dir).select(*VERDICT_OUTPUT)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts by status, and whether any fault was detected."""
    return count_statuses(verdicts(spark, data_dir))


def tick_verdicts(spark: SparkSession, data_dir: str, tick: int = 10) -> DataFrame:
    """The last verdict of every ``tick`` readings of each unit."""
    return last_of_ticks(verdicts(spark, data_dir), tick)


def fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of stored readings."""
    return alerts_from(verdicts(spark, data_dir))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each verdict rendered as display text."""
    return summary_text(verdicts(spark, data_dir))


def latest_rul_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest remaining-life estimate of every unit."""
    return newest_rul(verdicts(spark, data_dir))


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features made each alert look anomalous: the pull of every feature on
    the detector's score, and the feature with the largest one."""
    detector = bundle_for(spark, data_dir).detector
    alerts = verdicts(spark, data_dir).where(F.col("color") == F.lit("red"))
    place = F.array_position("pulls", F.array_max("pulls")).cast("int")
    return alerts.withColumn("pulls", pull_column(spark, detector)).select(
        *KEY, "n", "event_time", "fault_type",
        F.element_at(F.array(*[F.lit(c) for c in detector.feature_cols]), place).alias("main_feature"),
        F.element_at(F.array(*detector.feature_cols), place).alias("main_z"),
        "pulls",
    )


def fleet_alerts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per site, UTC day and fault type."""
    return alerts_by_site(fault_alerts(spark, data_dir), read_converters(spark, data_dir))


def fault_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of each unit gathered into incidents, with those still open.

    The verdicts are written first, as incidents read them more than once and
    scoring is the costly part."""
    path = f"{new_work_dir(spark, 'fault_incidents')}/verdicts"
    columns = ["unit_id", "n", "event_time", "color", "fault_type", "anomaly_score", "RUL_prediction"]
    write_table(verdicts(spark, data_dir).select(*columns), path)
    return incidents(spark.read.parquet(path))


def replay_drift_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every bench drift run through the monitor: verdicts by status,
    false alarms before the fault set in, and the delay until it was detected."""
    bundle = bundle_for(spark, data_dir)
    runs = lab.label_faults(bench_in_order(spark, data_dir, (DRIFT_SCENARIO,)), unit_models(spark, data_dir))
    faulty = F.when(F.col("rule_label") != F.lit(lab.HEALTHY), F.col("timestamp"))
    onsets = runs.groupBy("run_id").agg(F.min(faulty).alias("onset_s"))
    series = runs.withColumnRenamed("seq", "n")
    monitor = feat.monitor_features(series, ["run_id"], "n", bundle.window, bundle.keep)
    scored = score_monitor_rows(spark, monitor, bundle).select("run_id", "timestamp", "status").join(onsets, "run_id")
    fault = F.col("status") == F.lit(FAULT)
    early = F.col("onset_s").isNull() | (F.col("timestamp") < F.col("onset_s"))
    return (
        scored.groupBy("run_id", "onset_s")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(F.col("status") == F.lit(BUFFERING)).alias("n_buffering"),
            F.count_if(F.col("status") == F.lit(PROCESSING)).alias("n_unscored"),
            F.count_if(F.col("status") == F.lit(HEALTHY)).alias("n_healthy"),
            F.count_if(fault).alias("n_faults"),
            F.count_if(fault & early).alias("n_false_alarms"),
            F.min(F.when(fault & ~early, F.col("timestamp"))).alias("_found"),
        )
        .select(
            "run_id", "n_readings", "n_buffering", "n_unscored", "n_healthy", "n_faults", "onset_s", "n_false_alarms",
            (F.col("_found") - F.col("onset_s")).alias("delay_s"),
            (F.col("n_faults") > 0).alias("detected"),
        )
    )


def save_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every model that is not saved yet; list the artefacts and where they are."""
    store = bundle_path(spark, data_dir)
    return spark.createDataFrame([(a, artefact_path(spark, store, a)) for a in ARTEFACTS], "artefact string, path string")


def load_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved bundle and describe what was restored."""
    bundle = load_bundle(spark, bundle_path(spark, data_dir))
    rows = [
        ("meta", f"window {bundle.window}, buffer {bundle.keep}"),
        ("baseline", f"{len(bundle.baseline.names)} features"),
        ("detector", f"{bundle.detector.feature.shape[0]} trees, psi {bundle.detector.psi}, offset {bundle.detector.offset:.6f}"),
        ("classifier", ", ".join(bundle.classifier.classes)),
        ("regressor", f"{bundle.regressor.getNumTrees} trees"),
    ]
    return spark.createDataFrame(rows, "artefact string, detail string")


def unit_health_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and UTC hour of measurement: readings and the share in each
    verdict status, to show when a unit began to degrade."""
    v = verdicts(spark, data_dir)
    hour = utc_hour("event_time").alias("hour")
    counts = v.groupBy("unit_id", hour).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("status") == F.lit(FAULT)).alias("n_fault"),
        F.count_if(F.col("status") == F.lit("Healthy")).alias("n_healthy"),
        F.count_if(F.col("status") == F.lit("Buffering")).alias("n_buffering"),
        F.count_if(F.col("status") == F.lit("Processing...")).alias("n_unscorable"),
    )
    return counts.select(
        "unit_id",
        "hour",
        "n_readings",
        *[
            (F.col(c) / F.col("n_readings")).alias(c.replace("n_", "share_"))
            for c in ("n_fault", "n_healthy", "n_buffering", "n_unscorable")
        ],
    )
