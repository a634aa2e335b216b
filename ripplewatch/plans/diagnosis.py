"""Diagnosis models from labelled bench runs: baseline, detector, classifier.

Training builds the bench feature table once, writes it under the shared work
folder (cutting lineage, so a lost executor recomputes from that table) and
reuses it for every model and report. Every training is saved as a new version
in the model store of the data folder, where later sessions find it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.operators import features as feat
from ripplewatch.operators.baseline import Baseline, baseline_stats
from ripplewatch.operators.isolation_forest import IsolationForestModel, fit_isolation_forest, score_column
from ripplewatch.operators.boosting import FaultClassifier, fit_fault_classifier
from ripplewatch.operators.models import diagnosis_versions, load_bundle, save_diagnosis
from ripplewatch.operators.quantiles import exact_percentile
from ripplewatch.plans.inputs import FAULT_SCENARIOS, HEALTHY_SCENARIO, bench_in_order
from ripplewatch.schemas import BUFFER, FEATURES, WINDOW
from ripplewatch.session import output_dir

BENCH_KEY = ["run_id", "timestamp"]

# Model settings of the diagnosis job.
DETECTOR_TREES = 100
DETECTOR_SAMPLES = 256
CONTAMINATION = 0.01
CLASSIFIER_ROUNDS = 100
CLASSIFIER_DEPTH = 5
CLASSIFIER_RATE = 0.1
SEED = 42


def bench_feature_rows(
    spark: SparkSession, data_dir: str, window: int = WINDOW, scenarios: tuple[str, ...] | None = None
) -> DataFrame:
    """Complete feature rows of the bench runs (optionally only some
    scenarios), with scenario and recorded label."""
    bench = bench_in_order(spark, data_dir, scenarios)
    return feat.extract_features(
        bench, ["run_id"], BENCH_KEY, "seq", window, extra_cols=["scenario", "fault_label"]
    )


@dataclass
class Diagnosis:
    """Fitted diagnosis models and the table they were fitted on."""

    features_path: str
    baseline: Baseline
    detector: IsolationForestModel
    classifier: FaultClassifier
    window: int = WINDOW

    def features(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.features_path)

    def zrows(self, spark: SparkSession) -> DataFrame:
        return self.baseline.scale(self.features(spark))


# Models read from the store, by application and version: they are loaded once.
_LOADED: dict[tuple[str, str], Diagnosis] = {}


def models_dir(spark: SparkSession, data_dir: str) -> str:
    """The model store of a data folder."""
    return output_dir(spark, "models", data_dir)


def saved_diagnosis(spark: SparkSession, data_dir: str) -> Diagnosis:
    """The newest saved diagnosis models; trains them if none were ever saved."""
    store = models_dir(spark, data_dir)
    version = diagnosis_versions(spark, store).newest()
    if version is None:
        return train_diagnosis(spark, data_dir)
    features = f"{store}/features/{version}"
    key = (spark.sparkContext.applicationId, features)
    if key not in _LOADED:
        models = load_bundle(spark, store, need_regressor=False)
        _LOADED[key] = Diagnosis(features, models.baseline, models.detector, models.classifier, models.window)
    return _LOADED[key]


def fit_detector(spark: SparkSession, healthy_z: DataFrame) -> IsolationForestModel:
    """Isolation forest on healthy z-rows with its 1st-percentile offset."""
    model, _ = fit_isolation_forest(
        healthy_z, BENCH_KEY, FEATURES, DETECTOR_TREES, DETECTOR_SAMPLES, SEED
    )
    raw = healthy_z.select(score_column(spark, model).alias("raw"))
    _, offset = exact_percentile(raw, "raw", CONTAMINATION)
    model.offset = float(offset)
    return model


def train_diagnosis(spark: SparkSession, data_dir: str) -> Diagnosis:
    """Fit baseline, detector and classifier on the bench runs and save them as
    the newest version, with the feature rows they were fitted on."""
    store = models_dir(spark, data_dir)
    version = diagnosis_versions(spark, store).next()
    path = f"{store}/features/{version}"
    bench_feature_rows(spark, data_dir).write.parquet(path)
    features = spark.read.parquet(path)

    healthy = features.where(F.col("scenario") == F.lit(HEALTHY_SCENARIO))
    baseline = Baseline.from_frame(baseline_stats(healthy, FEATURES))
    z = baseline.scale(features)
    fault_z = z.where(F.col("scenario").isin(*FAULT_SCENARIOS) & F.col("fault_label").isNotNull())
    classes = sorted(r["fault_label"] for r in fault_z.select("fault_label").distinct().collect())

    # The detector and the classifier are independent: fit them concurrently.
    with ThreadPoolExecutor(max_workers=2) as pool:
        detector_job = pool.submit(fit_detector, spark, z.where(F.col("scenario") == F.lit(HEALTHY_SCENARIO)))
        classifier_job = pool.submit(
            fit_fault_classifier,
            fault_z, FEATURES, "fault_label", classes, CLASSIFIER_ROUNDS, CLASSIFIER_DEPTH, CLASSIFIER_RATE,
        )
        detector, classifier = detector_job.result(), classifier_job.result()
    save_diagnosis(spark, store, WINDOW, BUFFER, baseline, detector, classifier, version=version)
    result = Diagnosis(path, baseline, detector, classifier)
    _LOADED[spark.sparkContext.applicationId, path] = result
    return result


def scored_rows(spark: SparkSession, diag: Diagnosis, z: DataFrame) -> DataFrame:
    """Add ``raw``, ``score`` and ``prediction`` (-1 anomalous, 1 normal)."""
    scored = z.withColumn("raw", score_column(spark, diag.detector))
    return scored.withColumn("score", F.col("raw") - F.lit(diag.detector.offset)).withColumn(
        "prediction", F.when(F.col("score") < F.lit(0.0), F.lit(-1)).otherwise(F.lit(1)).cast("int")
    )
