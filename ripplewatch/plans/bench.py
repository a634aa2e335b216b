"""Jobs over the labelled bench runs: ingest, rule labels, baseline,
detector, classifier and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.operators import labels as lab
from ripplewatch.operators import metrics
from ripplewatch.operators.baseline import baseline_stats
from ripplewatch.operators.models import top_class_columns
from ripplewatch.operators.quantiles import approx_percentile
from ripplewatch.operators.series import BENCH_KEY, keep_one, prefix_sum
from ripplewatch.plans.diagnosis import (
    CONTAMINATION,
    bench_feature_rows,
    scored_rows,
    saved_diagnosis,
    train_diagnosis,
)
from ripplewatch.plans.inputs import (
    DRIFT_SCENARIO,
    FAULT_SCENARIOS,
    HEALTHY_SCENARIO,
    bench_in_order,
    unit_models,
)
from ripplewatch.schemas import CAPACITOR, FEATURES, HEALTHY, MOSFET, OVERHEAT
from ripplewatch.session import output_dir
from ripplewatch.sources import read_bench_runs
from ripplewatch.sources.versions import replace_output

BENCH_COLUMNS = [
    "run_id",
    "unit_id",
    "scenario",
    "started_at",
    "timestamp",
    "seq",
    "V_in",
    "V_out",
    "I_load",
    "V_ripple_pkpk",
    "Temp_heatsink",
    "ESR_internal_truth",
    "R_ds_internal_truth",
    "fault_label",
]


def ingest_bench_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bench table (declared schema, NULL-normalised, copies removed,
    ``seq`` per run), written in place of the earlier one and read back."""
    clean = bench_in_order(spark, data_dir).select(*BENCH_COLUMNS)
    return spark.read.parquet(replace_output(spark, output_dir(spark, "bench_clean", data_dir), clean.write.parquet))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = keep_one(read_bench_runs(spark, data_dir), BENCH_KEY)
    return lab.label_faults(rows, unit_models(spark, data_dir))


def label_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule label of every bench row from its measured health ratios."""
    return _labelled(spark, data_dir).select(*BENCH_KEY, "esr_ratio", "rds_ratio", "rule_label")


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded labels against rule labels, per scenario."""
    return (
        _labelled(spark, data_dir)
        .groupBy("scenario", "fault_label", "rule_label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule labels scored against recorded labels."""
    return metrics.classification_report(_labelled(spark, data_dir), "fault_label", "rule_label")


def bench_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: scenario, unit, length, duration and label mix."""
    rows = keep_one(read_bench_runs(spark, data_dir), BENCH_KEY)
    lbl = F.col("fault_label")
    return rows.groupBy("run_id").agg(
        F.first("scenario").alias("scenario"),
        F.first("unit_id").alias("unit_id"),
        F.first("started_at").alias("started_at"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.max("timestamp") - F.min("timestamp")).alias("duration_s"),
        F.count_if(lbl.isNull()).alias("n_unlabelled"),
        F.count_if(lbl == F.lit(HEALTHY)).alias("n_healthy"),
        F.count_if(lbl == F.lit(CAPACITOR)).alias("n_capacitor"),
        F.count_if(lbl == F.lit(MOSFET)).alias("n_mosfet"),
        F.count_if(lbl == F.lit(OVERHEAT)).alias("n_overheat"),
    )


def concat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs stacked in run order (started_at, run_id) with a continuous row number."""
    rows = bench_in_order(spark, data_dir).select("run_id", "timestamp", "scenario", "started_at", "seq")
    runs = rows.groupBy("run_id").agg(F.first("started_at").alias("started_at"), F.max("seq").alias("_len"))
    by_day = F.floor(F.unix_micros("started_at") / F.lit(86_400_000_000))
    order = ["started_at", "run_id"]
    runs = runs.withColumn("_one", F.lit(1))
    runs = prefix_sum(runs, [], order, by_day, "_one", "run_order")
    runs = prefix_sum(runs, [], order, by_day, "_len", "_off", inclusive=False)
    return rows.join(runs.select("run_id", "run_order", "_off"), "run_id").select(
        "run_id",
        "timestamp",
        "scenario",
        F.col("run_order").cast("long"),
        (F.col("_off") + F.col("seq")).cast("long").alias("row_n"),
    )


def healthy_baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std and scale of each feature over healthy bench rows."""
    return baseline_stats(bench_feature_rows(spark, data_dir, scenarios=(HEALTHY_SCENARIO,)), FEATURES)


def align_feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows of the fault runs with their recorded label."""
    rows = bench_feature_rows(spark, data_dir, scenarios=FAULT_SCENARIOS)
    return rows.select("run_id", "timestamp", F.col("seq"), *FEATURES, "fault_label")


def encode_fault_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class indices of the recorded labels of the classifier's training rows."""
    rows = bench_feature_rows(spark, data_dir, scenarios=FAULT_SCENARIOS)
    return lab.encode_labels(rows.select("fault_label"))


def _healthy_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    diag = saved_diagnosis(spark, data_dir)
    z = diag.zrows(spark).where(F.col("scenario") == F.lit(HEALTHY_SCENARIO))
    return scored_rows(spark, diag, z)


def fit_anomaly_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Healthy training rows scored by the fitted detector."""
    return _healthy_scored(spark, data_dir).select(
        "run_id", "timestamp", "score", (F.col("score") < F.lit(0.0)).alias("flagged")
    )


def anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector's offset and how many training rows fall below it."""
    diag = saved_diagnosis(spark, data_dir)
    offset = diag.detector.offset
    return _healthy_scored(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(offset).cast("double").alias("offset"),
        F.count_if(F.col("raw") < F.lit(offset)).alias("n_below"),
    )


def approx_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset from a mergeable quantile sketch, for very large training sets."""
    return approx_percentile(_healthy_scored(spark, data_dir), "raw", CONTAMINATION)


def _fault_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    diag = saved_diagnosis(spark, data_dir)
    z = diag.zrows(spark).where(F.col("scenario").isin(*FAULT_SCENARIOS))
    return scored_rows(spark, diag, z)


def detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fault-run feature rows the detector flags."""
    return _fault_scored(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == F.lit(-1)).alias("n_flagged"),
    ).withColumn("detection_rate", F.try_divide(F.col("n_flagged"), F.col("n_rows")).cast("double"))


def detection_rate_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector flag rate per bench scenario."""
    diag = saved_diagnosis(spark, data_dir)
    scored = scored_rows(spark, diag, diag.zrows(spark))
    return (
        scored.groupBy("scenario")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("prediction") == F.lit(-1)).alias("n_flagged"),
        )
        .withColumn("flag_rate", F.try_divide(F.col("n_flagged"), F.col("n_rows")).cast("double"))
    )


def _classified(spark: SparkSession, data_dir: str, scenarios: tuple[str, ...], labelled_only: bool) -> DataFrame:
    diag = saved_diagnosis(spark, data_dir)
    z = diag.zrows(spark).where(F.col("scenario").isin(*scenarios))
    if labelled_only:
        z = z.where(F.col("fault_label").isNotNull())
    probs, cols = diag.classifier.probability_columns(z, "_p")
    top = top_class_columns(cols, diag.classifier.classes)
    return probs.withColumns(
        {**top, "probabilities": F.array(*[F.col(c) for c in cols])}
    ).drop(*cols)


def classify_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift-replay feature rows classified with a confidence."""
    out = _classified(spark, data_dir, (DRIFT_SCENARIO,), labelled_only=False)
    return out.select("run_id", "timestamp", "fault_label", "predicted", "confidence", "probabilities")


def fault_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's confusion table on its own training rows."""
    out = _classified(spark, data_dir, FAULT_SCENARIOS, labelled_only=True)
    return out.groupBy("fault_label", "predicted").agg(F.count(F.lit(1)).alias("n_rows"))


def fit_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted classifier: one row per class with its index, its trees (one
    for each round) and its training rows."""
    diag = saved_diagnosis(spark, data_dir)
    clf = diag.classifier
    trees = len(clf.trees.value) if clf.trees else 0
    summary = spark.createDataFrame(
        [(c, i, trees) for i, c in enumerate(clf.classes)], "class_name string, label_index int, n_trees int"
    )
    support = (
        diag.features(spark)
        .where(F.col("scenario").isin(*FAULT_SCENARIOS) & F.col("fault_label").isNotNull())
        .groupBy(F.col("fault_label").alias("class_name"))
        .agg(F.count(F.lit(1)).alias("support"))
    )
    return summary.join(support, "class_name", "left")


def train_diagnosis_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the diagnosis models, save them as their newest version, and report
    per class: training support, precision, recall and F1, and the detection rate."""
    train_diagnosis(spark, data_dir)
    out = _classified(spark, data_dir, FAULT_SCENARIOS, labelled_only=True)
    report = metrics.classification_report(out, "fault_label", "predicted")
    per_class = report.where(~F.col("class_name").isin("accuracy", "macro avg", "weighted avg"))
    rate = detection_rate(spark, data_dir).select("detection_rate")
    return per_class.crossJoin(rate).select("class_name", "support", "precision", "recall", "f1", "detection_rate")
