"""Jobs over the wear tests: the labelled run-to-failure table, cycle
features, the life split and the remaining-life regressor."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ripplewatch.operators import lifecycle as life
from ripplewatch.operators.metrics import regression_errors
from ripplewatch.operators.models import fit_rul_regressor as fit_forest
from ripplewatch.operators.models import artefact_path, regressor_versions, save_regressor
from ripplewatch.operators.models import predict_rul as apply_forest
from ripplewatch.operators.series import WEAR_KEY, keep_one
from ripplewatch.plans.diagnosis import models_dir
from ripplewatch.plans.inputs import unit_models
from ripplewatch.plans.readings import field_cycle_features
from ripplewatch.schemas import RUL_FEATURES
from ripplewatch.session import output_dir
from ripplewatch.sources import read_converters, read_wear_tests, write_telemetry_csv
from ripplewatch.sources.versions import replace_output

LABELLED_COLUMNS = [
    "life_id",
    "unit_id",
    "cycle_id",
    "timestamp",
    "event_time",
    "V_in",
    "V_out",
    "I_load",
    "V_ripple_pkpk",
    "Temp_heatsink",
    "ESR_internal_truth",
    "R_ds_internal_truth",
    "RUL",
    "failed",
]

_log = logging.getLogger(__name__)

# Regressor settings.
RUL_TREES = 100
RUL_DEPTH = 10
SEED = 42
TRAIN_FRACTION = 0.8


def _wear(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_one(read_wear_tests(spark, data_dir), WEAR_KEY)


def _cut(spark: SparkSession, data_dir: str, cap_failed: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = _wear(spark, data_dir)
    health = life.cycle_health(rows, unit_models(spark, data_dir))
    kept, lives = life.cut_at_failure(health, cap_failed=cap_failed)
    return rows, kept, lives


def labelled_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-to-failure table: kept readings with ``RUL`` and ``failed``."""
    rows, kept, _ = _cut(spark, data_dir)
    return life.label_remaining_life(rows, kept).select(*LABELLED_COLUMNS)


def label_run_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled run-to-failure table in place of the earlier one, log
    its row count and return it."""
    observation = Observation("labelled")
    table = labelled_lives(spark, data_dir).observe(observation, F.count(F.lit(1)).alias("rows"))
    path = replace_output(spark, output_dir(spark, "run_to_failure", data_dir), table.write.parquet)
    _log.info("label_run_to_failure: %d rows written to %s", observation.get["rows"], path)
    return spark.read.parquet(path)


def export_telemetry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table as headered CSV in place of the earlier files and
    report the data lines written."""
    written = []
    table = labelled_lives(spark, data_dir)
    target = output_dir(spark, "run_to_failure_csv", data_dir)
    replace_output(spark, target, lambda path: written.append(write_telemetry_csv(table, path)))
    return spark.createDataFrame([(written[0],)], "rows_written bigint")


def backfill_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """RUL of every recorded cycle, without cutting at failure."""
    return life.backfill_rul(read_wear_tests(spark, data_dir))


def cut_at_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept cycles of each life with their health and whether the life failed."""
    _, kept, _ = _cut(spark, data_dir, cap_failed=True)
    return kept


def life_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per life: kept cycles, last cycle, failure and time range."""
    rows, kept, lives = _cut(spark, data_dir)
    labelled = life.label_remaining_life(rows, kept)
    per_life = labelled.groupBy("life_id").agg(
        F.first("unit_id").alias("unit_id"),
        F.count_distinct("cycle_id").alias("n_cycles"),
        F.max("cycle_id").alias("last_cycle"),
        F.first("failed").alias("failed"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return per_life.join(lives.select("life_id", "failure_cycle"), "life_id", "left").select(
        "life_id", "unit_id", "n_cycles", "last_cycle", "failed", "failure_cycle", "first_event_time", "last_event_time"
    )


def life_survival_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product model, the share of units expected to survive each wear cycle."""
    rows = read_wear_tests(spark, data_dir).select("life_id", "unit_id", "cycle_id", "ESR_internal_truth")
    _, lives = life.cut_at_failure(life.cycle_health(rows, unit_models(spark, data_dir)))
    last = rows.groupBy("life_id").agg(F.min("unit_id").alias("unit_id"), F.max("cycle_id").alias("last_cycle"))
    models = read_converters(spark, data_dir).select("unit_id", "model_code").distinct()
    return life.survival(lives.join(last, "life_id").join(models, "unit_id"), "model_code")


def cycle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per life and cycle: the four remaining-life features and RUL."""
    return life.cycle_features(labelled_lives(spark, data_dir))


def training_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lives in order of first appearance, the first 80 percent for training."""
    return life.order_lives(labelled_lives(spark, data_dir), TRAIN_FRACTION)


def split_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cycle-table row with the side of its life."""
    return _split(spark, data_dir).select("life_id", "cycle_id", "side")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_lives(spark, data_dir)
    cycles = life.cycle_features(labelled)
    lives = life.order_lives(labelled, TRAIN_FRACTION).select("life_id", "in_train")
    return cycles.join(lives, "life_id").withColumn(
        "side", F.when(F.col("in_train"), F.lit("train")).otherwise(F.lit("test"))
    )


def _complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in RUL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond & F.col("RUL").isNotNull())


@dataclass
class RulModel:
    """Fitted regressor and the cycle split it was fitted on."""

    model: RandomForestRegressionModel
    split_path: str


# Models read from the store, by application and version: they are loaded once.
_LOADED: dict[tuple[str, str], RulModel] = {}


def saved_rul(spark: SparkSession, data_dir: str) -> RulModel:
    """The newest saved regressor; trains it if none was ever saved."""
    store = models_dir(spark, data_dir)
    version = regressor_versions(spark, store).newest()
    if version is None:
        return train_rul(spark, data_dir)
    split = f"{store}/cycles/{version}"
    key = (spark.sparkContext.applicationId, split)
    if key not in _LOADED:
        _LOADED[key] = RulModel(RandomForestRegressionModel.load(artefact_path(spark, store, "regressor")), split)
    return _LOADED[key]


def train_rul(spark: SparkSession, data_dir: str) -> RulModel:
    """Fit the regressor on the training lives' complete cycles and save it as
    the newest version, with the cycles and their sides."""
    store = models_dir(spark, data_dir)
    version = regressor_versions(spark, store).next()
    path = f"{store}/cycles/{version}"
    _split(spark, data_dir).write.parquet(path)
    cycles = spark.read.parquet(path)
    train = _complete(cycles.where(F.col("side") == F.lit("train")))
    if train.isEmpty():
        raise ValueError("no complete training cycles for the remaining-life regressor")
    result = RulModel(fit_forest(train, RUL_FEATURES, "RUL", RUL_TREES, RUL_DEPTH, SEED), path)
    save_regressor(spark, store, result.model, version)
    _LOADED[spark.sparkContext.applicationId, path] = result
    return result


def fit_rul_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest: size, depth and the importance of each feature."""
    rul = saved_rul(spark, data_dir)
    imp = rul.model.featureImportances.toArray().tolist()
    rows = [(c, float(imp[i]), rul.model.getNumTrees, rul.model.totalNumNodes) for i, c in enumerate(RUL_FEATURES)]
    return spark.createDataFrame(rows, "feature string, importance double, n_trees int, total_nodes int")


def _predicted(spark: SparkSession, rul: RulModel) -> DataFrame:
    test = _complete(spark.read.parquet(rul.split_path).where(F.col("side") == F.lit("test")))
    return apply_forest(test, rul.model).select("life_id", "cycle_id", "RUL", "RUL_prediction")


def predict_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted RUL of every complete test cycle."""
    return _predicted(spark, saved_rul(spark, data_dir))


def rul_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and R^2 of the predictions, per test life."""
    return regression_errors(predict_rul(spark, data_dir), "RUL", "RUL_prediction", ["life_id"]).select(
        "life_id", "n_cycles", "mae", "r2"
    )


def train_rul_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regressor, save it as its newest version and report held-out error."""
    rul = train_rul(spark, data_dir)
    cycles = spark.read.parquet(rul.split_path)
    lives = cycles.select("life_id", "in_train").distinct().agg(
        F.count_if(F.col("in_train")).alias("n_train_lives"),
        F.count_if(~F.col("in_train")).alias("n_test_lives"),
    )
    used = _complete(cycles).agg(
        F.count_if(F.col("side") == F.lit("train")).alias("n_train_cycles"),
        F.count_if(F.col("side") == F.lit("test")).alias("n_test_cycles"),
    )
    errors = regression_errors(_predicted(spark, rul), "RUL", "RUL_prediction").select("mae", "r2")
    return lives.crossJoin(used).crossJoin(errors)


def field_rul_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted RUL of every complete 10-reading cycle of every field unit."""
    rul = saved_rul(spark, data_dir)
    cycles = field_cycle_features(spark, data_dir)
    cond = F.lit(True)
    for c in RUL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return apply_forest(cycles.where(cond), rul.model).select("unit_id", "cycle_id", "last_event_time", "RUL_prediction")
