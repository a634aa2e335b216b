"""The remaining-life regressor and the bundle of all models.

A bundle is a folder of versioned artefacts. Each training job saves a new version
of its own and leaves the rest, and readers take the newest complete ones.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.operators.baseline import Baseline
from ripplewatch.operators.boosting import FaultClassifier
from ripplewatch.operators.isolation_forest import NODE_SCHEMA, IsolationForestModel
from ripplewatch.schemas import RUL_FEATURES
from ripplewatch.sources.versions import Versions, path_exists


def _assemble(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Vector of ``cols``; a NULL becomes NaN so scoring never fails on it
    (callers mask those rows)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def top_class_columns(prob_cols: list[str], classes: list[str]) -> dict[str, Column]:
    """Predicted class name (first of equal maxima) and its probability, from
    one probability column per class."""
    best = F.greatest(*[F.col(c) for c in prob_cols]) if len(prob_cols) > 1 else F.col(prob_cols[0])
    name = F.lit(classes[-1])
    for c, cls in reversed(list(zip(prob_cols[:-1], classes[:-1]))):
        name = F.when(F.col(c) == best, F.lit(cls)).otherwise(name)
    return {"predicted": name, "confidence": best}


def fit_rul_regressor(
    cycles: DataFrame,
    feature_cols: Sequence[str] = RUL_FEATURES,
    label_col: str = "RUL",
    trees: int = 100,
    depth: int = 10,
    seed: int = 42,
) -> RandomForestRegressionModel:
    """Random forest from the cycle features to RUL; every feature is a
    candidate at every split."""
    train = _assemble(cycles, feature_cols, "_rul_features").select(
        "_rul_features", F.col(label_col).cast("double").alias("_label")
    )
    rf = RandomForestRegressor(
        featuresCol="_rul_features",
        labelCol="_label",
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        maxBins=256,
        seed=seed,
    )
    return rf.fit(train)


def predict_rul(df: DataFrame, model: RandomForestRegressionModel, out: str = "RUL_prediction",
                feature_cols: Sequence[str] = RUL_FEATURES) -> DataFrame:
    """Add the regressor's prediction; rows with a NULL feature get NULL."""
    m = model.copy()
    m.setFeaturesCol("_rul_features").setPredictionCol("_rul_pred")
    scored = m.transform(_assemble(df, feature_cols, "_rul_features"))
    complete = F.greatest(*[F.col(c).isNull() for c in feature_cols]) == F.lit(False)
    return scored.withColumn(out, F.when(complete, F.col("_rul_pred"))).drop("_rul_features", "_rul_pred")


# --------------------------------------------------------------------------
# Model bundle
# --------------------------------------------------------------------------

# The two training jobs and the artefacts that each of them saves.
DIAGNOSIS = ("meta", "baseline", "detector", "classifier")
REGRESSOR = ("regressor",)
ARTEFACTS = DIAGNOSIS + REGRESSOR


@dataclass
class ModelBundle:
    """Everything the monitor needs to score readings."""

    window: int
    keep: int
    baseline: Baseline
    detector: IsolationForestModel
    classifier: FaultClassifier
    regressor: RandomForestRegressionModel | None
    metrics: dict = field(default_factory=dict)
    version: str = ""


def diagnosis_versions(spark: SparkSession, path: str) -> Versions:
    """Versions of the baseline, detector and classifier saved at ``path``."""
    return Versions(spark, path, "diagnosis")


def regressor_versions(spark: SparkSession, path: str) -> Versions:
    """Versions of the remaining-life regressor saved at ``path``."""
    return Versions(spark, path, "regressor")


def save_diagnosis(
    spark: SparkSession,
    path: str,
    window: int,
    keep: int,
    baseline: Baseline,
    detector: IsolationForestModel,
    classifier: FaultClassifier,
    metrics: dict | None = None,
    version: str | None = None,
) -> str:
    """Save the diagnosis models as a new version, each artefact in
    ``path``/<artefact>/<version>; the regressor stays as it is."""
    path = path.rstrip("/")
    versions = diagnosis_versions(spark, path)
    version = version or versions.next()
    meta = {
        "window": window,
        "keep": keep,
        "classes": classifier.classes,
        "feature_cols": classifier.feature_cols,
        "psi": detector.psi,
        "offset": detector.offset,
        "detector_features": detector.feature_cols,
        "metrics": metrics or {},
    }

    def at(artefact: str) -> str:
        return f"{path}/{artefact}/{version}"

    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.parquet(at("meta"))
    baseline.to_frame(spark).coalesce(1).write.parquet(at("baseline"))
    detector_nodes(spark, detector).coalesce(1).write.parquet(at("detector"))
    classifier.save(spark, at("classifier"))
    versions.complete(version)
    return version


def save_regressor(
    spark: SparkSession, path: str, regressor: RandomForestRegressionModel, version: str | None = None
) -> str:
    """Save the regressor as a new version; the diagnosis models stay as they are."""
    versions = regressor_versions(spark, path)
    version = version or versions.next()
    regressor.save(f"{path.rstrip('/')}/regressor/{version}")
    versions.complete(version)
    return version


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> str:
    """Save all models of a bundle as new versions."""
    save_diagnosis(
        spark, path, bundle.window, bundle.keep, bundle.baseline, bundle.detector, bundle.classifier, bundle.metrics
    )
    if bundle.regressor is not None:
        save_regressor(spark, path, bundle.regressor)
    return path.rstrip("/")


def detector_nodes(spark: SparkSession, model: IsolationForestModel) -> DataFrame:
    """The forest as a node table (bounded by trees * (2 psi - 1) rows)."""
    rows = []
    trees, width = model.feature.shape
    for t in range(trees):
        for n in range(width):
            internal = model.feature[t, n] >= 0
            if internal or model.path[t, n] > 0 or n == 0:
                rows.append(
                    (t, n, int(model.feature[t, n]), float(model.threshold[t, n]),
                     int(model.left[t, n]) if internal else -1, int(model.right[t, n]) if internal else -1,
                     float(model.path[t, n]), 0)
                )
    return spark.createDataFrame(rows, NODE_SCHEMA)


def artefact_path(spark: SparkSession, path: str, artefact: str) -> str:
    """Where the newest complete version of an artefact is; a missing one
    raises ``FileNotFoundError`` with its name."""
    versions = regressor_versions if artefact in REGRESSOR else diagnosis_versions
    version = versions(spark, path).newest()
    found = f"{path.rstrip('/')}/{artefact}/{version}"
    if version is None or not path_exists(spark, found):
        raise FileNotFoundError(f"model bundle artefact missing: {artefact} ({found if version else path})")
    return found


def load_bundle(spark: SparkSession, path: str, need_regressor: bool = True) -> ModelBundle:
    """The newest complete version of every model saved at ``path``. A missing
    artefact raises ``FileNotFoundError`` with its name."""
    at = {a: artefact_path(spark, path, a) for a in (ARTEFACTS if need_regressor else DIAGNOSIS)}
    meta = json.loads(spark.read.parquet(at["meta"]).first()["meta"])
    baseline = Baseline.from_frame(spark.read.parquet(at["baseline"]).withColumn("std", F.col("scale")))
    nodes = spark.read.parquet(at["detector"]).toPandas()
    return ModelBundle(
        window=int(meta["window"]),
        keep=int(meta["keep"]),
        baseline=baseline,
        detector=IsolationForestModel.from_nodes(nodes, meta["detector_features"], meta["psi"], meta["offset"]),
        classifier=FaultClassifier.load(spark, at["classifier"], meta["classes"], meta["feature_cols"]),
        regressor=RandomForestRegressionModel.load(at["regressor"]) if need_regressor else None,
        metrics=meta.get("metrics", {}),
        version="+".join(at[a].rsplit("/", 1)[-1] for a in ("meta", "regressor") if a in at),
    )
