"""Properties of the detector, classifier, regressor and the bundle. All rows
here are made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ripplewatch.operators import isolation_forest
from ripplewatch.operators.baseline import Baseline
from ripplewatch.operators.isolation_forest import (
    IsolationForestModel,
    fit_isolation_forest,
    score_column,
)
from ripplewatch.operators.boosting import fit_fault_classifier
from ripplewatch.operators.models import (
    ModelBundle,
    fit_rul_regressor,
    load_bundle,
    predict_rul,
    save_bundle,
    top_class_columns,
)
from ripplewatch.operators.quantiles import exact_percentile

FEATS = ["f0", "f1", "f2"]


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 3))
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "id long, f0 double, f1 double, f2 double")


@pytest.fixture(scope="module")
def forest(spark, blobs):
    model, nodes = fit_isolation_forest(blobs, ["id"], FEATS, n_trees=50, max_samples=128, seed=42)
    raw = blobs.select("id", score_column(spark, model).alias("raw"))
    model.offset = exact_percentile(raw, "raw", 0.01)[1]
    return model, nodes


def test_scores_lie_in_range_and_flag_about_one_percent(spark, blobs, forest):
    model, _ = forest
    raw = blobs.select(score_column(spark, model).alias("raw")).toPandas()["raw"]
    assert (raw >= -1).all() and (raw < 0).all()
    flagged = (raw - model.offset < 0).sum()
    assert flagged <= 0.01 * len(raw) + 1


def test_planted_outliers_score_lower(spark, forest):
    model, _ = forest
    pts = spark.createDataFrame([(0.0, 0.0, 0.0), (8.0, -8.0, 8.0)], "f0 double, f1 double, f2 double")
    inner, outer = [r.raw for r in pts.select(score_column(spark, model).alias("raw")).collect()]
    assert outer < inner
    assert outer - model.offset < 0


def test_leaves_found_by_feature_are_those_of_a_walk(forest, monkeypatch):
    model, _ = forest
    x = np.random.default_rng(3).normal(size=(300, 3)) * 2
    x[:3] = np.nan, 0.0, model.threshold[0, 0]
    masked = model.arrays()
    monkeypatch.setattr(isolation_forest, "MASKED_LEAVES", 0)
    walked = model.arrays()
    assert "tables" in masked and "tables" not in walked
    assert np.array_equal(isolation_forest.raw_scores(x, masked), isolation_forest.raw_scores(x, walked))
    assert np.array_equal(isolation_forest.feature_pulls(x, masked), isolation_forest.feature_pulls(x, walked))


def test_fit_is_deterministic_and_order_free(spark, blobs, forest):
    model, _ = forest
    again, _ = fit_isolation_forest(blobs.orderBy(F.rand(5)).repartition(7), ["id"], FEATS, 50, 128, 42)
    assert np.array_equal(model.feature, again.feature)
    assert np.allclose(model.threshold, again.threshold)


def test_node_table_round_trip(spark, blobs, forest):
    model, nodes = forest
    back = IsolationForestModel.from_nodes(nodes.toPandas(), FEATS, model.psi, model.offset)
    a = blobs.select(score_column(spark, model).alias("s")).toPandas()["s"]
    b = blobs.select(score_column(spark, back).alias("s")).toPandas()["s"]
    assert np.array_equal(a.to_numpy(), b.to_numpy())


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k, name in enumerate(["Capacitor_Degradation", "MOSFET_Degradation", "Overheat"]):
        centre = np.eye(3)[k] * 4
        for i, r in enumerate(rng.normal(size=(150, 3)) + centre):
            rows.append((k * 1000 + i, *map(float, r), name))
    return spark.createDataFrame(rows, "id long, f0 double, f1 double, f2 double, fault_label string")


@pytest.fixture(scope="module")
def classifier(labelled):
    classes = ["Capacitor_Degradation", "MOSFET_Degradation", "Overheat"]
    return fit_fault_classifier(labelled, FEATS, "fault_label", classes, rounds=10, depth=3)


def test_probabilities_sum_to_one_and_beat_majority(labelled, classifier):
    scored, cols = classifier.probability_columns(labelled, "_q")
    out = scored.withColumns(top_class_columns(cols, classifier.classes)).withColumn(
        "p", F.array(*[F.col(c) for c in cols])
    ).toPandas()
    sums = out["p"].apply(sum)
    assert np.allclose(sums, 1.0, atol=1e-6)
    assert (out["confidence"] >= 1 / 3 - 1e-9).all()
    accuracy = (out["predicted"] == out["fault_label"]).mean()
    assert accuracy > 1 / 3 + 0.2


def test_regressor_predicts_within_training_range(spark):
    rng = np.random.default_rng(11)
    rows = []
    for c in range(300):
        rul = 300 - c
        rows.append((c, 5.0 - 0.001 * c, 0.01 + rng.normal() * 0.001, 0.02 + 0.0001 * c, 30.0 + 0.01 * c, rul))
    df = spark.createDataFrame(
        rows, "cycle_id long, V_out_mean double, V_out_std double, V_ripple_pkpk_mean double, Temp_heatsink_mean double, RUL long"
    )
    model = fit_rul_regressor(df, trees=20, depth=6)
    pred = predict_rul(df, model).toPandas()
    assert pred["RUL_prediction"].between(1, 300).all()
    assert np.corrcoef(pred["RUL"], pred["RUL_prediction"])[0, 1] > 0.9


def test_bundle_round_trip_and_missing_artefact(spark, scratch, forest, classifier, labelled):
    model, _ = forest
    regressor = fit_rul_regressor(
        spark.createDataFrame([(float(i), 0.1, 0.2, 30.0 + i, i) for i in range(40)],
                              "V_out_mean double, V_out_std double, V_ripple_pkpk_mean double, Temp_heatsink_mean double, RUL long"),
        trees=5, depth=3)
    base = Baseline(tuple(FEATS), (0.0, 0.0, 0.0), (1.0, 1.0, 1.0))
    bundle = ModelBundle(10, 20, base, model, classifier, regressor)
    path = save_bundle(spark, bundle, f"{scratch}/bundle")
    back = load_bundle(spark, path)
    assert back.classifier.classes == classifier.classes
    assert back.detector.offset == model.offset
    a = classifier.probabilities(labelled, "p").select("id", "p").toPandas().sort_values("id")
    b = back.classifier.probabilities(labelled, "p").select("id", "p").toPandas().sort_values("id")
    assert np.allclose(np.stack(a["p"].to_numpy()), np.stack(b["p"].to_numpy()))
    import shutil

    shutil.rmtree(f"{scratch}/bundle/detector")
    with pytest.raises(FileNotFoundError, match="detector"):
        load_bundle(spark, path)


def test_feature_pipeline_estimator_round_trip(spark, scratch, data_root):
    import os

    from pyspark.ml import Pipeline, PipelineModel

    from ripplewatch.operators.pipeline import FeaturePipeline
    from ripplewatch.operators.series import reading_series
    from ripplewatch.sources import read_readings

    series = reading_series(read_readings(spark, os.path.join(data_root, "sf0.001")))
    fitted = Pipeline(stages=[FeaturePipeline(keyCols=["unit_id", "boot_id", "seq_no"])]).fit(series)
    z = fitted.transform(series)
    stats = z.agg(*[F.avg(c).alias(c) for c in ("V_out", "Temp_heatsink_roc")]).first()
    assert abs(stats["V_out"]) < 1e-9 and abs(stats["Temp_heatsink_roc"]) < 1e-9
    fitted.write().overwrite().save(f"{scratch}/pipeline")
    back = PipelineModel.load(f"{scratch}/pipeline")
    a = z.orderBy("unit_id", "n").select("V_out").toPandas()
    b = back.transform(series).orderBy("unit_id", "n").select("V_out").toPandas()
    assert np.allclose(a["V_out"], b["V_out"])


def test_held_out_rows_beat_simple_baselines(spark, labelled):
    classes = ["Capacitor_Degradation", "MOSFET_Degradation", "Overheat"]
    train = labelled.where(F.col("id") % 2 == 0)
    test = labelled.where(F.col("id") % 2 == 1)
    clf = fit_fault_classifier(train, FEATS, "fault_label", classes, rounds=10, depth=3)
    scored, cols = clf.probability_columns(test, "_q")
    out = scored.withColumns(top_class_columns(cols, classes)).toPandas()
    majority = out["fault_label"].value_counts(normalize=True).max()
    assert (out["predicted"] == out["fault_label"]).mean() > majority

    rng = np.random.default_rng(2)
    rows = [(c % 2, 5.0 - 0.002 * (c // 2) + rng.normal() * 0.01, 0.01, 0.02 + 0.0001 * (c // 2), 30.0, 200 - c // 2)
            for c in range(400)]
    cycles = spark.createDataFrame(
        rows, "life long, V_out_mean double, V_out_std double, V_ripple_pkpk_mean double, Temp_heatsink_mean double, RUL long"
    )
    model = fit_rul_regressor(cycles.where("life = 0"), trees=20, depth=6)
    pred = predict_rul(cycles.where("life = 1"), model).toPandas()
    mae = (pred["RUL"] - pred["RUL_prediction"]).abs().mean()
    mae_of_mean = (pred["RUL"] - pred["RUL"].mean()).abs().mean()
    assert mae < mae_of_mean
