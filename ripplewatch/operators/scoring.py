"""Score monitor features with a model bundle into verdicts.

Shared by the batch and the streaming monitor: both produce the same monitor
columns (``feature_n``, the newest complete feature row and the buffer
statistics) and hand them here. Every row gets a detector score, and the verdict
masks the fields that do not apply, which avoids filtering and re-joining the
anomalous rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.operators.boosting import softmax
from ripplewatch.operators.isolation_forest import raw_scores
from ripplewatch.operators.models import ModelBundle, predict_rul
from ripplewatch.operators.verdicts import VERDICT_COLUMNS, verdict_columns


def diagnosis_column(spark: SparkSession, bundle: ModelBundle) -> Column:
    """Detector score of a standardised row and, where it is anomalous, the most
    likely fault (first of equal ones) with its probability.

    The function counts as non-deterministic: Spark then evaluates it once for each
    row, in its place, and does not copy it into every filter and condition above."""
    detector, classifier = bundle.detector, bundle.classifier
    forest, trees = detector.shared(spark), classifier.shared(spark)
    offset, classes = detector.offset, np.array(classifier.classes, dtype=object)
    names = list(dict.fromkeys([*detector.feature_cols, *classifier.feature_cols]))
    by_detector, by_classifier = ([names.index(c) for c in m.feature_cols] for m in (detector, classifier))

    @F.pandas_udf("score double, fault string, confidence double")
    def diagnosed(features: pd.DataFrame) -> pd.DataFrame:
        x = features.to_numpy(dtype=float, na_value=np.nan)
        known = np.flatnonzero(~np.isnan(x).all(axis=1))
        score = np.full(len(x), np.nan)
        score[known] = raw_scores(x[known][:, by_detector], forest.value) - offset
        odd = np.flatnonzero(score < 0)
        fault, confidence = np.full(len(x), None, dtype=object), np.full(len(x), np.nan)
        if trees.value is None:
            fault[odd], confidence[odd] = classes[0], 1.0
        elif len(odd):
            rows = x[odd][:, by_classifier]
            chances = softmax(trees.value.margins(np.where(np.isnan(rows), -np.inf, rows)))
            fault[odd], confidence[odd] = classes[chances.argmax(axis=1)], chances.max(axis=1)
        return pd.DataFrame({"score": score, "fault": fault, "confidence": confidence})

    return diagnosed.asNondeterministic()(F.struct(*names))


def score_monitor_rows(spark: SparkSession, monitor: DataFrame, bundle: ModelBundle, pos_col: str = "n") -> DataFrame:
    """Add the seven verdict fields to monitor rows."""
    z = bundle.baseline.scale(monitor).withColumn("_found", diagnosis_column(spark, bundle))
    found = {"_score": "_found.score", "_fault": "_found.fault", "_confidence": "_found.confidence"}
    z = z.withColumns({name: F.col(value) for name, value in found.items()}).drop("_found")
    z = predict_rul(z, bundle.regressor, "_rul")
    out = verdict_columns(z, pos_col, bundle.window)
    return out.drop("_score", "_fault", "_confidence", "_rul")


__all__ = ["score_monitor_rows", "VERDICT_COLUMNS"]
