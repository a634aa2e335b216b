"""MLlib-compatible wrappers: the feature pipeline and the health monitor.

``FeaturePipeline`` is an ``Estimator``: fitting learns the per-feature mean
and population std of the 18 features of the rows it is given (typically
healthy data); the fitted ``FeaturePipelineModel`` turns any numbered series
into complete, standardised feature rows. Both can sit in a
``pyspark.ml.Pipeline`` and be saved and loaded.

``HealthMonitor`` loads a saved model bundle once and scores stored readings
or a live stream.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from ripplewatch.operators import features as feat
from ripplewatch.operators.baseline import Baseline, baseline_stats
from ripplewatch.operators.models import ModelBundle, load_bundle
from ripplewatch.operators.scoring import score_monitor_rows
from ripplewatch.schemas import WINDOW, feature_names
from ripplewatch.streaming.monitor import live_verdicts


class _FeatureParams(Params):
    windowSize = Param(Params._dummy(), "windowSize", "rolling window in readings", TypeConverters.toInt)
    seriesCols = Param(Params._dummy(), "seriesCols", "columns that identify a series", TypeConverters.toListString)
    positionCol = Param(Params._dummy(), "positionCol", "dense 1-based position in the series", TypeConverters.toString)
    keyCols = Param(Params._dummy(), "keyCols", "columns kept on every output row", TypeConverters.toListString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(windowSize=WINDOW, seriesCols=["unit_id"], positionCol="n", keyCols=["unit_id"])

    @property
    def feature_names(self) -> list[str]:
        return feature_names(self.getOrDefault(self.windowSize))

    def _features(self, df: DataFrame) -> DataFrame:
        return feat.extract_features(
            df,
            self.getOrDefault(self.seriesCols),
            self.getOrDefault(self.keyCols),
            self.getOrDefault(self.positionCol),
            self.getOrDefault(self.windowSize),
        )


class FeaturePipeline(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the scaling of the 18 features from the given rows."""

    @keyword_only
    def __init__(self, *, windowSize: int = WINDOW, seriesCols=None, positionCol: str = "n", keyCols=None) -> None:
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "FeaturePipelineModel":
        stats = baseline_stats(self._features(dataset), self.feature_names)
        base = Baseline.from_frame(stats)
        model = FeaturePipelineModel(
            windowSize=self.getOrDefault(self.windowSize),
            seriesCols=self.getOrDefault(self.seriesCols),
            positionCol=self.getOrDefault(self.positionCol),
            keyCols=self.getOrDefault(self.keyCols),
            scaling=json.dumps({"names": base.names, "means": base.means, "scales": base.scales}),
        )
        return model


class FeaturePipelineModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Complete feature rows of a series, standardised with frozen statistics."""

    scaling = Param(Params._dummy(), "scaling", "frozen feature means and scales (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, windowSize: int = WINDOW, seriesCols=None, positionCol: str = "n", keyCols=None,
                 scaling: str | None = None) -> None:
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    @property
    def baseline(self) -> Baseline:
        s = json.loads(self.getOrDefault(self.scaling))
        return Baseline(tuple(s["names"]), tuple(s["means"]), tuple(s["scales"]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.baseline.scale(self._features(dataset))


class HealthMonitor:
    """Scores readings with a saved bundle, loaded once."""

    def __init__(self, spark: SparkSession, bundle_dir: str) -> None:
        self.spark = spark
        self.bundle: ModelBundle = load_bundle(spark, bundle_dir)

    def assess(self, series: DataFrame, series_cols=("unit_id",), pos_col: str = "n") -> DataFrame:
        """Verdicts for a numbered series (stored readings)."""
        monitor = feat.monitor_features(series, list(series_cols), pos_col, self.bundle.window, self.bundle.keep)
        return score_monitor_rows(self.spark, monitor, self.bundle, pos_col)

    def watch(self, readings: DataFrame) -> DataFrame:
        """Verdicts for a stream of raw readings, as a stream. Repeats are dropped
        and a unit's readings count in the order of their arrival."""
        return live_verdicts(readings, self.bundle)
