"""Condition monitoring for fleets of DC-DC converters on Spark.

The package turns raw converter telemetry into series-ordered features,
standardises them against a healthy baseline, detects anomalies, names the
fault behind them, labels run-to-failure histories with remaining useful life
and predicts it, on stored tables and on live streams.

Layout:

* ``sources``   -- declared-schema readers and writers for the telemetry tables.
* ``functions`` -- column expressions (missing values, physics, rounding, text).
* ``operators`` -- DataFrame -> DataFrame building blocks (series, windows,
  labels, lifecycle, metrics, detector, models, verdicts, views, quality).
* ``plans``     -- named jobs that read a data folder and return a DataFrame.
* ``streaming`` -- Structured Streaming replay, ingest and live monitoring.
"""

__all__ = ["session", "schemas"]
