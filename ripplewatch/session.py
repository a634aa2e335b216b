"""Spark session settings and the shared work folder.

Jobs that write tables (clean readings, model bundles, stream sinks and their
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so the
library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast of small sides)
# and Arrow transfer for the pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ripplewatch",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` for this application."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a folder "
            "shared by all executors; set it on the session or the cluster"
        )
    return None


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ripplewatch/{job}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting folder of ``job`` for one data folder, the same in every session.

    It lies directly under the folder that ``spark.checkpoint.dir`` names, where
    later sessions find models, tables and stream checkpoints again."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    data_dir = data_dir.rstrip("/")
    name = data_dir.rsplit("/", 1)[-1]
    digest = hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/ripplewatch/{job}/{name}-{digest}"
