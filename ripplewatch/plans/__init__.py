"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the fleet tables as ``<name>.parquet``. Jobs that write
(clean tables, bundles, stream sinks) write under ``spark.checkpoint.dir``.
"""
