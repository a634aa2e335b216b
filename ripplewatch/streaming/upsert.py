"""A table of current rows that a stream keeps up to date.

Rows lie in buckets by a hash of their key. A micro-batch rewrites only the
buckets of the keys it holds, into a folder of its own:
``root``/batch=<id>/bucket=<k>. Readers take each bucket from its newest batch.
A batch that is run again starts from the versions before it and overwrites its
own folder, so it counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplewatch.sources.versions import OwnFolders, list_names

BUCKETS = 64  # each should fit in one task; more units need more buckets


class BucketTable:
    """The newest version of every bucket of one table."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: StructType, buckets: int = BUCKETS) -> None:
        self.spark, self.root, self.key, self.schema, self.buckets = spark, root.rstrip("/"), key, schema, buckets
        self._own = OwnFolders(spark)
        self._outdated: list[tuple[int, str]] = []  # (batch that replaced it, folder)
        self._batches: dict[int, list[int]] = {}  # bucket -> batches that hold a version of it
        for folder in list_names(spark, self.root):
            names = list_names(spark, f"{self.root}/{folder}") if folder.startswith("batch=") else []
            if "_SUCCESS" in names:
                for name in names:
                    if name.startswith("bucket="):
                        self._batches.setdefault(int(name[7:]), []).append(int(folder[6:]))

    def _folder(self, batch_id: int, bucket: int) -> str:
        return f"{self.root}/batch={batch_id:012d}/bucket={bucket}"

    def _newest(self, buckets: list[int], before: int) -> dict[int, str]:
        found = {k: [b for b in self._batches.get(k, []) if b < before] for k in buckets}
        return {k: self._folder(max(b), k) for k, b in found.items() if b}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The current rows of all keys."""
        return self._rows([*self._newest(list(self._batches), before=1 << 62).values()])

    def update(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows of every bucket that ``changes`` touches by
        ``merge(current rows of these buckets, changes)``."""
        # The batches before this one are settled, so what they replaced is not needed again.
        for replaced_by, folder in self._outdated:
            if replaced_by < batch_id:
                self._own.remove(folder)
        self._outdated = [x for x in self._outdated if x[0] >= batch_id]

        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [row.bucket for row in changes.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        current = self._newest(touched, batch_id)
        merged = merge(self._rows([*current.values()]), changes).select(*self.schema.names)
        merged = merged.withColumn("bucket", bucket).repartition("bucket")
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/batch={batch_id:012d}")
        for k in touched:
            self._own.add(self._folder(batch_id, k))
            self._batches[k] = [b for b in self._batches.get(k, []) if b < batch_id] + [batch_id]
        self._outdated += [(batch_id, folder) for folder in current.values()]
