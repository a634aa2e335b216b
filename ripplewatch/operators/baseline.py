"""Healthy baseline: per-feature mean and population std, and z-scaling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

BASELINE_SCHEMA = StructType(
    [
        StructField("feature", StringType()),
        StructField("position", IntegerType()),
        StructField("mean", DoubleType()),
        StructField("std", DoubleType()),
        StructField("scale", DoubleType()),
        StructField("n_rows", LongType()),
    ]
)


def baseline_stats(features: DataFrame, names: list[str]) -> DataFrame:
    """One row per feature: mean and population std over all rows; a zero std
    gets scale 1 so a constant feature scales to 0.

    A single global aggregate with partial aggregation on every task.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(names):
        aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_pop(c).alias(f"_s{i}")]
    wide = features.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(i + 1).alias("position"),
                F.col(f"_m{i}").alias("mean"),
                F.col(f"_s{i}").alias("std"),
            )
            for i, c in enumerate(names)
        ]
    )
    long = wide.select(F.col("_n").alias("n_rows"), F.inline(rows))
    return long.select(
        "feature",
        F.col("position").cast("int"),
        "mean",
        "std",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
        "n_rows",
    )


def scale_by_group(features: DataFrame, healthy: DataFrame, group: str, names: list[str]) -> DataFrame:
    """Scale each row of ``features`` against the ``healthy`` rows of its own
    ``group``. Rows whose group has no healthy row keep their place with NULLs."""
    aggs = []
    for c in names:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_std_{c}")]
    stats = healthy.groupBy(group).agg(*aggs)
    scaled = {
        c: (F.col(c) - F.col(f"_mean_{c}")) / F.when(F.col(f"_std_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_std_{c}"))
        for c in names
    }
    return features.join(stats, group, "left").withColumns(scaled).select(*features.columns)


@dataclass(frozen=True)
class Baseline:
    """Frozen scaling statistics, small enough to inline as literals."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_frame(cls, stats: DataFrame) -> "Baseline":
        rows = sorted(stats.select("feature", "position", "mean", "scale").collect(), key=lambda r: r.position)
        if not rows or any(r["mean"] is None for r in rows):
            raise ValueError("the healthy baseline has no rows to learn from")
        return cls(
            tuple(r.feature for r in rows), tuple(float(r["mean"]) for r in rows), tuple(float(r.scale) for r in rows)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(n, i + 1, m, s) for i, (n, m, s) in enumerate(zip(self.names, self.means, self.scales))],
            "feature string, position int, mean double, scale double",
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace each feature by ``(x - mean) / scale``, keeping its name."""
        return df.withColumns(
            {n: (F.col(n) - F.lit(m)) / F.lit(s) for n, m, s in zip(self.names, self.means, self.scales)}
        )
