"""Evaluation tables: classification report, confusion, error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Counts of each (truth, prediction) pair that occurs."""
    return df.groupBy(F.col(truth).alias("truth"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def classification_report(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then ``accuracy``,
    ``macro avg`` and ``weighted avg`` rows; 0/0 counts as 0.

    Only the confusion table (classes squared rows) is aggregated further.
    """
    conf = confusion(df.where(F.col(truth).isNotNull()), truth, prediction)
    tp = conf.where(F.col("truth") == F.col("predicted")).groupBy("truth").agg(F.sum("n_rows").alias("tp"))
    support = conf.groupBy("truth").agg(F.sum("n_rows").alias("support"))
    predicted = conf.groupBy("predicted").agg(F.sum("n_rows").alias("n_pred"))
    classes = (
        conf.select(F.col("truth").alias("class_name"))
        .union(conf.select(F.col("predicted").alias("class_name")))
        .where(F.col("class_name").isNotNull())
        .distinct()
    )
    per = (
        classes.join(tp.withColumnRenamed("truth", "class_name"), "class_name", "left")
        .join(support.withColumnRenamed("truth", "class_name"), "class_name", "left")
        .join(predicted.withColumnRenamed("predicted", "class_name"), "class_name", "left")
        .fillna(0, ["tp", "support", "n_pred"])
    )
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.withColumn("precision", p.cast("double")).withColumn("recall", r.cast("double"))
    per = per.withColumn(
        "f1",
        F.coalesce(
            F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            F.lit(0.0),
        ),
    ).withColumn("support", F.col("support").cast("long"))
    per = per.select("class_name", "precision", "recall", "f1", "support")

    totals = per.agg(
        F.sum("support").alias("total"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
    ).crossJoin(tp.agg(F.sum("tp").alias("correct")))
    acc = F.coalesce(F.try_divide(F.col("correct"), F.col("total")), F.lit(0.0)).cast("double")
    total = F.col("total").cast("long")

    def weighted(c: str):
        return F.coalesce(F.try_divide(F.col(c), F.col("total")), F.lit(0.0)).cast("double")

    def row(name: str, p, r, f):
        return F.struct(
            F.lit(name).alias("class_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            total.alias("support"),
        )

    summary = totals.select(
        F.inline(
            F.array(
                row("accuracy", acc, acc, acc),
                row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
                row("weighted avg", weighted("wp"), weighted("wr"), weighted("wf")),
            )
        )
    )
    return per.unionByName(summary)


def regression_errors(df: DataFrame, truth: str, prediction: str, group_cols: list[str] | None = None) -> DataFrame:
    """Count, MAE and R^2 (overall or per group); a constant truth gives R^2 1
    when every prediction is exact and 0 otherwise."""
    y, p = F.col(truth).cast("double"), F.col(prediction).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("n_cycles"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        F.var_pop(y).alias("_var"),
    ]
    g = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    r2 = (
        F.when(F.col("_var") > F.lit(0.0), F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n_cycles")))
        .when(F.col("_sse") == F.lit(0.0), F.lit(1.0))
        .when(F.col("n_cycles") > F.lit(0), F.lit(0.0))
    )
    return g.withColumn("r2", r2).drop("_sse", "_var")
