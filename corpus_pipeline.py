"""Turn raw documents into a training order, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which
``run`` writes as Parquet and reads again for the next stage, so a lost executor
never costs more than the stage at hand. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.llm.decontamination import drop_contaminated
from ripplewatch.llm.mixing import cycled_curriculum, mix_sources
from ripplewatch.llm.near_copies import drop_near_copies
from ripplewatch.llm.quality_rules import apply_quality_rules
from ripplewatch.llm.substring_dedup import remove_repeated_passages
from ripplewatch.session import new_work_dir


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` brought in line with the new text."""
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", length)
    return changed.select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Boilerplate lines go, and so do documents that fail the quality rules."""
    return _like(apply_quality_rules(docs).where("kept"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document stays of each group whose 5-word runs overlap by 0.8 or more."""
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 13 words or more stay only in the document with the smallest id."""
    return _like(remove_repeated_passages(docs), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def order_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, mixed by source; repeats are rows of their own."""
    return mix_sources(docs, cycled_curriculum(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", order_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
