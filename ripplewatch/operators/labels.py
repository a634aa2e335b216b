"""Rule labels from measured health ratios, and class-name encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplewatch.schemas import CAPACITOR, HEALTHY, MOSFET, OVERHEAT

# Fault thresholds of the labelling rule: ESR ratio above 1.5 or capacitance
# ratio below 0.8 means capacitor wear; on-resistance ratio above 1.3 means
# MOSFET wear; heatsink temperature above 85 degrees C means overheating.
ESR_LIMIT = 1.5
CAPACITANCE_LIMIT = 0.8
RDS_LIMIT = 1.3
TEMP_LIMIT_C = 85.0


def rule_label(
    esr_ratio: Column,
    rds_ratio: Column,
    temperature: Column,
    capacitance_ratio: Column | None = None,
) -> Column:
    """First matching rule wins; a NULL input fails its test.

    An absent capacitance ratio counts as 1 (healthy).
    """
    cap = F.lit(1.0) if capacitance_ratio is None else capacitance_ratio
    return (
        F.when((esr_ratio > F.lit(ESR_LIMIT)) | (cap < F.lit(CAPACITANCE_LIMIT)), F.lit(CAPACITOR))
        .when(rds_ratio > F.lit(RDS_LIMIT), F.lit(MOSFET))
        .when(temperature > F.lit(TEMP_LIMIT_C), F.lit(OVERHEAT))
        .otherwise(F.lit(HEALTHY))
    )


def label_faults(rows: DataFrame, unit_models: DataFrame) -> DataFrame:
    """Add ``esr_ratio``, ``rds_ratio`` and ``rule_label`` from the unit's model.

    ``unit_models`` has one row per unit (the registry size); Spark broadcasts
    it when it is small and shuffles otherwise.
    """
    joined = rows.join(unit_models, "unit_id", "left")
    esr = F.try_divide(F.col("ESR_internal_truth"), F.col("nominal_esr_ohm"))
    rds = F.try_divide(F.col("R_ds_internal_truth"), F.col("nominal_rds_ohm"))
    return (
        joined.withColumn("esr_ratio", esr)
        .withColumn("rds_ratio", rds)
        .withColumn("rule_label", rule_label(F.col("esr_ratio"), F.col("rds_ratio"), F.col("Temp_heatsink")))
        .drop("nominal_esr_ohm", "nominal_rds_ohm")
    )


def encode_labels(labels: DataFrame, label_col: str = "fault_label") -> DataFrame:
    """Distinct non-NULL class names numbered 0..K-1 in code-point order."""
    classes = labels.where(F.col(label_col).isNotNull()).select(label_col).distinct()
    # Sorting binary strings gives code-point order; one row per class.
    ordered = Window.orderBy(F.col(label_col).cast("binary"))
    return classes.select(label_col, (F.row_number().over(ordered) - F.lit(1)).cast("int").alias("label_index"))
