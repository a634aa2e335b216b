"""Thermal load cycles of a temperature series, counted by range (rainflow counting)."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000  # readings folded by one task
FAN_IN = 1_000  # folded blocks that are folded together

_FOLDED = "unit_id long, block long, ranges array<long>, counts array<double>, points array<double>"


def turning_points(values: np.ndarray) -> np.ndarray:
    """The first and last value and every local extreme; equal neighbours count once."""
    values = values[np.append(True, values[1:] != values[:-1])[: len(values)]]
    if len(values) < 3:
        return values
    rises = np.diff(values) > 0
    return values[np.concatenate([[True], rises[1:] != rises[:-1], [True]])]


def close_cycles(values: np.ndarray) -> tuple[list[float], list[float]]:
    """The ranges of all closed cycles, and the turning points that stay open.

    A cycle is closed once the ranges before and after it are at least as large.
    Cutting a series anywhere only hides larger ranges, so what one stretch closes
    stays closed, and the open points of all stretches close the rest."""
    ranges, still_open = [], []
    for value in turning_points(values).tolist():
        still_open.append(value)
        while len(still_open) > 3:
            a, b, c, d = still_open[-4:]
            if abs(b - c) > min(abs(a - b), abs(c - d)):
                break
            ranges.append(abs(b - c))
            del still_open[-3:-1]
    return ranges, still_open


def _folded(unit: int, block: int, values: np.ndarray, counts: Counter, last: bool) -> pd.DataFrame:
    ranges, still_open = close_cycles(values)
    counts.update(int(r) for r in ranges)
    if last:
        for a, b in zip(still_open, still_open[1:]):
            counts[int(abs(a - b))] += 0.5
    row = (unit, block, list(counts), [float(n) for n in counts.values()], still_open)
    return pd.DataFrame([row], columns=["unit_id", "block", "ranges", "counts", "points"])


def _fold_readings(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    return _folded(*key, rows.sort_values("n")["temperature"].to_numpy(), Counter(), last=False)


def _fold_blocks(last: bool):
    def fold(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        counts = Counter()
        for ranges, found in zip(rows["ranges"], rows["counts"]):
            counts.update(dict(zip(ranges, found)))
        return _folded(*key, np.concatenate(rows["points"].to_list()), counts, last)

    return fold


def thermal_cycles(series: DataFrame, temperature: str = "Temp_heatsink", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``unit_id``, ``range_c`` (whole degrees, rounded down) and ``n_cycles`` of a
    numbered series; what stays open counts as half cycles.

    No task takes a unit's whole series: blocks of readings are folded first, and
    only their few open turning points meet, in two more steps."""
    rows = series.where(F.col(temperature).isNotNull()).select(
        "unit_id", F.floor((F.col("n") - 1) / F.lit(block_rows)).alias("block"), "n", F.col(temperature).alias("temperature")
    )
    folded = rows.groupBy("unit_id", "block").applyInPandas(_fold_readings, _FOLDED)
    wider = F.floor(F.col("block") / F.lit(FAN_IN)).alias("wider")
    folded = folded.groupBy("unit_id", wider).applyInPandas(_fold_blocks(last=False), _FOLDED)
    folded = folded.groupBy("unit_id", F.lit(0).cast("long").alias("all")).applyInPandas(_fold_blocks(last=True), _FOLDED)
    cycles = folded.select("unit_id", F.inline(F.arrays_zip("ranges", "counts")))
    return cycles.select("unit_id", F.col("ranges").alias("range_c"), F.col("counts").alias("n_cycles"))
