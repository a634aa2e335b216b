"""Percentiles of large columns without gathering the column in one place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most values the exact percentile brings to the driver in its last step.
MAX_CANDIDATES = 200_000


def exact_percentile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> tuple[int, float]:
    """``(n, value)``: the q-th percentile of the non-NULL values of ``col``
    with linear interpolation between neighbours (1-based position
    ``1 + q (n - 1)``).

    Approximate percentiles narrow a value bracket around the two neighbour
    ranks; counts over the data place the bracket, and only the values inside it
    (at most ``MAX_CANDIDATES``) are brought back and sorted.
    """
    x = F.col(col)
    data = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    n = data.count()
    if n == 0:
        return 0, float("nan")
    pos = 1.0 + q * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    frac = pos - lo
    lower: float | None = None
    upper: float | None = None
    for _ in range(16):
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col("_x") >= F.lit(lower))
        if upper is not None:
            cond = cond & (F.col("_x") <= F.lit(upper))
        below_expr = F.lit(0) if lower is None else F.count_if(F.col("_x") < F.lit(lower))
        row = data.agg(below_expr.alias("below"), F.count_if(cond).alias("inside")).first()
        below, inside = int(row["below"]), int(row["inside"])
        if not (below < lo and below + inside >= hi):
            # The bracket missed a neighbour rank: fall back to the full range.
            lower = upper = None
            accuracy *= 4
            continue
        if inside <= MAX_CANDIDATES:
            vals = sorted(r["_x"] for r in data.where(cond).collect())
            v_lo, v_hi = vals[lo - below - 1], vals[hi - below - 1]
            return n, v_lo + frac * (v_hi - v_lo)
        value = _among_ties(data, lower, upper, below, inside, lo, hi, frac)
        if value is not None:
            return n, value
        margin = 2.0 * inside / accuracy + 2.0
        p_a = max(0.0, (lo - below - margin) / inside)
        p_b = min(1.0, (hi - below + margin) / inside)
        a, b = data.where(cond).agg(F.percentile_approx("_x", [p_a, p_b], accuracy).alias("p")).first()["p"]
        lower = a if p_a > 0.0 else lower
        upper = b if p_b < 1.0 else upper
    raise RuntimeError("could not isolate the percentile")


def _among_ties(
    data: DataFrame, lower: float | None, upper: float | None, below: int, inside: int, lo: int, hi: int, frac: float
) -> float | None:
    """The percentile if a neighbour rank falls on an end of the bracket, where
    more equal values may stand than can be brought back."""
    if lower is None or upper is None:
        return None
    ties = data.agg(F.count_if(F.col("_x") == F.lit(lower)), F.count_if(F.col("_x") == F.lit(upper))).first()
    if below + ties[0] >= lo:
        v_hi = lower if below + ties[0] >= hi else data.where(F.col("_x") > F.lit(lower)).agg(F.min("_x")).first()[0]
        return lower + frac * (v_hi - lower)
    if below + inside - ties[1] < hi:
        before = below + inside - ties[1]
        v_lo = upper if before < lo else data.where(F.col("_x") < F.lit(upper)).agg(F.max("_x")).first()[0]
        return v_lo + frac * (upper - v_lo)
    return None


def approx_percentile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> DataFrame:
    """One row: ``n_rows`` and a value whose rank is within ``n / accuracy`` of
    ``q * n``, from Spark's mergeable quantile sketch."""
    return df.agg(
        F.count(col).alias("n_rows"),
        F.percentile_approx(col, q, accuracy).alias("offset"),
    )


def group_medians(rows: DataFrame, keys: list[str], col: str, accuracy: int = 10_000) -> DataFrame:
    """The exact median of the non-NULL values of ``col`` in every group, under the
    same name; the mean of the middle two where their count is even.

    Approximate percentiles bracket the middle of each group, and only the values
    inside the bracket, a few thousandths of them, are gathered and sorted."""
    x = F.col("_x")
    rows = rows.select(*keys, F.col(col).alias("_x")).where(x.isNotNull())
    brackets = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_x", [0.499, 0.501], accuracy).alias("_near")
    )
    brackets = brackets.select(*keys, "_n", F.col("_near")[0].alias("_low"), F.col("_near")[1].alias("_high"))
    inside = F.when((x > F.col("_low")) & (x < F.col("_high")), x)
    found = rows.join(brackets, keys).groupBy(*keys, "_n", "_low", "_high").agg(
        F.count_if(x <= F.col("_low")).alias("_under"), F.array_sort(F.collect_list(inside)).alias("_inside")
    )

    def at(place):
        return F.when(place < F.col("_under"), F.col("_low")).otherwise(
            F.coalesce(F.get("_inside", (place - F.col("_under")).cast("int")), F.col("_high"))
        )

    middle = (at(F.floor((F.col("_n") - 1) / 2)) + at(F.floor(F.col("_n") / 2))) / 2
    return found.select(*keys, middle.alias(col))
