"""Missing-value normalisation and the physics features of a reading."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplewatch.schemas import SENSORS

_INF = float("inf")


def finite_or_null(col: str | Column) -> Column:
    """The value when finite, else NULL.

    Spark orders NaN above +inf, so one comparison of the absolute value
    rejects NaN, +inf and -inf, and a NULL input stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) < F.lit(_INF), c)


def normalise_sensors(df: DataFrame, cols: Iterable[str] = SENSORS) -> DataFrame:
    """Store NaN and infinities of the given double columns as NULL."""
    cols = [c for c in cols if c in df.columns]
    return df.withColumns({c: finite_or_null(c) for c in cols})


def input_power_proxy(v_in: str = "V_in", v_out: str = "V_out", nominal_v: float = 24.0) -> Column:
    """``P_in = V_in * V_out / nominal_v``; a rough proxy that is not a model input."""
    return F.col(v_in) * F.col(v_out) / F.lit(nominal_v)


def output_power(v_out: str = "V_out", i_load: str = "I_load") -> Column:
    """``P_out = V_out * I_load``."""
    return F.col(v_out) * F.col(i_load)


def temp_rise_per_watt(
    temp: str = "Temp_heatsink",
    p_out: Column | None = None,
    ambient: float = 25.0,
    eps: float = 1e-6,
) -> Column:
    """Heatsink temperature rise over ambient per output watt; NULL on a zero divisor."""
    p = output_power() if p_out is None else p_out
    return F.try_divide(F.col(temp) - F.lit(ambient), p + F.lit(eps))
