"""Rolling, physics and buffer features of a numbered series.

All features of a series are computed in one pass over ``halo_blocks``:
the 18 model features (raw channels, output power, temperature rise per watt
and, per rolled channel, a trailing mean, sample std and first difference),
the newest complete feature row inside the monitoring buffer, and the four
remaining-life statistics over that buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ripplewatch.functions.sensors import input_power_proxy, output_power, temp_rise_per_watt
from ripplewatch.operators.series import BLOCK_ROWS, drop_halo, halo_blocks
from ripplewatch.schemas import BUFFER, RUL_FEATURES, ROLLED, SENSORS, WINDOW, feature_names


def physics_columns(df: DataFrame) -> DataFrame:
    """Add ``P_in``, ``P_out`` and ``Temp_Rise_per_Watt``."""
    return df.withColumns(
        {
            "P_in": input_power_proxy(),
            "P_out": output_power(),
            "Temp_Rise_per_Watt": temp_rise_per_watt(),
        }
    )


def _rolling_exprs(spec: WindowSpec, window: int, cols: Sequence[str]) -> dict[str, Column]:
    """Trailing mean and sample std over ``window`` rows, NULL unless all are
    present, and the first difference, for each column."""
    frame = spec.rowsBetween(-(window - 1), 0)
    out: dict[str, Column] = {}
    for c in cols:
        full = F.count(c).over(frame) == F.lit(window)
        out[f"{c}_mean_{window}"] = F.when(full, F.avg(c).over(frame))
        out[f"{c}_std_{window}"] = F.when(full, F.stddev_samp(c).over(frame))
        out[f"{c}_roc"] = F.col(c) - F.lag(c, 1).over(spec)
    return out


def _complete(window: int) -> Column:
    """True where all five sensors and all 18 features are present."""
    cols = list(dict.fromkeys(SENSORS + feature_names(window)))
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def rolling_features(
    series: DataFrame,
    series_cols: Sequence[str],
    pos_col: str = "n",
    window: int = WINDOW,
    cols: Sequence[str] = ROLLED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add trailing statistics and first differences of ``cols``."""
    blocked, spec = halo_blocks(series, series_cols, pos_col, halo=window - 1, block_rows=block_rows)
    return drop_halo(blocked.withColumns(_rolling_exprs(spec, window, cols)))


def feature_rows(
    series: DataFrame,
    series_cols: Sequence[str],
    pos_col: str = "n",
    window: int = WINDOW,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Every row of the series with its 18 features and a ``complete`` flag."""
    blocked, spec = halo_blocks(series, series_cols, pos_col, halo=window - 1, block_rows=block_rows)
    with_feats = physics_columns(blocked).withColumns(_rolling_exprs(spec, window, ROLLED))
    return drop_halo(with_feats.withColumn("complete", _complete(window)))


def extract_features(
    series: DataFrame,
    series_cols: Sequence[str],
    key_cols: Sequence[str],
    pos_col: str = "n",
    window: int = WINDOW,
    block_rows: int = BLOCK_ROWS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Complete feature rows only: keys, position and the 18 features."""
    rows = feature_rows(series, series_cols, pos_col, window, block_rows)
    return rows.where("complete").select(*key_cols, pos_col, *feature_names(window), *extra_cols)


def monitor_features(
    series: DataFrame,
    series_cols: Sequence[str],
    pos_col: str = "n",
    window: int = WINDOW,
    keep: int = BUFFER,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Per reading: its raw sensors as ``reading_<channel>``, the newest
    complete feature row within the last
    ``window + 1`` positions (``feature_n`` and its 18 unscaled values) and the
    remaining-life statistics over the last ``keep`` positions.

    A reading needs the ``keep - 1`` rows before it, which is also what the
    feature row ``window`` positions back needs, so one halo serves both.
    """
    halo = max(keep - 1, 2 * window - 1)
    names = feature_names(window)
    blocked, spec = halo_blocks(series, series_cols, pos_col, halo=halo, block_rows=block_rows)
    feats = physics_columns(blocked).withColumns(_rolling_exprs(spec, window, ROLLED))
    feats = feats.withColumn("_complete", _complete(window))

    lookback = spec.rowsBetween(-window, 0)
    buffer = spec.rowsBetween(-(keep - 1), 0)
    newest = F.last(
        F.when(F.col("_complete"), F.struct(F.col(pos_col).alias("feature_n"), *[F.col(c) for c in names])),
        ignorenulls=True,
    ).over(lookback)
    stats = {
        "V_out_mean": F.avg("V_out").over(buffer),
        "V_out_std": F.stddev_samp("V_out").over(buffer),
        "V_ripple_pkpk_mean": F.avg("V_ripple_pkpk").over(buffer),
        "Temp_heatsink_mean": F.avg("Temp_heatsink").over(buffer),
    }
    raw = {f"reading_{c}": F.col(c) for c in SENSORS}
    keep_cols = [c for c in series.columns if c not in names and c not in SENSORS]
    out = feats.withColumn("_newest", newest).withColumns(stats)
    out = drop_halo(out)
    return out.select(
        *keep_cols,
        *[v.alias(k) for k, v in raw.items()],
        F.col("_newest.feature_n").alias("feature_n"),
        *[F.col(f"_newest.{c}").alias(c) for c in names],
        *RUL_FEATURES,
    )
