"""Rolling and buffer features against pandas, on generated series with gaps.
The series are made up by Hypothesis."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ripplewatch.operators import features as feat

CHANNELS = ["V_in", "V_out", "I_load", "V_ripple_pkpk", "Temp_heatsink"]

values = st.one_of(st.none(), st.floats(min_value=-50, max_value=50, allow_nan=False, width=32))
series_st = st.lists(st.tuples(*[values] * 5), min_size=1, max_size=60)


def expected(rows: list[tuple], window: int = 10, keep: int = 20) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=CHANNELS, dtype="float")
    out = pd.DataFrame({"n": np.arange(1, len(df) + 1)})
    for c in ["V_out", "I_load", "V_ripple_pkpk", "Temp_heatsink"]:
        r = df[c].rolling(window, min_periods=window)
        out[f"{c}_mean_10"] = r.mean()
        out[f"{c}_std_10"] = r.std()
        out[f"{c}_roc"] = df[c].diff()
    out["V_out_mean"] = df["V_out"].rolling(keep, min_periods=1).mean()
    out["V_out_std"] = df["V_out"].rolling(keep, min_periods=2).std()
    out["Temp_heatsink_mean"] = df["Temp_heatsink"].rolling(keep, min_periods=1).mean()
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series_st, block=st.sampled_from([20, 23, 1000]))
def test_windows_match_pandas(spark, rows, block):
    data = [(1, i + 1, *[None if v is None else float(v) for v in r]) for i, r in enumerate(rows)]
    schema = "unit_id long, n long, " + ", ".join(f"{c} double" for c in CHANNELS)
    s = spark.createDataFrame(data, schema)
    rolled = feat.rolling_features(s, ["unit_id"], "n", block_rows=block).toPandas().sort_values("n")
    monitor = feat.monitor_features(s, ["unit_id"], "n", block_rows=block).toPandas().sort_values("n")
    want = expected(rows)
    for c in [c for c in want.columns if c.endswith(("_10", "_roc"))]:
        assert np.allclose(rolled[c].astype(float), want[c], rtol=1e-6, atol=1e-6, equal_nan=True), c
    for c in ["V_out_mean", "V_out_std", "Temp_heatsink_mean"]:
        assert np.allclose(monitor[c].astype(float), want[c], rtol=1e-6, atol=1e-6, equal_nan=True), c
