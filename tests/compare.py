"""Compare a Spark job result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "bench_runs", "wear_tests", "converters", "converter_models"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, dt.date) \
                and not isinstance(s.dropna().iloc[0], dt.datetime):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).astype("datetime64[us]")
        if pd.api.types.is_bool_dtype(s) or str(s.dtype) == "boolean":
            s = s.astype("object").where(s.notna(), None)
        out[c] = s
    return out


def _key_string(df: pd.DataFrame, cols: list[str]) -> pd.Series:
    return df[cols].astype(str).agg("|".join, axis=1)


def compare(spark_df: pd.DataFrame, ref_df: pd.DataFrame, key: list[str] | None, rtol: float = 1e-7,
            atol: float = 1e-7) -> list[str]:
    """Differences between two results (empty when they agree)."""
    problems: list[str] = []
    if list(spark_df.columns) != list(ref_df.columns):
        return [f"columns differ: {list(spark_df.columns)} vs {list(ref_df.columns)}"]
    if len(spark_df) != len(ref_df):
        problems.append(f"row count {len(spark_df)} vs {len(ref_df)}")
        return problems
    a, b = _normalise(spark_df), _normalise(ref_df)
    cols = list(a.columns)
    if key:
        a = a.assign(_k=_key_string(a, key)).sort_values("_k").reset_index(drop=True)
        b = b.assign(_k=_key_string(b, key)).sort_values("_k").reset_index(drop=True)
        if not (a["_k"].to_numpy() == b["_k"].to_numpy()).all():
            return ["keys differ"]
    else:
        non_float = [c for c in cols if not pd.api.types.is_float_dtype(a[c])]
        sort_cols = non_float + [c for c in cols if c not in non_float]
        a = a.sort_values(sort_cols, na_position="first").reset_index(drop=True)
        b = b.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            if not close.all():
                i = int(np.flatnonzero(~close)[0])
                problems.append(f"{c}: {int((~close).sum())} values differ, e.g. {xv[i]!r} vs {yv[i]!r}")
        else:
            xs = x.astype(object).where(x.notna(), None).to_numpy()
            ys = y.astype(object).where(y.notna(), None).to_numpy()
            diff = [i for i in range(len(xs)) if not (xs[i] == ys[i] or (xs[i] is None and ys[i] is None))]
            if diff:
                i = diff[0]
                problems.append(f"{c}: {len(diff)} values differ, e.g. {xs[i]!r} vs {ys[i]!r}")
    return problems
