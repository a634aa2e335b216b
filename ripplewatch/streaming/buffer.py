"""Per-unit state of the live monitor: readings seen, and the last few of them.

The state of a unit is the reading counters it has sent, as merged intervals per
boot, its number of distinct readings and the sensors of its last ``keep - 1``;
models never enter the state. A micro-batch drops repeats, sorts a unit's new
readings by arrival, appends them to the kept tail and computes, for every new
reading, the newest complete feature row within the last ``window + 1``
positions and the buffer statistics over the last ``keep`` positions -- the same
columns the batch monitor computes with windows. Repeats and the buffer share one
state, so a batch that is run again after a failure finds both as they were.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType, ArrayType

from ripplewatch.schemas import BUFFER, FEATURES, ROLLED, RUL_FEATURES, SENSORS, WINDOW
from ripplewatch.streaming.dedupe import already_seen, merge_intervals

ARRIVAL = ["received_at", "event_time", "seq_no", "boot_id"]

CHUNK_ROWS = 50_000  # readings of one unit whose features are worked out at once

SEEN = ["boots", "starts", "ends"]
STATE_SCHEMA = StructType(
    [StructField("n", LongType())]
    + [StructField(c, ArrayType(DoubleType())) for c in SENSORS]
    + [StructField(c, ArrayType(LongType())) for c in SEEN]
)

INPUT_COLUMNS = ["unit_id", "boot_id", "seq_no", "event_time", "received_at", *SENSORS]

OUTPUT_SCHEMA = StructType(
    [
        StructField("unit_id", LongType()),
        StructField("boot_id", LongType()),
        StructField("seq_no", LongType()),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("n", LongType()),
        *[StructField(f"reading_{c}", DoubleType()) for c in SENSORS],
        StructField("feature_n", LongType()),
        *[StructField(c, DoubleType()) for c in FEATURES],
        *[StructField(c, DoubleType()) for c in RUL_FEATURES],
    ]
)


def buffer_columns(frame: pd.DataFrame, first_pos: int, window: int = WINDOW, keep: int = BUFFER) -> pd.DataFrame:
    """Monitor columns for every row of ``frame`` (sensors in series order,
    the first at position ``first_pos``). Rows whose look-back reaches before
    the frame are exact only if the frame starts at the series start or holds
    ``keep - 1`` earlier rows."""
    s = {c: frame[c].astype(float) for c in SENSORS}
    p_out = s["V_out"] * s["I_load"]
    den = p_out + 1e-6
    feats = {
        "V_out": s["V_out"],
        "I_load": s["I_load"],
        "V_ripple_pkpk": s["V_ripple_pkpk"],
        "Temp_heatsink": s["Temp_heatsink"],
        "P_out": p_out,
        "Temp_Rise_per_Watt": ((s["Temp_heatsink"] - 25.0) / den).where(den != 0),
    }
    for c in ROLLED:
        r = s[c].rolling(window, min_periods=window)
        feats[f"{c}_mean_{window}"] = r.mean()
        feats[f"{c}_std_{window}"] = r.std(ddof=1)
        feats[f"{c}_roc"] = s[c].diff()
    f = np.column_stack([feats[c] for c in FEATURES])
    complete = ~np.isnan(f).any(axis=1) & ~np.isnan(np.column_stack([*s.values()])).any(axis=1)
    place = np.arange(len(frame))
    newest = pd.Series(np.where(complete, place, np.nan)).rolling(window + 1, min_periods=1).max().to_numpy()
    found = ~np.isnan(newest)
    picked = np.where(found[:, None], f[np.where(found, newest, 0).astype(np.int64)], np.nan)
    stats = {
        "V_out_mean": s["V_out"].rolling(keep, min_periods=1).mean(),
        "V_out_std": s["V_out"].rolling(keep, min_periods=2).std(ddof=1),
        "V_ripple_pkpk_mean": s["V_ripple_pkpk"].rolling(keep, min_periods=1).mean(),
        "Temp_heatsink_mean": s["Temp_heatsink"].rolling(keep, min_periods=1).mean(),
    }
    # One frame from all columns at once, as adding them one by one takes far longer.
    return pd.DataFrame(
        {"feature_n": newest + first_pos, **dict(zip(FEATURES, picked.T)), **stats, "n": place + first_pos},
        index=frame.index,
    )


class SeenReadings:
    """The reading counters that a unit has sent, as closed intervals per boot."""

    def __init__(self, boots: list[int], starts: list[int], ends: list[int]) -> None:
        self.boots, self.starts, self.ends = (np.asarray(x, np.int64) for x in (boots, starts, ends))

    def first_seen(self, rows: pd.DataFrame) -> pd.DataFrame:
        """The rows that are new, each once, which count as seen from now on."""
        rows = rows.drop_duplicates(["boot_id", "seq_no"], keep="first")
        fresh = np.zeros(len(rows), bool)
        boots = rows["boot_id"].to_numpy(np.int64)
        counters = rows["seq_no"].to_numpy(np.int64)
        kept = [[x[~np.isin(self.boots, boots)]] for x in (self.boots, self.starts, self.ends)]
        for boot in np.unique(boots):
            mine, known = np.flatnonzero(boots == boot), self.boots == boot
            starts, ends = self.starts[known], self.ends[known]
            new = ~already_seen(counters[mine], starts, ends)
            fresh[mine] = new
            added = counters[mine][new]
            starts, ends = merge_intervals(np.concatenate([starts, added]), np.concatenate([ends, added]))
            for column, values in zip(kept, (np.full(len(starts), boot), starts, ends)):
                column.append(values)
        self.boots, self.starts, self.ends = (np.concatenate(x) for x in kept)
        return rows[fresh]


def make_advance(window: int = WINDOW, keep: int = BUFFER, chunk_rows: int = CHUNK_ROWS):
    """The state function for ``applyInPandasWithState``."""
    tail_len = keep - 1

    def advance(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(chunks), ignore_index=True)
        n, *rest = state.get if state.exists else (0, *[[] for _ in STATE_SCHEMA.names[1:]])
        tail = pd.DataFrame({c: pd.Series(v, dtype="float") for c, v in zip(SENSORS, rest)})
        seen = SeenReadings(*rest[len(SENSORS):])
        new = seen.first_seen(new.sort_values(ARRIVAL, kind="mergesort"))
        for low in range(0, len(new), chunk_rows):
            part = new.iloc[low : low + chunk_rows].reset_index(drop=True)
            sensors = part[SENSORS].astype(float)
            frame = pd.concat([tail, sensors], ignore_index=True)
            cols = buffer_columns(frame, n - len(tail) + 1, window, keep).iloc[len(tail):].reset_index(drop=True)
            cols["feature_n"] = cols["feature_n"].astype("Int64")
            raw = sensors.add_prefix("reading_")
            out = pd.concat([part[["unit_id", "boot_id", "seq_no", "event_time", "received_at"]], raw, cols], axis=1)
            n += len(part)
            tail = frame.iloc[len(frame) - min(tail_len, len(frame)):]
            yield out[[f.name for f in OUTPUT_SCHEMA.fields]]
        if len(new):
            last = [[None if np.isnan(x) else float(x) for x in tail[c]] for c in SENSORS]
            state.update((n, *last, seen.boots.tolist(), seen.starts.tolist(), seen.ends.tolist()))

    return advance
