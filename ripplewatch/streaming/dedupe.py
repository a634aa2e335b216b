"""Cross-batch de-duplication of streamed readings in the state store.

The state is kept per boot (``unit_id``, ``boot_id``): the reading counters
already accepted, stored as merged intervals. A boot's counter runs 1, 2, 3 ...
with few gaps, so the state stays a handful of numbers however long the boot
runs. Within a micro-batch a boot's rows are sorted by arrival and the
earliest copy of each counter is kept; counters already in the state are
dropped. Boots are never forgotten, so no repeat comes too late to be dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ripplewatch.schemas import READINGS

SEEN_SCHEMA = StructType([StructField("starts", ArrayType(LongType())), StructField("ends", ArrayType(LongType()))])


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of closed integer intervals, with touching intervals joined."""
    if len(starts) == 0:
        return starts, ends
    order = np.argsort(starts, kind="mergesort")
    s, e = starts[order], ends[order]
    out_s, out_e = [int(s[0])], [int(e[0])]
    for a, b in zip(s[1:], e[1:]):
        if a <= out_e[-1] + 1:
            out_e[-1] = max(out_e[-1], int(b))
        else:
            out_s.append(int(a))
            out_e.append(int(b))
    return np.array(out_s, dtype=np.int64), np.array(out_e, dtype=np.int64)


def already_seen(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which values fall inside one of the (sorted, disjoint) intervals."""
    if len(starts) == 0:
        return np.zeros(len(values), dtype=bool)
    i = np.searchsorted(starts, values, side="right") - 1
    ok = i >= 0
    inside = np.zeros(len(values), dtype=bool)
    inside[ok] = values[ok] <= ends[i[ok]]
    return inside


def make_first_seen():
    """The state function for ``applyInPandasWithState``."""
    columns = [f.name for f in READINGS.fields]

    def first_seen(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True)
        if rows.empty:
            return
        rows = rows.sort_values(["received_at", "seq_no"], kind="mergesort").drop_duplicates("seq_no", keep="first")
        if state.exists:
            starts, ends = (np.asarray(v, dtype=np.int64) for v in state.get)
        else:
            starts = ends = np.array([], dtype=np.int64)
        seq = rows["seq_no"].to_numpy(dtype=np.int64)
        fresh = rows[~already_seen(seq, starts, ends)]
        new = fresh["seq_no"].to_numpy(dtype=np.int64)
        starts, ends = merge_intervals(np.concatenate([starts, new]), np.concatenate([ends, new]))
        state.update((starts.tolist(), ends.tolist()))
        if not fresh.empty:
            yield fresh[columns]

    return first_seen


def first_seen_readings(stream: DataFrame) -> DataFrame:
    """Each streamed reading once: its earliest copy within the batch where it
    first arrives; later copies in later batches are dropped.

    There is no watermark: a reading is accepted however late it comes, and a
    repeat is dropped however long its boot was idle. A boot's state is the few
    intervals of counters it has sent."""
    return stream.groupBy("unit_id", "boot_id").applyInPandasWithState(
        make_first_seen(), READINGS, SEEN_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
