"""Series order for keyed telemetry.

A window over a whole unit puts that unit in one task; one unit may hold a
large share of all readings, so nothing here partitions by the series key
alone:

* ``number_series`` gives dense positions from per-(series, time bucket)
  counts and a running offset, then numbers rows within each bucket.
* ``halo_blocks`` cuts a numbered series into blocks of ``block_rows`` and
  copies the last ``halo`` rows of each block into the next one, so trailing
  windows of up to ``halo + 1`` rows can run per (series, block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

READING_KEY = ["unit_id", "boot_id", "seq_no"]
READING_ORDER = ["event_time", "boot_id", "seq_no"]
ARRIVAL_ORDER = ["received_at", "event_time", "seq_no", "boot_id"]
BENCH_KEY = ["run_id", "timestamp"]
WEAR_KEY = ["life_id", "timestamp"]

# Default number of positions per window block; a block is one task's work.
BLOCK_ROWS = 250_000
# Default width of the counting buckets used to number a series, in seconds.
BUCKET_SECONDS = 1
# A counting bucket with more rows than this is split into finer sub-buckets.
HOT_BUCKET_ROWS = 1_000_000
# Reading counters per sub-bucket when a hot bucket is split.
SEQ_BLOCK = 100_000


def first_received(df: DataFrame, key_cols: Sequence[str], order_col: str = "received_at") -> DataFrame:
    """One row per key: the copy with the smallest ``order_col``.

    Copies that tie on the key and ``order_col`` are identical, so which one is
    kept does not matter. The aggregate combines map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in key_cols]
    picked = df.groupBy(*key_cols).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_first"))
    return picked.select(*key_cols, *[F.col(f"_first.{c}").alias(c) for c in others])


def keep_one(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row per key where rows with an equal key are copies."""
    return df.dropDuplicates(list(key_cols))


def time_bucket(col: str, seconds: float = BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp column, monotone in time."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(int(seconds * 1_000_000)))


def seconds_bucket(col: str, seconds: float = BUCKET_SECONDS) -> Column:
    """Bucket number of a column holding seconds as a double."""
    return F.floor(F.col(col) / F.lit(float(seconds)))


def number_series(
    df: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    pos_col: str = "n",
    refine: Sequence[Column] = (),
    hot_rows: int = HOT_BUCKET_ROWS,
) -> DataFrame:
    """Add dense 1-based positions within each series.

    ``bucket`` must never decrease along ``order_cols`` within a series. Rows
    are counted per (series, bucket); a running sum over that small table gives
    each bucket's offset, and a row's position is its offset plus its rank
    inside the bucket. The row ranking shuffles on (series, bucket), so a long
    series is spread over many tasks.

    ``refine`` (integer columns, never decreasing along ``order_cols`` within a
    bucket) splits buckets holding more than ``hot_rows`` rows into finer
    sub-buckets, so even a pile-up inside one bucket is ranked by many tasks.
    """
    series_cols = list(series_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*series_cols, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    keys = [*series_cols, "_bucket"]
    if refine:
        sentinel = F.struct(*[F.lit(-(1 << 63)).alias(f"r{i}") for i in range(len(refine))])
        fine = F.struct(*[c.cast("long").alias(f"r{i}") for i, c in enumerate(refine)])
        # Hot buckets are at most (rows / hot_rows) entries; adaptive execution
        # broadcasts that list when it is small and shuffles otherwise.
        hot = counts.where(F.col("_cnt") > F.lit(hot_rows)).select(*keys, F.lit(True).alias("_hot"))
        b = b.join(hot, keys, "left").withColumn("_sub", F.when(F.col("_hot"), fine).otherwise(sentinel)).drop("_hot")
        cold = counts.join(hot, keys, "left_anti").withColumn("_sub", sentinel)
        hot_counts = (
            b.where(F.col("_sub") != sentinel).groupBy(*keys, "_sub").agg(F.count(F.lit(1)).alias("_cnt"))
        )
        counts = cold.select(*keys, "_sub", "_cnt").unionByName(hot_counts)
        keys = [*keys, "_sub"]
    before = (
        Window.partitionBy(*series_cols)
        .orderBy(*keys[len(series_cols):])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(*keys, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        b.join(offsets, keys)
        .withColumn(pos_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_offset", "_sub")
    )


def prefix_sum(
    df: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    value_col: str,
    out_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Running sum of ``value_col`` along ``order_cols`` within each series.

    Same scheme as ``number_series``: bucket totals and their running sum form
    a small table; the remainder is a running sum inside each bucket.
    """
    series_cols = list(series_cols)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*series_cols, "_bucket").agg(F.sum(value_col).alias("_tot"))
    before = Window.orderBy("_bucket") if not series_cols else Window.partitionBy(*series_cols).orderBy("_bucket")
    offsets = totals.select(
        *series_cols,
        "_bucket",
        F.coalesce(F.sum("_tot").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*series_cols, "_bucket").orderBy(*order_cols)
    frame = within.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    running = F.coalesce(F.sum(value_col).over(frame), F.lit(0))
    return (
        b.join(offsets, [*series_cols, "_bucket"])
        .withColumn(out_col, F.col("_offset") + running)
        .drop("_bucket", "_offset")
    )


def halo_blocks(
    df: DataFrame,
    series_cols: Sequence[str],
    pos_col: str = "n",
    halo: int = 19,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, WindowSpec]:
    """Cut numbered series into blocks with a copied halo of earlier rows.

    Returns the expanded frame (``_block``, ``_halo`` columns added) and the
    window spec to use on it. Trailing frames of up to ``halo`` earlier rows are
    exact for every non-halo row; call ``drop_halo`` afterwards.
    """
    if not 0 <= halo < block_rows:
        raise ValueError("halo must be smaller than block_rows")
    pos = F.col(pos_col)
    home = F.floor((pos - F.lit(1)) / F.lit(block_rows))
    in_tail = ((pos - F.lit(1)) % F.lit(block_rows)) >= F.lit(block_rows - halo)
    expanded = df.withColumn(
        "_block", F.explode(F.when(in_tail, F.array(home, home + F.lit(1))).otherwise(F.array(home)))
    ).withColumn("_halo", F.col("_block") != home)
    spec = Window.partitionBy(*series_cols, "_block").orderBy(pos_col)
    return expanded, spec


def drop_halo(df: DataFrame) -> DataFrame:
    """Remove the copied halo rows and the block columns."""
    return df.where(~F.col("_halo")).drop("_block", "_halo")


def reading_series(
    readings: DataFrame, bucket_seconds: float = BUCKET_SECONDS, hot_rows: int = HOT_BUCKET_ROWS
) -> DataFrame:
    """Distinct field readings (earliest delivered copy) with their position ``n``.

    A unit's series orders readings by event_time, boot_id, seq_no. A second
    holding more than ``hot_rows`` readings of one unit (a stuck clock, say) is
    split by exact event time, boot and blocks of the reading counter.
    """
    first = first_received(readings, READING_KEY)
    refine = [F.unix_micros("event_time"), F.col("boot_id"), F.floor(F.col("seq_no") / F.lit(SEQ_BLOCK))]
    return number_series(
        first, ["unit_id"], READING_ORDER, time_bucket("event_time", bucket_seconds), "n", refine, hot_rows
    )


def bench_series(bench: DataFrame, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Distinct bench rows with ``seq``, the 1-based position in the run by timestamp."""
    return number_series(
        keep_one(bench, BENCH_KEY),
        ["run_id"],
        ["timestamp"],
        seconds_bucket("timestamp", bucket_seconds),
        "seq",
        refine=[F.floor(F.col("timestamp") * F.lit(1_000_000.0))],
    )


def stack_runs(frames: Sequence[DataFrame], order_col: str = "run_order") -> DataFrame:
    """Stack frames by column name (absent columns become NULL), recording each
    frame's place in ``order_col`` (1-based)."""
    if not frames:
        raise ValueError("nothing to stack")
    tagged = [f.withColumn(order_col, F.lit(i + 1).cast("long")) for i, f in enumerate(frames)]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
