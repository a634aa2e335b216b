"""Find what a corpus repeats, without a row for every window of every text.

Documents are dealt into blocks of a few megabytes of text, in order of id.
Each block sends the sorted distinct fingerprints of its windows, packed by
ranges of the fingerprint (shards), so a shuffle moves a few large values
instead of billions of rows. A shard compares the arrays of all blocks and
tells each block which of its fingerprints other blocks hold. A window that
occurs in a third of all documents costs one entry per block, not one per
document, so no shard is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 24 << 20  # text whose windows one shard compares
BLOCK = "__block"
LAST_ID = (1 << 63) - 1  # where documents without an id stand

SHARDED = "shard int, block int, prints binary"
ANSWERS = "block int, prints binary"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession):
    """Inside, Spark deletes a query's shuffle files when the query ends, not
    whenever the driver next collects garbage. For queries that write a table:
    later steps read the table, so nothing needs the shuffles again."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """``rows`` from a table in the shared folder. Its size is then known, so
    Spark broadcasts it in joins where it is small enough, and only there."""
    with freeing_shuffles(rows.sparkSession):
        rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def corpus_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of text in all documents."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def deal_blocks(docs: DataFrame, total: int, doc_id: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the number of each document's block: equal shares of the documents
    in order of id. Rows with equal ids share a block."""
    n = max(1, -(-total // block_bytes))
    place = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID))
    if n == 1:
        return docs.withColumn(BLOCK, F.lit(0)).repartition(BLOCK)
    shares = [i / n for i in range(1, n)]
    bounds = docs.agg(F.percentile_approx(place, shares, max(10_000, 20 * n))).first()[0]
    bounds = np.unique(np.array(bounds or [], np.int64))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), side="left").astype(np.int32))

    return docs.withColumn(BLOCK, block_of(place)).repartition(BLOCK)


def pack(values: np.ndarray) -> bytes:
    """64-bit values as byte planes: the high bytes of a sorted array compress well."""
    return np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(planes: bytes) -> np.ndarray:
    flat = np.frombuffer(planes, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(flat.T).view(np.uint64).ravel()


def unpack_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [unpack(x.as_buffer()) for x in column]


def shard_rows(block: int, prints: np.ndarray, shards: int) -> pa.Table:
    """One row per shard for a block's sorted distinct fingerprints."""
    shard = ((prints >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    ids, starts = np.unique(shard, return_index=True)
    ends = np.append(starts[1:], len(prints))
    return pa.table(
        {
            "shard": pa.array(ids.astype(np.int32)),
            "block": pa.array(np.full(len(ids), block, np.int32)),
            "prints": pa.array([pack(prints[a:b]) for a, b in zip(starts, ends)], pa.binary()),
        }
    )


def compare_blocks(earlier_only: bool) -> Callable[[pa.Table], pa.Table]:
    """For one shard: the fingerprints of each block that another block holds."""

    def compare(table: pa.Table) -> pa.Table:
        blocks = table["block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        arrays = unpack_column(table["prints"])
        prints = np.concatenate([arrays[i] for i in order])
        owners = np.repeat(blocks[order], [len(arrays[i]) for i in order])
        del arrays
        at = np.argsort(prints, kind="stable")  # equal fingerprints stay in order of block
        prints, owners = prints[at], owners[at]
        again = np.zeros(len(prints), bool)
        again[1:] = prints[1:] == prints[:-1]
        if not earlier_only:
            again[:-1] |= again[1:]
        prints, owners = prints[again], owners[again]
        at = np.argsort(owners, kind="stable")
        ids, starts = np.unique(owners[at], return_index=True)
        found = np.split(prints[at], starts[1:]) if len(ids) else []
        return pa.table(
            {
                "block": pa.array(ids.astype(np.int32)),
                "prints": pa.array([pack(x) for x in found], pa.binary()),
            }
        )

    return compare


def held_elsewhere(
    dealt: DataFrame, prints_of: Callable[[pa.Table], np.ndarray], total: int, earlier_only: bool = False
) -> DataFrame:
    """For each block, the fingerprints that another block (with
    ``earlier_only``, one with smaller ids) holds as well.

    ``prints_of`` gives the fingerprints of a block's documents, in any order.
    """
    shards = max(1, -(-total // SHARD_BYTES))

    def index(table: pa.Table) -> pa.Table:
        return shard_rows(table[BLOCK][0].as_py(), np.unique(prints_of(table)), shards)

    indexed = dealt.groupBy(BLOCK).applyInArrow(index, SHARDED)
    return indexed.groupBy("shard").applyInArrow(compare_blocks(earlier_only), ANSWERS)


def apply_with_answers(
    dealt: DataFrame, answers: DataFrame, apply: Callable[[pa.Table, np.ndarray], pa.Table], schema
) -> DataFrame:
    """Run ``apply`` on each block's documents and its sorted answers."""

    def with_answers(docs: pa.Table, found: pa.Table) -> pa.Table:
        arrays = unpack_column(found["prints"])
        known = np.sort(np.concatenate(arrays)) if arrays else np.empty(0, np.uint64)
        return apply(docs, known)

    return dealt.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(with_answers, schema)


def contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``known`` holds."""
    if not len(known):
        return np.zeros(len(values), bool)
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    return known[at] == values


def concat(parts: Iterable[np.ndarray], kind=np.uint64) -> np.ndarray:
    parts = list(parts)
    return np.concatenate(parts) if parts else np.empty(0, kind)


def repeats(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return contains(np.unique(twice), values)
