"""Find benchmark items inside training documents.

An item is a few dozen words, a document may be a million, so the similarity of
the two as sets is near zero and MinHash alone would miss the item. Items are
therefore partitioned by size, and for each size class documents are read in
overlapping windows of twice that size. An item then makes up a quarter or more
of some window, and their MinHash values agree in several of ``HASHES`` places.

Only documents that share a shingle with some item are searched, and only windows
that agree with a filter of all items' values are kept. Both filters have a fixed
size, however many items there are. What passes is joined with the items, and
each pair is verified by the exact share of the item's shingles that the whole
document holds. A document carries no other shingles than those that items have.

An item of at most ``FEW`` shingles is too small for MinHash to find surely. It is
looked up by a shingle instead, which a document must hold to hold the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.llm.blocks import contains, pack, unpack
from ripplewatch.llm.texts import LETTERS_DIGITS, Spans, Texts, mix, salted, slices, sums, texts_of
from ripplewatch.session import new_work_dir

NGRAM = 5
MIN_CONTAINMENT = 0.8
HASHES = 48
SMALLEST = 8  # shingles in the lowest size class; each further class is twice as large
CLASSES = 12
FILTER_BITS = 18
SHINGLE_BITS = 24
FILTER_PARTS = 16  # partial filters that reach the driver, each of HASHES * 2**FILTER_BITS + 2**SHINGLE_BITS bits
FEW = 3

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
_TURNS = (_SEEDS >> np.uint64(32)).astype(np.uint32)
_FACTORS = (_SEEDS & np.uint64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1)
_SETS = "id long, text_print long, codes array<long>, shingles binary"


def _shingles(part: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``width`` words, and their bounds by document."""
    words = part.words(LETTERS_DIGITS)
    hashes = Spans.of(part.spans()(words.starts, words.ends)).windows(width)
    starts = np.flatnonzero(words.fits(width))
    return hashes[starts], np.searchsorted(starts, words.first)


def _size_class(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(SMALLEST << np.arange(CLASSES - 1), sizes)


def _codes(size_class, place: int, lowest: np.ndarray) -> np.ndarray:
    """One number for a MinHash value, its place and its size class."""
    return mix((np.asarray(size_class, np.uint64) << np.uint64(48)) | np.uint64(place << 32) | lowest.astype(np.uint64))


def _single(shingles: np.ndarray) -> np.ndarray:
    """Codes that stand for a shingle itself."""
    return salted(shingles, HASHES)


def _in_filter(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which places of a bitmap are set."""
    return (bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0


def _turned(hashes: np.ndarray, place: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)).astype(np.uint32) ^ _TURNS[place]) * _FACTORS[place]


def _describe_items(width: int, text: str, item_id: str):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes, shingles = [], [], []
            for at, _, part in slices(texts_of(batch.column(text))):
                hashes, bounds = _shingles(part, width)
                for row in np.flatnonzero(np.diff(bounds)).tolist():
                    own = np.unique(hashes[bounds[row] : bounds[row + 1]])
                    size = _size_class(np.array(len(own)))
                    ids.append(batch.column(item_id)[at + row].as_py())
                    found = [_codes(size, k, _turned(own, k).min(keepdims=True)) for k in range(HASHES)]
                    codes.append(np.concatenate([*found, _single(own[: len(own) <= FEW])]).view(np.int64))
                    shingles.append(pack(own))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": pa.array(ids, pa.int64()),
                    "text_print": pa.array([0] * len(ids), pa.int64()),
                    "codes": pa.array(codes, pa.list_(pa.int64())),
                    "shingles": pa.array(shingles, pa.binary()),
                }
            )

    return describe


def _filter_of(items: DataFrame) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """A bitmap for each place that is true for every item's code there, one that
    is true for every shingle of an item, and the size classes that items have."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((HASHES, 1 << FILTER_BITS), bool)
        known = np.zeros(1 << SHINGLE_BITS, bool)
        for batch in batches:
            for codes, shingles in zip(batch.column("codes"), batch.column("shingles")):
                codes = codes.values.to_numpy().view(np.uint64)[:HASHES]
                bits[np.arange(HASHES), codes >> np.uint64(64 - FILTER_BITS)] = True
                known[unpack(shingles.as_buffer()) >> np.uint64(64 - SHINGLE_BITS)] = True
        packed = [np.packbits(x, axis=-1).tobytes() for x in (bits, known)]
        yield pa.RecordBatch.from_pydict({"bits": pa.array(packed[:1], pa.binary()), "known": pa.array(packed[1:], pa.binary())})

    bits = np.zeros((HASHES, 1 << (FILTER_BITS - 3)), np.uint8)
    known = np.zeros(1 << (SHINGLE_BITS - 3), np.uint8)
    parts = items.select("codes", "shingles").coalesce(FILTER_PARTS).mapInArrow(build, "bits binary, known binary")
    for row in parts.toLocalIterator():
        bits |= np.frombuffer(row.bits, np.uint8).reshape(HASHES, -1)
        known |= np.frombuffer(row.known, np.uint8)
    sizes = items.select((F.octet_length("shingles") / 8).cast("long").alias("n")).groupBy(F.ceil(F.log2("n"))).agg(F.max("n"), F.min("n"))
    classes = {int(_size_class(np.array(n))) for row in sizes.collect() for n in row[1:]}
    return bits, known, sorted(classes)


def _hits(hashes: np.ndarray, bounds: np.ndarray, bits: np.ndarray, classes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of windows that agree with an item, and the document of each."""
    found, owners = [], []
    counts = np.diff(bounds)
    longest = classes[-1]
    for place in range(HASHES):
        lowest, sizes = _turned(hashes, place), counts
        starts, span = bounds[:-1], SMALLEST
        blocks = -(-sizes // span)
        first = np.concatenate([[0], np.cumsum(blocks)])
        at = np.repeat(starts, blocks) + (np.arange(first[-1]) - np.repeat(first[:-1], blocks)) * span
        lowest = np.minimum.reduceat(lowest, at) if len(at) else lowest[:0]
        for size in range(longest + 1):
            owner = np.repeat(np.arange(len(blocks)), blocks)
            if size in classes:
                # Two blocks in a row make a window; the last block stands alone.
                window = lowest.copy()
                joins = np.flatnonzero(owner[1:] == owner[:-1])
                window[joins] = np.minimum(lowest[joins], lowest[joins + 1])
                codes = _codes(size, place, window)
                hit = _in_filter(bits[place], codes >> np.uint64(64 - FILTER_BITS))
                found.append(codes[hit])
                owners.append(owner[hit])
            # Blocks of the next class are pairs of these, counted from the document's start.
            place_in = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
            even = np.flatnonzero(place_in % 2 == 0)
            lowest = np.minimum.reduceat(lowest, even) if len(even) else lowest
            blocks = -(-blocks // 2)
            first = np.concatenate([[0], np.cumsum(blocks)])
    return np.concatenate(found), np.concatenate(owners)


def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([int(contains(unpack(a), unpack(b)).sum()) for a, b in zip(left, right)], dtype="int64")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    ngram: int = NGRAM,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds at least
    ``min_containment`` of the item's distinct shingles of ``ngram`` words, with
    ``text_print`` (the document's text), ``n_shingles`` (the item's) and
    ``containment``.

    Words are runs of letters, digits and non-ASCII characters in lower case.
    An item of fewer than ``ngram`` words has no shingles and is never found;
    null and empty texts hold nothing. Equal rows give one pair.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "decontamination")
    items = benchmark.select(F.col(item_id).cast("long").alias(item_id), F.lower(text).alias(text))
    items.mapInArrow(_describe_items(ngram, text, item_id), _SETS).write.parquet(f"{work}/items")
    items = spark.read.schema(_SETS).parquet(f"{work}/items")
    bits, item_shingles, classes = _filter_of(items)
    filters = spark.sparkContext.broadcast((bits, item_shingles))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, item_shingles = filters.value
        for batch in batches:
            rows, codes, shingles = [], [], []
            for at, _, part in slices(texts_of(batch.column("text"))):
                hashes, bounds = _shingles(part, ngram)
                known = _in_filter(item_shingles, hashes >> np.uint64(64 - SHINGLE_BITS))
                shared = sums(known, bounds)
                docs = np.flatnonzero(shared)
                if not len(docs) or not classes:
                    continue
                # What is left are the documents that share a shingle with an item.
                chosen = np.repeat(shared > 0, np.diff(bounds))
                hashes, known, bounds = hashes[chosen], known[chosen], np.cumsum([0, *np.diff(bounds)[docs]])
                found, owner = _hits(hashes, bounds, bits, classes)
                owner = np.concatenate([owner, np.repeat(np.arange(len(docs)), shared[docs])])
                found = np.concatenate([found, _single(hashes[known])])
                order = np.argsort(owner, kind="stable")
                own_codes = np.split(found[order], np.cumsum(np.bincount(owner, minlength=len(docs)))[:-1])
                own_shingles = np.split(hashes[known], np.cumsum(shared[docs])[:-1])
                rows += (at + docs).tolist()
                codes += [np.unique(x).view(np.int64) for x in own_codes]
                shingles += [pack(np.unique(x)) for x in own_shingles]
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id").take(at),
                    "text_print": batch.column("text_print").take(at),
                    "codes": pa.array(codes, pa.list_(pa.int64())),
                    "shingles": pa.array(shingles, pa.binary()),
                }
            )

    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("text_print"), F.lower(text).alias("text"))
    texts.mapInArrow(search, _SETS).write.parquet(f"{work}/documents")
    held = spark.read.schema(_SETS).parquet(f"{work}/documents")

    mine = held.select("id", "text_print", F.explode("codes").alias("code"))
    theirs = items.select(F.col("id").alias("item"), F.explode("codes").alias("code"))
    pairs = mine.join(theirs, "code").select("id", "text_print", "item").distinct()
    one = held.select(F.col("id").alias("d"), F.col("text_print").alias("p"), F.col("shingles").alias("whole")).dropDuplicates(["d", "p"])
    two = items.select(F.col("id").alias("i"), F.col("shingles").alias("part")).distinct()
    checked = (
        pairs.join(one, F.col("id").eqNullSafe(F.col("d")) & (F.col("text_print") == F.col("p")))
        .join(two, F.col("item").eqNullSafe(F.col("i")))
        .withColumn("n_shingles", (F.octet_length("part") / 8).cast("long"))
        .withColumn("containment", F.pandas_udf(_overlap, "long")("whole", "part") / F.col("n_shingles"))
    )
    return checked.where(F.col("containment") >= min_containment).select(
        F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "text_print", "n_shingles", "containment"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The documents that hold no benchmark item, with their columns."""
    found = find_benchmark_items(docs, benchmark, min_containment)
    found = found.select(F.col("doc_id").alias("__id"), F.col("text_print").alias("__print")).distinct()
    mine = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__print"))
    return docs.join(found, mine, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the share held."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_items(docs, benchmark).drop("text_print")
