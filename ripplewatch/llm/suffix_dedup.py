"""Remove every long byte string that a corpus holds more than once.

Suffixes are sampled: of the windows of ``length`` bytes, each chooses the
smallest fingerprint among the half-length strings inside it, its anchor, so
equal windows choose equal anchors wherever they stand. A batch of documents
gets a suffix array of its anchors, ordered by the fingerprint of the suffix's
first half-length bytes and cut into ranges (shards).

Arrays form a logarithmic family of levels in the shared folder. A new batch is
merge-scanned against every level; then levels of equal size merge, so each
entry is rewritten a logarithmic number of times however many batches arrive.

Consecutive windows with one anchor make a phrase. A phrase found twice is
repeated as a whole. Where an anchor has several phrases, the match ends inside
them, and their windows are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripplewatch.llm.blocks import (
    ANSWERS, BLOCK, BLOCK_BYTES, SHARD_BYTES, SHARDED, compare_blocks, apply_with_answers, concat, contains, corpus_bytes, deal_blocks,
    pack, repeats, shard_rows, stored, unpack_column,
)
from ripplewatch.llm.texts import Spans, Texts, covered, mix, salted, slices, texts_of
from ripplewatch.session import new_work_dir

LENGTH = 200
BATCHES = 4
PIECE = 1 << 23  # a longer document is scanned in pieces that overlap by a window
_PLACE = np.uint64((1 << 24) - 1)
_MIXED, _WINDOW = 1, 2  # salts that keep kinds of fingerprints apart

ARRAYS = "shard int, blocks binary, anchors binary, phrases binary"


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive keys."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def _pieces(texts: Texts, length: int):
    """Documents in runs small enough to scan, as (first byte, Texts)."""
    for at, _, part in slices(texts):
        start = int(texts.offsets[at])
        size = len(part.data)
        if size <= PIECE:
            yield start, part
        else:
            for low in range(0, size - length + 1, PIECE - length + 1):
                data = part.data[low : low + PIECE]
                yield start + low, Texts(data, np.array([0, len(data)]))


def _phrases(part: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Spans]:
    """First window, number of windows, anchor and fingerprint of each phrase."""
    spans, half = part.spans(), length // 2
    size = len(part.data)
    none = np.empty(0, np.int64)
    if size < length:
        return none, none, np.empty(0, np.uint64), np.empty(0, np.uint64), spans
    grams = spans.windows(half)
    keys = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    place = _lowest(keys, length - half + 1) & _PLACE
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, np.maximum(part.offsets[:-1], part.offsets[1:] - length + 1), 1)
    np.add.at(change, part.offsets[1:], -1)
    inside = np.cumsum(change[: len(place)]) == 0  # the window ends in its document
    opens = inside.copy()
    opens[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    counts = ends - starts + 1
    head, tail = spans(starts, starts + length), spans(ends, ends + length)
    phrases = salted(head + (tail << np.uint64(1)) + counts.astype(np.uint64), 0)
    # The smallest fingerprints are all low; scrambled, they spread evenly over the shards.
    return starts, counts, mix(grams[place[starts].astype(np.int64)]), phrases, spans


def _suffix_array(text: str, length: int, shards: int):
    """The sorted anchors of one block, cut into shards."""

    def build(table: pa.Table) -> pa.Table:
        found = [_phrases(part, length)[2:4] for _, part in _pieces(texts_of(table[text]), length)]
        pairs = np.unique(np.stack([concat(x[0] for x in found), concat(x[1] for x in found)], 1), axis=0) if found else np.empty((0, 2), np.uint64)
        anchors, phrases = pairs[:, 0], pairs[:, 1]
        shard = ((anchors >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        ids, starts = np.unique(shard, return_index=True)
        bounds = list(zip(starts, np.append(starts[1:], len(anchors))))
        block = table[BLOCK][0].as_py()
        return pa.table(
            {
                "shard": pa.array(ids.astype(np.int32)),
                "blocks": pa.array([np.full(b - a, block, np.int32).tobytes() for a, b in bounds], pa.binary()),
                "anchors": pa.array([pack(anchors[a:b]) for a, b in bounds], pa.binary()),
                "phrases": pa.array([pack(phrases[a:b]) for a, b in bounds], pa.binary()),
            }
        )

    return build


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The entries of several sorted arrays in one order, and which array each is from.
    A stable sort of sorted runs is a merge."""
    anchors, phrases = unpack_column(table["anchors"]), unpack_column(table["phrases"])
    blocks = [np.frombuffer(x.as_buffer(), np.int32) for x in table["blocks"]]
    source = np.repeat(np.arange(len(anchors)), [len(x) for x in anchors])
    keys = concat(anchors)
    order = np.argsort(keys, kind="stable")
    return keys[order], concat(phrases)[order], concat(blocks, np.int32)[order], source[order]


def _merge_level(table: pa.Table) -> pa.Table:
    anchors, phrases, blocks, _ = _merged(table)
    return pa.table(
        {
            "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
            "blocks": pa.array([blocks.tobytes()], pa.binary()),
            "anchors": pa.array([pack(anchors)], pa.binary()),
            "phrases": pa.array([pack(phrases)], pa.binary()),
        }
    )


def _scan(table: pa.Table) -> pa.Table:
    """Which phrases and anchors of a shard meet an entry of the new batch."""
    new = table["new"].to_numpy()
    anchors, phrases, blocks, source = _merged(table)
    opens = np.append(True, anchors[1:] != anchors[:-1])
    group = np.cumsum(opens) - 1
    size = np.bincount(group)
    fresh = np.bincount(group, new[source]) > 0
    kept = (fresh & (size > 1))[group]
    anchors, phrases, blocks, group = anchors[kept], phrases[kept], blocks[kept], group[kept]
    order = np.lexsort((phrases, group))
    anchors, phrases, blocks, group = anchors[order], phrases[order], blocks[order], group[order]
    same = np.zeros(len(group), bool)
    same[1:] = (phrases[1:] == phrases[:-1]) & (group[1:] == group[:-1])
    variants = np.bincount(group, ~same) if len(group) else np.zeros(0)
    mixed = variants[group] > 1 if len(group) else same
    same[:-1] |= same[1:]
    prints = np.concatenate([phrases[same], salted(anchors[mixed], _MIXED)])
    owners = np.concatenate([blocks[same], blocks[mixed]])
    order = np.argsort(owners, kind="stable")
    ids, starts = np.unique(owners[order], return_index=True)
    found = np.split(prints[order], starts[1:]) if len(ids) else []
    return pa.table({"block": pa.array(ids.astype(np.int32)), "prints": pa.array([pack(np.unique(x)) for x in found], pa.binary())})


class SuffixLevels:
    """A family of suffix-array tables that grows by batches.

    ``add`` merges levels of equal size, scans the batch against every level and
    appends what it finds, for blocks old and new, to ``matches``. The batch is
    then the newest level as it is: a merge is put off until a batch needs it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: list[tuple[int, DataFrame]] = []  # number of batches, and their arrays
        self.matches: list[str] = []

    def add(self, arrays: DataFrame) -> None:
        """Take a batch, given as a stored table."""
        number = len(self.matches)
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, new), (_, old) = self.levels.pop(), self.levels.pop()
            merged = old.unionByName(new).groupBy("shard").applyInArrow(_merge_level, ARRAYS)
            self.levels.append((2 * size, stored(merged, f"{self.folder}/level-{number}-{2 * size}")))
        scanned = arrays.withColumn("new", F.lit(True))
        for _, level in self.levels:
            scanned = scanned.unionByName(level.withColumn("new", F.lit(False)))
        self.matches.append(f"{self.folder}/matches-{number}")
        stored(scanned.groupBy("shard").applyInArrow(_scan, ANSWERS), self.matches[-1])
        self.levels.append((1, arrays))

    def answers(self) -> DataFrame:
        return self.spark.read.schema(ANSWERS).parquet(*self.matches)


def _each_window(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Starts of all windows of some phrases."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def remove_repeated_bytes(
    docs: DataFrame, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id", batches: int = BATCHES
) -> DataFrame:
    """All documents, less each byte in a string of ``length`` bytes that also
    starts anywhere else in the corpus, the same document included.

    Strings are judged on the input and never cross documents. The result has
    the input's columns and ``kept`` (the bytes left; a removal may cut through
    a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs);
    input columns of those names are replaced. A null text counts as empty.
    Repeated rows are repeats of each other and lose all that is long enough.
    """
    own = ("kept", "n_bytes", "n_removed", "n_spans")
    docs = docs.drop(*own)
    spark = docs.sparkSession
    total = corpus_bytes(docs, text)
    shards = max(1, -(-total // SHARD_BYTES))
    dealt = deal_blocks(docs, total, doc_id, BLOCK_BYTES // 2)  # arrays here have an entry per byte

    work = new_work_dir(spark, "suffix-levels")
    build = _suffix_array(text, length, shards)
    batch = F.pmod(F.xxhash64(F.col(BLOCK)), F.lit(batches)).cast("int")

    def with_batch(table: pa.Table) -> pa.Table:
        built = build(table)
        return built.append_column("batch", pa.array(np.full(len(built), table["__batch"][0].as_py(), np.int32)))

    narrow = dealt.select(text, BLOCK, batch.alias("__batch"))
    arrays = stored(narrow.groupBy(BLOCK).applyInArrow(with_batch, f"{ARRAYS}, batch int"), f"{work}/batches", "batch")
    index = SuffixLevels(spark, work)
    for k in range(batches):
        index.add(arrays.where(F.col("batch") == k).drop("batch"))
    answers = index.answers()

    window_shards = max(1, -(-total // SHARD_BYTES))

    def undecided(table: pa.Table, known: np.ndarray) -> pa.Table:
        prints = []
        for _, part in _pieces(texts_of(table[text]), length):
            starts, counts, anchors, _, spans = _phrases(part, length)
            mixed = contains(known, salted(anchors, _MIXED))
            at = _each_window(starts[mixed], counts[mixed])
            prints.append(np.unique(spans(at, at + length)))
        block = table[BLOCK][0].as_py() if len(table) else 0
        return shard_rows(block, np.unique(concat(prints)), window_shards)

    windows = apply_with_answers(dealt, answers, undecided, SHARDED).groupBy("shard").applyInArrow(compare_blocks(False), ANSWERS)

    def salt_windows(table: pa.Table) -> pa.Table:
        prints = [pack(salted(x, _WINDOW)) for x in unpack_column(table["prints"])]
        return pa.table({"block": table["block"], "prints": pa.array(prints, pa.binary())})

    windows = windows.mapInArrow(lambda batches: (b for x in batches for b in salt_windows(pa.Table.from_batches([x])).to_batches()), ANSWERS)
    schema = T.StructType(
        [*docs.schema.fields, T.StructField("kept", T.BinaryType()), *(T.StructField(n, T.LongType()) for n in own[1:])]
    )

    def cut(table: pa.Table, known: np.ndarray) -> pa.Table:
        table = table.drop_columns([BLOCK])
        texts = texts_of(table[text])
        found = [(start, *_phrases(part, length)) for start, part in _pieces(texts, length)]
        sizes = [len(x[1]) for x in found]
        anchors, phrases = concat(x[3] for x in found), concat(x[4] for x in found)
        whole = repeats(phrases) | contains(known, phrases)
        mixed = contains(known, salted(anchors, _MIXED)) & ~whole
        # A window of an undecided phrase may recur in any phrase of its anchor.
        rivals = contains(np.unique(anchors[mixed]), anchors)
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
        hits, open_at, open_prints, open_own = [], [], [], []
        for (start, starts, counts, _, _, spans), a, b in zip(found, bounds, bounds[1:]):
            hits.append(_each_window(starts[whole[a:b]], counts[whole[a:b]]) + start)
            at = _each_window(starts[rivals[a:b]], counts[rivals[a:b]])
            open_at.append(at + start)
            open_prints.append(spans(at, at + length))
            open_own.append(np.repeat(mixed[a:b][rivals[a:b]], counts[rivals[a:b]]))
        at, prints, own_window = concat(open_at, np.int64), concat(open_prints), concat(open_own, bool)
        again = own_window & (repeats(prints) | contains(known, salted(prints, _WINDOW)))
        gone = covered(np.concatenate([concat(hits, np.int64), at[again]]), length, len(texts.data))
        total = np.concatenate([[0], np.cumsum(gone)])[texts.offsets]
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edges = texts.offsets[:-1][texts.offsets[:-1] < len(gone)]
        opens[edges] = gone[edges]
        spans = np.concatenate([[0], np.cumsum(opens)])[texts.offsets]
        left, bounds = texts.data[~gone].tobytes(), texts.offsets - total
        return (
            table.append_column("kept", pa.array([left[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()))
            .append_column("n_bytes", pa.array(np.diff(texts.offsets)))
            .append_column("n_removed", pa.array(np.diff(total)))
            .append_column("n_spans", pa.array(np.diff(spans)))
        )

    return apply_with_answers(dealt, answers.unionByName(windows), cut, schema)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed because 200 in a row also stand
    elsewhere, removed runs, and the digest of what is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_bytes(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
