"""Link documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact and never compares all documents. Sets are grouped in bands
of size, and every set is cut into parts by ranges of its hashes. Two sets that
reach the threshold differ in fewer elements than there are parts, so at least
one part is equal in both: sets that share an equal part form a tile.

Inside the tiles, first every set is compared with the tile's most typical
member, which links most copies with one comparison each. Only sets that are
still in different components are then compared pairwise, in tiles of bounded
size: the bit counts of hashed bitmaps bound the overlap from above, and the
pairs that may reach the threshold get an exact intersection of sorted arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplewatch.llm.blocks import (
    ANSWERS, BLOCK, LAST_ID, apply_with_answers, concat, contains, corpus_bytes, deal_blocks, held_elsewhere, pack, stored,
    unpack,
)
from ripplewatch.llm.components import components
from ripplewatch.llm.texts import Spans, mix, salted, slices, texts_of
from ripplewatch.session import new_work_dir

NGRAM, PERCENT = 5, 80
ROW = "__row"  # a fingerprint of a row's id and text
TILE = 4096  # sets of one tile that are compared pairwise in one place
BITS = 1024  # of the bitmaps that tiles compare
SPREAD = 4  # bits for each shingle in the wide bitmaps that screen single pairs
PAIRS = 1 << 16  # compared at once
_ROWS = 20_000  # of tiles handled by one call
_BITS = np.uint64(52)  # of a shingle's hash; the bits above number the document
_DOCS = 1 << 12
_SPARE = 1.25  # parts beyond those that differences can touch, as some parts are empty
_SMALL = 200  # sets up to this size are cut in several ways, as few parts may all be empty
_COARSE = ~np.uint64(0xFFFF)  # blocks exchange shorter fingerprints, which only have to rule parts out
_SETS = "block int, doc_id long, row_print long, n_shingles long, set_id long, parts array<long>, bitmap binary, wide binary, shingles binary"


def _shingles(texts, width: int):
    """Sorted distinct shingles of each document, as (first row, bounds, hashes)."""
    for at, to, part in slices(texts.lowered()):
        words = part.words()
        codes = part.spans()(words.starts, words.ends)
        spans = Spans.of(codes)
        fits = words.fits(width)
        owner = words.owner()[: len(fits)][fits]
        hashes = spans.windows(width)[fits]
        short = np.flatnonzero((words.counts() > 0) & (words.counts() < width))
        whole = spans(words.first[short], words.first[short + 1])
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
        for low in range(0, to - at, _DOCS):
            high = min(low + _DOCS, to - at)
            own = slice(None) if high - low == to - at else (owner >= low) & (owner < high)
            keys = ((owner[own] - low).astype(np.uint64) << _BITS) | (hashes[own] >> (np.uint64(64) - _BITS))
            keys.sort()
            if len(keys):
                keys = keys[np.append(True, keys[1:] != keys[:-1])]
            bounds = np.searchsorted(keys, np.arange(high - low + 1, dtype=np.uint64) << _BITS)
            yield at + low, bounds, keys & ((np.uint64(1) << _BITS) - np.uint64(1))


def _bands(longest: int) -> np.ndarray:
    """Where bands of set size begin: each half as wide again as the last."""
    edges = [1]
    while edges[-1] <= longest:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    return np.array(edges)


def _parts(sizes: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the parts of each set, and the set of each part.

    A set joins the tiles of its own band, and of the band below when a set
    there can still reach the threshold with it."""
    edges = _bands(int(sizes.max(initial=1)))
    home = np.searchsorted(edges, sizes, side="right") - 1
    scrambled = mix(hashes)
    found, owners = [], []
    for down in (0, 1):
        band = home - down
        most = edges[np.maximum(band, 0) + 1] - 1
        chosen = (sizes > 0) & (band >= 0) & ((down == 0) | (sizes * percent <= most * 100))
        differing = most * (100 - percent) // percent
        count = np.where(differing == 0, 1, np.ceil((differing + 1) * _SPARE)).astype(np.int64)
        for way in range(4):
            mine = np.flatnonzero(chosen & ((way == 0) | ((sizes <= _SMALL) & (differing > 0))))
            if not len(mine):
                continue
            lengths = sizes[mine]
            ends = np.cumsum(lengths)
            at = np.repeat(bounds[mine] - ends + lengths, lengths) + np.arange(ends[-1])
            row = np.repeat(mine, lengths)
            order = hashes[at] if way == 0 else salted(hashes[at], way) >> (np.uint64(64) - _BITS)
            part = ((order >> np.uint64(20)) * count[row].astype(np.uint64)) >> (_BITS - np.uint64(20))
            group = row.astype(np.uint64) << np.uint64(32) | part
            values = scrambled[at]
            if way:
                by = np.argsort(group, kind="stable")
                group, values, row, part = group[by], values[by], row[by], part[by]
            opens = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            total = np.add.reduceat(values, opens)
            place = (band[row[opens]].astype(np.uint64) << np.uint64(34)) | (np.uint64(way) << np.uint64(32)) | part[opens]
            found.append(mix(total ^ mix(place + np.uint64(1))))
            owners.append(row[opens])
    return concat(found), concat(owners, np.int64)


def _part_prints(text: str, width: int, percent: int):
    def prints(table: pa.Table) -> np.ndarray:
        return concat(
            np.unique(_parts(np.diff(bounds), bounds, hashes, percent)[0] & _COARSE)
            for _, bounds, hashes in _shingles(texts_of(table[text]), width)
        )

    return prints


def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Size of the intersection of two sorted arrays, pair by pair."""
    return pd.Series(
        [int(contains(unpack(a), unpack(b)).sum()) for a, b in zip(left, right)], dtype="int64"
    )


def _may_link(percent: int):
    """Whether bit counts allow two sets to reach the threshold."""

    def allowed(one: np.ndarray, two: np.ndarray, n_one: np.ndarray, n_two: np.ndarray) -> np.ndarray:
        only_one = np.bitwise_count(one & ~two).sum(-1, dtype=np.int64)
        only_two = np.bitwise_count(two & ~one).sum(-1, dtype=np.int64)
        most = np.minimum(n_one - only_one, n_two - only_two)
        return 100 * most >= percent * (n_one + n_two - most)

    return allowed


def _rows_of(bitmaps) -> np.ndarray:
    return np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(bitmaps), -1)


def _same_width(one: bytes, two: bytes) -> list[np.ndarray]:
    """Two bitmaps, the wider one folded to the width of the other."""
    maps = [np.frombuffer(x, np.uint64) for x in (one, two)]
    width = min(len(x) for x in maps)
    return [np.bitwise_or.reduce(x.reshape(-1, width)) for x in maps]


def _linked(pairs: DataFrame, sets: DataFrame, members: DataFrame, percent: int, path: str) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that reach the threshold."""
    allowed, overlap = _may_link(percent), F.pandas_udf(_overlap, "long")

    @F.pandas_udf("boolean")
    def near(one: pd.Series, two: pd.Series, n_one: pd.Series, n_two: pd.Series) -> pd.Series:
        return pd.Series([allowed(*_same_width(a, b), n, m) for a, b, n, m in zip(one, two, n_one, n_two)], dtype=bool)

    one, two = (sets.select(F.col("set_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("wide").alias(f"m_{x}")) for x in "ab")
    pairs = pairs.join(one, "a").join(two, "b").where(near("m_a", "m_b", "n_a", "n_b")).select("a", "b", "n_a", "n_b")
    pairs = stored(pairs, f"{path}-pairs")
    # Few sets are in a pair, so only their shingles are moved again. The same set may come from several blocks.
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), f"{path}-paired")
    exact = members.where("shingles is not null").select("set_id", "shingles")
    exact = stored(exact.join(paired, "set_id", "left_semi").dropDuplicates(["set_id"]), f"{path}-shingles")
    one, two = (exact.select(F.col("set_id").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab")
    joined = pairs.join(one, "a").join(two, "b").withColumn("both", overlap("s_a", "s_b"))
    return joined.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _bitmap(shingles: np.ndarray, width: int = BITS) -> bytes:
    bits = np.zeros(width, bool)
    bits[(shingles % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _compare_tiles(percent: int):
    """Pairs of one tile in different components whose bit counts allow a link.
    One call handles many tiles."""
    allowed = _may_link(percent)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("centre", "ascending"), ("i", "ascending"), ("j", "ascending")])
        centre, i, j, ids, roots, sizes, side = (
            table[n].to_numpy() for n in ("centre", "i", "j", "set_id", "root", "n_shingles", "side")
        )
        maps = _rows_of(table["bitmap"].to_pylist())
        opens = np.flatnonzero(np.append(True, (centre[1:] != centre[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])))
        after = np.repeat(np.append(opens[1:], len(ids)), np.diff(np.append(opens, len(ids)))) - np.arange(len(ids)) - 1
        ends, found = np.cumsum(after), []
        at = 0
        while at < len(ids):  # every row with the rows behind it in its tile, a bounded number at a time
            to = max(at + 1, int(np.searchsorted(ends, ends[at] - after[at] + PAIRS, side="right")))
            counts = after[at:to]
            one = np.repeat(np.arange(at, to), counts)
            two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(counts) - counts, counts)
            near = (roots[one] != roots[two]) & ((side[one] != side[two]) | (side[one] == 0))
            one, two = one[near], two[near]
            near = allowed(maps[one], maps[two], sizes[one], sizes[two])
            found.append(np.stack([ids[one[near]], ids[two[near]]]))
            at = to
        pairs = np.unique(np.sort(np.concatenate(found, 1), axis=0), axis=1)
        return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})

    return compare


def components_of_blocks(dealt: DataFrame, total: int, ngram: int, percent: int, text: str, doc_id: str) -> DataFrame:
    """``block``, ``doc_id``, ``row_print``, ``n_shingles``, ``component_id`` and
    ``component`` of every row of documents dealt into blocks."""
    dealt = dealt.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), ROW, BLOCK)
    elsewhere = held_elsewhere(dealt, _part_prints("text", ngram, percent), total)

    def describe(table: pa.Table, known: np.ndarray) -> pa.Table:
        """Sizes of all sets; parts and shingles of those that may have a partner."""
        texts = texts_of(table["text"])
        found = [(at, b, h, *_parts(np.diff(b), b, h, percent)) for at, b, h in _shingles(texts, ngram)]
        known = np.union1d(known, _twice(concat(x[3] for x in found) & _COARSE, concat((x[4] + x[0] for x in found), np.int64)))
        sizes = concat((np.diff(x[1]) for x in found), np.int64)
        set_ids, seen = [], set()
        parts, maps, wide, shingles = ([None] * len(sizes) for _ in range(4))
        for at, bounds, hashes, prints, owners in found:
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))])
            ids = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ mix(np.diff(bounds).astype(np.uint64))).view(np.int64)
            set_ids.append(ids)
            shared = contains(known, prints & _COARSE)
            prints, owners = prints[shared], owners[shared]
            order = np.argsort(owners, kind="stable")
            prints, cuts = prints[order].view(np.int64), np.searchsorted(owners[order], np.arange(len(bounds)))
            for row in np.flatnonzero(np.diff(cuts)):
                if ids[row] not in seen:
                    seen.add(ids[row])
                    parts[at + row] = prints[cuts[row] : cuts[row + 1]]
                    own = hashes[bounds[row] : bounds[row + 1]]
                    maps[at + row], shingles[at + row] = _bitmap(own), pack(own)
                    wide[at + row] = _bitmap(own, max(BITS, 1 << (SPREAD * len(own) - 1).bit_length()))
        return pa.table(
            {
                "block": table[BLOCK],
                "doc_id": table["doc_id"],
                "row_print": table[ROW],
                "n_shingles": pa.array(sizes),
                "set_id": pa.array(concat(set_ids, np.int64), mask=sizes == 0),
                "parts": pa.array(parts, pa.list_(pa.int64())),
                "bitmap": pa.array(maps, pa.binary()),
                "wide": pa.array(wide, pa.binary()),
                "shingles": pa.array(shingles, pa.binary()),
            }
        )

    spark = dealt.sparkSession
    work = new_work_dir(spark, "near-copies")
    members = stored(apply_with_answers(dealt, elsewhere, describe, _SETS), f"{work}/members")
    sets = members.where("parts is not null").select("set_id", "n_shingles", "parts", "bitmap", "wide").dropDuplicates(["set_id"])
    sets = stored(sets, f"{work}/sets")

    # The most typical set of a part shares the largest number of its parts. Sets that share
    # a part meet in the tile of its centre, and copies share many parts with the same centre.
    postings = sets.select("set_id", F.size("parts").alias("typical"), F.explode("parts").alias("part"))
    centres = postings.groupBy("part").agg(F.count("*").alias("held"), F.max(F.struct("typical", "set_id")).alias("centre"))
    centres = centres.where("held > 1").select("part", F.col("centre.set_id").alias("centre"))
    tiles = stored(postings.join(centres, "part").select("centre", "set_id").distinct(), f"{work}/tiles")
    stars = tiles.where("set_id <> centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b"))
    links = _linked(stars, sets, members, percent, f"{work}/stars").checkpoint()
    roots = components(links)

    root = F.coalesce("root", "set_id")
    placed = tiles.join(roots, F.col("set_id") == F.col("node"), "left").select("centre", "set_id", root.alias("root"))
    # Of tiles with the same members, one is enough.
    split = placed.groupBy("centre").agg(
        F.count("*").alias("held"),
        F.min("root").alias("low"),
        F.max("root").alias("high"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members"),
    )
    split = split.where("low < high").groupBy("members").agg(F.min("centre").alias("centre"), F.first("held").alias("held"))
    open_tiles = stored(placed.join(split.drop("members"), "centre"), f"{work}/open")
    calls = max(1, -(-open_tiles.count() // _ROWS))
    n_tiles = F.ceil(F.col("held") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("set_id"), n_tiles).cast("int")
    # Tile i meets every tile j >= i; side says which of the two a row is for (0: both).
    meets = F.transform(
        F.sequence(F.lit(0), n_tiles - 1),
        lambda j: F.struct(
            F.least(tile, j).alias("i"), F.greatest(tile, j).alias("j"), F.when(tile == j, 0).when(tile < j, 1).otherwise(2).alias("side")
        ),
    )
    pairwise = (
        open_tiles.select("centre", "set_id", "root", F.explode(meets).alias("meet"))
        .select("centre", "set_id", "root", "meet.*")
        .join(sets.drop("parts", "wide"), "set_id")
        .groupBy(F.pmod(F.xxhash64("centre", "i", "j"), F.lit(calls)).alias("call"))
        .applyInArrow(_compare_tiles(percent), "a long, b long")
    )
    links = links.unionByName(_linked(pairwise.distinct(), sets, members, percent, f"{work}/rest"))
    roots = components(links)

    members = members.select("block", "doc_id", "row_print", "n_shingles", "set_id")
    placed = members.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("component", root)
    lowest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "component", "left").select(
        "block", "doc_id", "row_print", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"), "component"
    )


def link_near_copies(
    docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``component`` of every
    row of ``docs``.

    A document's set holds its distinct runs of ``ngram`` words, with A-Z in
    lower case; a shorter text is one run. Two documents link when their sets'
    Jaccard similarity is at least ``percent`` hundredths, and components are
    what links reach. ``component_id`` is the smallest id in the component,
    ``component`` a fingerprint that names it. Texts that are null, empty or
    blank have no set, link with nothing, and get their own id and a null
    ``component``. Copies and repeated rows share a set and so a component.
    """
    total = corpus_bytes(docs, text)
    dealt = deal_blocks(docs.select(doc_id, text).withColumn(ROW, F.lit(0).cast("long")), total, doc_id)
    return components_of_blocks(dealt, total, ngram, percent, text, doc_id).drop("block", "row_print")


def _twice(prints: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Parts that two sets of one slice hold."""
    order = np.lexsort((owners, prints))
    prints, owners = prints[order], owners[order]
    return prints[1:][(prints[1:] == prints[:-1]) & (owners[1:] != owners[:-1])]


def drop_near_copies(
    docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One document of every component, the one with the smallest id (of rows
    that share it, one); documents without words all stay. The columns are
    those of ``docs``."""
    total = corpus_bytes(docs, text)
    dealt = deal_blocks(docs.withColumn(ROW, F.xxhash64(doc_id, text)), total, doc_id)
    linked = components_of_blocks(dealt, total, ngram, percent, text, doc_id)
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)), "row_print", "block")).alias("of")
    kept = linked.where("component is not null").groupBy("component").agg(first).select("of.block", "of.row_print")
    blank = linked.where("component is null").select("block", "row_print")

    def packed(table: pa.Table) -> pa.Table:
        prints = np.unique(table["row_print"].to_numpy().view(np.uint64))
        return pa.table({"block": table["block"][:1], "prints": pa.array([pack(prints)], pa.binary())})

    def keep(table: pa.Table, known: np.ndarray) -> pa.Table:
        rows = table[ROW].to_numpy().view(np.uint64)
        chosen = contains(known, rows)
        first = np.zeros(len(rows), bool)
        first[np.unique(rows, return_index=True)[1]] = True
        empty = texts_of(table[text]).words().counts() == 0
        return table.filter(pa.array(chosen & (first | empty))).drop_columns([ROW, BLOCK])

    answers = kept.unionByName(blank).groupBy("block").applyInArrow(packed, ANSWERS)
    return apply_with_answers(dealt, answers, keep, docs.schema)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its set of 3-word runs, and the smallest id
    among the documents that links of 0.9 similarity reach."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return link_near_copies(docs, ngram=3, percent=90).select("doc_id", "n_shingles", "component_id")
