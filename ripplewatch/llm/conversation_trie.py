"""The prefix trie of a set of conversations.

Conversations that begin with the same turns share a path from the root, so the
trie shows how often a system prompt, a greeting or a whole dialogue recurs, and
how much text a cache of shared prefixes would save.

A turn is known by a 128-bit fingerprint of its role and text. Conversations are
sorted by their fingerprints over the whole cluster and dealt into shards by
range; copies of one conversation are ordered by id, so even a conversation that
a third of all others repeat spreads over many shards. A shard puts its turns in
a matrix, one row for each conversation, padded at the end, ``BAND`` turns wide;
longer conversations go on in further matrices. Sorted with ``numpy.lexsort``,
a row begins a node at the first column where it differs from the row before and
at all columns after it. Everything known of a node is a sum or minimum over
neighbouring rows.

Only the nodes that reach over the edge of a shard are unfinished. Each shard
knows how many turns its first and last conversation share with the neighbouring
shards, so it counts a node where it begins and a leaf where it ends, and the
parts of a node simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplewatch.llm.blocks import stored
from ripplewatch.session import new_work_dir

BAND = 16  # turns in a row of a matrix
SHARD_TURNS = 1 << 18  # turns that one task sorts
PAD = np.iinfo(np.int64).min  # stands before every fingerprint, so a conversation comes before its continuations

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
    " ends_sha256 string, owner int, parent_owner int, shard int, ends string"
)


@dataclass
class Shard:
    """Sorted conversations and the nodes they pass through, depth by depth."""

    conv: np.ndarray
    prints: np.ndarray  # two numbers for each turn
    chars: np.ndarray
    first: np.ndarray  # where the turns of each conversation begin
    depth: list[np.ndarray] = field(default_factory=list)
    parent: list[np.ndarray] = field(default_factory=list)
    count: list[np.ndarray] = field(default_factory=list)
    smallest: list[np.ndarray] = field(default_factory=list)
    letters: list[np.ndarray] = field(default_factory=list)
    n_ends: list[np.ndarray] = field(default_factory=list)
    ends: list[np.ndarray] = field(default_factory=list)  # conversations that end, node by node
    paths: list[np.ndarray] = field(default_factory=list)  # nodes of the watched conversations

    def build(self, watched: np.ndarray) -> None:
        """Find all nodes, and those on the paths of the ``watched`` rows."""
        length = np.diff(self.first)
        node = np.zeros(len(self.conv), np.int64)
        rows = np.argsort(self.conv, kind="stable")
        total = self._add(0, rows, np.zeros(1, np.int64), node, length, 0)
        self.paths.append(node[watched])
        for low in range(0, int(length.max(initial=0)), BAND):
            rows = rows[length[rows] > low]
            turns = low + np.arange(min(BAND, length[rows].max() - low))
            held = turns < length[rows][:, None]
            matrix = np.full((*held.shape, 2), PAD)
            matrix[held] = self.prints[(self.first[rows][:, None] + turns)[held]]
            matrix = matrix.reshape(len(rows), -1)
            order = np.lexsort((self.conv[rows], *matrix.T[::-1], node[rows]))
            rows, matrix = rows[order], matrix[order]
            changed = np.ones(matrix.shape, bool)
            changed[1:] = (matrix[1:] != matrix[:-1]) | (node[rows][1:] != node[rows][:-1])[:, None]
            begins = np.logical_or.accumulate(changed, axis=1)[:, 1::2]
            for column, turn in enumerate(turns):
                here = np.flatnonzero(length[rows] > turn)
                total = self._add(turn + 1, rows[here], np.flatnonzero(begins[here, column]), node, length, total)
                self.paths.append(np.where(length[watched] > turn, node[watched], -1))

    def _add(self, depth: int, rows: np.ndarray, at: np.ndarray, node: np.ndarray, length: np.ndarray, total: int) -> int:
        """Note the nodes of one depth, which begin ``at`` these places of ``rows``."""
        count = np.diff(np.append(at, len(rows)))
        ended = length[rows] == depth
        self.depth.append(np.full(len(at), depth))
        self.parent.append(node[rows[at]] if depth else np.full(1, -1))
        self.count.append(count)
        self.smallest.append(np.minimum.reduceat(self.conv[rows], at))
        self.letters.append(self.chars[self.first[rows[at]] + depth - 1] if depth else np.zeros(1, np.int64))
        self.n_ends.append(np.add.reduceat(ended.astype(np.int64), at))
        self.ends.append(self.conv[rows[ended]])
        node[rows] = np.repeat(total + np.arange(len(at)), count)
        return total + len(at)


@dataclass
class Edges:
    """What is known of the first and last conversation of every shard."""

    ids: np.ndarray  # of both
    within: np.ndarray  # turns that the first and last of a shard share
    across: np.ndarray  # turns that the last of a shard shares with the first of the next

    @classmethod
    def of(cls, low: list, high: list) -> Edges:
        """From the first and last rows, each with ``prints`` and ``conv_id``."""
        share = lambda pairs: np.array([shared_turns(a["prints"], b["prints"]) for a, b in pairs], np.int64)
        ids = np.array([(a["conv_id"], b["conv_id"]) for a, b in zip(low, high)])
        return cls(ids, share(zip(low, high)), share(zip(high, low[1:])))

    def owners(self, shard: int) -> np.ndarray:
        """For each depth at which the first conversation of ``shard`` continues
        a node of earlier shards, the shard where that node begins."""
        if not shard:
            return np.empty(0, np.int64)
        links = self.across[:shard].copy()
        links[:-1] = np.minimum(links[:-1], self.within[1:shard])  # a node must fill each shard that it passes
        least = np.minimum.accumulate(links[::-1])
        return shard - np.searchsorted(-least, -np.arange(least[0] + 1), side="right")


def shared_turns(a: list[int], b: list[int]) -> int:
    """How many turns two conversations have in common from the start."""
    n = min(len(a), len(b))
    different = np.flatnonzero(np.array(a[:n], np.int64) != np.array(b[:n], np.int64))
    return int(different[0] if len(different) else n) // 2


def shard_nodes(shard: int, table: pa.Table, edges: Edges) -> pa.Table:
    """All nodes of a shard; those with an ``owner`` go on in other shards."""
    table = table.combine_chunks()
    prints = table["prints"].combine_chunks()
    lengths = np.diff(prints.offsets.to_numpy()) // 2
    chars = table["chars"].combine_chunks().flatten().to_numpy().astype(np.int64)
    conv = table["conv_id"].to_numpy()
    s = Shard(conv, prints.flatten().to_numpy().reshape(-1, 2), chars, np.cumsum([0, *lengths]))
    s.build(np.array([np.flatnonzero(conv == edge)[0] for edge in edges.ids[shard]]))
    first_of_depth = np.cumsum([0, *map(len, s.depth)])
    depth, parent, count, smallest, letters, n_ends = map(
        np.concatenate, (s.depth, s.parent, s.count, s.smallest, s.letters, s.n_ends)
    )

    owner = np.full(len(depth), -1)
    on_first, on_last = np.array(s.paths).T
    from_before = edges.owners(shard)
    entered = np.zeros(len(depth), bool)
    entered[on_first[: len(from_before)]] = True
    left = np.zeros(len(depth), bool)
    if shard < len(edges.across):
        left[on_last[: edges.across[shard] + 1]] = True
    owner[left] = shard
    owner[on_first[: len(from_before)]] = from_before

    begun = ~entered
    children = np.bincount(parent[1:], weights=begun[1:], minlength=len(depth)).astype(np.int64)
    leaves = ((n_ends == count) & ~left).astype(np.int64)
    saved = (count - begun) * letters
    for low, high in reversed(list(zip(first_of_depth[1:-1], first_of_depth[2:]))):
        for sums in (leaves, saved):
            np.add.at(sums, parent[low:high], sums[low:high])

    ids, to = np.concatenate(s.ends).tolist(), np.cumsum(n_ends)
    none = hashlib.sha256(b"").hexdigest()
    digests, ends = [none] * len(depth), [None] * len(depth)
    for node in np.flatnonzero((n_ends > 0) | (owner >= 0)):
        listed = ",".join(map(str, ids[to[node] - n_ends[node] : to[node]]))
        if owner[node] >= 0:
            ends[node] = listed
        else:
            digests[node] = hashlib.sha256(listed.encode()).hexdigest()

    above = np.maximum(parent, 0)
    open_parent = (owner[above] >= 0) & (parent >= 0)
    columns = [
        pa.array(smallest), pa.array(depth), pa.array(smallest[above], mask=open_parent | (parent < 0)),
        pa.array(count), pa.array(children), pa.array(leaves), pa.array(saved), pa.array(digests, pa.string()),
        pa.array(owner.astype(np.int32), mask=owner < 0), pa.array(owner[above].astype(np.int32), mask=~open_parent),
        pa.array(np.full(len(depth), shard, np.int32)), pa.array(ends, pa.string()),
    ]
    return pa.table(columns, [c.split()[0] for c in NODES.split(",")])


def joined_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which follow one another in shard order.
    The list of ending conversations is hashed as it passes, never held whole."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], schema)

    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            ends, part["ends"] = part["ends"], None
            if node is None or (node["owner"], node["depth"]) != (part["owner"], part["depth"]):
                if node is not None:
                    yield finished()
                node, digest, some = part, hashlib.sha256(), False
            else:
                node |= {name: node[name] + part[name] for name in COUNTS}
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
            if ends:
                digest.update((("," if some else "") + ends).encode())
                some = True
    if node is not None:
        yield finished()


def turn_sequences(
    turns: DataFrame, turnless: DataFrame | None, conv_id: str, turn: str, role: str, text: str
) -> DataFrame:
    """One row for each conversation: two fingerprints and the length of every turn, in order."""
    words = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    prints = [F.greatest(F.xxhash64(*seed, *words), F.lit(int(PAD) + 1)) for seed in ([], [F.lit(1)])]
    said = F.struct(F.col(turn).alias("turn"), prints[0].alias("a"), prints[1].alias("b"), F.length(words[1]).alias("chars"))
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), said.alias("said"))
    if turnless is not None:
        rows = rows.unionByName(turnless.select(F.col(conv_id).cast("long").alias("conv_id"), F.lit(None).alias("said")))
    # Nulls are not collected, so a conversation without turns has an empty list.
    rows = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    both = F.flatten(F.transform("said", lambda t: F.array(t["a"], t["b"])))
    return rows.select("conv_id", both.alias("prints"), F.col("said.chars").alias("chars"))


def prefix_trie(
    turns: DataFrame,
    turnless: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the root (depth 0) on.

    ``conv_id`` is the smallest conversation that begins so, which with ``depth``
    names the node; ``parent_conv_id`` with ``depth - 1`` names its parent.
    ``n_convs`` conversations begin so. ``n_children`` nodes follow directly, and
    ``n_leaves`` nodes of the subtree have none. ``saved_tokens`` is the text of
    the subtree, in characters, that need not be read again if each node is read
    once. ``ends_sha256`` is the hash of the conversations that end here, in
    ascending order between commas.

    Turns are ordered by ``turn``, null first; equal numbers keep a fixed order.
    A null role or text is empty. Rows without a conversation id are left out, and
    a repeated row is a repeated turn. ``turnless`` has the ids of conversations
    without turns, which end at the root. No conversations give no rows. Other
    columns are not read. A conversation takes 20 bytes for each turn, and one
    task holds it whole."""
    spark = turns.sparkSession
    work = new_work_dir(spark, "prefix_trie")
    rows = stored(turn_sequences(turns, turnless, conv_id, turn, role, text), f"{work}/sequences")
    n_turns = rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    n_shards = max(-(-n_turns // SHARD_TURNS), 2 * spark.sparkContext.defaultParallelism)
    rows = rows.repartitionByRange(n_shards, "prints", "conv_id").withColumn("part", F.spark_partition_id())
    rows = stored(rows, f"{work}/shards")

    # Two rows for each shard, as many as Spark itself holds to deal rows by range.
    row = F.struct("prints", "conv_id")
    ends = rows.groupBy("part").agg(F.min(row).alias("low"), F.max(row).alias("high")).orderBy("part").collect()
    if not ends:
        return spark.createDataFrame([], NODES).drop("owner", "parent_owner", "shard", "ends")
    edges = Edges.of([e["low"] for e in ends], [e["high"] for e in ends])
    number = {e["part"]: n for n, e in enumerate(ends)}

    def nodes_of(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return shard_nodes(number[key[0].as_py()], table, edges)

    nodes = stored(rows.groupBy("part").applyInArrow(nodes_of, NODES), f"{work}/nodes")
    parts = nodes.where(F.col("owner").isNotNull()).repartition("owner", "depth").sortWithinPartitions("owner", "depth", "shard")
    whole = stored(parts.mapInArrow(joined_parts, NODES), f"{work}/crossing")
    parents = whole.select(
        F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")
    )
    found = nodes.where(F.col("owner").isNull()).unionByName(whole).join(parents, ["parent_owner", "depth"], "left")
    return found.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *COUNTS, "ends_sha256"
    )
