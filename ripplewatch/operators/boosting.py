"""Multiclass gradient-boosted trees: one model for all classes.

Each round adds one tree for every class, fitted to the gradient of the softmax
loss, so the classes compete in one set of probabilities. Features are binned
once by quantiles. A level of all trees is grown from one histogram of gradient
sums over (class, node, feature, bin).

Up to ``ROWS_PER_TASK`` rows are trained on in one task. More rows are packed into
blocks of bins, which Spark keeps in memory; one small job for each level adds up
their histograms, and the driver holds only these and the trees. Gradients are
rounded to multiples of 2**-20, whose sums are exact in any order: the model does
not depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ripplewatch.session import checkpoint_root

BINS = 64
ROWS_PER_TASK = 200_000
BLOCK_ROWS = 100_000  # most rows in a block
SEGMENT = 25  # rounds after which the margins are saved, so that a lost executor costs no more
SHRINK = 1.0  # added to the curvature of a leaf, so that small leaves say less
LEAST_CURVATURE = 1.0  # a child with less is not split off
GRAIN = 2.0**20
SCORED_ROWS = 256  # rows that pass through all trees together
WORD_BITS = 64  # trees with more leaves are walked node by node

NODES = "round int, class int, node int, feature int, threshold double, value double"


@dataclass
class BoostedTrees:
    """Complete trees of one depth, by round and class. Node ``i`` has the
    children ``2i + 1`` and ``2i + 2``; a row goes right if its feature exceeds
    the threshold. A node that was not split sends every row left."""

    feature: np.ndarray  # round, class, inner node
    threshold: np.ndarray
    value: np.ndarray  # round, class, leaf

    @classmethod
    def empty(cls, n_classes: int, depth: int) -> BoostedTrees:
        inner = (0, n_classes, 2**depth - 1)
        return cls(np.empty(inner, np.int64), np.empty(inner), np.empty((0, n_classes, 2**depth)))

    def then(self, other: BoostedTrees) -> BoostedTrees:
        """These rounds and those of ``other`` after them."""
        pairs = ((self.feature, other.feature), (self.threshold, other.threshold), (self.value, other.value))
        return BoostedTrees(*map(np.concatenate, pairs))

    @cached_property
    def open_leaves(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Every feature that splits nodes, its thresholds in order and, for a value
        above the first ``i`` of them, the leaves of each tree that it does not rule
        out, as bits. What all features leave open begins with the leaf of the row."""
        leaves = self.value.shape[2]
        word = np.uint32 if leaves <= 32 else np.uint64
        every, right = (1 << leaves) - 1, []
        for node in range(leaves - 1):  # a row that goes right rules out the leaves on the left
            level = (node + 1).bit_length() - 1
            half = leaves >> (level + 1)
            right.append(every ^ (((1 << half) - 1) << (2 * half * (node + 1 - 2**level))))
        right = np.array(right, word)
        feature, threshold = (a.reshape(-1, leaves - 1) for a in (self.feature, self.threshold))
        found = []
        for f in np.unique(feature[threshold < np.inf]):
            tree, node = np.nonzero((feature == f) & (threshold < np.inf))
            cuts = np.unique(threshold[tree, node])
            still = np.full((len(cuts) + 1, len(feature)), every, word)
            np.bitwise_and.at(still, (np.searchsorted(cuts, threshold[tree, node]) + 1, tree), right[node])
            found.append((int(f), cuts, np.bitwise_and.accumulate(still, axis=0)))
        return found

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every row in each tree."""
        rounds, classes, leaves = self.value.shape
        trees = np.arange(rounds * classes)
        if leaves <= WORD_BITS:
            still = np.full((len(x), len(trees)), (1 << leaves) - 1, np.uint32 if leaves <= 32 else np.uint64)
            for f, cuts, table in self.open_leaves:
                still &= table.take(np.searchsorted(cuts, x[:, f]), axis=0)
            return np.bitwise_count(~still & (still - still.dtype.type(1)))
        feature, threshold = self.feature.ravel(), self.threshold.ravel()
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(leaves.bit_length() - 1):
            at = trees * (leaves - 1) + node
            node = 2 * node + 1 + (x[np.arange(len(x))[:, None], feature[at]] > threshold[at])
        return node - (leaves - 1)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The sum of all trees for each row and class. A missing value counts as small."""
        rounds, classes, leaves = self.value.shape
        first, value = np.arange(rounds * classes) * leaves, self.value.ravel()
        out = np.empty((len(x), classes))
        for low in range(0, len(x), SCORED_ROWS):
            part = x[low : low + SCORED_ROWS]
            leaf = self.leaves_of(np.where(np.isnan(part), -np.inf, part))
            out[low : low + len(part)] = value.take(first + leaf).reshape(len(part), rounds, classes).sum(axis=1)
        return out

    def rows(self) -> pd.DataFrame:
        """The trees as a table: inner nodes first, then leaves."""
        rounds, classes, leaves = self.value.shape
        index = np.indices((rounds, classes, 2 * leaves - 1)).reshape(3, -1)
        none = np.zeros_like(self.value)

        def both(inner: np.ndarray, leaf: np.ndarray) -> np.ndarray:
            return np.concatenate([inner, leaf], axis=2).ravel()

        return pd.DataFrame(
            dict(zip(("round", "class", "node"), index))
            | {
                "feature": both(self.feature, none - 1).astype(np.int64),
                "threshold": both(self.threshold, none),
                "value": both(np.zeros_like(self.threshold), self.value),
            }
        )

    @classmethod
    def of_rows(cls, table: pd.DataFrame) -> BoostedTrees:
        """Read back what ``rows`` gave, in any order."""
        table = table.sort_values(["round", "class", "node"])
        shape = tuple(int(table[c].max()) + 1 for c in ("round", "class", "node"))
        inner = shape[2] // 2
        feature, threshold, value = (table[c].to_numpy().reshape(shape) for c in ("feature", "threshold", "value"))
        return cls(feature[..., :inner].astype(np.int64), threshold[..., :inner], value[..., inner:])


def softmax(margins: np.ndarray) -> np.ndarray:
    """Probabilities of each row, summing to 1."""
    e = np.exp(margins - margins.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, one row for each feature."""
    return np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)]).astype(np.uint8)


@dataclass
class Block:
    """Some rows in training: their bins by feature, classes and margins so far."""

    bins: np.ndarray
    y: np.ndarray
    margins: np.ndarray

    def nodes(self, splits: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Where each class's tree of this round has led every row, after the levels grown so far."""
        rows = np.arange(len(self.y))
        node = np.zeros((self.margins.shape[1], len(rows)), np.int32)
        for feature, bin_ in splits:
            for k in range(len(node)):
                at = feature[k][node[k]] * len(rows) + rows
                node[k] = 2 * node[k] + (self.bins.ravel().take(at) > bin_[k][node[k]])
        return node

    def sums(self, splits: list[tuple[np.ndarray, np.ndarray]], lighter: np.ndarray) -> np.ndarray:
        """Gradient and curvature by class, parent node, feature and bin, over the rows in the lighter children."""
        p = softmax(self.margins).T
        pull = np.stack([p, 2 * p * (1 - p)])  # gradient and curvature
        pull[0, self.y, np.arange(len(self.y))] -= 1
        pull = np.rint(pull * GRAIN) / GRAIN
        node = self.nodes(splits)
        sums = np.zeros((2, *lighter.shape, len(self.bins), BINS))
        for k in range(len(node)):
            mine = np.flatnonzero(node[k] % 2 == lighter[k][node[k] // 2]) if splits else np.arange(len(self.y))
            first, pulls = node[k][mine].astype(np.int64) // 2 * BINS, pull[:, k, mine]
            for f in range(len(self.bins)):
                at = first + self.bins[f][mine]
                for which in (0, 1):
                    sums[which, k, :, f] = np.bincount(at, pulls[which], sums.shape[2] * BINS).reshape(-1, BINS)
        return sums

    def after(self, splits: list[tuple[np.ndarray, np.ndarray]], value: np.ndarray) -> Block:
        """The same rows once a round's trees are added."""
        added = np.stack([v[node] for v, node in zip(value, self.nodes(splits))], axis=1)
        return Block(self.bins, self.y, self.margins + added)


def boost(
    cuts: list[np.ndarray],
    classes: int,
    depth: int,
    rounds: int,
    rate: float,
    sums_of: Callable[[list, np.ndarray], np.ndarray],
    finish: Callable[[list, np.ndarray], None],
) -> BoostedTrees:
    """Grow ``rounds`` rounds of trees. ``sums_of`` gives ``Block.sums`` over all rows;
    ``finish`` takes the trees of each round.

    Below the root only the lighter child of each node is summed up. The other one is
    what remains of their parent, exactly, as the sums are exact."""
    n_features, leaves = len(cuts), 2**depth
    edges = np.full((n_features, BINS), np.inf)
    for f, c in enumerate(cuts):
        edges[f, : len(c)] = c
    feature = np.zeros((rounds, classes, leaves - 1), np.int64)
    threshold = np.full(feature.shape, np.inf)
    value = np.zeros((rounds, classes, leaves))
    for r in range(rounds):
        lighter = np.zeros((classes, 1), np.int64)  # which child of each parent is summed up
        splits, parents = [], None
        for level in range(depth):
            width = 2**level
            sums = sums_of(splits, lighter)
            if level:
                right = lighter[None, :, :, None, None] == 1
                pair = [np.where(right, parents - sums, sums), np.where(right, sums, parents - sums)]
                sums = np.stack(pair, axis=3).reshape(2, classes, width, n_features, BINS)
            parents = sums
            g, h = sums.cumsum(axis=4)
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g**2 / (all_h + SHRINK)
            gain[(h < LEAST_CURVATURE) | (all_h - h < LEAST_CURVATURE) | np.isinf(edges)] = 0
            gain = gain.reshape(classes, width, -1)
            best = gain.argmax(axis=2)[..., None]
            split = np.take_along_axis(gain, best, axis=2)[..., 0] > 1e-9
            f, b = np.where(split, best[..., 0] // BINS, 0), np.where(split, best[..., 0] % BINS, BINS)
            level_nodes = slice(width - 1, 2 * width - 1)
            feature[r, :, level_nodes] = f
            threshold[r, :, level_nodes] = np.where(split, edges[f, np.minimum(b, BINS - 1)], np.inf)
            # Sums of both children; a node that is not split sends every row left.
            whole = np.stack([all_g[:, :, 0, 0], all_h[:, :, 0, 0]])
            left = np.stack([np.take_along_axis(s.reshape(classes, width, -1), best, axis=2)[..., 0] for s in (g, h)])
            left = np.where(split, left, whole)
            children = np.stack([left, whole - left], axis=3)
            lighter = (children[1, :, :, 1] <= children[1, :, :, 0]).astype(np.int64)
            splits.append((f, b))
        g, h = children.reshape(2, classes, leaves)
        value[r] = -rate * g / (h + SHRINK)
        finish(splits, value[r])
    return BoostedTrees(feature, threshold, value)


def grow(
    bins: np.ndarray,
    y: np.ndarray,
    margins: np.ndarray,
    cuts: list[np.ndarray],
    depth: int,
    rounds: int,
    rate: float,
    total: Callable[[np.ndarray], np.ndarray] = lambda sums: sums,
) -> BoostedTrees:
    """``rounds`` further rounds after a model that gave ``margins``, from rows held
    here; ``total`` adds to each array of sums what other rows have."""
    block = Block(bins, y, margins)

    def finish(splits: list, value: np.ndarray) -> None:
        nonlocal block
        block = block.after(splits, value)

    return boost(cuts, margins.shape[1], depth, rounds, rate, lambda *at: total(block.sums(*at)), finish)


def grow_over_blocks(
    blocks: RDD, cuts: list[np.ndarray], classes: int, depth: int, rounds: int, rate: float
) -> BoostedTrees:
    """Like ``grow``, from blocks that lie on the executors: one job for each level."""
    held = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    done = 0

    def sums_of(splits: list, lighter: np.ndarray) -> np.ndarray:
        def task(part: Iterator[Block]) -> Iterator[np.ndarray]:
            found = None
            for block in part:
                sums = block.sums(splits, lighter)
                found = sums if found is None else found + sums
            if found is not None:
                yield found

        sums = held[-1].mapPartitions(task).reduce(np.add)
        while len(held) > 1:  # these margins are stored now, so earlier ones are not needed
            held.pop(0).unpersist()
        return sums

    def finish(splits: list, value: np.ndarray) -> None:
        nonlocal done
        done += 1
        held.append(held[-1].map(lambda block: block.after(splits, value)).persist(StorageLevel.MEMORY_AND_DISK))
        if done % SEGMENT == 0:
            held[-1].checkpoint()

    try:
        return boost(cuts, classes, depth, rounds, rate, sums_of, finish)
    finally:
        for rdd in held:
            rdd.unpersist()


def fit_boosted_trees(
    rows: DataFrame,
    feature_cols: Sequence[str],
    class_col: str,
    n_classes: int,
    rounds: int,
    depth: int,
    rate: float,
    tasks: int | None = None,
) -> BoostedTrees:
    """Fit on rows with a class index in ``class_col``. Missing features count as
    small values. ``tasks`` defaults to one for up to ``ROWS_PER_TASK`` rows and to
    as many as the cluster runs at once for more."""
    feature_cols = list(feature_cols)
    least = F.lit(float("-inf"))
    values = [F.coalesce(F.nanvl(F.col(c).cast("double"), least), least).alias(c) for c in feature_cols]
    rows = rows.select(*values, F.col(class_col).cast("int").alias("_class"))
    steps = [i / BINS for i in range(1, BINS)]
    quantiles = [F.percentile_approx(c, steps, 10_000).alias(c) for c in feature_cols]
    found = rows.agg(F.count(F.lit(1)).alias("_n"), *quantiles).first()
    if not found["_n"]:
        raise ValueError("no labelled training rows for the fault classifier")
    cuts = [np.unique(found[c]) for c in feature_cols]
    context = rows.sparkSession.sparkContext
    tasks = tasks or (1 if found["_n"] <= ROWS_PER_TASK else max(2, context.defaultParallelism))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bins and classes of the rows, as values take far more room."""
        parts, n = [], 0
        for batch in batches:
            table = batch.to_pandas()
            parts.append((binned(table[feature_cols].to_numpy(float), cuts), table["_class"].to_numpy(np.int64)))
            n += len(table)
            if n >= BLOCK_ROWS:
                yield tuple(np.concatenate(part, axis=-1) for part in zip(*parts))
                parts, n = [], 0
        if parts:
            yield tuple(np.concatenate(part, axis=-1) for part in zip(*parts))

    if tasks == 1:

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bins, y = (np.concatenate(part, axis=-1) for part in zip(*packed(batches)))
            grown = grow(bins, y, np.zeros((len(y), n_classes)), cuts, depth, rounds, rate)
            yield pa.RecordBatch.from_pandas(grown.rows(), schema=NODE_TYPES, preserve_index=False)

        return BoostedTrees.of_rows(rows.coalesce(1).mapInArrow(train, NODES).toPandas())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, y in packed(batches):
            yield pa.record_batch([pa.array([bins.tobytes()]), pa.array([y.astype(np.int32).tobytes()])], ["bins", "y"])

    def unpack(row) -> Block:
        y = np.frombuffer(row["y"], np.int32)
        return Block(np.frombuffer(row["bins"], np.uint8).reshape(-1, len(y)), y, np.zeros((len(y), n_classes)))

    checkpoint_root(rows.sparkSession)
    blocks = rows.repartition(tasks).mapInArrow(pack, "bins binary, y binary").rdd.map(unpack)
    return grow_over_blocks(blocks, cuts, n_classes, depth, rounds, rate)


NODE_TYPES = pa.schema(
    [(c, pa.int32()) for c in ("round", "class", "node", "feature")] + [("threshold", pa.float64()), ("value", pa.float64())]
)


@dataclass
class FaultClassifier:
    """Class names in index order and the trees that tell them apart; a single
    class needs none."""

    classes: list[str]
    feature_cols: list[str]
    trees: BoostedTrees | None = None
    _shared: object = None

    def shared(self, spark: SparkSession):
        """The trees, broadcast once per model and reused by later calls."""
        if self._shared is None:
            self._shared = spark.sparkContext.broadcast(self.trees)
        return self._shared

    def _probabilities(self, spark: SparkSession):
        if self.trees is None:
            return F.array(F.lit(1.0))
        shared = self.shared(spark)

        @F.pandas_udf(ArrayType(DoubleType()))
        def scored(features: pd.DataFrame) -> pd.Series:
            x = features.to_numpy(dtype=float, na_value=-np.inf)
            return pd.Series(list(softmax(shared.value.margins(x))))

        return scored(F.struct(*self.feature_cols))

    def probabilities(self, df: DataFrame, out: str = "probabilities") -> DataFrame:
        """Add ``out``: one probability per class in index order, summing to 1."""
        return df.withColumn(out, self._probabilities(df.sparkSession))

    def probability_columns(self, df: DataFrame, prefix: str = "_p") -> tuple[DataFrame, list[str]]:
        """Add one probability column per class (``<prefix><k>``)."""
        names = [f"{prefix}{k}" for k in range(len(self.classes))]
        scored = self.probabilities(df, "_all")
        return scored.withColumns({n: F.col("_all")[k] for k, n in enumerate(names)}).drop("_all"), names

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees as a table of nodes."""
        rows = pd.DataFrame(columns=NODE_TYPES.names) if self.trees is None else self.trees.rows()
        table = pa.Table.from_pandas(rows, schema=NODE_TYPES, preserve_index=False)
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, classes: list[str], feature_cols: list[str]) -> FaultClassifier:
        """Read back what ``save`` wrote."""
        rows = spark.read.parquet(path).toPandas()
        return cls(classes, feature_cols, BoostedTrees.of_rows(rows) if len(rows) else None)


def fit_fault_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    classes: list[str],
    rounds: int = 100,
    depth: int = 5,
    rate: float = 0.1,
    tasks: int | None = None,
) -> FaultClassifier:
    """Fit one model for all classes on the rows whose label is one of them."""
    feature_cols, classes = list(feature_cols), list(classes)
    if len(classes) <= 1:
        return FaultClassifier(classes, feature_cols)
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label_col)) - 1
    rows = df.where(F.col(label_col).isin(classes)).withColumn("_class", index)
    trees = fit_boosted_trees(rows, feature_cols, "_class", len(classes), rounds, depth, rate, tasks)
    return FaultClassifier(classes, feature_cols, trees)
