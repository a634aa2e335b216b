"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied on Spark.

Fitting: every tree draws ``psi = min(max_samples, n)`` rows without
replacement. Each (row, tree) pair gets a uniform draw from a hash of the row
key, the seed and the tree number; a tree's sample is its ``psi`` smallest
draws. Only pairs under a cut-off a few times ``psi / n`` are generated, so the
candidate set per tree stays bounded whatever ``n`` is. Trees are grown in
parallel, one ``applyInPandas`` group per tree, into a node table.

Scoring: the node table is bounded (``trees * (2 psi - 1)`` rows), so it is
broadcast once and every batch of rows walks all trees with vectorised NumPy
inside an Arrow pandas UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

# Euler's constant, used in the average path length of an unsuccessful search.
EULER_GAMMA = 0.5772156649
# A feature whose range in a node is at most this is treated as constant, so
# trees never split on rounding noise.
FEATURE_THRESHOLD = 1e-7
SCORED_ROWS = 4096  # rows that pass through a tree together
MASKED_ROWS = 128  # rows whose leaves are found together from the tables by feature
MASKED_LEAVES = 256  # trees with more leaves are walked node by node, as these tables grow with its square

NODE_SCHEMA = StructType(
    [
        StructField("tree_id", IntegerType()),
        StructField("node_id", IntegerType()),
        StructField("feature", IntegerType()),
        StructField("threshold", DoubleType()),
        StructField("left", IntegerType()),
        StructField("right", IntegerType()),
        StructField("path", DoubleType()),
        StructField("size", LongType()),
    ]
)


def average_path_length(m) -> np.ndarray:
    """``c(m) = 2 (ln(m - 1) + gamma) - 2 (m - 1) / m``; ``c(2) = 1``; ``c(m <= 1) = 0``."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def _uniform_draw(key_cols: Sequence[str], seed: int, tree: Column) -> Column:
    """A uniform draw in [0, 1) from the row key, seed and tree number."""
    h = F.xxhash64(*[F.col(k) for k in key_cols], F.lit(seed), tree)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def _grow_tree(rows: pd.DataFrame, feature_cols: list[str], psi: int, seed: int) -> list[tuple]:
    """Grow one isolation tree from its sample rows (already in draw order)."""
    tree_id = int(rows["tree_id"].iloc[0])
    x = rows[feature_cols].to_numpy(dtype=float)[:psi]
    rng = np.random.default_rng([seed, tree_id])
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    nodes: list[list] = []
    stack = [(0, np.arange(len(x)), 0)]
    nodes.append([])
    while stack:
        node_id, idx, depth = stack.pop()
        size = len(idx)
        leaf = [tree_id, node_id, -1, 0.0, -1, -1, float(depth + average_path_length([size])[0]), size]
        if depth >= max_depth or size <= 1:
            nodes[node_id] = leaf
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        spread = np.flatnonzero(hi > lo + FEATURE_THRESHOLD)
        if spread.size == 0:
            nodes[node_id] = leaf
            continue
        f = int(spread[rng.integers(spread.size)])
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= thr
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes += [[], []]
        nodes[node_id] = [tree_id, node_id, f, thr, left_id, right_id, 0.0, size]
        stack.append((right_id, idx[~go_left], depth + 1))
        stack.append((left_id, idx[go_left], depth + 1))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """Fitted forest as dense per-tree arrays, plus the anomaly offset."""

    feature_cols: list[str]
    psi: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    path: np.ndarray
    offset: float | None = None
    _shared: object = field(default=None, repr=False, compare=False)

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, feature_cols: list[str], psi: int, offset: float | None = None):
        trees = int(nodes["tree_id"].max()) + 1
        width = int(nodes["node_id"].max()) + 1
        feature = np.full((trees, width), -1, dtype=np.int64)
        threshold = np.zeros((trees, width))
        left = np.zeros((trees, width), dtype=np.int64)
        right = np.zeros((trees, width), dtype=np.int64)
        path = np.zeros((trees, width))
        t, n = nodes["tree_id"].to_numpy(), nodes["node_id"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        threshold[t, n] = nodes["threshold"].to_numpy()
        left[t, n] = np.maximum(nodes["left"].to_numpy(), 0)
        right[t, n] = np.maximum(nodes["right"].to_numpy(), 0)
        path[t, n] = nodes["path"].to_numpy()
        return cls(list(feature_cols), int(psi), feature, threshold, left, right, path, offset)

    def shared(self, spark: SparkSession):
        """The tree arrays, broadcast once per model and reused by later calls."""
        if self._shared is None:
            self._shared = spark.sparkContext.broadcast(self.arrays())
        return self._shared

    def arrays(self) -> dict:
        """What ``raw_scores`` needs. A leaf is its own child, so every row can take
        the same number of steps."""
        norm = float(average_path_length([self.psi])[0])
        if self.leaf_spans()[1][:, 0].max() <= MASKED_LEAVES:
            return self.open_leaves() | {"norm": norm}
        leaf = self.feature < 0
        here = np.broadcast_to(np.arange(self.feature.shape[1]), self.feature.shape)
        sides = [np.where(leaf, here, side) for side in (self.right, self.left)]
        return {
            "feature": np.maximum(self.feature, 0),
            "threshold": self.threshold,
            "child": np.stack(sides, axis=2).reshape(len(leaf), -1),
            "path": self.path,
            "depth": math.ceil(math.log2(self.psi)) if self.psi > 1 else 0,
            "norm": norm,
        }

    def leaf_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The first leaf under every node, counted from the left of its tree, and
        how many there are. Children stand after their parents."""
        trees, inner = np.arange(len(self.feature)), self.feature >= 0
        first, leaves = np.zeros_like(self.left), np.ones_like(self.left)
        for n in reversed(range(inner.shape[1])):
            t = trees[inner[:, n]]
            leaves[t, n] = leaves[t, self.left[t, n]] + leaves[t, self.right[t, n]]
        for n in range(inner.shape[1]):
            t = trees[inner[:, n]]
            left = self.left[t, n]
            first[t, left] = first[t, n]
            first[t, self.right[t, n]] = first[t, n] + leaves[t, left]
        return first, leaves

    def open_leaves(self) -> dict:
        """For every feature its thresholds in order and, for a value above the first
        ``i`` of them, the leaves of each tree that it does not rule out, as bits. What
        all features leave open begins with the leaf of the row."""
        first, leaves = self.leaf_spans()
        words = -(-int(leaves[:, 0].max()) // 64)
        tree, node = np.nonzero(self.feature >= 0)
        # A row that goes right rules out the leaves on the left.
        spans = zip(first[tree, node].tolist(), leaves[tree, self.left[tree, node]].tolist())
        ruled_out = [((1 << n) - 1) << at for at, n in spans]
        kept = ~np.array([[m >> (64 * w) & (2**64 - 1) for w in range(words)] for m in ruled_out], np.uint64)
        kept = kept.reshape(-1, words)
        tables = []
        for f in np.unique(self.feature[tree, node]):
            mine = np.flatnonzero(self.feature[tree, node] == f)
            threshold = self.threshold[tree[mine], node[mine]]
            cuts = np.unique(threshold)
            still = np.full((len(cuts) + 1, words, len(self.feature)), 2**64 - 1, np.uint64)
            for w in range(words):
                np.bitwise_and.at(still, (np.searchsorted(cuts, threshold) + 1, w, tree[mine]), kept[mine, w])
            tables.append((int(f), cuts, np.bitwise_and.accumulate(still, axis=0)))
        path = np.zeros((len(self.feature), 64 * words))
        reached = np.zeros(self.feature.shape, bool)
        reached[:, 0] = True
        reached[tree, self.left[tree, node]] = reached[tree, self.right[tree, node]] = True
        t, n = np.nonzero(reached & (self.feature < 0))
        path[t, first[t, n]] = self.path[t, n]
        return {"tables": tables, "path": path}


def _summed_paths(still: np.ndarray, path: np.ndarray) -> np.ndarray:
    """Path lengths summed over all trees, from the leaves that each row leaves open."""
    leaf = np.zeros((len(still), len(path)), np.int64)
    for w in reversed(range(still.shape[1])):
        word = still[:, w]
        leaf = np.where(word != 0, 64 * w + np.bitwise_count(~word & (word - np.uint64(1))), leaf)
    start = np.arange(len(path)) * path.shape[1]
    return np.ascontiguousarray(path.take(start + leaf).T).sum(axis=0)


def masked_paths(x: np.ndarray, a: dict) -> np.ndarray:
    """The path lengths of each row of ``x``, summed over all trees."""
    path, total = a["path"], np.empty(len(x))
    for low in range(0, len(x), MASKED_ROWS):
        part = x[low : low + MASKED_ROWS]
        still = np.full((len(part), path.shape[1] // 64, len(path)), 2**64 - 1, np.uint64)
        for f, cuts, table in a["tables"]:
            still &= table.take(np.searchsorted(cuts, part[:, f]), axis=0)
        total[low : low + len(part)] = _summed_paths(still, path)
    return total


def healthy_paths(x: np.ndarray, a: dict) -> np.ndarray:
    """For each row and feature, what ``masked_paths`` gives if this feature had its
    healthy mean: the leaves that all other features leave open are found once."""
    path, tables = a["path"], a["tables"]
    total = np.repeat(masked_paths(x, a)[:, None], x.shape[1], axis=1)
    for low in range(0, len(x), MASKED_ROWS):
        part = x[low : low + MASKED_ROWS]
        before = np.full((len(part), path.shape[1] // 64, len(path)), 2**64 - 1, np.uint64)
        own = [table.take(np.searchsorted(cuts, part[:, f]), axis=0) for f, cuts, table in tables]
        after = [before]
        for mask in reversed(own[1:]):
            after.append(after[-1] & mask)
        for (f, cuts, table), mask in zip(tables, own):
            still = before & after.pop() & table[np.searchsorted(cuts, 0.0)]
            total[low : low + len(part), f] = _summed_paths(still, path)
            before = before & mask
    return total


def _score_of(total: np.ndarray, a: dict) -> np.ndarray:
    norm = a["norm"] if a["norm"] > 0 else 1.0
    return -np.power(2.0, -total / len(a["path"]) / norm)


def raw_scores(x: np.ndarray, a: dict) -> np.ndarray:
    """``-2 ** (-mean path length / c(psi))`` for each row of ``x``."""
    return _score_of(masked_paths(x, a) if "tables" in a else walked_paths(x, a), a)


def feature_pulls(x: np.ndarray, a: dict) -> np.ndarray:
    """By how much each row's score would rise if one feature had its healthy mean."""
    scores = raw_scores(x, a)[:, None]
    if "tables" in a:
        return _score_of(healthy_paths(x, a), a) - scores
    pulls = np.empty_like(x)
    for i in range(x.shape[1]):
        healthy = x.copy()
        healthy[:, i] = 0.0
        pulls[:, i] = raw_scores(healthy, a) - scores[:, 0]
    return pulls


def walked_paths(x: np.ndarray, a: dict) -> np.ndarray:
    """Like ``masked_paths``, node by node."""
    total = np.zeros(len(x))
    for low in range(0, len(x), SCORED_ROWS):
        part = np.ascontiguousarray(x[low : low + SCORED_ROWS])
        values, first = part.ravel(), np.arange(len(part)) * part.shape[1]
        for feature, threshold, child, path in zip(a["feature"], a["threshold"], a["child"], a["path"]):
            node = np.zeros(len(part), dtype=np.int64)
            for _ in range(a["depth"]):
                go_left = values.take(first + feature.take(node)) <= threshold.take(node)
                node = child.take(2 * node + go_left)
            total[low : low + len(part)] += path.take(node)
    return total


def score_column(spark: SparkSession, model: IsolationForestModel) -> Column:
    """A column with the raw score of the model's feature columns."""
    shared = model.shared(spark)

    @F.pandas_udf(DoubleType())
    def _score(features: pd.DataFrame) -> pd.Series:
        x = features.to_numpy(dtype=float, na_value=np.nan)
        return pd.Series(raw_scores(x, shared.value))

    return _score(F.struct(*[F.col(c) for c in model.feature_cols]))


def pull_column(spark: SparkSession, model: IsolationForestModel) -> Column:
    """For each feature of a standardised row, by how much its score would rise if
    this feature had its healthy mean; positive if the feature made the row look
    anomalous."""
    shared = model.shared(spark)

    @F.pandas_udf(ArrayType(DoubleType()))
    def _pulls(features: pd.DataFrame) -> pd.Series:
        x = features.to_numpy(dtype=float, na_value=np.nan)
        return pd.Series(list(feature_pulls(x, shared.value)))

    return _pulls(F.struct(*[F.col(c) for c in model.feature_cols]))


def sample_for_trees(
    rows: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    n: int,
    n_trees: int,
    psi: int,
    seed: int,
    oversample: float = 4.0,
) -> DataFrame:
    """(tree_id, draw, features) candidates: each tree's rows with a draw under
    a cut-off; the cut-off grows until every tree has ``psi`` candidates."""
    cut = min(1.0, oversample * psi / max(n, 1))
    while True:
        draws = F.transform(
            F.sequence(F.lit(0), F.lit(n_trees - 1)),
            lambda t: F.struct(t.alias("tree_id"), _uniform_draw(key_cols, seed, t).alias("draw")),
        )
        picked = F.filter(draws, lambda s: s["draw"] < F.lit(cut)) if cut < 1.0 else draws
        cand = rows.select(*key_cols, *feature_cols, F.explode(picked).alias("_t")).select(
            F.col("_t.tree_id").cast("int").alias("tree_id"), F.col("_t.draw").alias("draw"), *key_cols, *feature_cols
        )
        if cut >= 1.0:
            return cand
        counts = cand.groupBy("tree_id").count().collect()
        if len(counts) == n_trees and min(r["count"] for r in counts) >= psi:
            return cand
        cut = min(1.0, cut * 4.0)


def fit_isolation_forest(
    rows: DataFrame,
    key_cols: Sequence[str],
    feature_cols: Sequence[str],
    n_trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
) -> tuple[IsolationForestModel, DataFrame]:
    """Fit the forest; returns the model (without offset) and its node table."""
    spark = rows.sparkSession
    feature_cols = list(feature_cols)
    n = rows.count()
    if n == 0:
        raise ValueError("no training rows for the anomaly detector")
    psi = min(max_samples, n)
    cand = sample_for_trees(rows, key_cols, feature_cols, n, n_trees, psi, seed)
    order = ["draw", *key_cols]

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        return pd.DataFrame(_grow_tree(pdf, feature_cols, psi, seed), columns=[f.name for f in NODE_SCHEMA.fields])

    nodes = cand.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)
    # The node table is bounded by trees * (2 * psi - 1) rows.
    node_pdf = nodes.toPandas()
    model = IsolationForestModel.from_nodes(node_pdf, feature_cols, psi)
    return model, spark.createDataFrame(node_pdf, NODE_SCHEMA)
