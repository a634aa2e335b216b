"""The boosted trees against a plain version. All rows are made up for the test."""

import time

import numpy as np
import pytest

from ripplewatch.operators import boosting
from ripplewatch.operators.boosting import BoostedTrees, fit_boosted_trees, softmax

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    x = np.stack([draw.integers(0, 30, 400), draw.integers(0, 5, 400), draw.integers(-5, 6, 400) / 2], axis=1).astype(float)
    y = (x[:, 0] > 14).astype(int) + ((x[:, 1] > 2) & (x[:, 2] > 0))
    return x, np.where(draw.random(400) < 0.1, draw.integers(0, 3, 400), y)


def plain_trees(x, y, classes, rounds, depth, rate):
    """Boosting one row and one threshold at a time; returns the margins of all rows."""
    margins = np.zeros((len(x), classes))
    score = lambda members, g, h: g[members].sum() ** 2 / (h[members].sum() + 1)
    for _ in range(rounds):
        p = softmax(margins)
        for k in range(classes):
            g = np.rint((p[:, k] - (y == k)) * 2**20) / 2**20
            h = np.rint(2 * p[:, k] * (1 - p[:, k]) * 2**20) / 2**20

            def leaf(members, left):
                best = (1e-9, None)
                for f in range(x.shape[1]) if left else ():
                    for cut in np.unique(x[:, f])[:-1]:
                        low, high = members[x[members, f] <= cut], members[x[members, f] > cut]
                        if min(h[low].sum(), h[high].sum()) >= 1:
                            gain = score(low, g, h) + score(high, g, h) - score(members, g, h)
                            if gain > best[0] + 1e-12:
                                best = (gain, (low, high))
                if best[1]:
                    for part in best[1]:
                        leaf(part, left - 1)
                else:
                    margins[members, k] -= rate * g[members].sum() / (h[members].sum() + 1)

            leaf(np.arange(len(x)), depth)
    return margins


def test_trees_equal_a_plain_version(spark, rows):
    x, y = rows
    frame = spark.createDataFrame([(*map(float, r), int(k)) for r, k in zip(x, y)], "a double, b double, c double, y int")
    model = fit_boosted_trees(frame, FEATURES, "y", 3, rounds=6, depth=3, rate=0.3)
    assert np.allclose(model.margins(x), plain_trees(x, y, 3, 6, 3, 0.3))
    assert (model.margins(x).argmax(axis=1) == y).mean() > 0.85


def test_model_does_not_depend_on_how_rows_are_dealt(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "SEGMENT", 2)
    x, y = rows
    table = [(*map(float, r), int(k)) for r, k in zip(x, y)]
    schema = "a double, b double, c double, y int"
    one = fit_boosted_trees(spark.createDataFrame(table, schema), FEATURES, "y", 3, 3, 2, 0.3)
    three = fit_boosted_trees(spark.createDataFrame(table[::-1], schema), FEATURES, "y", 3, 3, 2, 0.3, tasks=3)
    for name in ("feature", "threshold", "value"):
        assert np.array_equal(getattr(one, name), getattr(three, name))
    assert len(one.value) == 3
    back = BoostedTrees.of_rows(one.rows().sample(frac=1, random_state=1))
    assert np.array_equal(back.margins(x), one.margins(x))


def test_many_rows_are_trained_on_in_blocks(spark, rows, monkeypatch):
    x, y = rows
    frame = spark.createDataFrame([(*map(float, r), int(k)) for r, k in zip(x, y)], "a double, b double, c double, y int")
    one = fit_boosted_trees(frame, FEATURES, "y", 3, 3, 3, 0.3)
    sizes, train = [], boosting.grow_over_blocks

    def watched(blocks, *settings):
        sizes.extend(blocks.map(lambda block: len(block.y)).collect())
        return train(blocks, *settings)

    monkeypatch.setattr(boosting, "grow_over_blocks", watched)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 100)
    many = fit_boosted_trees(frame, FEATURES, "y", 3, 3, 3, 0.3)
    assert sum(sizes) == len(x) and max(sizes) < len(x) / 2
    assert np.array_equal(one.margins(x), many.margins(x))


def test_no_labelled_rows(spark):
    with pytest.raises(ValueError, match="no labelled"):
        fit_boosted_trees(spark.createDataFrame([], "a double, y int"), ["a"], "y", 2, 1, 1, 0.1)


def test_one_exchange_for_each_level_with_half_the_nodes(rows):
    x, y = rows
    cuts = [np.unique(column)[:-1] for column in x.T]
    sizes = []
    boosting.grow(boosting.binned(x, cuts), y, np.zeros((len(x), 3)), cuts, 3, 2, 0.3, lambda s: sizes.append(s.shape[2]) or s)
    assert sizes == [1, 1, 2] * 2


def _walked(trees: BoostedTrees, x: np.ndarray) -> np.ndarray:
    """Margins from leading every row through every tree, node by node."""
    rounds, classes, leaves = trees.value.shape
    found = np.zeros((len(x), rounds, classes))
    for r in range(rounds):
        for k in range(classes):
            node = np.zeros(len(x), np.int64)
            for _ in range(leaves.bit_length() - 1):
                node = 2 * node + 1 + (x[np.arange(len(x)), trees.feature[r, k][node]] > trees.threshold[r, k][node])
            found[:, r, k] = trees.value[r, k][node - (leaves - 1)]
    return found.sum(axis=1)


def _some_trees(rounds: int, depth: int) -> tuple[BoostedTrees, np.ndarray]:
    """Trees with equal thresholds and nodes without a split, and rows that meet them exactly or miss values."""
    rng = np.random.default_rng(depth)
    inner = (rounds, 3, 2**depth - 1)
    threshold = rng.choice([-np.inf, -1.0, 0.0, 0.5, 2.0, np.inf], inner)
    trees = BoostedTrees(rng.integers(0, 6, inner), threshold, rng.normal(size=(rounds, 3, 2**depth)))
    return trees, rng.choice([np.nan, -np.inf, -1.0, 0.0, 0.2, 0.5, 3.0, np.inf], (5000, 6))


def test_margins_equal_those_of_walked_trees():
    for depth in (1, 3, 5, 6, 7):
        trees, x = _some_trees(4, depth)
        np.testing.assert_allclose(trees.margins(x), _walked(trees, x), rtol=1e-12, atol=1e-12)


def test_margins_take_less_than_half_the_time_of_a_walk():
    trees, x = _some_trees(100, 5)
    trees.margins(x[:10])

    def least_time(margins) -> float:
        times = []
        for _ in range(3):
            start = time.perf_counter()
            margins(x)
            times.append(time.perf_counter() - start)
        return min(times)

    assert least_time(trees.margins) < 0.5 * least_time(lambda rows: _walked(trees, rows))
