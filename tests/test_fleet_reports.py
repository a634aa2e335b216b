"""Thermal cycles, drift, medians and pulls against plain versions, on made-up rows."""

import random
from collections import Counter
from statistics import median

import numpy as np
import pytest

from ripplewatch.operators.isolation_forest import fit_isolation_forest, pull_column, score_column
from ripplewatch.operators.peers import distribution_drift, value_ranges
from ripplewatch.operators.quantiles import group_medians
from ripplewatch.operators.thermal import thermal_cycles


def plain_cycles(values):
    """Remove closed cycles one at a time, the last one first."""
    values = [v for v in values if v is not None]
    points = []
    for v in values:
        if points and points[-1] == v:
            continue
        if len(points) > 1 and (points[-1] - points[-2]) * (v - points[-1]) > 0:
            points.pop()
        points.append(v)
    found, turns = Counter(), len(points)
    while True:
        gaps = [abs(a - b) for a, b in zip(points, points[1:])]
        closed = [i for i in range(1, len(gaps) - 1) if gaps[i] <= min(gaps[i - 1], gaps[i + 1])]
        if not closed:
            break
        found[int(gaps[closed[-1]])] += 1
        del points[closed[-1] : closed[-1] + 2]
    for a, b in zip(points, points[1:]):
        found[int(abs(a - b))] += 0.5
    return found, turns


@pytest.mark.parametrize("block_rows", [3, 7, 100_000])
def test_thermal_cycles(spark, block_rows):
    rng = random.Random(3)
    series = {
        1: [-2, 1, -3, 5, -1, 3, -4, 4, -2],
        2: [rng.choice([None, 40.0, 41.5, 43.0, 47.25, 60.0, 60.0, 71.0]) for _ in range(900)],
        3: [50.0, None, 50.0],
        4: [None],
        5: [20 + 30 * rng.random() for _ in range(400)],
    }
    rows = [(u, n + 1, None if v is None else float(v)) for u, values in series.items() for n, v in enumerate(values)]
    rng.shuffle(rows)
    found = thermal_cycles(spark.createDataFrame(rows, "unit_id long, n long, Temp_heatsink double"), block_rows=block_rows)
    got = {u: {} for u in series}
    for r in found.collect():
        got[r.unit_id][r.range_c] = r.n_cycles
    assert got[1] == {3: 0.5, 4: 1.5, 6: 0.5, 8: 1, 9: 0.5}
    for unit, values in series.items():
        want, turns = plain_cycles(values)
        assert got[unit] == want
        assert sum(got[unit].values()) == max(0, turns - 1) / 2


def test_group_medians(spark):
    rng = random.Random(5)
    groups = {"even": [1.0, 4.0, 2.0, 3.0], "one": [7.0], "ties": [2.0] * 500 + [1.0] * 499 + [9.0], "none": [None]}
    groups["many"] = [rng.gauss(0, 1) for _ in range(30_001)]
    rows = [(k, v) for k, values in groups.items() for v in values]
    found = group_medians(spark.createDataFrame(rows, "k string, x double").repartition(5), ["k"], "x").collect()
    assert {r.k: r.x for r in found} == {k: median(v) for k, v in groups.items() if k != "none"}


def test_distribution_drift(spark):
    rng = random.Random(9)
    training = [(x, round(rng.gauss(0, 2), 1)) for x in (1.0, 2.0, 3.0, 4.0)]
    field = [("a", x, round(rng.gauss(1, 2), 1)) for x in (3.0, 4.0, 5.0, 6.0)]
    field += [("b", x, y) for x, y in training] + [("c", 90.0, -50.0)]
    field += [("d", rng.choice([0.5, 2.0, 3.5]), rng.gauss(0, 2)) for _ in range(60)]
    learnt = spark.createDataFrame(training, "x double, y double")
    seen = spark.createDataFrame(field, "g string, x double, y double")
    found = {(r.g, r.feature): r for r in distribution_drift(seen, learnt, ["g"], ["x", "y"]).collect()}
    for i, name in enumerate("xy"):
        old = np.array([t[i] for t in training])
        for g in "abcd":
            new = np.array([f[i + 1] for f in field if f[0] == g])
            want = max(abs((old <= v).mean() - (new <= v).mean()) for v in [*old, *new])
            assert found[g, name].drift == pytest.approx(want)
            assert (found[g, name].n_field, found[g, name].n_training) == (len(new), 4)
    assert found["a", "x"].drift == 0.5 and found["b", "y"].drift == 0 and found["c", "x"].drift == 1
    assert all(r.drift is None for r in distribution_drift(seen, learnt.limit(0), ["g"], ["x"]).collect())


def test_drift_compares_few_single_values(spark):
    rng = np.random.default_rng(2)
    cells = lambda x: [("x", int(v * 50 // 1), float(v)) for v in x]
    old, new = rng.normal(size=20_000), rng.normal(0.4, 1, size=20_000)
    schema = "feature string, bucket long, value double"
    field = spark.createDataFrame([("a", *c) for c in cells(new)], f"g string, {schema}")
    ranges = value_ranges(field, spark.createDataFrame(cells(old), schema), ["g"]).toPandas()
    assert ranges["n_seen"].sum() == 20_000
    assert ranges["n_seen"][ranges["most"] > ranges["known"]].sum() < 0.5 * 20_000
    frames = [spark.createDataFrame([("a", float(v)) for v in x], "g string, x double") for x in (new, old)]
    found = distribution_drift(frames[0], frames[1].select("x"), ["g"], ["x"]).first()
    both = np.concatenate([old, new])
    shares = [np.searchsorted(np.sort(x), both, side="right") / len(x) for x in (old, new)]
    assert found.drift == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-12)


def test_pulls_are_score_differences(spark):
    rng = np.random.default_rng(1)
    rows = [(i, *map(float, rng.normal(size=3))) for i in range(300)] + [(300, 9.0, 0.0, 0.1)]
    rows = spark.createDataFrame(rows, "id long, a double, b double, c double")
    model, _ = fit_isolation_forest(rows, ["id"], ["a", "b", "c"], 20, 64, 1)
    scored = rows.select("*", score_column(spark, model).alias("score"), pull_column(spark, model).alias("pulls"))
    odd = scored.where("id = 300").first()
    healthy = rows.where("id = 300").selectExpr("id", "0D as a", "b", "c").select(score_column(spark, model).alias("score")).first()
    assert odd.pulls[0] == healthy.score - odd.score > 0
    assert odd.pulls[1] == 0
