"""Hand-worked examples for boundaries, gaps and warm-up. All rows here are
made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ripplewatch.functions.display import round_half_even
from ripplewatch.functions.sensors import finite_or_null, input_power_proxy, output_power, temp_rise_per_watt
from ripplewatch.operators import features as feat
from ripplewatch.operators import labels as lab
from ripplewatch.operators import lifecycle as life
from ripplewatch.operators import metrics
from ripplewatch.operators.baseline import Baseline, baseline_stats
from ripplewatch.operators.isolation_forest import average_path_length
from ripplewatch.operators.quantiles import exact_percentile
from ripplewatch.operators.series import number_series, seconds_bucket
from ripplewatch.operators.verdicts import unscorable_reason

T0 = dt.datetime(2026, 5, 4)


def series(spark, values, column="V_out", unit=1):
    """A made-up unit series with constant sensors and ``column`` = values."""
    rows = []
    for i, v in enumerate(values, start=1):
        r = {"unit_id": unit, "n": i, "V_in": 24.0, "V_out": 12.0, "I_load": 1.0, "V_ripple_pkpk": 0.03,
             "Temp_heatsink": 30.0 + 0.01 * i}
        r[column] = v
        rows.append(r)
    schema = "unit_id long, n long, V_in double, V_out double, I_load double, V_ripple_pkpk double, Temp_heatsink double"
    return spark.createDataFrame([tuple(r[c] for c in ["unit_id", "n", "V_in", "V_out", "I_load", "V_ripple_pkpk", "Temp_heatsink"]) for r in rows], schema)


def test_physics_features(spark):
    df = spark.createDataFrame([(24.0, 12.0, 2.0, 49.0)], "V_in double, V_out double, I_load double, Temp_heatsink double")
    r = df.select(input_power_proxy().alias("p_in"), output_power().alias("p_out"), temp_rise_per_watt().alias("t")).first()
    assert r.p_in == pytest.approx(12.0)
    assert r.p_out == pytest.approx(24.0)
    assert round(r.t, 8) == 0.99999996


def test_temperature_rise_is_null_on_zero_divisor(spark):
    df = spark.createDataFrame([(-1e-6, 1.0, 30.0)], "V_out double, I_load double, Temp_heatsink double")
    assert df.select(temp_rise_per_watt().alias("t")).first().t is None


def test_missing_values_normalised(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "x double")
    got = [r.x for r in df.select(finite_or_null("x").alias("x")).collect()]
    assert got == [1.0, None, None, None, None]


def test_rolling_window_three(spark):
    s = series(spark, [1.0, 2.0, 4.0, 7.0, 11.0])
    out = feat.rolling_features(s, ["unit_id"], "n", window=3, cols=["V_out"]).orderBy("n").collect()
    means = [r.V_out_mean_3 for r in out]
    stds = [r.V_out_std_3 for r in out]
    rocs = [r.V_out_roc for r in out]
    assert means[:2] == [None, None]
    assert means[2:] == pytest.approx([2.333333, 4.333333, 7.333333], abs=1e-6)
    assert stds[:2] == [None, None]
    assert stds[2:] == pytest.approx([1.527525, 2.516611, 3.511885], abs=1e-6)
    assert rocs == [None, 1.0, 2.0, 3.0, 4.0]


def test_rolling_mean_needs_every_value(spark):
    s = series(spark, [1.0, 2.0, None, 4.0, 5.0])
    out = feat.rolling_features(s, ["unit_id"], "n", window=2, cols=["V_out"]).orderBy("n").collect()
    assert [r.V_out_mean_2 for r in out] == [None, 1.5, None, None, 4.5]


def test_baseline_and_scaling(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = baseline_stats(df, ["a", "b"])
    base = Baseline.from_frame(stats)
    z = base.scale(df).orderBy("a").collect()
    assert [r.a for r in z] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r.b for r in z] == [0.0, 0.0, 0.0]


def test_rule_labels(spark):
    rows = [(1.5, 0.8, 1.3, 85.0), (1.0, 0.7, 3.0, 90.0), (1.0, 1.0, 3.0, 90.0), (1.0, 1.0, 1.0, 90.0), (1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "esr double, cap double, rds double, temp double")
    got = [r.l for r in df.select(lab.rule_label(F.col("esr"), F.col("rds"), F.col("temp"), F.col("cap")).alias("l")).collect()]
    assert got == ["Healthy", "Capacitor_Degradation", "MOSFET_Degradation", "Overheat", "Healthy"]


def test_cut_at_failure_and_rul(spark):
    health = spark.createDataFrame([(1, i, h) for i, h in enumerate([1.0, 2.0, 3.9, 4.0, 3.5])], "life_id long, cycle_id long, health double")
    kept, lives = life.cut_at_failure(health)
    assert sorted(r.cycle_id for r in kept.collect()) == [0, 1, 2]
    assert lives.first().failure_cycle == 3
    rows = spark.createDataFrame([(1, c, float(c)) for c in range(5)], "life_id long, cycle_id long, timestamp double")
    labelled = life.label_remaining_life(rows, kept).orderBy("cycle_id").collect()
    assert [r.RUL for r in labelled] == [2, 1, 0]


def test_first_rul_of_cycle(spark):
    rows = spark.createDataFrame(
        [(1, 0, 0.0, None, 1.0, 0.1, 20.0), (1, 0, 0.01, 7, 1.0, 0.1, 20.0), (1, 0, 0.02, 5, 1.0, 0.1, 20.0)],
        "life_id long, cycle_id long, timestamp double, RUL long, V_out double, V_ripple_pkpk double, Temp_heatsink double",
    )
    assert life.cycle_features(rows).first().RUL == 7


def test_training_lives_by_first_appearance(spark):
    rows = [(life_id, T0 + dt.timedelta(hours=i)) for i, life_id in enumerate([7, 3, 9, 1, 5])]
    df = spark.createDataFrame(rows, "life_id long, event_time timestamp")
    out = {r.life_id: r.in_train for r in life.order_lives(df).collect()}
    assert out == {7: True, 3: True, 9: True, 1: True, 5: False}
    single = spark.createDataFrame([(4, T0)], "life_id long, event_time timestamp")
    assert life.order_lives(single).first().in_train is False


def test_regression_errors(spark):
    df = spark.createDataFrame([(3, 2.5), (2, 2.0), (1, 2.0), (0, 0.0)], "y long, p double")
    r = metrics.regression_errors(df, "y", "p").first()
    assert r.mae == pytest.approx(0.375)
    assert r.r2 == pytest.approx(0.75)
    const = spark.createDataFrame([(2, 2.0), (2, 2.0)], "y long, p double")
    assert metrics.regression_errors(const, "y", "p").first().r2 == 1.0
    off = spark.createDataFrame([(2, 2.0), (2, 3.0)], "y long, p double")
    assert metrics.regression_errors(off, "y", "p").first().r2 == 0.0


def test_classification_report(spark):
    df = spark.createDataFrame(list(zip("aabbc", "abbbb")), "t string, p string")
    rep = {r.class_name: r for r in metrics.classification_report(df, "t", "p").collect()}
    assert [rep[c].precision for c in "abc"] == pytest.approx([1.0, 0.5, 0.0])
    assert [rep[c].recall for c in "abc"] == pytest.approx([0.5, 1.0, 0.0])
    assert rep["accuracy"].f1 == pytest.approx(0.6)
    assert rep["macro avg"].f1 == pytest.approx(0.444444, abs=1e-6)
    assert rep["weighted avg"].f1 == pytest.approx(0.533333, abs=1e-6)
    assert rep["accuracy"].support == 5


def test_label_encoding(spark):
    names = ["Overheat", "Healthy", "MOSFET_Degradation", "Capacitor_Degradation", None]
    df = spark.createDataFrame([(n,) for n in names], "fault_label string")
    got = {r.fault_label: r.label_index for r in lab.encode_labels(df).collect()}
    assert got == {"Capacitor_Degradation": 0, "Healthy": 1, "MOSFET_Degradation": 2, "Overheat": 3}


def test_percentile_of_squares(spark):
    df = spark.createDataFrame([(float(i * i),) for i in range(1, 51)], "x double")
    n, v = exact_percentile(df, "x", 0.01)
    assert n == 50
    assert v == pytest.approx(2.47)


def test_average_path_length():
    assert average_path_length([256])[0] == pytest.approx(10.244771, abs=1e-6)
    assert list(average_path_length([0, 1, 2])) == [0.0, 0.0, 1.0]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.575,), (8.345,)], "x double")
    assert [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()] == [0.57, 8.35]


def test_buffer_statistics_warm_up(spark):
    s = series(spark, [float(i) for i in range(1, 26)])
    m = {r.n: r for r in feat.monitor_features(s, ["unit_id"], "n").collect()}
    assert m[11].V_out_mean == pytest.approx(6.0)
    assert m[20].V_out_mean == pytest.approx(10.5)
    assert m[25].V_out_mean == pytest.approx(15.5)


def _monitor(spark, missing, n=45):
    values = [None if i in missing else 12.0 + 0.001 * i for i in range(1, n + 1)]
    return {r.n: r for r in feat.monitor_features(series(spark, values), ["unit_id"], "n").collect()}


def test_newest_feature_row_after_a_gap(spark):
    m = _monitor(spark, {25})
    assert [m[i].feature_n for i in range(25, 35)] == [24] * 10
    assert m[35].feature_n == 35


def test_unscorable_after_two_missing(spark):
    m = _monitor(spark, {25, 26})
    assert [m[i].feature_n for i in range(25, 35)] == [24] * 10
    assert m[35].feature_n is None
    assert m[36].feature_n == 36
    rows = series(spark, [None if i in (25, 26) else 12.0 + 0.001 * i for i in range(1, 46)])
    flagged = (
        feat.monitor_features(rows, ["unit_id"], "n")
        .where(F.col("n") >= 11)
        .select("n", unscorable_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .collect()
    )
    assert [r.n for r in flagged] == [35]


def test_dense_positions_with_tiny_buckets(spark):
    rng = np.random.default_rng(1)
    rows = [(int(u), float(t)) for u in range(3) for t in rng.uniform(0, 100, size=200)]
    df = spark.createDataFrame(rows, "unit long, t double")
    out = number_series(df, ["unit"], ["t"], seconds_bucket("t", 3.0), "pos").toPandas()
    for _, g in out.groupby("unit"):
        g = g.sort_values("t")
        assert list(g["pos"]) == list(range(1, len(g) + 1))


def test_percentile_bracketing_matches_numpy(spark, monkeypatch):
    import ripplewatch.operators.quantiles as q

    monkeypatch.setattr(q, "MAX_CANDIDATES", 50)
    values = np.random.default_rng(7).normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
    for p in (0.01, 0.5, 0.99):
        n, v = q.exact_percentile(df, "x", p)
        assert n == 5000
        assert v == pytest.approx(float(np.percentile(values, 100 * p)), rel=1e-12, abs=1e-12)
    assert math.isnan(q.exact_percentile(df.where("x > 100"), "x", 0.5)[1])


def test_site_keys_fold_case_and_space(spark):
    from ripplewatch.operators.views import site_key

    names = ["Quellstadt Süd ", "QUELLSTADT SÜD", "\u00a0quellstadt süd\t", None]
    df = spark.createDataFrame([(n,) for n in names], "site string")
    got = [r.k for r in df.select(site_key().alias("k")).collect()]
    assert got == ["quellstadt süd", "quellstadt süd", "quellstadt süd", None]


def test_top_class_first_wins_a_tie(spark):
    from ripplewatch.functions.display import top_class
    from ripplewatch.operators.models import top_class_columns

    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([0.7, 0.2, 0.1],)], "p array<double>")
    best, idx = top_class("p")
    assert [(r.b, r.i) for r in df.select(best.alias("b"), idx.alias("i")).collect()] == [(0.4, 1), (0.7, 0)]
    cols = df.select(*[F.col("p")[i].alias(f"q{i}") for i in range(3)])
    top = top_class_columns(["q0", "q1", "q2"], ["a", "b", "c"])
    assert [r.c for r in cols.select(top["predicted"].alias("c")).collect()] == ["b", "a"]


def test_utc_day_ignores_session_zone(spark):
    from ripplewatch.functions.display import utc_day, utc_hour

    df = spark.createDataFrame([(dt.datetime(2026, 5, 4, 23, 30),)], "t timestamp")
    before = df.select(utc_day("t").alias("d"), utc_hour("t").alias("h")).first()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(utc_day("t").alias("d"), utc_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before.d == after.d == dt.date(2026, 5, 4)
    assert before.h is not None and after.h is not None
