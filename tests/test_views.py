"""Views of verdicts and wear, by value. All rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ripplewatch.operators import views, wear
from ripplewatch.operators.baseline import scale_by_group
from ripplewatch.operators.lifecycle import survival

SCHEMA = """unit_id long, boot_id long, seq_no long, n long, event_time timestamp, status string, color string,
fault_type string, anomaly_score double, confidence double, RUL_prediction double,
reading_V_out double, reading_I_load double, reading_Temp_heatsink double"""


def at(minute):
    return dt.datetime(2024, 5, 1, 12, minute)


def verdict(unit, n, color, fault=None, score=None, rul=None):
    status = {"gray": "Buffering", "green": "Healthy", "red": "Fault Detected"}[color]
    sure = 0.75 if fault else None
    return (unit, 1, n - 1, n, at(n), status, color, fault, score, sure, rul, 11.987, 1.5, 45.25)


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        verdict(1, 1, "gray"),
        verdict(1, 2, "red", "Overheat", -0.125, 40.0),
        verdict(1, 3, "gray"),
        verdict(1, 4, "red", "MOSFET_Degradation", -0.25, 39.5),
        verdict(1, 5, "green", "None", 0.1, 50.0),
        verdict(1, 6, "red", "Overheat", -0.0625, None),
        verdict(2, 1, "gray"),
        verdict(2, 2, "red", "Overheat", -0.5, 7.0),
        verdict(2, 3, "green", "None", 0.2, 8.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_counts_by_status(verdicts):
    assert rows(views.count_statuses(verdicts), "status") == [
        ("Buffering", 3, True), ("Fault Detected", 4, True), ("Healthy", 2, True),
    ]
    healthy = verdicts.where("color = 'green'")
    assert rows(views.count_statuses(healthy), "status") == [("Healthy", 2, False)]


def test_last_verdict_of_each_tick(verdicts):
    assert rows(views.last_of_ticks(verdicts, 4), "unit_id", "tick") == [
        (1, 0, 4, 3, "Fault Detected", "red", "MOSFET_Degradation", -0.25, 0.75, 39.5),
        (1, 1, 6, 5, "Fault Detected", "red", "Overheat", -0.0625, 0.75, None),
        (2, 0, 3, 2, "Healthy", "green", "None", 0.2, 0.75, 8.0),
    ]


def test_newest_remaining_life(verdicts):
    assert rows(views.newest_rul(verdicts), "unit_id") == [(1, 5, at(5), "Healthy", 50.0), (2, 3, at(3), "Healthy", 8.0)]


def test_alerts_and_their_sites(spark, verdicts):
    alerts = views.alerts_from(verdicts)
    assert rows(alerts.where("unit_id = 2"), "n") == [
        (2, 1, 1, 2, at(2), "Overheat", -0.5, "ALERT: Overheat detected! Anomaly Score: -0.500")
    ]
    sites = spark.createDataFrame([(1, " North Hall"), (2, "north hall ")], "unit_id long, site string")
    day = dt.date(2024, 5, 1)
    assert rows(views.alerts_by_site(alerts, sites), "fault_type") == [
        ("north hall", day, "MOSFET_Degradation", 1, 1), ("north hall", day, "Overheat", 3, 2),
    ]


def test_display_text(verdicts):
    got = rows(views.summary_text(verdicts.where("unit_id = 1 and n in (1, 4)")), "seq_no")
    assert got == [
        (1, 1, 0, "Buffering", "N/A", "", "11.99V", "1.50A", "45.3°C"),
        (1, 1, 3, "Fault Detected: MOSFET_Degradation", "39.5", "0.75", "11.99V", "1.50A", "45.3°C"),
    ]


@pytest.mark.parametrize("block_rows", [2, 100])
def test_incidents(verdicts, block_rows):
    assert rows(views.incidents(verdicts, block_rows), "unit_id", "start_n") == [
        (1, 2, 4, at(2), at(4), 2, "MOSFET_Degradation", -0.25, 39.5, False),
        (1, 6, 6, at(6), at(6), 1, "Overheat", -0.0625, None, True),
        (2, 2, 2, at(2), at(2), 1, "Overheat", -0.5, 7.0, False),
    ]


def test_wear_ratio_from_ripple(spark):
    readings = spark.createDataFrame(
        [(1, at(0), 24.0, 12.0, 0.09), (1, at(1), 12.0, 12.0, 0.09), (2, at(0), 24.0, 12.0, 0.09)],
        "unit_id long, event_time timestamp, V_in double, V_out double, V_ripple_pkpk double",
    )
    design = spark.createDataFrame([(1, 0.5, 470.0, 0.05, 100.0, 100.0)], ["unit_id", *wear.DESIGN])
    one, two = wear.wear_by_day(readings, design).orderBy("unit_id").collect()
    assert (one.n_readings, one.n_used, one.degraded, one.failed) == (2, 1, True, False)
    assert one.esr_ratio == pytest.approx(2.946809, abs=1e-6)
    assert (two.n_readings, two.n_used, two.esr_ratio, two.degraded, two.failed) == (1, 0, None, None, None)


def test_forecast_orders_units_by_urgency(spark):
    points = [(1, 5, 1.0), (1, 6, 1.5), (1, 8, 2.5), (2, 5, 1.0), (3, 5, 2.0), (3, 6, 5.0), (4, 5, 2.0), (4, 7, 1.0), (4, 8, None)]
    days = spark.createDataFrame([(u, dt.date(2024, 5, d), r) for u, d, r in points], "unit_id long, day date, esr_ratio double")
    got = {r.unit_id: r for r in wear.failure_forecast(days).collect()}
    assert [got[u].urgency for u in (3, 1, 2, 4)] == [1, 2, 3, 4]
    assert (got[1].ratio_now, got[1].ratio_per_day, got[1].days_left) == pytest.approx((2.5, 0.5, 3.0))
    assert (got[2].n_days, got[2].ratio_now, got[2].ratio_per_day, got[2].days_left) == (1, 1.0, None, None)
    assert got[3].days_left == 0.0 and got[4].days_left is None and got[4].last_day == dt.date(2024, 5, 7)


def test_survival_counts_stopped_lives_as_at_risk(spark):
    lives = spark.createDataFrame([("a", 3, 9), ("a", 5, 9), ("a", None, 4)], "model string, failure_cycle long, last_cycle long")
    got = rows(survival(lives, "model"), "cycle_id")
    assert [r[:4] for r in got] == [("a", 3, 3, 1), ("a", 5, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([2 / 3, 0.0])


def test_each_group_has_its_own_baseline(spark):
    healthy = spark.createDataFrame([("12V", 11.0), ("12V", 13.0), ("24V", 24.0), ("24V", 24.0)], "model string, v double")
    field = spark.createDataFrame([(1, "12V", 14.0), (2, "24V", 25.0), (3, "48V", 48.0), (4, None, 1.0)], "id long, model string, v double")
    got = scale_by_group(field, healthy, "model", ["v"])
    assert rows(got, F.col("id")) == [(1, "12V", 2.0), (2, "24V", 1.0), (3, "48V", None), (4, None, None)]
