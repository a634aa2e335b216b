"""Stream equals batch, across micro-batches and a restart. The readings are
made up for the test."""

import datetime as dt
import os
import time

import numpy as np
import pandas as pd

from compare import compare
from ripplewatch.operators import features as feat
from ripplewatch.operators import quality
from ripplewatch.operators.series import ARRIVAL_ORDER, READING_KEY, first_received, number_series, time_bucket
from ripplewatch.schemas import FEATURES, READINGS, RUL_FEATURES, SENSORS
from ripplewatch.sources.tables import normalise_sensors
from ripplewatch.streaming.buffer import make_advance
from ripplewatch.streaming.ingest import read_reading_stream, read_sink, start_ingest
from ripplewatch.streaming.monitor import start_features

T0 = pd.Timestamp("2026-05-04", tz="UTC")


def made_up_readings() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    rows = []
    for unit in (11, 22, 33):
        for seq in range(1, 81):
            if unit == 22 and seq == 40:
                continue  # a lost reading
            et = T0 + pd.Timedelta(milliseconds=10 * seq + unit)
            vals = [24.0 + rng.normal() * 0.1, 12.0 + rng.normal() * 0.01, 1.2 + rng.normal() * 0.01,
                    0.03 + rng.normal() * 0.001, 30.0 + 0.05 * seq]
            if unit == 33 and seq in (30, 31):
                vals[1] = np.nan
            if unit == 11 and seq == 50:
                vals = [np.nan, np.inf, -np.inf, np.nan, np.nan]
            rows.append((unit, 1, seq, seq * 0.01, et, et + pd.Timedelta(seconds=seq // 7), *vals, None))
    df = pd.DataFrame(rows, columns=[f.name for f in READINGS.fields])
    df["diag"] = pd.Series([" OK" if i % 17 == 0 else None for i in range(len(df))], dtype="string")
    repeats = df.sample(8, random_state=1)
    late = df.sample(6, random_state=2).assign(received_at=lambda d: d["received_at"] + pd.Timedelta(seconds=30))
    return pd.concat([df, repeats, late], ignore_index=True)


def write_slices(df: pd.DataFrame, folder: str, cuts: list[pd.Timestamp]) -> list[str]:
    os.makedirs(folder, exist_ok=True)
    df = df.sort_values("received_at")
    edges = [pd.Timestamp.min.tz_localize("UTC"), *cuts, pd.Timestamp.max.tz_localize("UTC")]
    paths = []
    for i in range(len(edges) - 1):
        part = df[(df["received_at"] > edges[i]) & (df["received_at"] <= edges[i + 1])]
        path = os.path.join(folder, f"slice_{i:03d}.parquet")
        part.to_parquet(path, index=False, coerce_timestamps="us")
        paths.append(path)
        time.sleep(0.05)
    return paths


def test_stream_equals_batch_with_restart(spark, scratch):
    readings = made_up_readings()
    landing = os.path.join(scratch, "landing")
    cuts = [T0 + pd.Timedelta(seconds=4), T0 + pd.Timedelta(seconds=8)]
    # Deliver the first two slices, then stop; the third arrives after a restart.
    early = readings[readings["received_at"] <= cuts[1]]
    write_slices(early, landing, cuts[:1])
    clean, quarantine, ckpt = [os.path.join(scratch, p) for p in ("clean", "quarantine", "ckpt")]
    stream = read_reading_stream(spark, landing, max_files_per_trigger=1)
    start_ingest(spark, stream, clean, quarantine, ckpt).awaitTermination()
    feats_out, feats_ckpt = os.path.join(scratch, "feats"), os.path.join(scratch, "feats_ckpt")
    start_features(stream, feats_out, feats_ckpt, 10, 20).awaitTermination()

    late = readings[readings["received_at"] > cuts[1]]
    late.to_parquet(os.path.join(landing, "slice_002.parquet"), index=False, coerce_timestamps="us")
    stream = read_reading_stream(spark, landing, max_files_per_trigger=1)
    start_ingest(spark, stream, clean, quarantine, ckpt).awaitTermination()
    start_features(stream, feats_out, feats_ckpt, 10, 20).awaitTermination()

    all_rows = normalise_sensors(spark.createDataFrame(readings, READINGS))
    batch = quality.ingest(all_rows, os.path.join(scratch, "batch_ingest"))
    cols = [f.name for f in READINGS.fields]
    got = read_sink(spark, clean).select(*cols).toPandas()
    want = spark.read.parquet(batch.clean_path).select(*cols).toPandas()
    assert compare(got, want, READING_KEY) == []
    assert read_sink(spark, quarantine).count() == batch.n_quarantined == 1

    first = first_received(all_rows, READING_KEY)
    series = number_series(first, ["unit_id"], ARRIVAL_ORDER, time_bucket("received_at"), "n")
    expected = feat.monitor_features(series, ["unit_id"], "n")
    cols = [*READING_KEY, "n", "feature_n", *FEATURES, *RUL_FEATURES]
    streamed = spark.read.parquet(feats_out).select(*cols).toPandas()
    assert compare(streamed, expected.select(*cols).toPandas(), READING_KEY, rtol=1e-9, atol=1e-9) == []


def test_seen_intervals():
    from ripplewatch.streaming.dedupe import already_seen, merge_intervals

    s, e = merge_intervals(np.array([5, 1, 2, 9, 7], dtype=np.int64), np.array([5, 1, 3, 9, 8], dtype=np.int64))
    assert s.tolist() == [1, 5, 7] and e.tolist() == [3, 5, 9]
    got = already_seen(np.array([0, 1, 3, 4, 6, 9, 10], dtype=np.int64), s, e)
    assert got.tolist() == [False, True, True, False, False, True, False]


def test_a_long_backlog_of_one_unit_is_worked_through_in_chunks():
    from ripplewatch.streaming.buffer import INPUT_COLUMNS, STATE_SCHEMA, make_advance

    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    rows = made_up_readings().query("unit_id == 33")[INPUT_COLUMNS]
    results = []
    for chunk_rows in (1000, 7):
        state, parts = State(), []
        for half in (rows.iloc[:50], rows.iloc[30:]):  # 20 rows come twice
            parts += make_advance(chunk_rows=chunk_rows)((33,), iter([half]), state)
        assert len(state.get) == len(STATE_SCHEMA) and state.get[0] == 80 and len(state.get[1]) == 19
        results.append(pd.concat(parts, ignore_index=True))
    assert len(results[0]) == 80 and results[0]["n"].tolist() == list(range(1, 81))
    pd.testing.assert_frame_equal(*results, rtol=1e-9)


def test_upserts_rewrite_only_touched_buckets(spark, scratch):
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StructField, StructType

    from ripplewatch.streaming.upsert import BucketTable

    schema = StructType([StructField("unit_id", LongType()), StructField("total", LongType())])
    open_table = lambda: BucketTable(spark, f"{scratch}/totals", "unit_id", schema, buckets=8)
    add = lambda old, new: old.unionByName(new).groupBy("unit_id").agg(F.sum("total").alias("total"))
    rows = lambda *pairs: spark.createDataFrame(pairs, schema)
    folders = lambda batch: {n for n in os.listdir(f"{scratch}/totals/batch={batch:012d}") if n.startswith("bucket=")}
    table = open_table()
    assert table.read().count() == 0
    table.update(rows(*[(u, 1) for u in range(100)]), 0, add)
    first = folders(0)
    table.update(rows((7, 5)), 1, add)
    assert len(first) == 8 and len(folders(1)) == 1 and folders(0) == first
    # The same batch again counts once, also after a restart.
    for again in (table, open_table()):
        again.update(rows((7, 5)), 1, add)
        found = {r.unit_id: r.total for r in again.read().collect()}
        assert found == {u: 6 if u == 7 else 1 for u in range(100)}
    table.update(rows((7, 1)), 2, add)
    assert folders(0) == first - folders(1)  # what batch 1 replaced is gone
    assert table.read().where("unit_id = 7").first().total == 7


def _small_bundle(spark, series):
    """Models fitted on the made-up readings themselves, with small settings."""
    from pyspark.sql import functions as F

    from ripplewatch.operators.baseline import Baseline, baseline_stats
    from ripplewatch.operators.boosting import fit_fault_classifier
    from ripplewatch.operators.isolation_forest import fit_isolation_forest, score_column
    from ripplewatch.operators.models import ModelBundle, fit_rul_regressor
    from ripplewatch.operators.quantiles import exact_percentile

    rows = feat.extract_features(series, ["unit_id"], READING_KEY)
    base = Baseline.from_frame(baseline_stats(rows, FEATURES))
    z = base.scale(rows)
    forest, _ = fit_isolation_forest(z, READING_KEY, FEATURES, n_trees=20, max_samples=64, seed=1)
    forest.offset = exact_percentile(z.select(score_column(spark, forest).alias("r")), "r", 0.2)[1]
    labelled = z.withColumn("fault_label", F.when(F.col("Temp_heatsink") > 0, "Overheat").otherwise("Healthy"))
    clf = fit_fault_classifier(labelled, FEATURES, "fault_label", ["Healthy", "Overheat"], rounds=3, depth=2)
    cycles = spark.createDataFrame(
        [(12.0 + 0.001 * i, 0.01, 0.03, 30.0 + 0.05 * i, 100 - i) for i in range(100)],
        "V_out_mean double, V_out_std double, V_ripple_pkpk_mean double, Temp_heatsink_mean double, RUL long",
    )
    return ModelBundle(10, 20, base, forest, clf, fit_rul_regressor(cycles, trees=5, depth=3))


def test_alert_reports_score_each_reading_once(spark):
    from ripplewatch.operators.scoring import score_monitor_rows
    from ripplewatch.operators.views import alerts_by_site, alerts_from

    rows = normalise_sensors(spark.createDataFrame(made_up_readings(), READINGS))
    series = number_series(first_received(rows, READING_KEY), ["unit_id"], ARRIVAL_ORDER, time_bucket("received_at"), "n")
    alerts = alerts_from(score_monitor_rows(spark, feat.monitor_features(series, ["unit_id"], "n"), _small_bundle(spark, series)))
    sites = alerts_by_site(alerts, spark.createDataFrame([(1, " Nord ")], "unit_id long, site string"))
    for report in (alerts, sites):
        assert report._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sum(r.n_alerts for r in sites.collect()) == alerts.count() > 0


def test_readings_of_one_unit_are_scored_in_many_tasks(spark, scratch):
    from pyspark.sql import functions as F

    from ripplewatch.streaming.monitor import live_verdicts

    readings = made_up_readings()
    rows = normalise_sensors(spark.createDataFrame(readings, READINGS))
    series = number_series(first_received(rows, READING_KEY), ["unit_id"], ARRIVAL_ORDER, time_bucket("received_at"), "n")
    write_slices(readings[readings["unit_id"] == 11], os.path.join(scratch, "one_unit"), [])
    verdicts = live_verdicts(read_reading_stream(spark, os.path.join(scratch, "one_unit")), _small_bundle(spark, series))
    sink = {"checkpointLocation": os.path.join(scratch, "one_ckpt"), "path": os.path.join(scratch, "one_out")}
    verdicts.writeStream.format("parquet").options(**sink).trigger(availableNow=True).start().awaitTermination()
    written = spark.read.parquet(sink["path"])
    assert written.count() == 80
    assert written.select(F.input_file_name()).distinct().count() > 1  # each task writes a file


def test_monitor_sinks_equal_batch_with_restart(spark, scratch):
    from pyspark.sql import functions as F

    from ripplewatch.operators.models import save_bundle
    from ripplewatch.operators.pipeline import HealthMonitor
    from ripplewatch.operators.scoring import score_monitor_rows
    from ripplewatch.streaming.monitor import history_table, start_monitor, status_counts, unit_table

    readings = made_up_readings()
    all_rows = normalise_sensors(spark.createDataFrame(readings, READINGS))
    series = number_series(
        first_received(all_rows, READING_KEY), ["unit_id"], ARRIVAL_ORDER, time_bucket("received_at"), "n"
    )
    bundle = _small_bundle(spark, series)

    landing = os.path.join(scratch, "landing")
    cut = T0 + pd.Timedelta(seconds=5)
    write_slices(readings[readings["received_at"] <= cut], landing, [T0 + pd.Timedelta(seconds=2)])
    out, mon_ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "mon_ckpt")

    def run():
        # So few bytes that every file is a micro-batch of its own.
        stream = read_reading_stream(spark, landing, max_bytes_per_trigger=1)
        start_monitor(stream, bundle, out, mon_ckpt).awaitTermination()

    run()
    # As if the monitor had died after writing its last batch but before noting
    # that it was done: the batch is run again.
    commits = os.path.join(mon_ckpt, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    readings[readings["received_at"] > cut].to_parquet(
        os.path.join(landing, "slice_900.parquet"), index=False, coerce_timestamps="us"
    )
    run()
    run()  # nothing new, nothing changes

    expected = score_monitor_rows(spark, feat.monitor_features(series, ["unit_id"], "n"), bundle)
    cols = [*READING_KEY, "n", "feature_n", "status", "color", "anomaly_score", "fault_type", "confidence", "RUL_prediction", "debug"]
    got = read_sink(spark, os.path.join(out, "verdicts")).select(*cols).toPandas()
    want = expected.select(*cols).toPandas()
    assert compare(got, want, READING_KEY, rtol=1e-9, atol=1e-9) == []
    assert set(want["status"]) >= {"Buffering", "Processing..."}

    # The same verdicts as a stream of their own, from saved models.
    watched = HealthMonitor(spark, save_bundle(spark, bundle, os.path.join(scratch, "models"))).watch(
        read_reading_stream(spark, landing)
    )
    sink = {"checkpointLocation": os.path.join(scratch, "watch_ckpt"), "path": os.path.join(scratch, "watched")}
    watched.writeStream.format("parquet").options(**sink).trigger(availableNow=True).start().awaitTermination()
    seen = spark.read.parquet(sink["path"]).select(*cols).toPandas()
    assert compare(seen, want, READING_KEY, rtol=1e-9, atol=1e-9) == []

    counts = status_counts(spark, out).toPandas()
    want_counts = want.groupby(["unit_id", "status"]).size().rename("n_verdicts").reset_index()
    assert compare(counts[["unit_id", "status", "n_verdicts"]], want_counts, ["unit_id", "status"]) == []

    live = unit_table(spark, out).read().toPandas().set_index("unit_id")
    newest = want.sort_values("n").groupby("unit_id").tail(1).set_index("unit_id")
    assert (live.loc[newest.index, "last_n"] == newest["n"]).all()
    reds = want[want["color"] == "red"].groupby("unit_id").size()
    assert all(live.loc[u, "alert_count"] == reds.get(u, 0) for u in live.index)
    alerts = read_sink(spark, os.path.join(out, "alerts")).count()
    assert alerts == int((want["color"] == "red").sum())
    assert len(os.listdir(os.path.join(out, "verdicts"))) == 3
    history = history_table(spark, out).read().toPandas()
    assert history.groupby("unit_id").size().to_dict() == want.groupby("unit_id").size().clip(upper=200).to_dict()


def test_live_monitor_equals_batch_on_stored_readings(spark, data_root):
    from ripplewatch.operators.scoring import score_monitor_rows
    from ripplewatch.plans import health, live
    from ripplewatch.sources import read_readings

    data_dir = os.path.join(data_root, "sf0.001")
    got = live.monitor_stream(spark, data_dir).toPandas()
    series = number_series(
        first_received(read_readings(spark, data_dir), READING_KEY), ["unit_id"], ARRIVAL_ORDER,
        time_bucket("received_at"), "n",
    )
    bundle = health.bundle_for(spark, data_dir)
    want = score_monitor_rows(spark, feat.monitor_features(series, ["unit_id"], "n"), bundle)
    assert compare(got, want.select(*got.columns).toPandas(), READING_KEY, rtol=1e-9, atol=1e-9) == []


def test_a_unit_costs_few_steps_besides_its_readings(monkeypatch):
    """Most units send few readings at a time, so columns are not added one by one."""
    rows = pd.DataFrame({c: np.arange(30.0) for c in SENSORS})
    rows = rows.assign(unit_id=1, boot_id=1, seq_no=range(30), event_time=pd.Timestamp("2025-01-01"))
    rows = rows.assign(received_at=rows["event_time"] + pd.to_timedelta(rows["seq_no"], unit="s"))
    state = type("State", (), {"exists": False, "update": lambda self, values: None})()
    added, add = [], pd.DataFrame.__setitem__
    monkeypatch.setattr(pd.DataFrame, "__setitem__", lambda frame, name, column: (added.append(name), add(frame, name, column)))
    (out,) = make_advance()((1,), iter([rows]), state)
    monkeypatch.undo()
    assert list(out["n"]) == list(range(1, 31)) and out["feature_n"].notna().sum() == 21
    assert len(added) <= 2
