"""Models and tables that outlive the session that wrote them."""

import os
import shutil

import pytest

from ripplewatch.operators.models import diagnosis_versions, regressor_versions
from ripplewatch.plans import bench, diagnosis, health, lifecycle, readings
from ripplewatch.session import output_dir
from ripplewatch.sources.versions import Versions, current_output, replace_output


def only(data_root, scratch, *tables):
    """A data folder that holds nothing but these tables."""
    folder = os.path.join(scratch, "data")
    os.makedirs(folder)
    for name in tables:
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), folder)
    return folder


def as_new_session(monkeypatch):
    """Forget everything held in memory, and fail if anything is trained."""
    def trained(*args):
        raise AssertionError("trained while scoring")

    for module in (diagnosis, lifecycle, health):
        monkeypatch.setattr(module, "_LOADED", {})
    for module, job in ((diagnosis, "train_diagnosis"), (health, "train_diagnosis"), (health, "train_rul"), (lifecycle, "train_rul")):
        monkeypatch.setattr(module, job, trained)


def test_training_jobs_need_only_their_tables_and_scoring_trains_nothing(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(diagnosis, "CLASSIFIER_ROUNDS", 3)
    folder = only(data_root, scratch, "wear_tests", "converters", "converter_models")
    store = diagnosis.models_dir(spark, folder)
    report = lifecycle.train_rul_model(spark, folder).first()
    assert report.n_train_lives >= report.n_test_lives > 0 and report.mae >= 0
    first = regressor_versions(spark, store).newest()
    assert diagnosis_versions(spark, store).newest() is None

    shutil.copy(os.path.join(data_root, "sf0.001", "bench_runs.parquet"), folder)
    rows = bench.train_diagnosis_models(spark, folder).collect()
    fault_rows = diagnosis.saved_diagnosis(spark, folder).features(spark).where("fault_label IS NOT NULL")
    fault_rows = fault_rows.where(fault_rows.scenario.isin("capacitor_wear", "mosfet_wear", "hot_start"))
    assert {r.class_name: r.support for r in rows} == dict(fault_rows.groupBy("fault_label").count().collect())
    assert len({r.detection_rate for r in rows}) == 1
    assert regressor_versions(spark, store).newest() == first

    as_new_session(monkeypatch)
    shutil.copy(os.path.join(data_root, "sf0.001", "readings.parquet"), folder)
    n_readings = spark.read.parquet(f"{folder}/readings.parquet").select("unit_id", "boot_id", "seq_no").distinct().count()
    assert health.assess_health(spark, folder).count() == n_readings
    assert bench.detection_rate(spark, folder).first().detection_rate == rows[0].detection_rate
    assert lifecycle.predict_rul(spark, folder).count() == report.n_test_cycles


def test_a_new_version_replaces_the_old_one(spark, scratch):
    root = f"{scratch}/table"
    rows = lambda n: spark.range(n).write.parquet
    assert current_output(spark, root) is None
    first = replace_output(spark, root, rows(1))
    second = replace_output(spark, root, rows(2))

    def fails(path):
        spark.range(3).write.parquet(path)
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        replace_output(spark, root, fails)
    assert current_output(spark, root) == second and spark.read.parquet(second).count() == 2
    assert replace_output(spark, root, rows(4)) == current_output(spark, root)
    assert not os.path.exists(first)


def test_versions_of_other_processes_stay(spark, scratch):
    os.makedirs(f"{scratch}/t/000000001-other")
    versions = Versions(spark, f"{scratch}/t")
    versions.complete("000000001-other")
    for _ in range(3):
        replace_output(spark, f"{scratch}/t", spark.range(1).write.parquet)
    assert os.path.exists(f"{scratch}/t/000000001-other")


def test_ingest_replaces_the_clean_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = readings.ingest_readings(spark, folder).count()
    after = readings.ingest_readings(spark, folder)
    path = current_output(spark, output_dir(spark, "clean_readings", folder))
    assert after.count() == before == spark.read.parquet(f"{path}/quarantined=false").count()
