"""Checks on the shipped feed tables: the closed-form state against the run-by-run
load, the seeded state against a gated replay, and the load log."""

import os

import pytest
from pyspark.sql import functions as F

from starload.plans.asof import AsOf
from starload.plans.daily import BRONZE_TABLES, SCHEMAS, DailyLoad
from starload.plans.feeds_report import delivery_load_log
from starload.sources.warehouse import Warehouse, run_key


def folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_run_by_run_load_equals_closed_form(spark, data_root, tmp_dir, name):
    data = folder(data_root, name)
    load = DailyLoad(spark, data, tmp_dir)
    runs = load.schedule.run_list[:3]
    for run_ts, run_date in runs:
        load.run(run_ts, run_date, gates=False, gold=False)
    run_ts, run_date = runs[-1]
    state = AsOf(spark, data, load.schedule, run_date)
    key = run_key(run_ts)
    for t in BRONZE_TABLES:
        assert same(load.wh.read("bronze", t, upto=key), state.bronze(t)), t
    for t, df in state.silver().items():
        assert same(load.wh.read("silver", t, upto=key), df), t


def test_seeded_state_equals_gated_replay(spark, data_root, tmp_dir):
    data = folder(data_root, "sf0.001")
    replayed = DailyLoad(spark, data, os.path.join(tmp_dir, "replayed"))
    results = replayed.replay(upto="2024-02-03")
    seeded = DailyLoad(spark, data, os.path.join(tmp_dir, "seeded"), replayed.schedule)
    assert seeded.seed(results[-1].run_date.replace(day=results[-1].run_date.day + 1))
    for t in BRONZE_TABLES:
        assert same(replayed.wh.read("bronze", t), seeded.wh.read("bronze", t)), t
    assert replayed.wh.read("silver", "fact_sales").count() == 0  # no bronze gate passed


def test_load_log_supersedes_corrections(spark, data_root):
    log = delivery_load_log(spark, folder(data_root, "sf0.01"))
    per_run = log.where(F.col("status") == "loaded").groupBy("feed", "loaded_on").count()
    assert per_run.where(F.col("count") > 1).count() == 0
    late = log.where(F.hour("delivery_ts") == 11)
    assert {r.status for r in late.collect()} == {"superseded"}


def test_tables_are_written_with_the_dense_codec(spark, tmp_dir):
    stores = spark.createDataFrame([(1, 100, "Main", "North")], SCHEMAS["gold"]["dim_store"])
    folder = Warehouse(spark, tmp_dir, SCHEMAS).stage("gold", "20240201T060000", {"dim_store": (stores, "full")})["dim_store"]
    assert any(name.endswith(".zstd.parquet") for name in os.listdir(folder))
