"""The daily load of CSV files in a landing folder. All rows are made up for the tests."""

import csv
import datetime as dt
import os

import pytest

from starload.operators import quality
from starload.plans.daily import SCHEMAS, LandingLoad
from starload.sources.feeds import FEEDS

FIRST_DAY = {
    "customers": [["1", 'Ann "Bo" Li', "ann@b.c", "Oslo", "1 Elm", ""]],
    "products": [["10", "Pen", "Office", "2.50"]],
    "stores": [["100", "Main", "North"]],
    "sales": [["1000", "1", "10", "100", "4", "2026-05-01"]],
}


def deliver(folder, day, lines):
    """One file per feed in ``lines``, named for ``day`` (ddmmyyyy)."""
    os.makedirs(folder, exist_ok=True)
    for feed in FEEDS:
        if feed.name in lines:
            with open(f"{folder}/{feed.prefix}_{day}053000.csv", "w", newline="", encoding="utf-8") as file:
                csv.writer(file).writerows([feed.columns, *lines[feed.name]])


def test_csv_files_reach_gold_and_old_ones_the_archive(spark, tmp_dir):
    landing = f"{tmp_dir}/sftp-landing"
    load = LandingLoad(spark, landing, f"{tmp_dir}/warehouse", continuity=quality.check_scd2_continuity_next)
    deliver(landing, "04052026", FIRST_DAY)
    assert load.run_date("2026-05-04", fail=True).succeeded
    for day, city in (("05", "Rome"), ("06", "Lima")):
        deliver(landing, f"{day}052026", {"customers": [["1", 'Ann "Bo" Li', "ann@b.c", city, "1 Elm", ""]]})
        assert load.run_date(f"2026-05-{day}", fail=True).succeeded
    versions = load.wh.read_published("gold", "dim_customer").orderBy("CustomerSK").collect()
    assert [(v.City, v.StartDate, v.IsActive) for v in versions] == [
        ("Oslo", dt.date(2026, 5, 4), 0), ("Rome", dt.date(2026, 5, 5), 0), ("Lima", dt.date(2026, 5, 6), 1)]
    assert [(f.CustomerSK, str(f.Amount)) for f in load.wh.read_published("gold", "fact_sales").collect()] == [(3, "10.00")]
    assert sorted(os.listdir(f"{tmp_dir}/archive/sftp/customers")) == [
        "customers_src_04052026053000.csv", "customers_src_05052026053000.csv"]


def test_a_failed_gate_raises_and_keeps_its_report(spark, tmp_dir):
    landing = f"{tmp_dir}/sftp-landing"
    deliver(landing, "04052026", FIRST_DAY | {"sales": [["", "1", "10", "100", "4", "2026-05-01"]], "stores": []})
    load = LandingLoad(spark, landing, f"{tmp_dir}/warehouse")
    with pytest.raises(quality.GateFailed, match=r"bronze gate failed: not_empty\(raw_stores\), key_not_null\(raw_sales\)"):
        load.run_date("2026-05-04", fail=True)
    (_, layer, report), = load.wh.reports()
    assert layer == "bronze" and len(report) == 9
    assert load.wh.staged_keys("silver") == []


def test_each_file_is_loaded_once_and_missing_feeds_load_nothing(spark, tmp_dir):
    landing = f"{tmp_dir}/sftp-landing"
    load = LandingLoad(spark, landing, f"{tmp_dir}/warehouse")
    load.wh.create_missing()
    sales = [["", "1", "10", "100", "4", "2026-05-01"], *FIRST_DAY["sales"]]  # a row without a key is always added
    deliver(landing, "04052026", {k: v for k, v in FIRST_DAY.items() if k != "stores"} | {"sales": sales})
    first, second = load.run_date("2026-05-04"), load.run_date("2026-05-05")
    assert load.wh.read("bronze", "raw_sales").count() == 2 and load.wh.read("bronze", "raw_stores").count() == 0
    load.run_date("2026-05-05")  # and once more: nothing changes
    assert load.wh.read("bronze", "raw_sales").count() == 2
    assert first.tasks == second.tasks == [("retention", "passed", None), ("bronze", "passed", None), ("bronze_gate", "failed", 2),
                                           *[(t, "skipped", None) for t in ("silver", "silver_gate", "gold", "gold_gate")]]
    # Another load of the same warehouse knows the files and the outcomes.
    later = LandingLoad(spark, landing, f"{tmp_dir}/warehouse")
    assert later.wh.loaded_files("9") == {f"{f.prefix}_04052026053000.csv" for f in FEEDS if f.name != "stores"}
    assert sorted(later.task_log().toPandas().groupby("run_date").size().items()) == [
        (dt.date(2026, 5, 4), 7), (dt.date(2026, 5, 5), 7)]


def test_tables_can_be_read_by_name_before_the_first_load(spark, tmp_dir):
    load = LandingLoad(spark, f"{tmp_dir}/sftp-landing", f"{tmp_dir}/warehouse")
    load.wh.create_missing()
    load.wh.register()
    for layer, tables in SCHEMAS.items():
        for table, schema in tables.items():
            assert spark.table(f"{layer}.{table}").dtypes == spark.createDataFrame([], schema).dtypes
            assert spark.table(f"{layer}.{table}").count() == 0
    log = len(load.wh.commits)
    load.wh.create_missing()
    assert len(load.wh.commits) == log
