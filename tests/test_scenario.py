import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeds_fixture import scenario
from starload.operators import quality
from starload.plans.asof import AsOf
from starload.plans.daily import DailyLoad
from starload.sources.deliveries import daily_schedule
from starload.sources.warehouse import run_key

FIRST, LAST = dt.date(2024, 2, 27), dt.date(2024, 3, 2)
OPEN = dt.date(9999, 12, 31)


@pytest.fixture(scope="module")
def feeds(spark):
    import tempfile
    return scenario(spark, tempfile.mkdtemp(prefix="scenario-"))


@pytest.fixture(scope="module")
def schedule(spark, feeds):
    return daily_schedule(spark, feeds, FIRST, LAST)


def rows(df, order):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_day_two_dimension_and_facts(spark, feeds, schedule):
    state = AsOf(spark, feeds, schedule, "2024-03-01")
    assert rows(state.dim_customer(), "CustomerSK") == [
        (1, 1, "Ada Lane", "ada@example.com", "Oslo", "1 Elm", dt.date(2024, 2, 27), dt.date(2024, 2, 29), 0),
        (2, 2, "Bo Kim", "bo@example.com", "Lima", "2 Oak", dt.date(2024, 2, 27), OPEN, 1),
        (3, 1, "Ada Lane", "ada@example.com", "Bergen", "1 Elm", dt.date(2024, 3, 1), OPEN, 1),
        (4, 3, "Cy Roe", "cy@example.com", "Pune", "3 Ash", dt.date(2024, 3, 1), OPEN, 1),
    ]
    # The first sale keeps quantity 4 and the first price (insert-only bronze) and now points to SK 3.
    assert rows(state.fact_sales(), "SalesSK") == [
        (1, 1000, 3, 1, 1, 4, Decimal("10.00"), dt.date(2024, 1, 15)),
        (2, 1001, 4, 1, 1, 2, Decimal("5.00"), dt.date(2024, 2, 29)),
    ]
    assert rows(state.dim_store(), "StoreSK") == [(1, 100, "Main", "South")]
    assert rows(state.dim_product(), "ProductSK") == [(1, 10, "Pen", "Office", Decimal("2.50"), dt.date(2024, 3, 1))]


def test_day_three_continuity(spark, feeds, schedule):
    dim = AsOf(spark, feeds, schedule, "2024-03-02").dim_customer()
    got = {r.CustomerSK: (r.EndDate, r.IsActive) for r in dim.collect()}
    assert got[3] == (dt.date(2024, 3, 1), 0)
    assert got[5] == (OPEN, 1)
    assert quality.check_scd2_continuity(dim).count() == 1
    assert quality.check_scd2_continuity_next(dim).count() == 0


def test_daily_load_matches_as_of_state(spark, feeds, schedule, tmp_dir):
    load = DailyLoad(spark, feeds, tmp_dir, schedule)
    for run_ts, run_date in schedule.run_list:
        load.run(run_ts, run_date, gates=False, gold=False)
        state = AsOf(spark, feeds, schedule, run_date)
        key = run_key(run_ts)
        for t in ("raw_customers", "raw_products", "raw_stores", "raw_sales"):
            a, b = load.wh.read("bronze", t, upto=key), state.bronze(t)
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (t, run_date)
        for t, df in state.silver().items():
            a = load.wh.read("silver", t, upto=key)
            assert a.exceptAll(df).count() == 0 and df.exceptAll(a).count() == 0, (t, run_date)


def test_rerun_changes_nothing(spark, feeds, schedule, tmp_dir):
    load = DailyLoad(spark, feeds, tmp_dir, schedule)
    for run_ts, run_date in schedule.run_list:
        load.run(run_ts, run_date, gates=False)
    before = {t: load.wh.read("silver", t).collect() for t in ("dim_customer", "fact_sales")}
    run_ts, run_date = schedule.run_list[-1]
    load.run(run_ts, run_date, gates=False)
    for t, old in before.items():
        assert sorted(map(tuple, load.wh.read("silver", t).collect())) == sorted(map(tuple, old))


def test_gates_stop_and_gold_stays_hidden(spark, feeds, schedule, tmp_dir):
    load = DailyLoad(spark, feeds, tmp_dir, schedule)
    first = load.run(*schedule.run_list[0])
    # Every amount is positive and every key resolves on day one, so all three gates pass.
    assert first.succeeded, [r for r in first.report if not r["passed"]]
    assert load.wh.published_key("gold") == run_key(schedule.run_list[0][0])
    second = load.run(*schedule.run_list[1])
    assert second.succeeded
    results = [load.run(ts, d) for ts, d in schedule.run_list[2:]]
    # Customer 1 moves a second time: the continuity check against the active
    # version fails the silver gate, so that run publishes nothing.
    assert "silver" in [r.stopped_at for r in results]
    last_published = load.wh.published_key("gold")
    assert last_published < run_key(schedule.run_list[-1][0])
    gold = load.wh.read_published("gold", "dim_customer")
    assert gold.where(F.col("City") == "Turku").count() == 0


def test_tables_are_registered_by_name(spark, feeds, schedule, tmp_dir):
    load = DailyLoad(spark, feeds, tmp_dir, schedule)
    for run_ts, run_date in schedule.run_list[:4]:
        load.run(run_ts, run_date)
    load.wh.register()
    assert spark.table("silver.dim_customer").count() == 4
    assert spark.table("gold.fact_sales").count() == 2
    assert spark.table("bronze.raw_sales").count() == 2


def test_restart_after_a_partial_run_equals_one_run(spark, feeds, schedule, tmp_dir):
    import os

    from starload.plans.daily import BRONZE_TABLES

    runs = schedule.run_list
    whole = DailyLoad(spark, feeds, os.path.join(tmp_dir, "whole"), schedule)
    restarted = DailyLoad(spark, feeds, os.path.join(tmp_dir, "restarted"), schedule)
    for run_ts, run_date in runs[:-1]:
        whole.run(run_ts, run_date, gates=False)
        restarted.run(run_ts, run_date, gates=False)
    run_ts, run_date = runs[-1]
    whole.run(run_ts, run_date, gates=False)
    # The restarted warehouse stops after committing bronze and writing (not
    # committing) the silver dimensions, then runs the date again twice.
    restarted.bronze_ingest(run_ts)
    restarted.wh.write_folders("silver", run_key(run_ts), {
        "dim_customer": (restarted.wh.read("silver", "dim_customer"), "full")})
    restarted.run(run_ts, run_date, gates=False)
    restarted.run(run_ts, run_date, gates=False)
    for layer, tables in (("bronze", BRONZE_TABLES), ("silver", ("dim_customer", "dim_product", "dim_store",
                                                                 "fact_sales"))):
        for t in tables:
            a, b = whole.wh.read(layer, t), restarted.wh.read(layer, t)
            if layer == "bronze":
                a, b = a.drop("ingested_at"), b.drop("ingested_at")
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (layer, t)
