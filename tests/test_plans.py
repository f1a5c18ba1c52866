"""Plan shape of the main jobs: no Python evaluation, pushed-down scans and
partial top-1 per key."""

import os
import re

import pytest
from pyspark.sql import functions as F

from starload.operators.dimensions import fact_merge, latest_sales
from starload.operators.keys import assign_keys, keys_from_rank, next_key, spread_by_bucket, with_rank
from starload.plans.asof import AsOf
from starload.plans.sales_reports import fact_point_in_time, star_sales_report
from starload.plans.silver_jobs import orphan_sales_report
from starload.sources.deliveries import lines_loaded
from starload.sources.feeds import SALES


@pytest.fixture(scope="module")
def state(spark, data_root):
    return AsOf(spark, os.path.join(data_root, "sf0.001"))


def plan(df, mode="simple"):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_star_jobs_run_without_python(state):
    # The derivations themselves, before they are materialised.
    for df in (state._fact_sales(), state._dim_customer(), state._dim_product(), state._dim_store()):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text and "MapInPandas" not in text


def test_latest_row_per_key_is_limited_before_the_shuffle(state):
    assert "WindowGroupLimit" in plan(latest_sales(state.bronze("raw_sales")))


def test_single_run_reads_push_the_file_filter_to_the_scan(spark, state):
    run_ts, _ = state.schedule.run_list[0]
    df = lines_loaded(spark, state.data_dir, SALES, state.schedule, only_ts=run_ts)
    text = plan(df, "formatted")
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file," in text


def test_sales_are_picked_and_ranked_in_one_shuffle(state):
    assert plan(state._rank_sales()).count("Exchange hashpartitioning") == 1


def test_ranks_become_the_assigned_keys(spark):
    rows = spark.range(300).select((F.col("id") * 40_000 % 1_999_993).cast("int").alias("key"), (F.col("id") % 3).alias("run"))
    ranked = with_rank(spread_by_bucket(rows, "key"), "key", "run")
    found = {(r.key, r.sk) for r in keys_from_rank(ranked, "sk", "key", "run").collect()}
    assert found == {(r.key, r.sk) for r in assign_keys(rows, "sk", "key", run_col="run").collect()}


def test_restated_facts_are_the_difference_between_two_runs(state):
    restated, before = state.restated_facts(), AsOf(state.spark, state.data_dir, run_date="2024-03-18")
    new, old = state.fact_sales(), before.fact_sales()
    assert restated.count() > 0
    assert set(restated.select("new.*").collect()) == set(new.exceptAll(old).collect())
    assert set(restated.where("old IS NOT NULL").select("old.*").collect()) == set(old.exceptAll(new).collect())


def test_merging_the_changed_facts_gives_all_facts(state):
    before, changed = state.facts_before()
    assert 0 < changed.count() < before.count()
    merged = fact_merge(before, changed, next_key(before, "SalesSK"))
    assert sorted(merged.collect()) == sorted(state.fact_sales().collect())


def test_sales_move_to_their_customers_with_parsed_dates(state):
    text = state.fact_build()._jdf.queryExecution().optimizedPlan().toString()
    assert text.rindex("AS TxnDate") > text.rindex("Join LeftOuter")


@pytest.mark.parametrize("job, key", [(orphan_sales_report, "TransactionID"), (fact_point_in_time, "TransactionID"),
                                      (star_sales_report, "CustomerSK")])
def test_reports_look_up_the_customer_of_a_sale_once(state, job, key):
    joined = re.findall(r"Join \[(\w+)#", plan(job(state.spark, state.data_dir)))
    assert "CustomerID" in joined and key not in joined
