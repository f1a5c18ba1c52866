"""Bronze jobs: one run's merges of a feed, the whole ingest of a run, and
reports over the bronze tables after a run.

State before a run comes from :class:`~starload.plans.asof.AsOf`; the run's
own merge is done by the same per-run operators the daily load uses, and the
result is written and committed through a :class:`Warehouse` before it is
returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.quality import duplicate_keys
from starload.operators.rows import split_null_keys
from starload.plans.asof import AsOf
from starload.plans.daily import BRONZE_TABLES, SCHEMAS, ingest_feed
from starload.sources.deliveries import FIRST_RUN_DATE, LAST_RUN_DATE, lines_loaded
from starload.sources.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALES, STORES, Feed, typed
from starload.sources.warehouse import Warehouse, run_key, scratch_dir


def _merge_one_day(spark: SparkSession, data_dir: str, feed: Feed, run_date: dt.date | str,
                   target_date: dt.date | str = FIRST_RUN_DATE, root: str | None = None) -> DataFrame:
    """Bronze table of ``feed`` after the first run, then the merge of the
    file loaded on ``run_date`` alone; written, committed and read back."""
    base = AsOf(spark, data_dir, run_date=target_date)
    run_ts, _ = base.schedule.run_at(run_date)
    wh = Warehouse(spark, root or scratch_dir(spark, f"{feed.table}_merge"), SCHEMAS)
    wh.stage("bronze", run_key(base.run_ts), {feed.table: (base.bronze(feed.table),
                                                           "full" if feed.upsert else "increment")})
    target = wh.read("bronze", feed.table, before=run_key(run_ts))
    delivery = lines_loaded(spark, data_dir, feed, base.schedule, only_ts=run_ts)
    wh.stage("bronze", run_key(run_ts), {feed.table: ingest_feed(target, delivery, feed, run_ts)})
    return wh.read("bronze", feed.table, upto=run_key(run_ts))


def bronze_customer_upsert(spark: SparkSession, data_dir: str, run_date: str = str(LAST_RUN_DATE)) -> DataFrame:
    """raw_customers after the first run, upserted with the customer file of ``run_date``."""
    return _merge_one_day(spark, data_dir, CUSTOMERS, run_date)


def bronze_store_upsert(spark: SparkSession, data_dir: str, run_date: str = str(LAST_RUN_DATE)) -> DataFrame:
    """raw_stores after the first run, upserted with the store file of ``run_date``."""
    return _merge_one_day(spark, data_dir, STORES, run_date)


def bronze_product_insert(spark: SparkSession, data_dir: str, run_date: str = str(LAST_RUN_DATE)) -> DataFrame:
    """raw_products after the first run plus the new products of the file of ``run_date``."""
    return _merge_one_day(spark, data_dir, PRODUCTS, run_date)


def bronze_sales_insert(spark: SparkSession, data_dir: str, run_date: str = str(LAST_RUN_DATE)) -> DataFrame:
    """raw_sales after the first run plus the new transactions of the file of ``run_date``."""
    return _merge_one_day(spark, data_dir, SALES, run_date)


def bronze_ingest(spark: SparkSession, data_dir: str, run_date: str = str(LAST_RUN_DATE),
                  root: str | None = None) -> DataFrame:
    """Load one run's delivery of each feed into bronze (from the state of the
    earlier runs) and report table_name, row_count of the new tables."""
    state = AsOf(spark, data_dir, run_date=run_date)
    wh = Warehouse(spark, root or scratch_dir(spark, "bronze_ingest"), SCHEMAS)
    prev = state.previous()
    if prev is not None:
        wh.stage("bronze", run_key(prev.run_ts), {
            f.table: (prev.bronze(f.table), "full" if f.upsert else "increment") for f in FEEDS})
    rkey = run_key(state.run_ts)
    tables = {}
    for feed in FEEDS:
        delivery = lines_loaded(spark, data_dir, feed, state.schedule, only_ts=state.run_ts)
        tables[feed.table] = ingest_feed(wh.read("bronze", feed.table, before=rkey), delivery, feed, state.run_ts)
    wh.stage("bronze", rkey, tables)
    return row_counts({t: wh.read("bronze", t, upto=rkey) for t in BRONZE_TABLES})


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_sale_per_transaction(spark: SparkSession, data_dir: str,
                                run_date: str = str(LAST_RUN_DATE)) -> DataFrame:
    """One bronze row per transaction after ``run_date``: the first loaded."""
    return AsOf(spark, data_dir, run_date=run_date).latest_sales()


def bronze_duplicate_keys(spark: SparkSession, data_dir: str, run_date: str = str(LAST_RUN_DATE)) -> DataFrame:
    """Natural keys (NULLs one group) held by more than one bronze row."""
    state = AsOf(spark, data_dir, run_date=run_date)
    out = None
    for feed in FEEDS:
        part = duplicate_keys(state.bronze(feed.table), feed.key).select(
            F.lit(feed.table).alias("table_name"), F.col("key_value").cast("int"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


def ignored_feed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and sales lines the insert-only load skipped because bronze
    already held their key, flagged ``changed`` when their values match no
    bronze row of that key (NULL equal to NULL)."""
    state = AsOf(spark, data_dir)
    compared = {PRODUCTS.name: ("UnitPrice",),
                SALES.name: ("CustomerID", "ProductID", "StoreID", "Quantity", "TxnDate")}
    out = None
    for feed in (PRODUCTS, SALES):
        lines = typed(lines_loaded(spark, data_dir, feed, state.schedule, upto_ts=state.run_ts), feed,
                      keep=("source_file", "run_ts"))
        keyed, _ = split_null_keys(lines, feed.key)
        first = keyed.groupBy(feed.key).agg(F.min("run_ts").alias("_first"))
        with_first = keyed.join(first, feed.key)
        held = with_first.where(F.col("run_ts") == F.col("_first"))
        ignored = with_first.where(F.col("run_ts") > F.col("_first"))
        vals = compared[feed.name]
        bronze_vals = held.select(F.col(feed.key).alias("_b_key"), *[F.col(v).alias(f"_b_{v}") for v in vals]) \
            .distinct().withColumn("_hit", F.lit(True))
        cond = F.col(feed.key) == F.col("_b_key")
        for v in vals:
            cond = cond & F.col(v).eqNullSafe(F.col(f"_b_{v}"))
        # Distinct bronze values: a line matches at most one of them, so the join adds no rows.
        hits = ignored.join(bronze_vals, cond, "left")
        part = hits.select(F.lit(feed.name).alias("feed"), "source_file",
                           F.col(feed.key).cast("long").alias("key_id"), F.col("_hit").isNull().alias("changed"))
        out = part if out is None else out.unionByName(part)
    return out
