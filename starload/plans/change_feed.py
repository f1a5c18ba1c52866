"""What each publication of gold added or changed, for those who keep copies.

:class:`ChangeFeedLoad` writes the changes of all four tables as it publishes.
For a load that ran without it, :func:`derived_changes` finds the same in one
pass, however many publications there were: a published fact is complete,
products and sales are insert-only, and so the only thing that later
publications change in a fact is the version of a customer who has moved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import OPEN_END_DATE, nulls_last_key
from starload.operators.dimensions import SILVER_SCHEMAS, cleanse_stores
from starload.operators.rows import latest_per_key
from starload.plans.asof import AsOf
from starload.plans.daily import SCHEMAS, DailyLoad
from starload.plans.gated import gate_outcomes
from starload.sources.deliveries import daily_schedule, delivery_dates, delivery_files
from starload.sources.feeds import OUTLET_FEEDS, STORES, Feed
from starload.sources.warehouse import run_key, scratch_dir

CHANGES = {t: T.StructType([T.StructField("published_on", T.DateType()), T.StructField("change", T.StringType()), *schema.fields])
           for t, schema in SILVER_SCHEMAS.items()}


def changed_rows(before: DataFrame, after: DataFrame, published_on: dt.date) -> DataFrame:
    """The rows of ``after`` that are new or differ, NULL equal to NULL. The
    first column is the key; no publication takes rows away."""
    key, *others = after.columns
    old = before.select(key, F.struct(*others).alias("_old"))
    return (after.join(old, key, "left").where(F.col("_old").isNull() | ~F.struct(*others).eqNullSafe(F.col("_old")))
            .select(F.lit(published_on).alias("published_on"),
                    F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change"), *after.columns))


class ChangeFeedLoad(DailyLoad):
    """The daily load that keeps a feed of changes for each gold table."""

    schemas = SCHEMAS | {"changes": CHANGES}

    def publish(self, run_ts: dt.datetime, run_date: dt.date) -> None:
        """Changes are committed first and count once gold is published, so a run
        that stops in between shows neither, and a repeated one writes the same."""
        rkey = run_key(run_ts)
        self.wh.stage("changes", rkey, {
            t: (changed_rows(self.wh.read_published("gold", t, before=rkey), rows, run_date), "increment")
            for t, rows in self.gold_staged(rkey).items()})
        super().publish(run_ts, run_date)

    def changes(self, table: str) -> DataFrame:
        """Every published change of a gold table."""
        return self.wh.read("changes", table, upto=self.wh.published_key("gold") or "")


def derived_changes(state: AsOf, publications: list[tuple[dt.datetime, dt.date]]) -> dict[str, DataFrame]:
    """The changes of each gold table over ``publications`` (times and dates of
    their runs), where ``state`` is that of the last one."""
    runs = F.array(*[F.struct(F.lit(ts).cast("timestamp").alias("ts"), F.lit(day).alias("day")) for ts, day in publications])
    shown_from = lambda loaded: F.get(F.filter(runs, lambda run: run["ts"] >= F.col(loaded)), 0)["day"]
    is_new = lambda new: F.when(new, "insert").otherwise("update")

    versions = state.dim_customer().withColumns({
        "since": F.get(F.filter(runs, lambda run: run["day"] >= F.col("StartDate")), 0)["day"]}).withColumn(
        "until", F.lead("since").over(Window.partitionBy("CustomerID").orderBy("StartDate")))
    unseen = F.coalesce(F.col("until") == F.col("since"), F.lit(False))  # replaced before it was published
    opened = versions.withColumns({"published_on": F.col("since"), "change": F.lit("insert"),
                                   "EndDate": F.when(unseen, F.col("EndDate")).otherwise(F.lit(OPEN_END_DATE).cast("date")),
                                   "IsActive": F.when(unseen, 0).otherwise(1)})
    expired = versions.where(F.col("until") > F.col("since")).withColumns({"published_on": F.col("until"), "change": F.lit("update")})

    first_loaded = state.bronze("raw_products").groupBy("ProductID").agg(F.min("ingested_at").alias("loaded"))
    products = (state.dim_product().join(first_loaded, "ProductID").withColumn("new_on", shown_from("loaded"))
                # Every run renews the date of all products.
                .withColumn("published_on", F.explode(F.filter(runs["day"], lambda day: day >= F.col("new_on"))))
                .withColumns({"EffectiveDate": F.col("published_on"), "change": is_new(F.col("published_on") == F.col("new_on"))}))

    records = latest_per_key(state.lines(STORES), ["StoreID", "run_ts"], nulls_last_key(*STORES.attributes))
    records = latest_per_key(cleanse_stores(records).withColumn("published_on", shown_from("run_ts")),
                             ["StoreID", "published_on"], [F.col("run_ts").desc()])
    values = F.struct("StoreName", "Region")
    stores = (records.withColumn("old", F.lag(values).over(Window.partitionBy("StoreID").orderBy("published_on")))
              .where(F.col("old").isNull() | ~values.eqNullSafe(F.col("old"))).withColumn("change", is_new(F.col("old").isNull()))
              .join(state.dim_store().select("StoreID", "StoreSK"), "StoreID"))

    current = versions.where(~unseen).select("CustomerID", "CustomerSK", "since", "until")
    facts = (state.numbered_facts("CustomerID", "ingested_at").drop("CustomerSK").withColumn("new_on", shown_from("ingested_at"))
             .join(current, "CustomerID").where(F.col("until").isNull() | (F.col("until") > F.col("new_on")))
             .withColumns({"published_on": F.greatest("since", "new_on"), "change": is_new(F.col("since") <= F.col("new_on"))}))
    typed = lambda rows, t: rows.select(*[F.col(f.name).cast(f.dataType) for f in CHANGES[t].fields])
    return {"dim_customer": typed(opened, "dim_customer").unionByName(typed(expired, "dim_customer")),
            "dim_product": typed(products, "dim_product"), "dim_store": typed(stores, "dim_store"),
            "fact_sales": typed(facts, "fact_sales")}


def gold_change_feed(spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...] = OUTLET_FEEDS,
                     root: str | None = None) -> DataFrame:
    """Every fact that a publication of the outlets' gated daily load added or
    changed. The feeds of all four tables are written to a warehouse under ``root``."""
    first, last = delivery_dates(delivery_files(spark, data_dir, feeds))
    schedule = daily_schedule(spark, data_dir, first, last, feeds=feeds)
    load = ChangeFeedLoad(spark, data_dir, root or scratch_dir(spark, "changes"), schedule)
    outcomes = gate_outcomes(spark, data_dir, schedule, schedule.run_list[-1][0])
    if outcomes is None:
        load.replay()
        return load.changes("fact_sales")
    days = dict(schedule.run_list)
    if outcomes.published:
        last_shown = outcomes.published[-1]
        changes = derived_changes(AsOf(spark, data_dir, schedule, days[last_shown]), [(ts, days[ts]) for ts in outcomes.published])
        load.wh.stage("changes", run_key(last_shown), {t: (rows, "increment") for t, rows in changes.items()})
        load.wh.publish("gold", run_key(last_shown))
    return load.changes("fact_sales")
