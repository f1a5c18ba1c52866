"""The warehouse after any run of the gated daily load, without running it.

A failed gate ends its run: bronze is written by every run, silver only by runs
whose bronze gate passes, and gold is published only where all three do. Which
runs those are follows from when each violation begins and ends. A sale breaks
the price check from its own load to that of its product, a store without its
region until the next record of that store, a customer with two expired versions
for good. One pass over the facts and dimensions counts these spans by their
first and last run, which leaves a small table, and a run passes if no span
covers it. Each layer then is the closed-form state (:class:`AsOf`) of the last
run that wrote it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import nulls_last_key
from starload.operators.dimensions import SILVER_TABLES
from starload.operators.quality import REQUIRED_COLUMNS, any_null
from starload.operators.rows import first_arrivals, latest_per_key
from starload.plans.asof import AsOf, bronze_gate_passes
from starload.plans.daily import BRONZE_TABLES, SCHEMAS, DailyLoad
from starload.sources.deliveries import Schedule, daily_schedule, delivery_dates, delivery_files
from starload.sources.feeds import FEEDS, OUTLET_FEEDS, PRODUCTS, STORES, Feed
from starload.sources.warehouse import run_key, scratch_dir


def violation_spans(state: AsOf) -> DataFrame:
    """Every violation of the silver and gold gates up to ``state``'s run, as
    ``gate``, ``begins`` and ``ends`` (the first run without it; NULL: never),
    counted. Holds for runs that wrote silver every time from the first on."""
    def spans(gate: str, rows: DataFrame, begins: str, ends: str | None = None) -> DataFrame:
        until = F.unix_seconds(ends) if ends else F.lit(None).cast("long")
        return rows.select(F.lit(gate).alias("gate"), F.unix_seconds(begins).alias("begins"), until.alias("ends"))

    facts = state.fact_readiness()
    open_until = lambda run: F.col(run).isNull() | (F.col(run) > F.col("loaded"))
    versions = state.customer_versions().withColumn(
        "n", F.row_number().over(Window.partitionBy("CustomerID").orderBy("StartDate")))
    products = latest_per_key(first_arrivals(state.lines(PRODUCTS), "ProductID").where(F.col("ProductID").isNotNull()),
                              ["ProductID"], nulls_last_key(*PRODUCTS.attributes))
    stores = latest_per_key(state.lines(STORES).where(F.col("StoreID").isNotNull()), ["StoreID", "run_ts"],
                            nulls_last_key(*STORES.attributes)).withColumn(
        "until", F.lead("run_ts").over(Window.partitionBy("StoreID").orderBy("run_ts")))
    texts = lambda table, rows: any_null([c for c in REQUIRED_COLUMNS[table] if c in rows.columns])
    found = [
        spans("silver", facts.where(open_until("priced")), "loaded", "priced"),
        spans("gold", facts.where(open_until("complete")), "loaded", "complete"),
        # A third version: the first then no longer ends right before the active one.
        spans("silver", versions.where((F.col("n") > 2) | texts("dim_customer", versions)), "_first"),
        spans("silver", products.where(texts("dim_product", products)), "run_ts"),
        spans("silver", stores.where(texts("dim_store", stores)), "run_ts", "until"),
    ]
    stacked = found[0]
    for part in found[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy("gate", "begins", "ends").agg(F.count(F.lit(1)).alias("violations"))


@dataclass
class GateOutcomes:
    """The runs up to some day whose bronze gate passed, those that passed every
    gate, and the state of silver (None: never written)."""
    passed: list[dt.datetime]
    published: list[dt.datetime]
    silver: AsOf | None


def gate_outcomes(spark: SparkSession, data_dir: str, schedule: Schedule, upto: dt.datetime) -> GateOutcomes | None:
    """What the gates of all runs up to ``upto`` say, or None if silver began
    with what several runs had piled up in bronze: such a start has no closed form."""
    passed = [ts for ts in bronze_gate_passes(spark, data_dir, schedule) if ts <= upto]
    if not passed:
        return GateOutcomes([], [], None)
    if passed[0] != schedule.run_list[0][0]:
        return None
    silver = AsOf(spark, data_dir, schedule, dict(schedule.run_list)[passed[-1]])
    # At most one row for each pair of runs and gate.
    spans = violation_spans(silver).collect()
    clean = [ts for ts in passed if not any(
        s.begins <= ts.timestamp() and (s.ends is None or ts.timestamp() < s.ends) for s in spans)]
    return GateOutcomes(passed, clean, silver)


@dataclass
class GatedState:
    """The last run that wrote each layer, and the tables that it left (by layer and name)."""
    as_of: dict[str, dt.date | None]
    tables: dict[tuple[str, str], DataFrame]


def gated_state(spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None,
                feeds: tuple[Feed, ...] = FEEDS) -> GatedState:
    """All twelve tables after ``run_date`` (default: the last delivery's date)."""
    first, last = delivery_dates(delivery_files(spark, data_dir, feeds))
    schedule = daily_schedule(spark, data_dir, first, last, feeds=feeds)
    run_ts, day = schedule.run_at(run_date or last)
    outcomes = gate_outcomes(spark, data_dir, schedule, run_ts)
    if outcomes is None:
        return _replayed(spark, data_dir, schedule, day)
    states = {"bronze": AsOf(spark, data_dir, schedule, day), "silver": outcomes.silver, "gold": None}
    if outcomes.published:
        last_shown = outcomes.published[-1]
        states["gold"] = (AsOf(spark, data_dir, schedule, dict(schedule.run_list)[last_shown])
                          if last_shown != outcomes.passed[-1] else outcomes.silver)
    tables = {("bronze", t): states["bronze"].bronze(t) for t in BRONZE_TABLES}
    for layer in ("silver", "gold"):
        rows = states[layer].silver() if states[layer] else {
            t: spark.createDataFrame([], SCHEMAS[layer][t]) for t in SILVER_TABLES}
        tables |= {(layer, t): rows[t] for t in SILVER_TABLES}
    return GatedState({layer: state and state.run_date for layer, state in states.items()}, tables)


def _replayed(spark: SparkSession, data_dir: str, schedule, day: dt.date) -> GatedState:
    load = DailyLoad(spark, data_dir, scratch_dir(spark, "gated"), schedule)
    load.replay(upto=day)
    days = {run_key(ts): d for ts, d in schedule.run_list}
    last = lambda keys: days[max(keys)] if keys else None
    published = load.wh.published_key("gold")
    return GatedState(
        {"bronze": day, "silver": last(load.wh.staged_keys("silver")), "gold": last([published] if published else [])},
        {("bronze", t): load.wh.read("bronze", t) for t in BRONZE_TABLES}
        | {("silver", t): load.wh.read("silver", t) for t in SILVER_TABLES}
        | {("gold", t): load.wh.read_published("gold", t) for t in SILVER_TABLES})


def gated_state_as_of(spark: SparkSession, data_dir: str, run_date: str | None = None,
                      feeds: tuple[Feed, ...] = OUTLET_FEEDS) -> DataFrame:
    """The size of every table after ``run_date`` of the outlets' gated daily
    load, the run that wrote its layer last, and the sum of the facts' amounts."""
    state = gated_state(spark, data_dir, run_date, feeds)
    rows = []
    for (layer, table), df in state.tables.items():
        none = lambda kind: F.lit(None).cast(kind)
        rows.append(df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            (F.count_if(F.col("IsActive") == 1) if table == "dim_customer" else none("long")).alias("active_rows"),
            (F.sum("Amount").cast("decimal(20,2)") if table == "fact_sales" else none("decimal(20,2)")).alias("total_amount"),
        ).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(state.as_of[layer]).cast("date").alias("as_of"),
                 "total_rows", "active_rows", "total_amount"))
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out
