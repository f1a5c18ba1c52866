"""Silver and gold jobs: one run's dimension and fact updates, the customer
history and reports over the star after a run.

The state before a run comes from :class:`~starload.plans.asof.AsOf`; the
run's own update uses the per-run operators of the daily load and is written
through a :class:`Warehouse` (one commit) before it is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dimensions import (
    SILVER_SCHEMAS, SILVER_TABLES, changed_customers, fact_merge as merge_facts, product_source,
    scd1_apply, scd2_apply, store_source,
)
from starload.operators.keys import next_key
from starload.operators.quality import side_by_side
from starload.plans.asof import AsOf
from starload.plans.daily import SCHEMAS, DailyLoad
from starload.sources.deliveries import LAST_RUN_DATE
from starload.sources.warehouse import Warehouse, run_key, scratch_dir

DEFAULT_RUN = str(LAST_RUN_DATE)


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SILVER_SCHEMAS[table])


def _before(spark: SparkSession, state: AsOf, table: str) -> DataFrame:
    """``table`` after the run before ``state``'s run (empty before the first run)."""
    prev = state.previous()
    if prev is None:
        return _empty(spark, table)
    return getattr(prev, table)()


def _write_one(spark: SparkSession, state: AsOf, table: str, rows: DataFrame, purpose: str) -> DataFrame:
    wh = Warehouse(spark, scratch_dir(spark, purpose), SCHEMAS)
    wh.stage("silver", run_key(state.run_ts), {table: (rows, "full")})
    return wh.read("silver", table)


# ---------------------------------------------------------------- customers

def latest_customer_record(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Each customer's latest bronze record, cleansed for the dimension."""
    return AsOf(spark, data_dir, run_date=run_date).latest_customer_record()


def customer_change_detect(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Customers whose latest City or Address differs from their active version."""
    state = AsOf(spark, data_dir, run_date=run_date)
    return changed_customers(_before(spark, state, "dim_customer"), state.latest_customer_record())


def scd2_customer_apply(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """One run's type-2 update of dim_customer, written in one commit."""
    state = AsOf(spark, data_dir, run_date=run_date)
    dim = _before(spark, state, "dim_customer")
    updated = scd2_apply(dim, state.latest_customer_record(), state.run_date, next_key(dim, "CustomerSK"))
    return _write_one(spark, state, "dim_customer", updated, "dim_customer")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after every daily run has applied its type-2
    update in date order: each customer's delivered records are folded run by
    run, oldest first (see :meth:`AsOf.customer_versions`)."""
    return AsOf(spark, data_dir).dim_customer()


def customer_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: versions, first start, last change, moves and current SK."""
    dim = AsOf(spark, data_dir).dim_customer().where(F.col("CustomerID").isNotNull())
    return dim.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("StartDate").alias("first_start"),
        F.max("StartDate").alias("last_change"),
        (F.count(F.lit(1)) - 1).alias("n_moves"),
        F.max(F.when(F.col("IsActive") == 1, F.col("CustomerSK"))).alias("active_sk"),
    )


def untracked_customer_changes(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Customers whose latest cleansed name or email differs from the active
    version: changes the type-2 rule does not record until a move."""
    state = AsOf(spark, data_dir, run_date=run_date)
    active = state.dim_customer().where((F.col("IsActive") == 1) & F.col("CustomerID").isNotNull()).select(
        "CustomerID", "CustomerSK", F.col("CustomerName").alias("version_name"),
        F.col("Email").alias("version_email"))
    latest = state.latest_customer_record().where(F.col("CustomerID").isNotNull()).select(
        "CustomerID", F.col("CustomerName").alias("latest_name"), F.col("Email").alias("latest_email"))
    joined = active.join(latest, "CustomerID").withColumns({
        "name_changed": ~F.col("version_name").eqNullSafe(F.col("latest_name")),
        "email_changed": ~F.col("version_email").eqNullSafe(F.col("latest_email")),
    })
    return joined.where(F.col("name_changed") | F.col("email_changed")).select(
        "CustomerID", "CustomerSK", "name_changed", "email_changed", "version_name", "latest_name",
        "version_email", "latest_email")


# ---------------------------------------------------------------- products and stores

def scd1_product_apply(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """One run's type-1 update of dim_product."""
    state = AsOf(spark, data_dir, run_date=run_date)
    dim = _before(spark, state, "dim_product")
    src = product_source(state.bronze("raw_products"), state.run_date)
    updated = scd1_apply(dim, src, "dim_product", "ProductID", "ProductSK", next_key(dim, "ProductSK"))
    return _write_one(spark, state, "dim_product", updated, "dim_product")


def scd1_store_apply(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """One run's type-1 update of dim_store."""
    state = AsOf(spark, data_dir, run_date=run_date)
    dim = _before(spark, state, "dim_store")
    updated = scd1_apply(dim, store_source(state.bronze("raw_stores")), "dim_store", "StoreID", "StoreSK",
                         next_key(dim, "StoreSK"))
    return _write_one(spark, state, "dim_store", updated, "dim_store")


# ---------------------------------------------------------------- facts

def fact_build(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Each latest sale resolved to the current dimension SKs, with amount and date."""
    return AsOf(spark, data_dir, run_date=run_date).fact_build()


def fact_merge(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """fact_sales after the previous run, upserted with this run's built facts."""
    state = AsOf(spark, data_dir, run_date=run_date)
    # Built facts that equal the ones there would change nothing, so they are left out of the merge.
    fact, built = state.facts_before()
    merged = merge_facts(fact, built, next_key(fact, "SalesSK"))
    return _write_one(spark, state, "fact_sales", merged, "fact_sales")


def fact_customer_repoint(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Facts whose CustomerSK changed between the previous run and this one."""
    facts = AsOf(spark, data_dir, run_date=run_date).restated_facts().where(F.col("old").isNotNull())
    return facts.select(F.col("new.TransactionID").alias("TransactionID"), F.col("old.CustomerSK").alias("old_customer_sk"),
                        F.col("new.CustomerSK").alias("new_customer_sk")).where(
        ~F.col("old_customer_sk").eqNullSafe(F.col("new_customer_sk")))


RESTATED = ("CustomerSK", "ProductSK", "StoreSK", "Quantity", "Amount", "TxnDate")


def fact_restatement_diff(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Every fact value a run restated, one row per transaction and column, as text."""
    facts = AsOf(spark, data_dir, run_date=run_date).restated_facts().where(F.col("old").isNotNull())
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"),
                 F.col(f"new.{c}").cast("string").alias("new_value"),
                 (~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))).alias("differs"))
        for c in RESTATED])
    return (facts.select(F.col("new.TransactionID").alias("TransactionID"), F.explode(cells).alias("c"))
            .where(F.col("c.differs"))
            .select("TransactionID", "c.column_name", "c.old_value", "c.new_value"))


def orphan_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts after the last run that no dimension row resolves, per dimension
    and unresolved source id, with the earliest transaction date."""
    state = AsOf(spark, data_dir)
    facts = state.numbered_facts("CustomerID", "ProductID", "StoreID")
    cells = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(src).alias("source_id"), F.col(sk).isNull().alias("orphan"))
        for dim, src, sk in (("customer", "CustomerID", "CustomerSK"), ("product", "ProductID", "ProductSK"),
                             ("store", "StoreID", "StoreSK"))])
    exploded = facts.select("TxnDate", F.explode(cells).alias("c")).where(F.col("c.orphan"))
    return exploded.groupBy(F.col("c.dimension").alias("dimension"), F.col("c.source_id").alias("source_id")).agg(
        F.count(F.lit(1)).alias("n_facts"), F.min("TxnDate").alias("first_txn_date"))


# ---------------------------------------------------------------- layer jobs

def layer_summary(tables: dict[str, DataFrame], active_name: str) -> DataFrame:
    """table_name, total_rows and the active count (NULL except dim_customer,
    and NULL for an empty dim_customer)."""
    parts = []
    for t in SILVER_TABLES:
        active = (F.sum(F.when(F.col("IsActive") == 1, 1).otherwise(0)).cast("long")
                  if t == "dim_customer" else F.lit(None).cast("long"))
        parts.append(tables[t].agg(F.count(F.lit(1)).alias("total_rows"), active.alias(active_name))
                     .select(F.lit(t).alias("table_name"), "total_rows", active_name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_layer_summary(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    return layer_summary(AsOf(spark, data_dir, run_date=run_date).silver(), "active_records")


def silver_build(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN, root: str | None = None) -> DataFrame:
    """Build one run's silver star from bronze: dimensions first, then every
    fact against them; one commit. Returns the silver summary rows."""
    state = AsOf(spark, data_dir, run_date=run_date)
    load = DailyLoad(spark, data_dir, root or scratch_dir(spark, "silver_build"), state.schedule)
    _seed(load, state)
    load.silver_build(state.run_ts, state.run_date)
    return layer_summary(load.silver_tables(run_key(state.run_ts)), "active_records")


def _seed(load: DailyLoad, state: AsOf) -> None:
    """Commit bronze after ``state``'s run and silver after the run before it,
    as the daily load would have left them with every gate ignored."""
    rkey = run_key(state.run_ts)
    load.wh.stage("bronze", rkey, {t: (state.bronze(t), "full") for t in
                                   ("raw_customers", "raw_products", "raw_stores", "raw_sales")})
    prev = state.previous()
    if prev is not None:
        load.wh.commit("silver", run_key(prev.run_ts), prev.silver_folders())


def gold_publish(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN, root: str | None = None) -> DataFrame:
    """Copy the silver star after ``run_date`` to new gold tables, gate them,
    publish them if the gate passes, and report the written gold row counts."""
    state = AsOf(spark, data_dir, run_date=run_date)
    load = DailyLoad(spark, data_dir, root or scratch_dir(spark, "gold_publish"), state.schedule)
    rkey = run_key(state.run_ts)
    load.wh.commit("silver", rkey, state.silver_folders())
    load.gold_stage(state.run_ts, state.run_date)
    report = load.gold_gate(state.run_ts, state.run_date)
    if all(r["passed"] for r in report):
        load.wh.publish("gold", rkey)
    return layer_summary(load.gold_staged(rkey), "active_rows")


def gold_silver_reconcile(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Gold as published after the previous run against silver after this run,
    as multisets of whole rows (NULL equal to NULL)."""
    state = AsOf(spark, data_dir, run_date=run_date)
    prev = state.previous()
    dims = SILVER_TABLES[:3]
    silver = dict(zip(dims, state.dims))
    gold = dict(zip(dims, prev.dims)) if prev is not None else {t: _empty(spark, t) for t in dims}
    # Facts that are the same in both cancel out, so only the others are compared.
    restated = state.restated_facts()
    silver["fact_sales"] = restated.select("new.*")
    gold["fact_sales"] = restated.where(F.col("old").isNotNull()).select("old.*")
    counts = {t: {"only_in_silver": silver[t].exceptAll(gold[t]).agg(F.count(F.lit(1)).alias("rows")),
                  "only_in_gold": gold[t].exceptAll(silver[t]).agg(F.count(F.lit(1)).alias("rows"))}
              for t in SILVER_TABLES}
    return side_by_side(counts, "rows").select(
        "table_name", F.col("only_in_silver_rows").alias("only_in_silver"),
        F.col("only_in_gold_rows").alias("only_in_gold"),
        ((F.col("only_in_silver_rows") == 0) & (F.col("only_in_gold_rows") == 0)).alias("passed"))
