"""Warehouse state after any daily run, derived straight from the delivery history.

Running the daily merges one run after another costs one full merge per run.
Every table here instead has a closed form over all lines loaded up to the
run, computed in one pass with grouped aggregates, windows and joins:

* insert-only bronze tables hold, per key, the lines of the first run that
  delivered it (plus every NULL-key line);
* upsert bronze tables hold, per key, the line of the last run that delivered it;
* a type-1 dimension row takes its values from the latest source row and its
  SK from the run in which the key first reached bronze;
* the type-2 customer history follows from each customer's sequence of
  delivered records, folded by a JVM-side ``aggregate`` over a per-customer
  array bounded by the number of runs;
* NULL-key rows of the dimensions are inserted again by every silver run once
  bronze holds one, with the values of the newest NULL-key record at that run;
* SKs of every table are dense in (run, natural key NULLS LAST) order.

This is the state "as if bronze and silver ran after every run regardless of
gates". The gated daily pipeline (``plans.daily``) produces it run by run, and
the tests check that both agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import OPEN_END_DATE, amount, nulls_last_key, run_timestamp
from starload.operators.dimensions import (
    SILVER_SCHEMAS, build_facts, cleanse_customers, cleanse_products, cleanse_stores, conform,
)
from starload.operators.keys import assign_keys, keys_from_rank, spread_by_bucket, with_rank
from starload.operators.quality import EARLIEST_TXN_DATE
from starload.operators.rows import first_arrivals, latest_per_key, split_null_keys
from starload.sources.deliveries import RUN_HOUR_UTC, Schedule, daily_schedule, lines_loaded
from starload.sources.feeds import BRONZE_SCHEMAS, CUSTOMERS, PRODUCTS, SALES, STORES, Feed, typed
from starload.sources.warehouse import scratch_dir, write_table


#: Which facts of two runs, ``new`` and ``old``, the later run added or changed.
RESTATED = "NOT (new <=> old)"


class AsOf:
    """State of every warehouse table after the run at ``run_ts``.

    The dimensions and facts are written once per instance, as Parquet in the
    session's checkpoint folder. Later jobs read them back instead of running
    the whole derivation again; they know the sizes, so that small dimensions
    are broadcast, and read only the columns they need.
    """

    def __init__(self, spark: SparkSession, data_dir: str, schedule: Schedule | None = None,
                 run_date: dt.date | str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.schedule = schedule or daily_schedule(spark, data_dir)
        self.run_ts, self.run_date = (self.schedule.run_at(run_date) if run_date is not None
                                      else self.schedule.run_list[-1])
        self._kept: dict[str, DataFrame] = {}
        self._folders: dict[str, str] = {}
        self._next: AsOf | None = None

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._kept:
            rows, path = build(), scratch_dir(self.spark, name)
            write_table(rows, path)
            self._kept[name] = self.spark.read.schema(rows.schema).parquet(path)
            self._folders[name] = path
        return self._kept[name]

    def silver_folders(self) -> dict[str, dict]:
        """The silver tables as written here, for a warehouse to commit without copying them."""
        return {t: {"path": self._folders[t], "mode": "full"} for t in self.silver()}

    def at(self, run_date: dt.date | str) -> AsOf:
        return type(self)(self.spark, self.data_dir, self.schedule, run_date)

    def previous(self) -> AsOf | None:
        prev = self.schedule.previous(self.run_ts)
        if prev is None:
            return None
        other = type(self)(self.spark, self.data_dir, self.schedule)
        other.run_ts, other.run_date = prev
        other._next = self
        return other

    # ------------------------------------------------------------ bronze

    def lines(self, feed: Feed) -> DataFrame:
        """Typed lines loaded up to this run, with run_ts and run_date."""
        raw = lines_loaded(self.spark, self.data_dir, feed, self.schedule, upto_ts=self.run_ts)
        return typed(raw, feed, keep=("run_ts", "run_date"))

    def silver_runs(self) -> DataFrame:
        return self.schedule.runs.where(F.col("run_ts") <= F.lit(self.run_ts))

    def _bronze_rows(self, feed: Feed) -> DataFrame:
        lines = self.lines(feed)
        if feed.upsert:
            keyed, nulls = split_null_keys(lines, feed.key)
            latest = latest_per_key(keyed, [feed.key], [F.col("run_ts").desc(), *nulls_last_key(*feed.attributes)])
            rows = latest.unionByName(nulls)
        else:
            rows = first_arrivals(lines, feed.key)
        return rows

    def bronze(self, table: str) -> DataFrame:
        return self._keep(table, lambda: self.bronze_rows(table))

    def bronze_rows(self, table: str) -> DataFrame:
        """The same rows for one use only, such as writing them to a warehouse."""
        feed = {f.table: f for f in (CUSTOMERS, PRODUCTS, STORES, SALES)}[table]
        rows = self._bronze_rows(feed).withColumn("ingested_at", F.col("run_ts"))
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_SCHEMAS[table].fields])

    # ------------------------------------------------------------ helpers

    def _null_key_rows(self, feed: Feed, cleanse) -> DataFrame:
        """One row per silver run once bronze holds a NULL-key line of ``feed``:
        the newest NULL-key record at that run (latest run, then the other
        columns ascending), cleansed. Columns: run_ts, run_date, attributes."""
        nulls = self.lines(feed).where(F.col(feed.key).isNull())
        per_run = latest_per_key(nulls, ["run_ts"], nulls_last_key(*feed.attributes))
        rec = F.struct(*[F.col(c) for c in feed.attributes])
        # Both sides are one row per run: the window runs over the run list, not over data.
        runs = self.silver_runs().join(per_run.select("run_ts", rec.alias("_rec")), "run_ts", "left")
        carried = runs.withColumn(
            "_rec", F.last("_rec", ignorenulls=True).over(
                Window.orderBy("run_ts").rowsBetween(Window.unboundedPreceding, 0)))
        out = carried.where(F.col("_rec").isNotNull()).select(
            "run_ts", "run_date", *[F.col("_rec")[c].alias(c) for c in feed.attributes],
            F.lit(None).cast("int").alias(feed.key))
        return cleanse(out)

    # ------------------------------------------------------------ dimensions

    def dim_store(self) -> DataFrame:
        return self._keep("dim_store", self._dim_store)

    def _dim_store(self) -> DataFrame:
        lines = self.lines(STORES)
        keyed = lines.where(F.col("StoreID").isNotNull())
        latest = latest_per_key(keyed, ["StoreID"], [F.col("run_ts").desc(), *nulls_last_key(*STORES.attributes)])
        first = keyed.groupBy("StoreID").agg(F.min("run_ts").alias("_first"))
        known = cleanse_stores(latest).join(first, "StoreID").select("StoreID", "StoreName", "Region", "_first")
        nulls = self._null_key_rows(STORES, cleanse_stores).select(
            "StoreID", "StoreName", "Region", F.col("run_ts").alias("_first"))
        rows = assign_keys(known.unionByName(nulls), "StoreSK", "StoreID", 1, run_col="_first")
        return conform(rows, "dim_store")

    def dim_product(self) -> DataFrame:
        return self._keep("dim_product", self._dim_product)

    def _dim_product(self) -> DataFrame:
        bronze = first_arrivals(self.lines(PRODUCTS), "ProductID")
        keyed = bronze.where(F.col("ProductID").isNotNull())
        latest = latest_per_key(keyed, ["ProductID"], nulls_last_key(*PRODUCTS.attributes))
        known = cleanse_products(latest).select(
            "ProductID", "ProductName", "Category", "UnitPrice",
            F.lit(self.run_date).alias("EffectiveDate"), F.col("run_ts").alias("_first"))
        nulls = self._null_key_rows(PRODUCTS, cleanse_products).select(
            "ProductID", "ProductName", "Category", "UnitPrice",
            F.col("run_date").alias("EffectiveDate"), F.col("run_ts").alias("_first"))
        rows = assign_keys(known.unionByName(nulls), "ProductSK", "ProductID", 1, run_col="_first")
        return conform(rows, "dim_product")

    def customer_versions(self) -> DataFrame:
        """Versions of non-NULL customers: CustomerID, the cleansed values,
        StartDate, EndDate, IsActive and _first (run_ts that opened it)."""
        keyed = self.lines(CUSTOMERS).where(F.col("CustomerID").isNotNull())
        # One record per customer and delivering run: the line sorting first.
        per_run = latest_per_key(keyed, ["CustomerID", "run_ts"], nulls_last_key(*CUSTOMERS.attributes))
        rec = cleanse_customers(per_run).select(
            "CustomerID",
            F.struct("run_ts", "run_date", "CustomerName", "Email", "City", "Address").alias("r"))
        # An array per customer, one element per delivering run, oldest first.
        history = rec.groupBy("CustomerID").agg(F.array_sort(F.collect_list("r")).alias("h"))

        def step(acc, x):
            moved = (F.coalesce(x["City"] != acc["city"], F.lit(False))
                     | F.coalesce(x["Address"] != acc["address"], F.lit(False)))
            return F.when(moved, F.struct(F.concat(acc["v"], F.array(x)).alias("v"),
                                          x["City"].alias("city"), x["Address"].alias("address"))
                          ).otherwise(acc)

        first = F.col("h")[0]
        init = F.struct(F.array(first).alias("v"), first["City"].alias("city"), first["Address"].alias("address"))
        folded = history.select("CustomerID", F.aggregate(F.slice("h", 2, 1 << 30), init, step)["v"].alias("v"))
        open_end = F.lit(OPEN_END_DATE).cast("date")
        versions = folded.select("CustomerID", F.posexplode("v").alias("i", "x"), F.size("v").alias("n"),
                                 F.col("v").alias("all"))
        return versions.select(
            "CustomerID",
            *[F.col("x")[c].alias(c) for c in ("CustomerName", "Email", "City", "Address")],
            F.col("x")["run_date"].alias("StartDate"),
            F.when(F.col("i") + 1 < F.col("n"), F.date_sub(F.col("all")[F.col("i") + 1]["run_date"], 1))
             .otherwise(open_end).alias("EndDate"),
            F.when(F.col("i") + 1 < F.col("n"), F.lit(0)).otherwise(F.lit(1)).alias("IsActive"),
            F.col("x")["run_ts"].alias("_first"),
        )

    def dim_customer(self) -> DataFrame:
        return self._keep("dim_customer", self._dim_customer)

    def _dim_customer(self) -> DataFrame:
        # Written first, since numbering the versions goes through them twice.
        known = self._keep("customer_versions", self.customer_versions)
        nulls = self._null_key_rows(CUSTOMERS, cleanse_customers).select(
            "CustomerID", "CustomerName", "Email", "City", "Address",
            F.col("run_date").alias("StartDate"), F.lit(OPEN_END_DATE).cast("date").alias("EndDate"),
            F.lit(1).alias("IsActive"), F.col("run_ts").alias("_first"))
        rows = assign_keys(known.unionByName(nulls), "CustomerSK", "CustomerID", 1, run_col="_first")
        return conform(rows, "dim_customer")

    def latest_customer_record(self) -> DataFrame:
        """Each customer's latest bronze record, cleansed (NULL keys one group)."""
        bronze = self.bronze("raw_customers")
        latest = latest_per_key(bronze, ["CustomerID"],
                                [F.col("ingested_at").desc(), *nulls_last_key(*CUSTOMERS.attributes)])
        return cleanse_customers(latest).select("CustomerID", "CustomerName", "Email", "City", "Address")

    # ------------------------------------------------------------ facts

    def latest_sales(self) -> DataFrame:
        return self._ranked_sales().drop("rank")

    def _ranked_sales(self) -> DataFrame:
        """The latest sales, with their rank for SalesSK. A sale never changes
        once loaded, so the run before another one shares its rows."""
        if self._next:
            return self._next._ranked_sales().where(F.col("ingested_at") <= F.lit(self.run_ts))
        return self._keep("latest_sales", self._rank_sales)

    def _rank_sales(self) -> DataFrame:
        """Of each transaction the line that bronze keeps and ``latest_sales``
        picks: from its first run, ties broken by the other columns. Picking
        and ranking share one shuffle of the lines."""
        lines = self.lines(SALES).where(F.col("TransactionID").isNotNull()).withColumnRenamed("run_ts", "ingested_at")
        dealt = spread_by_bucket(lines.drop("run_date"), "TransactionID")
        first = latest_per_key(dealt, ["_bucket", "TransactionID"], [F.col("ingested_at"), *nulls_last_key(*SALES.attributes)])
        return with_rank(first, "TransactionID", "ingested_at")

    def numbered_sales(self) -> DataFrame:
        """The latest sales with the SalesSK of their facts."""
        return keys_from_rank(self._ranked_sales(), "SalesSK", "TransactionID", "ingested_at")

    @property
    def dims(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.dim_customer(), self.dim_product(), self.dim_store()

    def fact_build(self) -> DataFrame:
        return build_facts(self.latest_sales(), *self.dims)

    def fact_sales(self) -> DataFrame:
        return self._keep("fact_sales", self._fact_sales)

    def numbered_facts(self, *keep: str) -> DataFrame:
        """The built facts with SalesSK and, if asked for, columns of their bronze sale."""
        return build_facts(self.numbered_sales(), *self.dims, keep=("SalesSK", *keep))

    def restated_facts(self) -> DataFrame:
        """The facts that this run added or changed: ``new`` as in ``fact_sales``
        after it, ``old`` as after the run before (NULL for an added one).

        Both come from one pass over the sales, which meet dimensions that hold
        the values of both runs side by side."""
        return self._keep("restated_facts", lambda: self._facts_of_both_runs().where(RESTATED))

    def facts_before(self) -> tuple[DataFrame, DataFrame]:
        """``fact_sales`` after the run before this one, and the built facts
        that this run adds to it or changes in it, from the same one pass."""
        both = self._keep("facts_before", lambda: self._facts_of_both_runs().selectExpr("old", f"if({RESTATED}, new, NULL) AS new"))
        return both.where(F.col("old").isNotNull()).select("old.*"), both.where(F.col("new").isNotNull()).select("new.*").drop("SalesSK")

    def _facts_of_both_runs(self) -> DataFrame:
        before = self.previous()
        customers, products, stores = self.dims
        old_customers, old_products, old_stores = before.dims if before else [d.limit(0) for d in self.dims]

        def paired(new: DataFrame, old: DataFrame, key: str, sk: str, *values: str) -> DataFrame:
            both = lambda dim, name: dim.where(F.col(key).isNotNull()).select(key, F.struct(sk, *values).alias(name))
            # Kept, so that its size is known: a small one then spares the sales a shuffle.
            pairs = self._keep(f"both_{sk}", lambda: both(new, "new").join(both(old, "old"), key, "full").sortWithinPartitions(key))
            return pairs.select(key, F.struct("new", "old").alias(sk), *[F.col(f"new.{v}").alias(v) for v in values])

        active = lambda dim: dim.where(F.col("IsActive") == 1)
        built = build_facts(
            self.numbered_sales(), paired(active(customers), active(old_customers), "CustomerID", "CustomerSK").withColumn("IsActive", F.lit(1)),
            paired(products, old_products, "ProductID", "ProductSK", "UnitPrice"),
            paired(stores, old_stores, "StoreID", "StoreSK"), keep=("SalesSK", "ingested_at"))

        def fact(run: str) -> Column:
            values = {sk: F.col(f"{sk}.{run}.{sk}") for sk in ("CustomerSK", "ProductSK", "StoreSK")}
            values["Amount"] = amount("Quantity", f"ProductSK.{run}.UnitPrice")
            return F.struct(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
                              for f in SILVER_SCHEMAS["fact_sales"].fields])

        known = F.col("ingested_at") <= F.lit(before.run_ts) if before else F.lit(False)
        return built.select(fact("new").alias("new"), F.when(known, fact("old")).alias("old"))

    def _fact_sales(self) -> DataFrame:
        return conform(self.numbered_facts(), "fact_sales")

    def fact_readiness(self) -> DataFrame:
        """The built facts with the runs that decide which checks they pass:
        ``loaded`` (their sale's), ``priced`` (from which Amount is above zero)
        and ``complete`` (from which every key is known and TxnDate is due);
        the last two are NULL for facts that never get there."""
        sales = self.latest_sales().withColumnRenamed("ingested_at", "loaded")
        facts = build_facts(sales, *self.dims, keep=("CustomerID", "ProductID", "StoreID", "loaded"))
        for feed in (CUSTOMERS, PRODUCTS, STORES):
            known = self.lines(feed).where(F.col(feed.key).isNotNull()).groupBy(feed.key).agg(F.min("run_ts").alias(feed.name))
            facts = facts.join(known, feed.key, "left")
        facts = facts.withColumn("priced", F.when(F.col("Amount") > 0, F.greatest("loaded", "products")))
        complete = F.greatest("priced", "customers", "stores", run_timestamp(F.col("TxnDate"), RUN_HOUR_UTC))
        sound = (F.col("priced").isNotNull() & F.col("customers").isNotNull() & F.col("stores").isNotNull()
                 & (F.col("TxnDate") >= F.lit(EARLIEST_TXN_DATE)))
        return facts.withColumn("complete", F.when(sound, complete)).drop(
            "CustomerID", "ProductID", "StoreID", "customers", "products", "stores")

    def silver(self) -> dict[str, DataFrame]:
        c, p, s = self.dims
        return {"dim_customer": c, "dim_product": p, "dim_store": s, "fact_sales": self.fact_sales()}


def bronze_gate_passes(spark: SparkSession, data_dir: str, schedule: Schedule) -> list[dt.datetime]:
    """Runs whose bronze gate passes, without running them.

    Bronze never loses rows and stamps every row, so after run r a bronze
    table is non-empty once any line of its feed was loaded, and holds a NULL
    key once any NULL-key line was loaded (such lines are always inserted).
    One grouped aggregate per feed gives both first runs.
    """
    firsts = []
    for feed in (CUSTOMERS, PRODUCTS, STORES, SALES):
        lines = lines_loaded(spark, data_dir, feed, schedule)
        row = lines.agg(F.unix_seconds(F.min("run_ts")).alias("any"),
                        F.unix_seconds(F.min(F.when(F.col(feed.key).isNull(), F.col("run_ts")))).alias("null")
                        ).first()
        firsts.append((row["any"], row["null"]))
    passes = []
    for run_ts, _ in schedule.run_list:
        s = int(run_ts.timestamp())
        filled = all(a is not None and a <= s for a, _ in firsts)
        clean = all(n is None or n > s for _, n in firsts)
        if filled and clean:
            passes.append(run_ts)
    return passes
