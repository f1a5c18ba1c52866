"""The daily load: bronze ingest, bronze gate, silver build, silver gate, gold
publish, gold gate; stopping at the first failed gate.

Each stage reads the committed state of earlier runs from a :class:`Warehouse`,
writes its tables to new folders and commits them together. A failed gate
ends the run but keeps what was written; Gold becomes visible only when its
own gate passes. :class:`LandingLoad` does the same for CSV deliveries in a
landing folder, after file retention. Rerunning a run recomputes it from earlier commits, so a run
that stopped part-way, or finished, can simply be started again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import nulls_last_key
from starload.operators import quality
from starload.operators.dimensions import (
    SILVER_SCHEMAS, SILVER_TABLES, build_facts, customer_source, fact_merge, latest_sales, product_source,
    scd1_apply, scd2_apply, store_source,
)
from starload.operators.keys import next_keys
from starload.operators.rows import latest_per_key, merge_upsert, new_key_rows, split_null_keys
from starload.plans.asof import AsOf, bronze_gate_passes
from starload.plans.retention_jobs import run_retention
from starload.sources.csv_scan import delivery_names, read_deliveries
from starload.sources.deliveries import FIRST_RUN_DATE, LAST_RUN_DATE, RUN_HOUR_UTC, Schedule, daily_schedule, lines_loaded, split_deliveries
from starload.sources.feeds import BRONZE_SCHEMAS, FEEDS, Feed, typed
from starload.sources.warehouse import Warehouse, run_key, scratch_dir

BRONZE_TABLES = tuple(f.table for f in FEEDS)
SCHEMAS = {"bronze": BRONZE_SCHEMAS, "silver": SILVER_SCHEMAS, "gold": SILVER_SCHEMAS}
REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


@dataclass
class RunResult:
    run_ts: dt.datetime
    run_date: dt.date
    report: list = field(default_factory=list)   # collected gate rows: layer, check, table_name, violations, passed
    stopped_at: str | None = None                # layer whose gate failed, if any
    tasks: list = field(default_factory=list)    # of a landing load: (task, outcome, failed checks)

    @property
    def succeeded(self) -> bool:
        return self.stopped_at is None and {r["layer"] for r in self.report} == {"bronze", "silver", "gold"}


def ingest_feed(target: DataFrame, delivery: DataFrame, feed: Feed, run_ts: dt.datetime) -> tuple[DataFrame, str]:
    """One feed's bronze merge for one run.

    Upsert feeds keep, per repeated key in the delivery, the line sorting
    first by the other columns (NULLs last) and overwrite the target row; NULL
    keys are always inserted. Insert-only feeds add every line whose key is new
    or NULL. Returns (rows, mode): the whole new table, or only the increment.
    """
    stamped = typed(delivery, feed).withColumn("ingested_at", F.lit(run_ts).cast("timestamp"))
    if feed.upsert:
        keyed, nulls = split_null_keys(stamped, feed.key)
        source = latest_per_key(keyed, [feed.key], nulls_last_key(*feed.attributes)).unionByName(nulls)
        return merge_upsert(target, source, feed.key, [*feed.attributes, "ingested_at"]), "full"
    return new_key_rows(target, stamped, feed.key), "increment"


def measures(rules: dict[str, dict[str, Column]]) -> dict[str, list[Column]]:
    """What to count of each table while it is written, so that its gate need not read it for row-level checks."""
    return {table: quality.tally(checks) for table, checks in rules.items()}


class DailyLoad:
    """Runs the daily load against a warehouse folder, for deliveries in
    ``data_dir``. ``first`` and ``last`` are the dates of the first and last
    daily run; any other plan of runs can be given as ``schedule``.

    ``continuity`` is the silver gate's check of customer versions. The default
    compares every expired version with the active one, so a customer who moved
    twice fails it; ``quality.check_scd2_continuity_next`` compares neighbours.
    """

    schemas = SCHEMAS

    def __init__(self, spark: SparkSession, data_dir: str, root: str, schedule: Schedule | None = None,
                 first: dt.date = FIRST_RUN_DATE, last: dt.date = LAST_RUN_DATE,
                 continuity: Callable[[DataFrame], DataFrame] = quality.check_scd2_continuity):
        self.spark = spark
        self.data_dir = data_dir
        self.schedule = schedule or daily_schedule(spark, data_dir, first, last)
        self.wh = Warehouse(spark, root, self.schemas)
        self.continuity = continuity
        self.reports: list[RunResult] = []
        self.split: dict[tuple[str, str], str] | None = None   # during a replay: the folder of each delivery

    # ------------------------------------------------------------ stages

    def delivery(self, feed: Feed, run_ts: dt.datetime) -> DataFrame:
        """The lines of ``feed`` that the run loads."""
        return lines_loaded(self.spark, self.data_dir, feed, self.schedule.without(self.wh.withdrawn_files()),
                            only_ts=run_ts, split=self.split)

    def open_run(self, run_ts: dt.datetime) -> str:
        """The run's key, unless deliveries were withdrawn after it."""
        rkey = run_key(run_ts)
        if rkey <= self.wh.closed_key():
            raise ValueError(f"deliveries were withdrawn after run {rkey}: go on with the next run")
        return rkey

    def bronze_ingest(self, run_ts: dt.datetime) -> None:
        rkey = self.open_run(run_ts)
        written = self.merge_feeds({feed: partial(self.delivery, feed, run_ts) for feed in FEEDS}, run_ts, rkey)
        self.wh.commit("bronze", rkey, written)

    def merge_feeds(self, deliveries: dict[Feed, Callable[[], DataFrame]], run_ts: dt.datetime, rkey: str) -> dict[str, dict]:
        """Merge each feed's delivery into its bronze table and write the results, not yet committed."""
        def merged(feed: Feed) -> DataFrame:
            return ingest_feed(self.wh.read("bronze", feed.table, before=rkey), deliveries[feed](), feed, run_ts)[0]

        return self.wh.write_folders("bronze", rkey, {
            feed.table: (partial(merged, feed), "full" if feed.upsert else "increment") for feed in deliveries},
            measures(quality.bronze_rules()))

    def bronze_tables(self, rkey: str) -> dict[str, DataFrame]:
        return {t: self.wh.read("bronze", t, upto=rkey) for t in BRONZE_TABLES}

    def silver_tables(self, rkey: str, before: bool = False) -> dict[str, DataFrame]:
        return {t: self.wh.read("silver", t, before=rkey) if before else self.wh.read("silver", t, upto=rkey)
                for t in SILVER_TABLES}

    def silver_build(self, run_ts: dt.datetime, run_date: dt.date) -> None:
        """Dimensions first (written, then read back, which fixes their SKs),
        then every fact against the updated dimensions; one commit for all."""
        rkey = run_key(run_ts)
        bronze = self.bronze_tables(rkey)
        prev = self.silver_tables(rkey, before=True)
        start = next_keys({t: (prev[t], sk) for t, sk in (("dim_customer", "CustomerSK"), ("dim_product", "ProductSK"),
                                                          ("dim_store", "StoreSK"), ("fact_sales", "SalesSK"))})
        dims = {
            "dim_customer": (lambda: scd2_apply(prev["dim_customer"], customer_source(bronze["raw_customers"]), run_date,
                                                start["dim_customer"]), "full"),
            "dim_product": (lambda: scd1_apply(prev["dim_product"], product_source(bronze["raw_products"], run_date),
                                               "dim_product", "ProductID", "ProductSK", start["dim_product"]), "full"),
            "dim_store": (lambda: scd1_apply(prev["dim_store"], store_source(bronze["raw_stores"]), "dim_store", "StoreID",
                                             "StoreSK", start["dim_store"]), "full"),
        }
        counts = measures(quality.silver_rules())
        written = self.wh.write_folders("silver", rkey, dims, counts)
        new_dims = {t: self.spark.read.schema(SILVER_SCHEMAS[t]).parquet(w["path"]) for t, w in written.items()}
        built = build_facts(latest_sales(bronze["raw_sales"]), new_dims["dim_customer"], new_dims["dim_product"],
                            new_dims["dim_store"])
        facts = fact_merge(prev["fact_sales"], self.accepted_facts(built, run_ts, run_date), start["fact_sales"])
        written.update(self.wh.write_folders("silver", rkey, {"fact_sales": (facts, "full")}, counts))
        self.wh.commit("silver", rkey, written)

    def accepted_facts(self, built: DataFrame, run_ts: dt.datetime, run_date: dt.date) -> DataFrame:
        """The built facts that enter ``fact_sales``: here all of them."""
        return built

    def gold_stage(self, run_ts: dt.datetime, run_date: dt.date) -> None:
        """Copy the four silver tables to new gold folders (not yet visible)."""
        rkey = run_key(run_ts)
        silver = self.silver_tables(rkey)
        self.wh.stage("gold", rkey, {t: (silver[t], "full") for t in SILVER_TABLES},
                      measures(quality.gold_rules(run_date)))

    def gold_staged(self, rkey: str) -> dict[str, DataFrame]:
        return {t: self.wh.read("gold", t, upto=rkey) for t in SILVER_TABLES}

    def publish(self, run_ts: dt.datetime, run_date: dt.date) -> None:
        """Make the staged gold tables the visible ones."""
        self.wh.publish("gold", run_key(run_ts))

    # ------------------------------------------------------------ gates

    def _gate(self, layer: str, report: DataFrame, run_ts: dt.datetime) -> list[dict]:
        rows = [dict(r.asDict(), layer=layer) for r in report.collect()]
        self.wh.keep_report(layer, run_key(run_ts), rows)
        return rows

    def _measured(self, layer: str, tables: tuple[str, ...], rkey: str) -> dict[str, dict[str, int] | None]:
        return {t: self.wh.measured(layer, t, rkey) for t in tables}

    def bronze_gate(self, run_ts: dt.datetime) -> list[dict]:
        rkey = run_key(run_ts)
        report = quality.bronze_report(self.bronze_tables(rkey), self._measured("bronze", BRONZE_TABLES, rkey))
        return self._gate("bronze", report, run_ts)

    def silver_gate(self, run_ts: dt.datetime) -> list[dict]:
        rkey = run_key(run_ts)
        report = quality.silver_report(self.silver_tables(rkey), self.continuity, self._measured("silver", SILVER_TABLES, rkey))
        return self._gate("silver", report, run_ts)

    def gold_gate(self, run_ts: dt.datetime, run_date: dt.date) -> list[dict]:
        rkey = run_key(run_ts)
        report = quality.gold_report(self.silver_tables(rkey), self.gold_staged(rkey), run_date,
                                     self._measured("gold", ("fact_sales",), rkey))
        return self._gate("gold", report, run_ts)

    # ------------------------------------------------------------ runs

    def run(self, run_ts: dt.datetime, run_date: dt.date, gates: bool = True, gold: bool = True,
            fail: bool = False) -> RunResult:
        """One run: each layer, then its gate; stops at the first failed gate.
        With ``fail`` it then raises :class:`~starload.operators.quality.GateFailed`,
        which names the failed checks; the report is kept either way."""
        result = self._layers(run_ts, run_date, gates, gold)
        self.reports.append(result)
        if fail and result.stopped_at:
            quality.enforce(result.report, result.stopped_at)
        return result

    def _layers(self, run_ts: dt.datetime, run_date: dt.date, gates: bool, gold: bool) -> RunResult:
        result = RunResult(run_ts, run_date)
        self.bronze_ingest(run_ts)
        if gates:
            result.report += self.bronze_gate(run_ts)
            if not all(r["passed"] for r in result.report):
                result.stopped_at = "bronze"
                return result
        self.silver_build(run_ts, run_date)
        if gates:
            rows = self.silver_gate(run_ts)
            result.report += rows
            if not all(r["passed"] for r in rows):
                result.stopped_at = "silver"
                return result
        if gold:
            self.gold_stage(run_ts, run_date)
            if gates:
                rows = self.gold_gate(run_ts, run_date)
                result.report += rows
                if not all(r["passed"] for r in rows):
                    result.stopped_at = "gold"
                    return result
            self.publish(run_ts, run_date)
        return result

    def run_date(self, run_date: dt.date | str, **kw) -> RunResult:
        run_ts, d = self.schedule.run_at(run_date)
        return self.run(run_ts, d, **kw)

    def replay(self, upto: dt.date | str | None = None, start_after: dt.date | str | None = None,
               **kw) -> list[RunResult]:
        """Run every scheduled run in order (after ``start_after``, up to ``upto``)."""
        upto_d = None if upto is None else (upto if isinstance(upto, dt.date) else dt.date.fromisoformat(upto))
        after_d = None if start_after is None else (
            start_after if isinstance(start_after, dt.date) else dt.date.fromisoformat(start_after))
        runs = [(run_ts, d) for run_ts, d in self.schedule.run_list
                if (upto_d is None or d <= upto_d) and (after_d is None or d > after_d)]
        if len(runs) > 1:
            self.split = split_deliveries(self.spark, self.data_dir, self.schedule, {run_ts for run_ts, _ in runs},
                                          scratch_dir(self.spark, "deliveries"))
        try:
            return [self.run(run_ts, d, **kw) for run_ts, d in runs]
        finally:
            self.split = None

    def seed(self, before_date: dt.date) -> bool:
        """Bring the warehouse to the state the gated daily runs before
        ``before_date`` leave, without running them, when that state is plain
        bronze: i.e. when no earlier run passed its bronze gate, so no silver
        or gold was ever built. Returns False (and writes nothing) otherwise;
        the caller then replays the earlier runs.
        """
        earlier = [r for r in self.schedule.run_list if r[1] < before_date]
        if not earlier:
            return True
        if [ts for ts in bronze_gate_passes(self.spark, self.data_dir, self.schedule) if ts <= earlier[-1][0]]:
            return False
        state = AsOf(self.spark, self.data_dir, self.schedule, earlier[-1][1])
        self.wh.stage("bronze", run_key(state.run_ts), {t: (state.bronze(t), "full") for t in BRONZE_TABLES},
                      measures(quality.bronze_rules()))
        return True

    def bring_to(self, before_date: dt.date) -> None:
        """State of the gated daily runs before ``before_date``: seeded when
        possible, replayed otherwise."""
        if not self.seed(before_date):
            self.replay(upto=before_date - dt.timedelta(days=1))

    # ------------------------------------------------------------ outputs

    def kept_reports(self) -> DataFrame:
        """Every gate report kept in the warehouse: run_key plus the report rows."""
        rows = [(rkey, r["layer"], r["check"], r["table_name"], r["violations"], r["passed"])
                for rkey, _, report in self.wh.reports() for r in report]
        return self.spark.createDataFrame(rows, T.StructType([T.StructField("run_key", T.StringType()),
                                                              *REPORT_SCHEMA.fields]))

    def report_frame(self, results: list[RunResult]) -> DataFrame:
        rows = [(r["layer"], r["check"], r["table_name"], r["violations"], r["passed"])
                for res in results for r in res.report]
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)

    def table_sizes(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
        """total_rows per table, and active_rows (IsActive = 1) for dim_customer."""
        parts = []
        for layer in layers:
            names = BRONZE_TABLES if layer == "bronze" else SILVER_TABLES
            for t in names:
                df = self.wh.read_published("gold", t) if layer == "gold" else self.wh.read(layer, t)
                active = (F.sum(F.when(F.col("IsActive") == 1, 1).otherwise(0)).cast("long")
                          if t == "dim_customer" else F.lit(None).cast("long"))
                parts.append(df.agg(F.count(F.lit(1)).alias("total_rows"), active.alias("active_rows"))
                             .select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"),
                                     "total_rows", "active_rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


LANDING_TASKS = ("retention", "bronze", "bronze_gate", "silver", "silver_gate", "gold", "gold_gate")


class LandingLoad(DailyLoad):
    """The daily load of CSV deliveries, straight from the folder they land in.

    Retention comes first: in the landing folder and in ``zones`` it archives
    all but the newest file of each feed. If a folder still holds several, it
    raises ``RetentionFailed`` and nothing is loaded. The run then loads the
    file left of each feed, unless an earlier run has loaded it: bronze commits
    the names of its files together with their rows. A feed without a new file
    loads nothing, and its table stays as it is.

    A failed task ends its run, and the next run goes on from what was written.
    How each task ended is kept in the warehouse (:meth:`task_log`).
    """

    def __init__(self, spark: SparkSession, landing: str, root: str, zones: tuple[str, ...] = (),
                 continuity: Callable[[DataFrame], DataFrame] = quality.check_scd2_continuity):
        landing = landing.rstrip("/") + "/"
        super().__init__(spark, landing, root, Schedule(runs=None, loads=None, run_list=[]), continuity=continuity)
        self.zones = spark.createDataFrame([(z.rstrip("/") + "/",) for z in (landing, *zones)], "zone string")

    def bronze_ingest(self, run_ts: dt.datetime) -> None:
        rkey = self.open_run(run_ts)
        loaded = self.wh.loaded_files(before=rkey) | self.wh.withdrawn_files()
        new = {feed: [n for n in delivery_names(self.data_dir, feed) if n not in loaded] for feed in FEEDS}
        deliveries = {feed: partial(read_deliveries, self.spark, self.data_dir, feed, names=names)
                      for feed, names in new.items() if names}
        if deliveries:
            written = self.merge_feeds(deliveries, run_ts, rkey)
            self.wh.commit("bronze", rkey, {feed.table: written[feed.table] | {"files": names}
                                            for feed, names in new.items() if names})

    def run(self, run_ts: dt.datetime, run_date: dt.date, fail: bool = False) -> RunResult:
        """Every task in order. A task that breaks raises its error; a failed
        gate does so with ``fail``, else the result tells where the run stopped."""
        result = RunResult(run_ts, run_date)
        self.reports.append(result)
        steps = dict(zip(LANDING_TASKS, (
            lambda: run_retention(self.spark, self.zones), lambda: self.bronze_ingest(run_ts), lambda: self.bronze_gate(run_ts),
            lambda: self.silver_build(run_ts, run_date), lambda: self.silver_gate(run_ts),
            lambda: self.gold_stage(run_ts, run_date), lambda: self.gold_gate(run_ts, run_date))))
        error = None
        for task, step in steps.items():
            if error:
                result.tasks.append((task, "skipped", None))
                continue
            layer, gate = task.removesuffix("_gate"), task.endswith("_gate")
            failed = None
            try:
                rows = step()
                if gate:
                    result.report += rows
                    failed = sum(not r["passed"] for r in rows)
                    quality.enforce(rows, layer)
            except Exception as raised:  # kept with the run's tasks, then raised
                raised.add_note(f"task {task} of {run_date}")
                error = raised
                result.stopped_at = layer
            result.tasks.append((task, "failed" if error else "passed", failed))
        if not error:
            self.publish(run_ts, run_date)
        self.wh.keep_tasks(run_key(run_ts), result.tasks)
        if error and (fail or not isinstance(error, quality.GateFailed)):
            raise error
        return result

    def run_date(self, run_date: dt.date | str, **kw) -> RunResult:
        day = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)
        return self.run(dt.datetime.combine(day, dt.time(RUN_HOUR_UTC), tzinfo=dt.timezone.utc), day, **kw)

    def task_log(self) -> DataFrame:
        """How every task of every run ended: run_date, task, outcome and, for a gate that ran, failed_checks."""
        rows = [(dt.datetime.strptime(rkey, "%Y%m%dT%H%M%S").date(), *task) for rkey, tasks in self.wh.tasks().items()
                for task in tasks]
        return self.spark.createDataFrame(rows, "run_date date, task string, outcome string, failed_checks long")
