"""Which delivery file each run loads.

Daily runs happen at 06:00 UTC. A run loads, per feed, only the newest file
whose delivery time lies after the previous run and not after this one; older
files of the same window are superseded and never loaded. A backfill instead
treats every distinct delivery time as a run of its own.

Everything here works on the table of delivery files (one row per file), which
is small next to the lines; it is still a DataFrame so nothing passes through
the driver except the list of run times that drives the daily loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.columns import run_timestamp, utc_instant
from starload.sources.feeds import FEEDS, Feed, read_feed, with_delivery_ts
from starload.sources.warehouse import write_table

FIRST_RUN_DATE = dt.date(2024, 2, 1)
LAST_RUN_DATE = dt.date(2024, 3, 19)
RUN_HOUR_UTC = 6


def delivery_files(spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """One row per delivery file: feed, source_file, delivery_ts, n_lines."""
    parts = [
        read_feed(spark, data_dir, f)
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
        .withColumn("feed", F.lit(f.name))
        for f in feeds
    ]
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    return with_delivery_ts(files).select("feed", "source_file", "delivery_ts", "n_lines")


def delivery_dates(files: DataFrame) -> tuple[dt.date, dt.date]:
    """The dates of the first and the last delivery."""
    row = files.agg(F.min(F.to_date("delivery_ts")).alias("first"), F.max(F.to_date("delivery_ts")).alias("last")).first()
    return row["first"], row["last"]


@dataclass
class Schedule:
    """Runs in order and the file each run loads per feed.

    ``runs``: run_ts (TIMESTAMP, UTC instant), run_date (DATE), one row per run.
    ``loads``: feed, source_file, run_ts, run_date for every loaded file.
    ``run_list``: the same runs as Python values, oldest first.
    """

    runs: DataFrame
    loads: DataFrame
    run_list: list[tuple[dt.datetime, dt.date]]
    files_by_run: dict = None   # (feed, run_ts) -> [source_file, ...]
    feeds: tuple[Feed, ...] = FEEDS   # where the lines of each feed are kept

    def files_for(self, feed: str, run_ts: dt.datetime) -> list[str]:
        return self.files_by_run.get((feed, run_ts), [])

    def without(self, files: Collection[str]) -> Schedule:
        """The same runs, which find none of ``files``."""
        if not files:
            return self
        left = {run: [n for n in names if n not in files] for run, names in self.files_by_run.items()}
        return replace(self, loads=self.loads.where(~F.col("source_file").isin(*files)), files_by_run=left)

    def source(self, feed: Feed) -> Feed:
        return next(f for f in self.feeds if f.name == feed.name)

    def run_at(self, run_date: dt.date | str) -> tuple[dt.datetime, dt.date]:
        """The last run on ``run_date``."""
        d = _as_date(run_date)
        found = [r for r in self.run_list if r[1] == d]
        if not found:
            raise ValueError(f"no run on {d}")
        return found[-1]

    def previous(self, run_ts: dt.datetime) -> tuple[dt.datetime, dt.date] | None:
        earlier = [r for r in self.run_list if r[0] < run_ts]
        return earlier[-1] if earlier else None


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def daily_runs(spark: SparkSession, first: dt.date = FIRST_RUN_DATE, last: dt.date = LAST_RUN_DATE,
               hour: int = RUN_HOUR_UTC) -> DataFrame:
    n_days = (last - first).days + 1
    return (
        spark.range(n_days)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("run_date"))
        .select(run_timestamp(F.col("run_date"), hour).alias("run_ts"), "run_date")
    )


def daily_file_log(files: DataFrame, first: dt.date = FIRST_RUN_DATE, last: dt.date = LAST_RUN_DATE,
                   hour: int = RUN_HOUR_UTC) -> DataFrame:
    """Per delivery file: the run_date whose window holds it, and whether that
    run loads it ('loaded'), a newer file replaced it ('superseded'), it
    arrived after the last run ('pending'), or its name has no readable
    delivery time ('undated')."""
    shift = F.expr(f"INTERVAL '{hour:02d}:00:00.000001' HOUR TO SECOND")
    window_date = F.date_add(F.to_date(F.col("delivery_ts") - shift), 1)
    # A file whose name carries no readable delivery time is never loaded.
    in_window = files.withColumn(
        "window_date", F.when(F.col("delivery_ts").isNotNull(), F.greatest(window_date, F.lit(first))))
    newest = Window.partitionBy("feed", "window_date").orderBy(
        F.col("delivery_ts").desc(), F.col("source_file").desc()
    )
    ranked = in_window.withColumn("_rank", F.row_number().over(newest))
    due = F.col("window_date") <= F.lit(last)
    return ranked.select(
        "feed", "source_file", "delivery_ts",
        F.when(due & (F.col("_rank") == 1), F.col("window_date")).alias("loaded_on"),
        F.when(F.col("window_date").isNull(), "undated").when(~due, "pending")
         .when(F.col("_rank") == 1, "loaded").otherwise("superseded").alias("status"),
        "n_lines",
        "window_date",
    )


LOADS_SCHEMA = "feed string, source_file string, run_ts timestamp, run_date date"


def _fixed_loads(spark: SparkSession, loads: DataFrame, runs: DataFrame,
                 run_list: list[tuple[dt.datetime, dt.date]]) -> Schedule:
    """Collect the (small) table of loaded files once, so later plans read a
    fixed list instead of recomputing it from the feeds, and the Parquet scans
    of a single run can prune on ``source_file``."""
    rows = loads.select("feed", "source_file", F.unix_seconds("run_ts").alias("s"), "run_date").collect()
    fixed = [(r.feed, r.source_file, dt.datetime.fromtimestamp(r.s, dt.timezone.utc), r.run_date) for r in rows]
    by_run: dict = {}
    for feed, name, ts, _ in fixed:
        by_run.setdefault((feed, ts), []).append(name)
    loads_df = spark.createDataFrame(fixed, LOADS_SCHEMA)
    return Schedule(runs, loads_df, run_list, by_run)


_SCHEDULES: dict = {}


def _signature(spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...]) -> tuple:
    """The files behind the feed tables: a schedule stays valid while they do."""
    return tuple(tuple(sorted(read_feed_files(spark, data_dir, f))) for f in feeds)


def read_feed_files(spark: SparkSession, data_dir: str, feed: Feed) -> list[str]:
    return spark.read.parquet(f"{data_dir}/{feed.raw_source}.parquet").inputFiles()


def daily_schedule(spark: SparkSession, data_dir: str, first: dt.date = FIRST_RUN_DATE,
                   last: dt.date = LAST_RUN_DATE, hour: int = RUN_HOUR_UTC,
                   feeds: tuple[Feed, ...] = FEEDS) -> Schedule:
    """The daily schedule, computed once per session and set of feed files."""
    key = (spark.sparkContext.applicationId, data_dir, first, last, hour, feeds, _signature(spark, data_dir, feeds))
    if key not in _SCHEDULES:
        _SCHEDULES[key] = _daily_schedule(spark, data_dir, first, last, hour, feeds)
    return _SCHEDULES[key]


def _daily_schedule(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date, hour: int,
                    feeds: tuple[Feed, ...]) -> Schedule:
    runs = daily_runs(spark, first, last, hour)
    log = daily_file_log(delivery_files(spark, data_dir, feeds), first, last, hour)
    loads = log.where(F.col("status") == "loaded").select(
        "feed", "source_file", run_timestamp(F.col("loaded_on"), hour).alias("run_ts"),
        F.col("loaded_on").alias("run_date"),
    )
    run_list = [
        (dt.datetime.combine(first + dt.timedelta(days=i), dt.time(hour), tzinfo=dt.timezone.utc),
         first + dt.timedelta(days=i))
        for i in range((last - first).days + 1)
    ]
    return replace(_fixed_loads(spark, loads, runs, run_list), feeds=feeds)


def backfill_schedule(spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...] = FEEDS) -> Schedule:
    """Every distinct delivery time is a run; each file is loaded by the run
    at its own delivery time, corrections included."""
    files = delivery_files(spark, data_dir, feeds).where(F.col("delivery_ts").isNotNull())
    loads = files.select(
        "feed", "source_file", utc_instant(F.col("delivery_ts")).alias("run_ts"),
        F.to_date("delivery_ts").alias("run_date"),
    )
    # The run list is one row per delivery time: small, and needed to drive the loop.
    schedule = _fixed_loads(spark, loads, loads, [])
    run_list = sorted({(ts, ts.date()) for (_, ts) in schedule.files_by_run})
    runs = spark.createDataFrame(run_list, "run_ts timestamp, run_date date")
    return Schedule(runs, schedule.loads, run_list, schedule.files_by_run, feeds)


def lines_loaded(spark: SparkSession, data_dir: str, feed: Feed, schedule: Schedule,
                 upto_ts: dt.datetime | None = None, only_ts: dt.datetime | None = None,
                 split: dict[tuple[str, str], str] | None = None) -> DataFrame:
    """Delivered lines of ``feed`` that the schedule loads, with run_ts and
    run_date of the loading run; restricted to runs up to ``upto_ts`` or to
    exactly the run at ``only_ts``, whose lines are read from ``split``, the
    result of :func:`split_deliveries`, if that is given."""
    loads = schedule.loads.where(F.col("feed") == feed.name).drop("feed")
    lines = read_feed(spark, data_dir, schedule.source(feed))
    if only_ts is not None:
        # One run reads only its own delivery: a filter the Parquet scan pushes down.
        names = schedule.files_for(feed.name, only_ts)
        run_date = only_ts.astimezone(dt.timezone.utc).date()
        if split and names:
            lines = spark.read.schema(lines.schema).parquet(*[split[feed.name, name] for name in names])
        return (lines.where(F.col("source_file").isin(names))
                .withColumns({"run_ts": F.lit(only_ts).cast("timestamp"), "run_date": F.lit(run_date)}))
    if upto_ts is not None:
        loads = loads.where(F.col("run_ts") <= F.lit(upto_ts))
    # The schedule's files are a list the driver holds already, one row per
    # delivery; unhinted, Spark would take it for large and shuffle the lines.
    return lines.join(F.broadcast(loads), "source_file")


def split_deliveries(spark: SparkSession, data_dir: str, schedule: Schedule, runs: Collection[dt.datetime],
                     folder: str) -> dict[tuple[str, str], str]:
    """Write the lines that ``runs`` load to a folder for each delivery file and
    return these by feed and file name. Many runs then read the feeds once, not
    once each, and Spark knows the size of a delivery."""
    out = {}
    for feed in FEEDS:
        names = sorted({name for run_ts in runs for name in schedule.files_for(feed.name, run_ts)})
        if names:
            places = spark.createDataFrame(list(zip(names, range(len(names)))), "source_file string, place int")
            lines = read_feed(spark, data_dir, schedule.source(feed)).join(F.broadcast(places), "source_file")
            write_table(lines, f"{folder}/{feed.name}", "place")
            out |= {(feed.name, name): f"{folder}/{feed.name}/place={i}" for i, name in enumerate(names)}
    return out
