"""Versioned Parquet tables for the bronze, silver and gold layers.

Stock Spark cannot MERGE into, or replace in place, a Parquet table that a
plan is reading. Every write therefore goes to a fresh directory, and becomes
visible only through a row appended to a commit log once the directory is
complete. A reader takes, per table, the newest commit at or before a run.

* ``full`` tables (upsert tables, dimensions, facts) commit a whole new copy;
* ``increment`` tables (the insert-only bronze tables) commit only the rows a
  run added, and the table is the union of the newest increment of each run.

A stage commits all its tables with one log row, so a run stopped part-way
leaves nothing half-visible, and a rerun of the same run recomputes from the
commits of earlier runs only: it is idempotent and adds no rows or keys twice.
Gold is staged like the other layers and published by a separate commit once
its gate passes. Old directories are never deleted by this class.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_key", T.StringType()),
    T.StructField("kind", T.StringType()),      # 'stage', 'publish', 'report', 'tasks' or 'withdraw'
    T.StructField("layer", T.StringType()),
    T.StructField("tables", T.StringType()),    # JSON: {table: {"path": ..., "mode": ...}}
])


#: The run key of tables created empty, before every run.
SETUP_KEY = "0"


def run_key(run_ts: dt.datetime) -> str:
    """Sortable name of a run, from its UTC instant."""
    return run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")


@dataclass
class Commit:
    seq: int
    run_key: str
    kind: str
    layer: str
    tables: dict


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    When a local session sets none, a fresh folder is made and registered; on a
    cluster that is an error, since executors don't share local folders.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def write_table(rows: DataFrame, path: str, *folders: str) -> None:
    """Write ``rows`` to a new folder, with a folder for each value of the columns
    ``folders``. Tables are written more often than they are read whole, so they
    get the denser of the common codecs."""
    rows.write.option("compression", "zstd").partitionBy(*folders).parquet(path)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table. The filter tells Spark so, which then leaves out joins with it."""
    return spark.createDataFrame([], schema).where("false")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's files."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Bronze, silver and gold tables under ``root``, plus their commit log."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, dict[str, T.StructType]]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.log_path = f"{self.root}/_commits"
        self._reads: dict[tuple, DataFrame] = {}
        self.commits: list[Commit] = self._read_log()

    # ------------------------------------------------------------ log

    def _read_log(self) -> list[Commit]:
        log = self.spark._jvm.org.apache.hadoop.fs.Path(self.log_path)
        if not log.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(log):
            return []  # a new warehouse
        rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
        commits = [Commit(r.seq, r.run_key, r.kind, r.layer, json.loads(r.tables)) for r in rows]
        return sorted(commits, key=lambda c: c.seq)

    def _append_log(self, commit: Commit) -> None:
        """Add one file with one row. It gets its final name once it is whole;
        until then readers pass over it, as over every name with an underscore."""
        row = json.dumps(asdict(commit) | {"tables": json.dumps(commit.tables)})
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        name = f"{commit.seq:09d}-{uuid.uuid4().hex[:12]}.json"
        part, whole = path(f"{self.log_path}/_{name}"), path(f"{self.log_path}/{name}")
        files = part.getFileSystem(self.spark._jsc.hadoopConfiguration())
        out = files.create(part)
        out.write(bytearray(row + "\n", "utf-8"))
        out.close()
        if not files.rename(part, whole):
            raise OSError(f"cannot write {whole.toString()}")
        self.commits.append(commit)

    def _next_seq(self) -> int:
        return max((c.seq for c in self.commits), default=0) + 1

    # ------------------------------------------------------------ writes

    def stage(self, layer: str, rkey: str, tables: dict[str, tuple[DataFrame, str]],
              measures: Mapping[str, list[Column]] = {}) -> dict[str, str]:
        """Write each table to a new folder and commit them together.

        ``tables`` maps a table name to (rows, mode), mode 'full' or
        'increment'. Returns the written paths.
        """
        written = self.write_folders(layer, rkey, tables, measures)
        self.commit(layer, rkey, written)
        return {t: w["path"] for t, w in written.items()}

    def write_folders(self, layer: str, rkey: str, tables: dict[str, tuple[DataFrame | Callable[[], DataFrame], str]],
                      measures: Mapping[str, list[Column]] = {}) -> dict[str, dict]:
        """Write each table to a new folder. The writes are independent Spark
        jobs, submitted together so they share the cluster. Rows given as a
        function are planned beside each other too.

        ``measures`` names counts to take of a table's rows on their way to the
        files. Spark adds up each written part once, however often its task ran."""
        def write(name: str) -> dict:
            rows, mode = tables[name]
            rows = rows() if callable(rows) else rows
            entry = {"path": f"{self.root}/{layer}/{name}/{rkey}-{uuid.uuid4().hex[:12]}", "mode": mode}
            if name not in measures:
                write_table(rows, entry["path"])
                return entry
            seen = Observation()
            write_table(rows.observe(seen, *measures[name]), entry["path"])
            return entry | {"measured": seen.get}

        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            return dict(zip(tables, pool.map(write, tables)))

    def commit(self, layer: str, rkey: str, written: dict[str, dict], kind: str = "stage") -> None:
        self._append_log(Commit(self._next_seq(), rkey, kind, layer, written))

    def keep_report(self, layer: str, rkey: str, rows: list[dict]) -> None:
        """Keep a gate report (a handful of rows) in the commit log itself."""
        self._append_log(Commit(self._next_seq(), rkey, "report", layer, {"rows": rows}))

    def reports(self, layer: str | None = None) -> list[tuple[str, str, list[dict]]]:
        """Kept gate reports as (run key, layer, rows), oldest first."""
        return [(c.run_key, c.layer, c.tables["rows"]) for c in self.commits
                if c.kind == "report" and (layer is None or c.layer == layer)]

    def keep_tasks(self, rkey: str, tasks: list[tuple[str, str, int | None]]) -> None:
        """Keep how each task of a run ended: (task, outcome, failed checks)."""
        self._append_log(Commit(self._next_seq(), rkey, "tasks", "", {"tasks": tasks}))

    def tasks(self) -> dict[str, list[tuple[str, str, int | None]]]:
        """The tasks of every run by run key; a repeated run counts with its last attempt."""
        return {c.run_key: [tuple(t) for t in c.tables["tasks"]] for c in self.commits if c.kind == "tasks"}

    def loaded_files(self, before: str) -> set[str]:
        """Delivery files whose rows runs before ``before`` have committed."""
        return {name for c in self.commits if c.kind == "stage" and c.run_key < before
                for entry in c.tables.values() for name in entry.get("files", ())}

    def withdraw(self, rkey: str, files: Collection[str]) -> None:
        """Note delivery files that no run may load from now on, as the tables
        of the run ``rkey`` are corrected. Runs up to it can't be repeated."""
        self._append_log(Commit(self._next_seq(), rkey, "withdraw", "bronze", {"files": sorted(files)}))

    def withdrawn_files(self) -> set[str]:
        return {name for c in self.commits if c.kind == "withdraw" for name in c.tables["files"]}

    def closed_key(self) -> str:
        """The last run that a withdrawal has corrected: repeating it, or one
        before it, would start from tables that still hold what was withdrawn."""
        return max((c.run_key for c in self.commits if c.kind == "withdraw"), default="")

    def create_missing(self) -> None:
        """Create every table that has never been written, empty; all others stay as they are."""
        written = {(c.layer, t) for c in self.commits if c.kind == "stage" for t in c.tables}
        for layer, tables in self.schemas.items():
            missing = {t: (self.spark.createDataFrame([], schema), "full") for t, schema in tables.items()
                       if (layer, t) not in written}
            if missing:
                self.stage(layer, SETUP_KEY, missing)

    def publish(self, layer: str, rkey: str) -> None:
        """Make the layer's tables staged at ``rkey`` the published ones."""
        self._append_log(Commit(self._next_seq(), rkey, "publish", layer, {}))

    # ------------------------------------------------------------ reads

    def _entries(self, layer: str, table: str, upto: str | None, before: str | None) -> list[tuple[str, dict]]:
        """Newest committed entry per run key for ``table``, oldest first."""
        newest: dict[str, dict] = {}
        for c in self.commits:
            if c.kind != "stage" or c.layer != layer or table not in c.tables:
                continue
            if upto is not None and c.run_key > upto:
                continue
            if before is not None and c.run_key >= before:
                continue
            newest[c.run_key] = c.tables[table]
        return sorted(newest.items())

    def _parts(self, layer: str, table: str, upto: str | None, before: str | None = None) -> list[dict]:
        """The newest whole copy of the table, plus every increment committed after it."""
        entries = [e for _, e in self._entries(layer, table, upto, before)]
        return entries[max((i for i, e in enumerate(entries) if e["mode"] == "full"), default=0):]

    def read(self, layer: str, table: str, upto: str | None = None, before: str | None = None) -> DataFrame:
        """The table as committed by the newest run at or before ``upto``
        (or strictly before ``before``); empty when nothing is committed."""
        schema = self.schemas[layer][table]
        parts = self._parts(layer, table, upto, before)
        if not parts:
            return no_rows(self.spark, schema)
        paths = tuple(e["path"] for e in parts)
        if (layer, table, paths) not in self._reads:  # committed folders never change, so they are listed once
            self._reads[layer, table, paths] = self.spark.read.schema(schema).parquet(*paths)
        return self._reads[layer, table, paths]

    def measured(self, layer: str, table: str, upto: str) -> dict[str, int] | None:
        """The counts taken while the table was written, as of ``upto``; None if a part of it was not measured."""
        parts = [e.get("measured") for e in self._parts(layer, table, upto)]
        if not parts or not all(parts):
            return None
        return {name: sum(part[name] for part in parts) for name in parts[-1]}

    def published_key(self, layer: str, before: str | None = None) -> str | None:
        keys = [c.run_key for c in self.commits if c.kind == "publish" and c.layer == layer
                and (before is None or c.run_key < before)]
        return max(keys) if keys else None

    def read_published(self, layer: str, table: str, before: str | None = None) -> DataFrame:
        key = self.published_key(layer, before)
        if key is None:
            return no_rows(self.spark, self.schemas[layer][table])
        return self.read(layer, table, upto=key)

    def register(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> None:
        """Expose the current tables by name: a database per layer and a view
        per table over its committed folders (gold: the published copy), so
        that ``spark.table("silver.dim_customer")`` reads the live state. After
        :meth:`create_missing` that holds for every table, loaded or not."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            key = (self.published_key(layer) or SETUP_KEY) if layer == "gold" else None
            for table, schema in self.schemas[layer].items():
                parts = self._parts(layer, table, key)
                if not parts:
                    continue
                cols = ", ".join(f"`{f.name}`" for f in schema.fields)
                body = " UNION ALL ".join(f"SELECT {cols} FROM parquet.`{e['path']}`" for e in parts)
                self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS {body}")

    def staged_keys(self, layer: str) -> list[str]:
        return sorted({c.run_key for c in self.commits if c.kind == "stage" and c.layer == layer})
