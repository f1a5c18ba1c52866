"""Dense surrogate keys without a single-partition sort.

A global ``row_number()`` pulls every row into one task. Instead the ordering
key is cut into order-preserving buckets (the run, then the natural key divided
by a power of two, NULL keys in a bucket after all others). Bucket sizes are
counted (a grouped count, combined map-side), a running sum over that small
count table gives each bucket its first number, and ``row_number`` inside a
bucket finishes the job. The result equals a global ``row_number`` over
(run, key NULLS LAST).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16
_NULL_BUCKET = (1 << (32 - BUCKET_BITS)) + 1  # after every INT key's bucket


def _bucket(key: Column) -> Column:
    return F.when(key.isNull(), F.lit(_NULL_BUCKET)).otherwise(F.shiftright(key.cast("long"), BUCKET_BITS))


def assign_keys(rows: DataFrame, sk: str, key: str, start: int | Column = 1,
                run_col: str | None = None) -> DataFrame:
    """Add ``sk``: ``start`` + the 0-based rank of each row by
    (``run_col``, ``key`` NULLS LAST). Ties on a non-unique key are broken
    arbitrarily, so callers pass one row per key and run.
    """
    run = F.col(run_col) if run_col else F.lit(0)
    keyed = rows.withColumn("_run", run).withColumn("_bucket", _bucket(F.col(key)))
    counts = keyed.groupBy("_run", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # The count table has one row per (run, bucket): bounded by runs x 2^16, not by rows.
    before = Window.orderBy("_run", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_run", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy("_run", "_bucket").orderBy(F.col(key).asc_nulls_last())
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        keyed.join(offsets, ["_run", "_bucket"])
        .withColumn(sk, (start_col + F.col("_offset") + F.row_number().over(in_bucket) - 1).cast("long"))
        .drop("_run", "_bucket", "_offset")
    )


def with_rank(rows: DataFrame, key: str, run_col: str) -> DataFrame:
    """The first half of :func:`assign_keys`, for rows that are written before
    they get their keys: ``rank``, the place of each row within its run and
    bucket. Rows that :func:`spread_by_bucket` has dealt are not moved again."""
    in_bucket = Window.partitionBy("_bucket", run_col).orderBy(F.col(key).asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(in_bucket)).drop("_bucket")


def spread_by_bucket(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_bucket``, all rows of a bucket in one partition: windows
    over the bucket and any further columns then need no other shuffle."""
    return rows.withColumn("_bucket", _bucket(F.col(key))).repartition("_bucket")


def keys_from_rank(ranked: DataFrame, sk: str, key: str, run_col: str) -> DataFrame:
    """The second half: ``rank`` becomes the same ``sk``, from 1, that :func:`assign_keys` gives."""
    keyed = ranked.withColumn("_bucket", _bucket(F.col(key)))
    counts = keyed.groupBy(run_col, "_bucket").agg(F.max("rank").alias("_n"))
    before = Window.orderBy(run_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(run_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per run and bucket, as in assign_keys; the rows themselves stay where they are.
    return (keyed.join(F.broadcast(offsets), [run_col, "_bucket"])
            .withColumn(sk, (F.col("_offset") + F.col("rank")).cast("long")).drop("_bucket", "_offset", "rank"))


def next_keys(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """:func:`next_key` of several tables ({name: (table, sk column)}) in one job."""
    parts = [df.agg(F.max(sk).cast("long").alias("top")).select(F.lit(name).alias("name"), "top")
             for name, (df, sk) in tables.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    tops = {r["name"]: r["top"] for r in stacked.collect()}
    return {name: 1 if tops.get(name) is None else int(tops[name]) + 1 for name in tables}


def next_key(existing: DataFrame, sk: str) -> int:
    """Largest existing surrogate key + 1 (1 for an empty table)."""
    top = existing.agg(F.max(sk)).first()[0]
    return 1 if top is None else int(top) + 1
