"""Row selection and merging operators: top-1 per key, upserts, insert-only
merges and first arrivals.

NULL keys never match in a merge (SQL ``=`` semantics). They are split off
before every join on the key: a NULL key would otherwise hash all its rows into
one shuffle partition, and a feed may hold many of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key (NULL keys form one group): the first by ``order``.

    Spark plans the ``row_number() = 1`` filter with a partial group limit, so
    each map task ships at most one row per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def split_null_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    return df.where(f"{key} IS NOT NULL"), df.where(f"{key} IS NULL")


def merge_upsert(target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str]) -> DataFrame:
    """MERGE ... WHEN MATCHED UPDATE ``update_cols`` WHEN NOT MATCHED INSERT.

    ``source`` must hold at most one row per non-NULL key. Matched rows take
    every listed column from the source, NULLs included; the other target
    columns are kept. Unmatched source rows, NULL keys included, are inserted
    (their columns missing from the source are NULL); untouched target rows stay.
    """
    cols = target.columns
    t_keyed, t_null = split_null_keys(target, key)
    s_keyed, s_null = split_null_keys(source, key)
    s_cols = [c for c in cols if c in source.columns]
    t = t_keyed.selectExpr(*[f"{c} AS t_{c}" for c in cols], "true AS _in_t")
    s = s_keyed.selectExpr(*[f"{c} AS s_{c}" for c in s_cols], "true AS _in_s")
    joined = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"), "full_outer")
    out = []
    for c in cols:
        if c == key:
            out.append(f"coalesce(t_{c}, s_{c}) AS {c}")
        elif c in update_cols:
            out.append(f"if(_in_s IS NOT NULL, s_{c}, t_{c}) AS {c}")
        elif c in s_cols:
            # Not updated on a match, but filled in on an insert.
            out.append(f"if(_in_t IS NOT NULL, t_{c}, s_{c}) AS {c}")
        else:
            out.append(f"t_{c} AS {c}")
    inserted_nulls = s_null.selectExpr(*[c if c in s_cols else f"CAST(NULL AS {target.schema[c].dataType.simpleString()}) AS {c}"
                                         for c in cols])
    return joined.selectExpr(*out).unionByName(t_null).unionByName(inserted_nulls)


def new_key_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows an insert-only merge adds: every row whose key the target
    lacks (all repeats of a new key) plus every NULL-key row.

    The target is first reduced to the keys that the source repeats. The source
    is the smaller side by far, so the target's keys are read where they lie
    instead of being shuffled and sorted for every delivery."""
    keyed, nulls = split_null_keys(source, key)
    known = target.select(key).where(F.col(key).isNotNull()).join(keyed.select(key), key, "left_semi")
    return keyed.join(known, key, "left_anti").unionByName(nulls)


def merge_insert_only(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """MERGE ... WHEN NOT MATCHED INSERT: the target plus :func:`new_key_rows`."""
    return target.unionByName(new_key_rows(target, source, key))


def first_arrivals(lines: DataFrame, key: str, run_col: str = "run_ts") -> DataFrame:
    """What an insert-only table holds after loading ``lines`` run by run: for
    each non-NULL key, every line of the first run that delivered it; every
    NULL-key line.

    The first run per key is a grouped minimum (combined map-side), joined back
    on (key, run); a key that dominates the table is split by adaptive skew
    handling instead of landing in one window partition.
    """
    keyed, nulls = split_null_keys(lines, key)
    first = keyed.groupBy(key).agg(F.min(run_col).alias(run_col))
    return keyed.join(first, [key, run_col], "left_semi").select(*lines.columns).unionByName(nulls)
