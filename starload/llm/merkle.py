"""A Merkle tree over the rows of a dataset, and proofs for every row.

A row's leaf is the SHA-256 of its fields. Within each group the leaves are
put in order of their key, and every ``FAN`` consecutive nodes become the hash
of their digests, level by level, until one is left: the group's subroot. The
subroots make up the root in the same way. Whoever knows the root can check a
single row with its proof, the digests beside its path, without the other rows.

On each level the rows are nodes, and windows with fixed offsets look at the
neighbours: lags and leads, which end with the run of ``FAN`` nodes, give a
node's siblings, and the first child of each run hashes the parent. A level has
an eighth of the rows of the one below, so all levels together cost little more
than the leaves. Proofs come down the same way, from parent to children.

Defined results: a null field counts as such and differs from an empty one;
rows with a null group form a group of their own, the first; null keys come
first; rows that repeat a key are put in order of their leaves; an empty table
has no rows and no root. Columns of the input other than those asked for don't
take part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.ordering import placed, with_group_values
from starload.llm.tables import written

FAN = 8
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of the fields' values as text, each after its length in bytes; ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``nodes`` (columns ``__group``, ``__at`` within the
    group, ``__size`` of the group and ``__digest``), these included. On the
    last one every group has one node."""
    levels, size = [nodes], nodes.agg(F.max("__size")).first()[0] or 0
    while size > 1:
        below = levels[-1].select("__group", "__at", "__size", "__digest", F.floor(F.col("__at") / FAN).alias("__run"))
        run = Window.partitionBy("__group", "__run").orderBy("__at")
        joined = F.sha2(F.concat_ws("", "__digest", *[F.lead("__digest", n).over(run) for n in range(1, FAN)]), 256)
        parents = below.withColumn("__parent", joined).where(F.col("__at") % FAN == 0).select(
            "__group", F.col("__run").alias("__at"), F.ceil(F.col("__size") / FAN).alias("__size"),
            # A single node is its group's subroot already.
            F.when(F.col("__size") == 1, F.col("__digest")).otherwise(F.col("__parent")).alias("__digest"))
        levels.append(written(parents, "merkle-level"))
        size = -(-size // FAN)
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with ``__path``, each node's siblings from its own
    level up. ``tops`` gives the ``__path`` of each group's last node, and
    values that all nodes below it share."""
    above = tops.withColumn("__run", F.lit(0).cast("long"))
    for depth, nodes in reversed(list(enumerate(levels[:-1]))):
        run = Window.partitionBy("__group", "__run").orderBy("__at")
        siblings = F.struct(
            F.concat_ws("", *[F.lag("__digest", n).over(run) for n in range(FAN - 1, 0, -1)]).alias("before"),
            F.concat_ws("", *[F.lead("__digest", n).over(run) for n in range(1, FAN)]).alias("after"))
        below = nodes.withColumn("__run", F.floor(F.col("__at") / FAN)).withColumn("__siblings", siblings)
        above = below.join(above, ["__group", "__run"]).withColumn("__path", F.when(
            F.col("__size") > 1, F.concat(F.array("__siblings"), F.col("__path"))).otherwise(F.col("__path")))
        above = above.drop("__run", "__siblings")
        if depth:
            above = above.drop("__size", "__digest").withColumnRenamed("__at", "__run")
    return above if len(levels) > 1 else levels[0].join(tops, "__group")


def proofs(rows: DataFrame, key: str, group: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``. The column ``leaf``
    holds each row's digest; keep the other columns few, as they are sorted too."""
    named = rows.withColumn("__group", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    leaves = placed(named, "__group", key, leaf, purpose="merkle-leaves")
    groups = leaves.groupBy("__group").agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__size"))
    leaves = with_group_values(leaves, groups, "__group").withColumns(
        {"__at": F.col("__place") - F.col("__first"), "__digest": F.col(leaf)}).drop("__place", "__part", "__first")
    levels = _levels(leaves)

    subroots = placed(levels[-1].select(F.col("__group").alias("__name"), F.col("__digest").alias("subroot")), "__name")
    count = subroots.count()
    upper = _levels(subroots.select("__name", "subroot", F.lit("").alias("__group"), F.col("__place").alias("__at"),
                                    F.lit(count).cast("long").alias("__size"), F.col("subroot").alias("__digest")))
    root = upper[-1].select("__group", F.col("__digest").alias("root"), F.array().cast(PATH).alias("__path"))
    tops = _with_paths(upper, root).select(F.col("__name").alias("__group"), "subroot", "root", "__path")
    return _with_paths(levels, tops).select(*rows.columns, "subroot", "root", F.col("__path").alias("path"))


def folded_root(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf if isinstance(leaf, Column) else F.col(leaf),
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def checked(rows: DataFrame, key: str, group: str, fields: Sequence[str], current: Mapping[str, str]) -> DataFrame:
    """A manifest of ``fields``, and whether each row still agrees with it.

    ``current`` names, for fields that may have changed since, the columns with
    their present values. Returned per row: the key, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (the digest of its proof), ``folded_root`` (what
    the present row leads to) and ``verified``."""
    leaves = rows.select(key, F.col(group).alias("__by"), leaf_digest(*fields).alias("leaf"),
                         leaf_digest(*[current.get(f, f) for f in fields]).alias("__now"))
    siblings = F.transform("path", lambda step: F.concat(step["before"], step["after"]))
    return proofs(leaves, key, "__by").select(
        key, "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded_root("__now", "path").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
