"""Mixing sources to target weights by hash thresholds.

Each document gets a 64-bit hash of its key. A source that is to give a share
``f`` of its tokens gives the documents whose hash lies below a threshold; a
source that is to give more than all gives everything whole times over and
repeats the documents below the threshold. The documents of a smaller budget
are thereby always among those of a larger one, and nothing is sorted.

Finding the thresholds: tokens are summed by source and the first ``BITS`` bits
of the hash. The running sum over these buckets names the one in which the
budget ends; only that bucket is summed again by its next bits, and so on until
single documents are told apart. At the end the document on the boundary is
taken if that brings the source nearer to its target.

Targets: the sources weigh ``weights``, repeating, in the order of their names
by code point, null last. They share ``share`` of all tokens; none is asked for
more than ``most`` times its own, and what is over is shared again by weight
until none is above.

Defined results: a null or empty text has size 0 and goes with its hash; rows
with equal keys are taken together; the same table gives the same mix however
it is partitioned; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import WORD, written

BITS = 12
LEVELS = 5  # 5 x 12 bits: of one source, two documents hardly ever share 60 bits


def token_count(text: str = "text") -> Column:
    """Words of a text, null for none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    A source at its limit gets ``most`` times its size and every other one its
    weight times the same level. Sources reach their limit in the order of
    size over weight, so one pass over the sources in that order finds the
    level. The table has one row per source, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1)
    rows = (sizes.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
            .withColumns({
                "budget": share * F.sum("source_size").over(all_rows),
                "given": F.coalesce(F.sum(most * F.col("source_size")).over(by_limit.rowsBetween(
                    Window.unboundedPreceding, -1)), F.lit(0.0)),
                "open": F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
                "place": F.row_number().over(by_limit),
            }))
    # The level if all before this source are at their limits and the rest isn't; the first that fits is right.
    level = (F.col("budget") - F.col("given")) / F.col("open")
    fits = F.min(F.when(level <= F.col("full_at"), F.struct("place", level.alias("level")))).over(all_rows)["level"]
    return (rows.withColumn("level", fits)
            .withColumn("target", F.least(most * F.col("source_size"),
                                          F.coalesce(F.col("level"), F.col("full_at")) * F.col("weight")))
            .select("source", "source_size", "target"))


def _bits(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def _prefix(level: int) -> Column:
    """The bits before those of ``level``."""
    return F.shiftrightunsigned("hash", 64 - BITS * level) if level else F.lit(0).cast("long")


def thresholds(sized: DataFrame, shares: DataFrame) -> DataFrame:
    """Per ``source`` of ``shares``: ``whole``, how often every document is
    taken, and ``below``: documents whose hash without its last bits is smaller
    are taken once more. ``sized`` has ``source``, ``hash`` and ``size``."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = shares.select("source", "source_size", "target", whole.cast("long").alias("whole"),
                          (F.col("target") - whole * F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("prefix"))
    state = written(state, "mix-thresholds")
    for level in range(LEVELS):
        rows = sized.withColumn("at", _prefix(level)).join(
            state.select(F.col("source").alias("s"), "prefix"),
            F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("prefix")))
        sums = rows.groupBy("s", _bits(level).alias("bucket")).agg(F.sum("size").alias("tokens"))
        before = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        running = F.coalesce(F.sum("tokens").over(before), F.lit(0))
        found = (sums.withColumn("before", running)
                 .join(state.select(F.col("source").alias("s2"), "left"), F.col("s").eqNullSafe(F.col("s2")))
                 .where(F.col("before") <= F.col("left"))
                 .groupBy("s").agg(F.max(F.struct("bucket", "before", "tokens")).alias("last")))
        state = written(
            state.join(found, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_size", "target", "whole",
                    (F.col("left") - F.coalesce("last.before", F.lit(0))).alias("left"),
                    (F.shiftleft("prefix", BITS) + F.coalesce("last.bucket", F.lit(0))).alias("prefix"),
                    F.coalesce("last.tokens", F.lit(0)).alias("tokens")), "mix-thresholds")
    nearer = 2 * F.col("left") >= F.col("tokens")
    return state.select("source", "source_size", "target", "whole",
                        (F.col("prefix") + F.when(nearer & (F.col("left") > 0), 1).otherwise(0)).alias("below"))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """``docs`` with ``__size``, ``__source_size``, ``__target`` and
    ``__times``, how often the mix takes each document. ``shares`` are the
    options of :func:`targets`."""
    hashed = F.xxhash64(F.col(key), F.lit(7))
    sized = written(docs.select(F.col(source).alias("source"), hashed.alias("hash"), token_count(text).alias("size")),
                    "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = thresholds(sized, targets(sizes, **shares)).select(
        F.col("source").alias("__source"), F.col("source_size").alias("__source_size"),
        F.col("target").alias("__target"), F.col("whole").alias("__whole"), F.col("below").alias("__below"))
    limits = written(limits, "mix-thresholds")
    extra = F.shiftrightunsigned(hashed, 64 - BITS * LEVELS) < F.col("__below")
    return (docs.withColumn("__size", token_count(text))
            .join(limits, F.col(source).eqNullSafe(F.col("__source")))
            .withColumn("__times", F.col("__whole") + extra.cast("long"))
            .drop("__source", "__whole", "__below"))


def mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """The documents of the mix, with their own columns, repeats as rows."""
    return (mixed(docs, key, text, source, **shares).where("__times > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(*docs.columns))
