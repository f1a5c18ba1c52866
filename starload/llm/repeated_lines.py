"""Removal of later copies of repeated line runs.

All lines of the corpus, in the order of their documents, form one long
sequence of line ids. Prefix doubling names each run of one line, of two, four
and so on: a run's name follows from the names of its two halves, and equal
runs have equal names. The runs that share a name are an interval of the
corpus's suffix array whose common prefix is at least that long. Runs that occur
once leave, so each round holds only the starts of longer and longer repeats.

A line is deleted if it lies in a run of at least ``min_words`` words that occurs
earlier as a whole. So short lines go only together with what surrounds them in
a longer copy, and a lone "Yes." stays. Such a run need not be followed to its
end: it consists of its *tight* runs, which reach ``min_words`` but would not
without their first or without their last line. A tight run has at most
``min_words`` lines, which ends the doubling, and two runs of a round, laid over
each other, name a tight run of any length up to the next round's.

Only names and places of lines are shuffled. Counts are summed before the
shuffle, and a line that a third of all documents share is a skewed join key, not a list.

Defined results: lines without words don't count, neither in runs nor as text,
and stay where they are; a null text stays null; of equal rows the first stays; an
empty table gives an empty result. The first document is that of the smallest key.
Own columns keep their values, but for ``__n_lines`` and ``__n_removed``; other
names that begin with two underscores are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import WORD, let, written

MIN_WORDS = 8


def _repeats(runs: DataFrame) -> DataFrame:
    """The runs whose name occurs twice, with ``later`` for all but the first."""
    place = F.struct("key", "row", "i")
    shared = (runs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
              .where("n > 1").drop("n"))
    return runs.join(shared, ["a", "b"]).withColumn("later", place != F.col("first")).drop("first")


def _overlaid(runs: DataFrame, others: DataFrame, second_at: Column) -> DataFrame:
    """Each run together with the one of ``others`` that starts at ``second_at`` of its document."""
    second = others.select("row", F.col("i").alias("at"), F.col("a").alias("a2"), F.col("b").alias("b2"))
    return (runs.drop("later").withColumn("at", second_at).join(second, ["row", "at"])
            .withColumns({"a": F.xxhash64("a", "a2"), "b": F.xxhash64("b2", "b")}).drop("at", "a2", "b2"))


def _tight_runs(own: Column, i: Column, min_words: int) -> Column:
    """The lengths of the tight runs that start at line ``i`` of a document's lines."""
    words = lambda first, n: F.aggregate(F.slice(own, first + 1, n), F.lit(0).cast("long"), lambda total, x: total + x["words"])
    many = lambda at: F.coalesce(F.get(own, at)["words"] >= min_words, F.lit(True))
    return F.when(many(i) & many(i + 1), F.array(F.lit(1))).otherwise(F.filter(
        F.sequence(F.lit(1), F.least(F.lit(min_words), F.size(own) - i)), lambda n: (words(i, n) >= min_words) & (
            (words(i, n - 1) < min_words) | (words(i + 1, n - 1) < min_words))))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies cut from ``text``, and ``__n_lines`` and
    ``__n_removed``, lines with words before and those removed."""
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "lines")
    parts = F.filter(F.transform(F.split(text, "\n", -1), lambda x: F.struct(
        F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"),
        F.regexp_count(x, F.lit(WORD)).cast("long").alias("words"))), lambda x: x["words"] > 0)
    named = let(parts, lambda own: F.transform(own, lambda x, i: F.struct(
        x["a"].alias("a"), x["b"].alias("b"), _tight_runs(own, i, min_words).alias("tight"))))
    lines = rows.select(F.col("__row").alias("row"), F.col(key).alias("key"), F.posexplode(named).alias("i", "line"))

    length = 1
    runs = written(_repeats(lines.select("row", "key", "i", "line.*")), "line-runs")
    copies = runs.where(F.col("later") & F.array_contains("tight", 1)).select("row", "i", F.lit(1).alias("n"))
    while length < min_words and not runs.isEmpty():
        tight = runs.withColumn("n", F.explode("tight")).where(F.col("n").between(length + 1, 2 * length)).drop("tight")
        # The length is part of the name: "a b b" and "a b b b" have the same two ends.
        tight = tight.withColumns({"a": F.xxhash64("a", "n"), "b": F.xxhash64("b", "n")})
        second = runs.drop("tight")
        repeated = _repeats(_overlaid(tight, second, F.col("i") + F.col("n") - length))
        copies = copies.unionByName(repeated.where("later").select("row", "i", "n"))
        if 2 * length < min_words:
            runs = written(_repeats(_overlaid(runs, second, F.col("i") + length)), "line-runs")
        length *= 2
    gone = written(copies.select("row", F.explode(F.sequence("i", F.col("i") + F.col("n") - 1)).alias("i"))
                   .groupBy(F.col("row").alias("__row")).agg(F.collect_set("i").alias("__gone")), "lines")

    split = F.split(text, "\n", -1)

    def kept(own: Column) -> Column:
        """The text of the lines that stay; ``__gone`` numbers those with words."""
        numbers = F.filter(F.transform(own, lambda x, j: F.when(x.rlike(WORD), j)), lambda j: j.isNotNull())
        return let(let(numbers, lambda at: F.transform("__gone", lambda i: F.get(at, i))), lambda removed: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), removed), lambda j: F.get(own, j)), "\n"))

    total = F.size(F.filter(split, lambda x: x.rlike(WORD)))
    # The lines to cut grow with the corpus; the plan is the same at every size.
    return (rows.join(gone.hint("merge"), "__row", "left")
            .withColumns({"__n_lines": F.when(F.col(text).isNull(), 0).otherwise(total).cast("long"),
                          "__n_removed": F.coalesce(F.size("__gone"), F.lit(0)).cast("long"),
                          text: F.when(F.col("__gone").isNull(), F.col(text)).otherwise(let(split, kept))})
            .drop("__row", "__gone"))
