"""Near-duplicate documents by order MinHash and banded alignment.

Every text is read as its phrases of ``PHRASE`` words, each labelled with how
often it occurred before in the text. For each of ``SKETCHES`` hash functions
the ``PICKS`` phrases with the smallest values are taken and put back into text
order; their hash is one key of the text. Two texts share such a key only if
they share those phrases in the same order, so the keys follow the similarity
of edited copies, not that of texts with the same phrases elsewhere.

Texts that share a key are candidates, and each candidate pair is verified:
the common phrases are aligned in order, within the band of shifts that the
threshold allows, and must make up ``threshold`` of all phrases of both.
Before whole texts are moved for that, pairs are dropped whose parities of
phrases in ``64 * LANES`` hash buckets show that they differ in too many.

No step lists the pairs of a large group. Equal texts are joined to one first.
Within the texts of one key, all are compared with the densest, the one whose
keys are shared by most texts; around an original with many edited copies that
is the original. Texts of one key that are still apart after this are compared
with each other if they are up to ``SMALL_GROUP``; in larger groups each is
first compared with about ``DRAWN`` texts drawn at random per key, which links
most of a family cheaply.

The texts of large groups that are then still apart are searched without
chance. With all phrases in one order, the rarest first, two texts can only be
alike if the first phrase they share comes early in both: enough phrases must
be left from there on. So texts are joined on their first phrases, and pairs
are dropped by the places of these and by parities. Neither drops a pair that is
alike. Phrases that no other text has come first of all and are not joined, so
a text with enough words of its own beside a common passage takes no part.

A pair at the threshold of 0.8 shares a key with a chance of 0.41 for each of
the 24 functions, so 3 in a million such pairs share none.

Defined results: a text without words, or a null text, is like no other; texts
under five words match only texts of the same words; repeated rows are copies
of each other; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.components import components
from starload.llm.tables import written
from starload.llm.words import mixed, sequences, sliced, split_words

PHRASE = 5
SKETCHES = 24
PICKS = 4
THRESHOLD = 0.8
SMALL_GROUP = 32
DRAWN = 4
LANES = 4
PARITIES = [f"p{i}" for i in range(LANES)]
#: Phrases are counted by this many bits of their hash. With more phrases than
#: buckets fewer of the single ones are known as such, which costs time only.
COUNTED_BITS = 24
_FACTORS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
_SEEDS = mixed(np.arange(101, SKETCHES + 101, dtype=np.uint64))
_ORDER = mixed(np.arange(201, PICKS + 201, dtype=np.uint64)) | np.uint64(1)


def labelled(phrases: np.ndarray) -> np.ndarray:
    """Phrase hashes made distinct by the number of earlier occurrences."""
    order = np.argsort(phrases, kind="stable")
    ordered = phrases[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    if new.all():
        return phrases
    place = np.arange(len(order))
    earlier = place - np.maximum.accumulate(np.where(new, place, 0))
    out = phrases.copy()
    out[order] = np.where(earlier > 0, mixed(ordered + earlier.astype(np.uint64)), ordered)
    return out


def order_keys(phrases: np.ndarray) -> np.ndarray:
    """One key per hash function: the smallest phrases, in text order."""
    keys = []
    step = max(1, (1 << 20) // len(phrases))
    for i in range(0, SKETCHES, step):
        values = (phrases ^ _SEEDS[i:i + step, None]) * _FACTORS[i:i + step, None]
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        picks = min(PICKS, len(phrases))
        least = np.sort(np.argpartition(values, picks - 1, axis=1)[:, :picks], axis=1)
        keys.append((phrases[least] * _ORDER[:picks]).sum(axis=1, dtype=np.uint64))
    return mixed(np.concatenate(keys) ^ _SEEDS)


def parities(phrases: np.ndarray) -> np.ndarray:
    """For each of ``64 * LANES`` hash buckets whether it has an odd number of
    the phrases. Two texts differ in at least as many phrases as bits."""
    buckets = (mixed(phrases.astype(np.uint64)) % np.uint64(64 * LANES)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=64 * LANES) & 1 == 1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words = split_words(batch.column(1))
        phrases = sequences(words.hashes, PHRASE)
        copy, size, body, keys, parity = [], [], [], [], []
        for b, e in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            n = max(0, e - b - PHRASE + 1)
            own = labelled(phrases[b:b + n]) if n else phrases[:0]
            copy.append(blake2b(words.hashes[b:e].tobytes(), digest_size=16).digest() if e > b else None)
            size.append(n)
            body.append(own.astype(np.uint32).tobytes())
            parity.append(parities(own.astype(np.uint32)))
            keys.append(order_keys(own).view(np.int64) if n else [])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(copy, pa.binary()), pa.array(size, pa.int64()), pa.array(body, pa.binary()),
            pa.array(keys, pa.list_(pa.int64())), *map(pa.array, np.array(parity).T.copy())],
            ["row", "copy", "n", "phrases", "keys", *PARITIES])


def aligned(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Share of phrases that two texts have in common and in the same order."""
    total = len(a) + len(b)
    band = max(len(a), len(b)) - threshold / (1 + threshold) * total
    if band < 0:
        return 0.0
    _, i, j = np.intersect1d(a, b, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    j = j[np.abs(i - j) <= band]
    common = len(j)
    if common / (total - common) < threshold:
        return 0.0
    if (np.diff(j) < 0).any():
        tails: list[int] = []  # ends of the best increasing runs so far
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        common = len(tails)
    return common / (total - common)


def _near_enough(a: str, b: str, threshold: float) -> Column:
    """False if the parities of ``a`` and ``b`` show that they are not alike."""
    differing = sum(F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITIES)
    return differing <= (1 - threshold) / (1 + threshold) * (F.col(f"{a}.n") + F.col(f"{b}.n")) + 1e-6


def _verified(pairs: DataFrame, phrases: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) that are alike."""
    def like(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([aligned(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32), threshold) >= threshold
                          for x, y in zip(a, b)], dtype=bool)

    small = F.struct("n", *PARITIES)
    pairs = (pairs.join(phrases.select(F.col("row").alias("b"), small.alias("y")), "b")
             .join(phrases.select(F.col("row").alias("a"), small.alias("x")), "a")
             .where(_near_enough("x", "y", threshold)).select("a", "b"))
    side = phrases.select(F.col("row").alias("a"), F.col("phrases").alias("pa"))
    other = phrases.select(F.col("row").alias("b"), F.col("phrases").alias("pb"))
    # b, the text that many are compared with, is joined last: its partitions
    # then hold whole texts, so adaptive execution sees and splits a hot one.
    return (pairs.join(side, "a").join(other, "b")
            .where(F.pandas_udf(like, "boolean")("pa", "pb")).select("a", "b"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``class_id`` (the smallest key
    of its class) and ``is_kept``, true for one row of each class."""
    numbered = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("t"))
    # The key travels in the row's struct, so that numbers stay as written.
    sketches = written(
        numbered.select(F.struct("row", "key").alias("row"), "t").mapInArrow(
            _sketch, f"row struct<row:long,key:{docs.schema[key].dataType.simpleString()}>, copy binary, n long, "
                     "phrases binary, keys array<long>, " + ", ".join(f"{p} long" for p in PARITIES))
        .select("row.row", "row.key", "copy", "n", "phrases", "keys", *PARITIES), "near-duplicates")
    heads = sketches.where("copy is not null").groupBy("copy").agg(F.min("row").alias("head"))
    rows = written(sketches.select("row", "key", "copy").join(heads, "copy", "left")
                   .select("row", "key", F.coalesce("head", "row").alias("head")), "near-duplicates")

    texts = sketches.join(rows.where("row = head").select("row"), "row", "left_semi")
    keyed = texts.select("row", "n", F.explode("keys").alias("k"))
    shared = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
    live = written(keyed.join(shared, "k"), "near-duplicates")
    density = live.groupBy("row").agg(F.sum("c").alias("density"))
    centre = (live.join(density, "row").groupBy("k")
              .agg(F.max(F.struct("density", (-F.col("row")).alias("r"), "n")).alias("top"))
              .select("k", (-F.col("top.r")).alias("b"), F.col("top.n").alias("bn")))
    near = F.least("n", "bn") >= threshold * F.greatest("n", "bn")
    pairs = (live.join(centre, "k").where(F.col("row") != F.col("b")).where(near)
             .select(F.col("row").alias("a"), "b").distinct())
    # Only texts that share a key are compared. Their number grows with the
    # corpus, so the plan doesn't count on broadcasting them when it is small.
    phrases = written(sketches.select("row", "n", "phrases", *PARITIES).join(live.select("row").distinct().hint("merge"), "row", "left_semi"),
                      "near-duplicates")
    classes = components(written(_verified(pairs, phrases, threshold), "near-duplicates"))

    for apart in (_drawn, _possible):
        more = written(_verified(apart(live, classes, phrases, threshold), phrases, threshold), "near-duplicates")
        if not more.isEmpty():
            classes = components(more.union(classes))
    classed = (rows.join(classes, F.col("head") == F.col("node"), "left")
               .select("row", "key", F.coalesce("smallest", "head").alias("class")))
    names = classed.groupBy("class").agg(F.min(F.struct(F.col("key").isNull(), "key", "row")).alias("first"))
    return classed.join(names, "class").select(
        F.col("key").alias(key), F.col("first.key").alias("class_id"),
        (F.col("row") == F.col("first.row")).alias("is_kept"))


def _apart(live: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``live`` whose key is shared by several classes, with their
    ``class`` and the ``size`` of the key's group."""
    classed = (live.join(classes, F.col("row") == F.col("node"), "left")
               .select("row", "n", "k", F.coalesce("smallest", "row").alias("class")))
    groups = (classed.groupBy("k").agg(F.count(F.lit(1)).alias("size"), F.min("class").alias("low"),
                                       F.max("class").alias("high"))
              .where("low <> high").select("k", "size"))
    return written(classed.join(groups, "k"), "near-duplicates")


def _drawn(live: DataFrame, classes: DataFrame, phrases: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts that share a key but no class yet: all of a small group,
    and in large groups each text with some drawn at random."""
    rows = _apart(live, classes)
    near = (F.least("n", "bn") >= threshold * F.greatest("n", "bn")) & (F.col("class") != F.col("other"))

    def paired(side: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select("k", F.col("row").alias("b"), F.col("n").alias("bn"), F.col("class").alias("other"))
        return side.join(others, "k").where(near).select(F.col("row").alias("a"), "b").distinct()

    large, small = rows.where(F.col("size") > SMALL_GROUP), rows.where(F.col("size") <= SMALL_GROUP)
    drawn = large.where(F.pmod(F.xxhash64("row", "k"), F.col("size")) < DRAWN)
    return paired(large, drawn).union(paired(small, small).where("a < b")).distinct()


def first_phrases(phrases: np.ndarray, single: np.ndarray, counts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest of the distinct ``phrases``, so many that a text with none of them is not alike,
    without those that no other text has; and their places in the order of all phrases of the text.
    ``single`` has a bit for each bucket with one phrase, ``counts`` a number for each 64 buckets."""
    bucket = phrases & np.uint32((1 << COUNTED_BITS) - 1)
    alone = single[bucket >> 6] >> (bucket & 63).astype(np.uint64) & np.uint64(1) == 1
    first = len(phrases) - int(np.ceil(threshold * len(phrases) - 1e-6)) + 1
    order = np.lexsort((phrases, np.where(alone, -1, counts[bucket >> 6])))[:first]
    place = np.flatnonzero(~alone[order])
    return phrases[order[place]], place


def _possible(live: DataFrame, classes: DataFrame, phrases: DataFrame, threshold: float) -> DataFrame:
    """All pairs of texts in large groups that have no common class yet and can be alike."""
    apart = (_apart(live, classes).where(F.col("size") > SMALL_GROUP).select("row", "class").distinct())
    texts = written(phrases.join(apart, "row").select("row", "class", "phrases"), "near-duplicates")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32) & np.uint32((1 << COUNTED_BITS) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in np.unique(found, return_counts=True)], ["bucket", "c"])

    # One row for each 64 buckets, however many texts there are.
    buckets = (texts.select("phrases").mapInArrow(counted, "bucket long, c long").groupBy("bucket").agg(F.sum("c").alias("c"))
               .groupBy(F.shiftright("bucket", 6).alias("word"))
               .agg(F.bit_or(F.expr("if(c = 1, shiftleft(1L, int(bucket & 63)), 0L)")).alias("single"), F.max("c").alias("c")).toPandas())
    word = buckets["word"].to_numpy(np.int64)
    single, counts = np.zeros(1 << COUNTED_BITS - 6, np.uint64), np.zeros(1 << COUNTED_BITS - 6, np.int64)
    single[word] = buckets["single"].to_numpy(np.int64).view(np.uint64)
    counts[word] = buckets["c"].where(buckets["c"] > SMALL_GROUP, 0)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 5 + LANES), np.int64)]
            for row, own, body in zip(*(column.to_pylist() for column in batch.columns)):
                distinct = np.unique(np.frombuffer(body, np.uint32))
                rare, place = first_phrases(distinct, single, counts, threshold)
                out = np.empty((len(rare), 5 + LANES), np.int64)
                out[:, 0], out[:, 1], out[:, 2] = row, own, len(distinct)
                out[:, 3], out[:, 4], out[:, 5:] = place, rare, parities(distinct)
                found.append(out)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T.copy()],
                                             ["row", "class", "n", "place", "k", *PARITIES])

    rare = texts.mapInArrow(first, ", ".join(f"{c} long" for c in ["row", "class", "n", "place", "k", *PARITIES]))
    rare = written(rare, "near-duplicates")
    sizes = rare.groupBy("k", "class").agg(F.count(F.lit(1)).alias("c"))
    groups = (sizes.groupBy("k").agg(F.max(F.struct("c", "class")).alias("top"), F.count(F.lit(1)).alias("classes"))
              .where("classes > 1").select("k", F.col("top.class").alias("top")))
    # Of two classes one is not the largest, so its texts alone look for others.
    side = rare.join(groups, "k").where(F.col("class") != F.col("top")).alias("x")
    other = rare.alias("y")
    total = F.col("x.n") + F.col("y.n")
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    possible = ((F.col("x.k") == F.col("y.k")) & (F.col("x.class") != F.col("y.class"))
                & (left >= threshold / (1 + threshold) * total - 1e-6) & _near_enough("x", "y", threshold))
    return (side.join(other, possible)
            .select(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b")).distinct())


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with all its columns. Rows are told apart
    by their key and text, so repeated keys do no harm."""
    named = docs.withColumn("__name", F.struct(F.col(key), F.md5(F.coalesce(F.col(text), F.lit("")))))
    gone = (near_duplicate_classes(named, "__name", text).where(~F.col("is_kept"))
            .groupBy("__name").agg(F.count(F.lit(1)).alias("__gone")))
    # Of rows that agree in key and text, as many go as classes have dropped.
    copies = Window.partitionBy("__name").orderBy("__name")
    return (named.withColumn("__copy", F.row_number().over(copies)).join(gone, "__name", "left")
            .where(F.col("__copy") > F.coalesce("__gone", F.lit(0))).select(*docs.columns))
