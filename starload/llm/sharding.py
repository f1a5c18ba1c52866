"""Uniform shuffle into shards of exact size by a communication matrix.

Sending each row to a random shard leaves shards of uneven size. Here the
number of rows that each part of the input sends to each block of the output is
drawn first, from the distribution that a uniform shuffle of all rows would
give (a multivariate hypergeometric one). Each part then permutes its rows
locally and sends them out in those numbers, and each block permutes what it
received. The result is a uniform shuffle, yet no shard is off by a row.

The input's parts are runs of at most ``UNIT`` rows of one written file, known
by file and row number. So the part, its numbers and its permutation don't
depend on how a scan is split or on which executor runs or repeats a task.
The rows of the matrix aren't stored: a task draws that of its part by
halving the range of parts and drawing what goes left and right, with the seed
of that range, so all tasks agree on every number.

Shards are made of blocks of about ``BLOCK`` rows, each permuted in one task.

Defined results: shard sizes differ by one row at most, lower numbers first;
equal rows are dealt one by one; an empty table gives empty shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import written

UNIT = 100_000
BLOCK = 250_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good. numpy's own draw ends at a
    billion items; beyond it the likely range is weighed out."""
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, drawn)) if drawn else 0
    total = good + bad
    mean = drawn * (good / total)
    spread = np.sqrt(mean * (bad / total) * ((total - drawn) / max(total - 1, 1))) + 1
    low, high = max(0, drawn - bad, int(mean - 12 * spread)), min(good, drawn, int(mean + 12 * spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(drawn - k) - np.log(k + 1) - np.log(bad - drawn + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(weight, rng.random() * weight[-1]))


def dealt(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` go to each block, of the places ``room`` left in each."""
    out, rest = np.zeros(len(room), np.int64), int(room.sum())
    for i, places in enumerate(room.tolist()):
        if not rows:
            break
        rest -= places
        out[i] = hypergeometric(rng, places, rest, rows)
        rows -= int(out[i])
    return out


def matrix_row(part: int, sizes_before: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """What part ``part`` sends to each block. ``sizes_before`` are the running
    sums of the parts' sizes, from 0."""
    low, high = 0, len(sizes_before) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = dealt(np.random.default_rng([seed, low, high]), room, int(sizes_before[middle] - sizes_before[low]))
        if part < middle:
            room, high = left, middle
        else:
            room, low = room - left, middle
    return room


def block_sizes(rows: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and size of every block."""
    per_shard = rows // shards + (np.arange(shards) < rows % shards)
    shard, size = [], []
    for i, n in enumerate(per_shard.tolist()):
        blocks = max(1, -(-n // BLOCK))
        shard += [i] * blocks
        size += [n // blocks + (j < n % blocks) for j in range(blocks)]
    return np.array(shard), np.array(size, np.int64)


def sharded(df: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the place in the shard,
    replacing columns of those names. A rerun over the same files with the same
    seed gives every row the same place."""
    spark = df.sparkSession
    rows = written(df.select(F.struct(*df.columns).alias("row")), "shuffle")
    # Written file names hold the number of their part and a random name of the write, which must not decide.
    part = F.regexp_replace("_metadata.file_name", "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    placed = rows.select("row", part.alias("file"), F.col("_metadata.row_index").alias("i"))
    parts = (placed.groupBy("file", F.floor(F.col("i") / UNIT).alias("unit")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy("file", "unit").collect())  # one row for 100,000 rows of the table
    before = np.concatenate([[0], np.cumsum([p.n for p in parts], dtype=np.int64)])
    number = {(p.file, p.unit): k for k, p in enumerate(parts)}
    shard, size = block_sizes(int(before[-1]), shards)
    plan = spark.sparkContext.broadcast((number, before, size))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, sizes_before, room = plan.value
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            index = batch.column(1).to_numpy()
            files = batch.column(0).dictionary_encode()
            of = np.array([numbers[(f, u)] for f, u in zip(
                np.array(files.dictionary.to_pylist(), object)[files.indices.to_numpy()], (index // UNIT).tolist())], np.int64)
            block = np.zeros(len(of), np.int64)
            for part in np.unique(of).tolist():
                if part not in known:
                    known.clear()
                    counts = matrix_row(part, sizes_before, room, seed)
                    known[part] = np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(len(counts)), counts))
                here = of == part
                block[here] = known[part][index[here] % UNIT]
            yield pa.RecordBatch.from_arrays([pa.array(block), *batch.columns], ["block", *batch.schema.names])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.select("file", "i").schema)
    sent = placed.select("file", "i", "row").mapInArrow(
        send, f"block long, {types}, row {rows.schema['row'].dataType.simpleString()}")
    places = np.cumsum(size) - size
    start = places - places[np.searchsorted(shard, shard)]  # the block's first slot in its shard
    blocks = spark.createDataFrame(
        list(zip(range(len(size)), shard.tolist(), start.tolist())), "block long, shard int, start long")
    local = Window.partitionBy("block").orderBy(F.xxhash64("file", "i", F.lit(seed)), "file", "i")
    return (sent.withColumn("rank", F.row_number().over(local) - 1).join(F.broadcast(blocks), "block")
            .select(*[F.col("row")[c].alias(c) for c in df.columns if c.lower() not in ("shard", "slot")],
                    "shard", (F.col("start") + F.col("rank")).alias("slot")))
