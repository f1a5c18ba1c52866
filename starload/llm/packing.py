"""Packing of tokenized documents into training sequences of fixed length.

A document is its tokens and an end token. Only documents longer than a
sequence are cut, into full pieces and a rest. The pieces are dealt at random
into blocks of about ``BLOCK`` pieces, and each block is packed in one task:
best fit gives a first packing, then a local search takes the emptiest
sequence and gives its pieces away, by moving one, by exchanging one for one
smaller, or by exchanging two for one smaller than both together, always into a
fuller sequence, so the sum of squared fills grows with each step, until the
sequence is empty. It ends when no sequence can be saved.

Blocks are a random sample of the lengths each, so packing them apart costs at
most about one sequence per block.

Texts are tokenized by their different words: the tokenizer must treat white
space as a boundary and drop it, as those with word ends do. Each worker keeps the
tokens of the last ``KNOWN_WORDS`` words.

Defined results: a null or empty text is one end token; equal rows are packed
each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import written
from starload.llm.words import ragged, sliced, split_words

BLOCK = 4096
KNOWN_WORDS = 2_000_000


class WordTokens:
    """Token ids of words, looked up by the word's hash."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def of(self, words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        if len(self.hashes) > KNOWN_WORDS:
            self.clear()
        hashes, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            body = words.data.tobytes()
            texts = [body[b:e].decode("utf-8", "replace") for b, e in zip(
                words.begins[first[new]].tolist(), words.ends[first[new]].tolist())]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths = np.array([len(x) for x in found], np.int64)
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
            where = at[new]
            self.hashes = np.insert(self.hashes, where, hashes[new])
            self.starts = np.insert(self.starts, where, starts)
            self.lengths = np.insert(self.lengths, where, lengths)
            at = np.searchsorted(self.hashes, hashes)
        at = at[back]
        return ragged(self.ids, self.starts[at], self.lengths[at]), self.lengths[at]


def pieces(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
           end_id: int = 0) -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each piece.
    ``tokenizer_json`` is the content of a tokenizer's file."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        from tokenizers import Tokenizer

        tokens = WordTokens(Tokenizer.from_str(shared.value))
        for batch in sliced(batches):
            words = split_words(batch.column(1))
            ids, lengths = tokens.of(words)
            ends = np.append(0, np.cumsum(lengths))[words.first]
            row, piece, start, length, crc = [], [], [], [], []
            for i, (b, e) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
                own = np.append(ids[b:e], np.uint32(end_id)).astype("<u4")
                for n, s in enumerate(range(0, len(own), capacity)):
                    part = own[s:s + capacity]
                    row.append(i), piece.append(n), start.append(s), length.append(len(part)), crc.append(crc32(part))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("key", key)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """The bin of each item, largest first into the fullest bin with room, and the room left."""
    bins, free = np.zeros(len(sizes), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit n is set if some bin has room n
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(free)
            free.append(capacity)
        bins[i] = at
        free[at] = room - size
        with_room[free[at]].append(at)
        rooms |= 1 << free[at]
    return bins, free


def packed_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item after the local search, which goes on until no bin
    can be emptied or the free room of all open bins would not hold one more."""
    bins, room = best_fit(sizes, capacity)
    free = np.array(room, np.int64)
    stuck = free == 0
    while free[free < capacity].sum() >= capacity and not (stuck | (free == capacity)).all():
        source = int(np.where(stuck | (free == capacity), -1, free).argmax())
        while free[source] < capacity and _give(source, sizes, bins, free, capacity):
            pass
        if free[source] == capacity:
            stuck = free == 0  # its pieces lie elsewhere now, so others may be emptied after all
        else:
            stuck[source] = True
    return bins


def _give(source: int, sizes: np.ndarray, bins: np.ndarray, free: np.ndarray, capacity: int) -> bool:
    """The step that takes most from ``source``, if any: into another bin goes
    one piece, or one or two in exchange for a smaller one."""
    own = np.flatnonzero(bins == source)
    room = np.where(free == capacity, 0, free)
    room[source] = 0
    for i in own[np.argsort(-sizes[own])].tolist():
        fits = np.flatnonzero(room >= sizes[i])
        if len(fits):
            _move(i, int(fits[room[fits].argmin()]), sizes, bins, free)
            return True
    others = np.flatnonzero(room[bins] > 0)
    if not len(others):
        return False
    # Every size that one or two of the own pieces have together, and pieces that make it up.
    one, two = np.triu_indices(len(own))
    given, at = np.unique(sizes[own[one]] + np.where(one == two, 0, sizes[own[two]]), return_index=True)
    # For each piece elsewhere, the largest of these that takes its place and fits.
    best = np.searchsorted(given, sizes[others] + room[bins[others]], "right") - 1
    gain = np.where(best < 0, 0, given[best] - sizes[others])
    back = int(gain.argmax())
    if gain[back] <= 0:
        return False
    pair, target = at[best[back]], int(bins[others[back]])
    _move(int(others[back]), source, sizes, bins, free)
    for i in {int(own[one[pair]]), int(own[two[pair]])}:
        _move(i, target, sizes, bins, free)
    return True


def _move(item: int, target: int, sizes: np.ndarray, bins: np.ndarray, free: np.ndarray) -> None:
    free[bins[item]] += sizes[item]
    free[target] -= sizes[item]
    bins[item] = target


def packed(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
           end_id: int = 0) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and ``offset``, their place in it."""
    cut = written(pieces(docs, tokenizer_json, key, text, capacity, end_id), "packing")
    blocks = cut.count() // BLOCK + 1

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        bins = packed_bins(block["length"].to_numpy(), capacity)
        out = block.assign(sequence_id=(block["block"].to_numpy() << 32) + bins).sort_values("sequence_id", kind="stable")
        out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
        return out.drop(columns="block")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    place = F.pmod(F.xxhash64(key, "piece", "ids_crc32", F.lit(3)), F.lit(blocks))
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64("ids_crc32"), F.lit(blocks))).otherwise(place)
    return (cut.withColumn("block", spread).groupBy("block")
            .applyInPandas(pack, f"{schema}, sequence_id long, offset long"))
