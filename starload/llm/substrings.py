"""Removal of word passages that repeat anywhere in a corpus.

A window is ``window`` consecutive words of one text. Every word covered by a
window whose words also start anywhere else, in the same text or another, is
removed. Windows are judged on the input, not on what is left.

Method: hashes of whole windows, compared within groups of one phrase.

1. Equal texts count as one text with a number of copies.
2. Each window belongs to the group of one phrase in it, the phrase of
   ``PHRASE`` words with the smallest hash. Equal windows name the same phrase,
   and neighbouring windows mostly share one. Phrases that occur once can't lie
   in a repeat, so their windows end here.
3. Only windows of repeated phrases are shuffled, as runs, by phrase. Within a
   group their hashes are sorted, and those that occur twice are marked. All
   distinct windows of a group are held in memory by one task; for a passage
   that many texts share, these grow with the texts, as the windows across its
   ends differ.
4. The marks go back to their text, which is cut once.

Defined results: a null text has no words; texts shorter than a window keep
all words; of a text with copies and at least ``window`` words nothing is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.words import Words, mixed, ragged, sequences, sliced, split_words

PHRASE = 8
#: A run has fewer windows than this, also in a text that repeats one word.
RUN = 4096
_PLACE = np.uint64((1 << 24) - 1)


def _phrase_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that name the same phrase: text number, first word
    (within the batch), number of windows, hash of the phrase, and how many
    occurrences of it the run names."""
    phrases = sequences(words.hashes, PHRASE)
    n = np.diff(words.first)
    text = np.repeat(np.arange(len(n)), n)
    place = (np.arange(len(words.hashes)) - words.first[text]).astype(np.uint64)
    # Ties go to the leftmost phrase: the place stands in the low bits.
    least = (phrases & ~_PLACE) | (place[:len(phrases)] & _PLACE)
    width, reach = 1, window - PHRASE + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    windows = np.flatnonzero(place[:len(least)].astype(np.int64) + window <= n[text[:len(least)]])
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    named = (least[windows] & _PLACE).astype(np.int64)
    # The phrase lies at most ``reach`` words on; its low bits tell how far.
    ahead = (named - (place[windows] & _PLACE).astype(np.int64)) % (1 << 24)
    at = windows + ahead
    named = phrases[at]
    new = np.ones(len(windows), bool)
    new[1:] = (named[1:] != named[:-1]) | (text[windows[1:]] != text[windows[:-1]])
    new |= place[windows] % RUN == 0
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(windows)))
    times = np.add.reduceat(new | (at != np.append(-1, at[:-1])), start, dtype=np.int64)
    return text[windows[start]], windows[start], length, named[start], times


def _find_phrases(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2):
            words = split_words(batch.column(2))
            text, begin, length, phrase, times = _phrase_runs(words, window)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text)), pa.array(phrase.view(np.int64)),
                pa.array((begin - words.first[text]) * (2 * RUN) + length), pa.array(times)],
                ["digest", "phrase", "run", "times"])
    return run


def _list_windows(window: int):
    """The hashes of all windows in the runs of repeated phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 3):
            words = split_words(batch.column(3))
            hashes, phrases = sequences(words.hashes, window), sequences(words.hashes, PHRASE)
            runs = batch.column(1)
            text = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            packed = runs.flatten().to_numpy(zero_copy_only=False)
            begin, length = packed // (2 * RUN), packed % (2 * RUN)
            at = begin + words.first[text]
            # A run's last window begins at or before its phrase, its first window reaches the phrase's end.
            phrase = _phrase_of(phrases, words, text, at, length, window)
            sizes = np.concatenate([[0], np.cumsum(length * 8)]).astype(np.int32)
            body = ragged(hashes, at, length)
            yield pa.RecordBatch.from_arrays([
                pa.array(phrase.view(np.int64)), batch.column(0).take(pa.array(text)), pa.array(begin),
                pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(sizes), pa.py_buffer(body)])],
                ["phrase", "digest", "start", "windows"])
    return run


def _phrase_of(phrases, words, text, at, length, window) -> np.ndarray:
    """The phrase with the smallest hash in the first window of each run."""
    reach = window - PHRASE + 1
    places = at[:, None] + np.arange(reach)
    if not len(places):
        return np.zeros(0, np.uint64)
    values = phrases[places]
    return values[np.arange(len(at)), (values & ~_PLACE).argmin(axis=1)]


def _mark_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by phrase, the windows whose sequence occurs twice.

    Of the phrase at the end of a batch one window of each sequence is carried
    into the next batch, with a note whether it is marked already.
    """
    kept = None  # digest, place, hash, marked: of the last phrase
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        phrase = batch.column(0).to_numpy()
        _, offsets, data = batch.column(3).buffers()
        at = np.frombuffer(offsets, np.int32)[batch.column(3).offset:][:batch.num_rows + 1]
        hashes = np.frombuffer(data, np.uint64, count=int(at[-1]) // 8)[at[0] // 8:]
        length = np.diff(at) // 8
        row = np.repeat(np.arange(batch.num_rows), length)
        within = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        place = batch.column(2).to_numpy()[row] + within
        digest = batch.column(1).take(pa.array(row)).cast(pa.binary())
        marked = np.zeros(len(row), bool)
        of = phrase[row]
        if kept is not None and phrase[0] == last:
            digest = pa.concat_arrays([kept[0], digest])
            place, hashes, marked = (np.concatenate(x) for x in zip(kept[1:], (place, hashes, marked)))
            of = np.concatenate([np.full(len(kept[1]), last), of])
        key = mixed(hashes ^ of.view(np.uint64))  # both hashes must agree
        order = np.argsort(key, kind="stable")
        same = (key[order][1:] == key[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
        shared = np.zeros(len(order), bool)
        shared[order[1:]] = same
        shared[order[:-1]] |= same
        new = np.flatnonzero(shared & ~marked)
        yield pa.RecordBatch.from_arrays([digest.take(pa.array(new)), pa.array(place[new])], ["digest", "place"])
        first = np.ones(len(order), bool)
        first[order[1:]] = ~same
        last = phrase[-1]
        hold = np.flatnonzero(first & (of == last))
        kept = (digest.take(pa.array(hold)), place[hold], hashes[hold], (marked | shared)[hold])


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 3):
            words = split_words(batch.column(3))
            n = np.diff(words.first)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            places = batch.column(1)
            text = np.repeat(np.arange(batch.num_rows), np.nan_to_num(
                places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64))
            starts = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + words.first[text]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            covered = np.cumsum(change[:-1]) > 0
            whole = (batch.column(2).to_numpy() > 1) & (n >= window)
            covered |= np.repeat(whole, n)
            removed = np.add.reduceat(np.append(covered, 0), words.first[:-1]) * (n > 0)
            body = words.data.tobytes()
            kept = []
            for i in range(batch.num_rows):
                own = np.flatnonzero(~covered[words.first[i]:words.first[i + 1]]) + words.first[i]
                kept.append(b" ".join([body[b:e] for b, e in zip(words.begins[own].tolist(), words.ends[own].tolist())]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n), pa.array(removed.astype(np.int64)),
                pa.array([x.decode("utf-8", "replace") for x in kept]),
                pa.array([sha256(x).hexdigest() for x in kept])],
                ["digest", "n_words", "n_removed", "kept_text", "kept_sha256"])
    return run


def without_repeats(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """One row per different text: ``digest`` (MD5 of the text, null as
    empty), ``n_words``, ``n_removed``, ``kept_text`` (the kept words joined by
    spaces) and ``kept_sha256``. Join it with :func:`digest` of any table."""
    texts = (docs.select(digest(text).alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .where("digest is not null")
             .groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.first("text").alias("text")))
    # All three passes over the texts ask for the same columns, so the texts are shuffled once.
    runs = texts.select("digest", "copies", "text").mapInArrow(
        _find_phrases(window), "digest binary, phrase long, run long, times long")
    repeated = runs.groupBy("phrase").agg(F.sum("times").alias("n")).where("n > 1").select("phrase")
    of_text = runs.join(repeated, "phrase").groupBy("digest").agg(F.collect_list("run").alias("runs"))
    windows = (texts.join(of_text, "digest").select("digest", "runs", "copies", "text")
               .mapInArrow(_list_windows(window), "phrase long, digest binary, start long, windows binary"))
    marks = (windows.repartition("phrase").sortWithinPartitions("phrase")
             .mapInArrow(_mark_shared, "digest binary, place long")
             .groupBy("digest").agg(F.collect_list("place").alias("places")))
    return (texts.join(marks, "digest", "left").select("digest", "places", "copies", "text")
            .mapInArrow(_cut(window), "digest binary, n_words long, n_removed long, kept_text string, kept_sha256 string"))


def digest(text: str):
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
