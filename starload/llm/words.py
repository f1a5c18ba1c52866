"""Words and word sequences of whole Arrow batches as 64-bit hashes.

The texts of a batch lie in one buffer, so all of them are split and hashed
together with numpy; no Python object is made for a word. Words are runs of
bytes other than space and ASCII white space, unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Text handled at once by :func:`sliced`; numpy needs some fifteen times as much.
SLICE_BYTES = 4 << 20
LONG_WORD = 128
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
#: An odd multiplier for the position within a word sequence.
STEP = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: ``hashes`` and byte ranges ``begins`` and
    ``ends`` in ``data``; text ``i`` has the words ``first[i]:first[i + 1]``."""
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each (nulls are empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array) -> Words:
    data, at = text_bytes(texts)
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, bool)  # a text begins or ends before this byte
    cut[at] = True
    begins = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    begins = begins[begins < len(data)]
    return Words(_hashed(data, begins, ends), begins, ends, np.searchsorted(begins, at), data)


def _hashed(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = ends - begins
    hashes = mixed(size.astype(np.uint64) + np.uint64(STEP))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    left = np.flatnonzero(size <= LONG_WORD)
    for k in range(0, LONG_WORD, 8):
        left = left[size[left] > k]
        if not len(left):
            break
        part = eight[begins[left] + k] & _MASKS[np.minimum(size[left] - k, 8)]
        hashes[left] = mixed(hashes[left] * np.uint64(3) + part)
    for i in np.flatnonzero(size > LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(data[begins[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each place on. The last ``n - 1``
    places have no such sequence, and callers skip those that cross texts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    done, total, power = 0, None, hashes
    width = 1
    while True:  # sums over 1, 2, 4 ... words, put together by the bits of n
        if n & width:
            part = power[done:] * np.uint64(pow(STEP, done, 1 << 64))
            total = part if total is None else total[:len(part)] + part[:len(total)]
            done += width
        if done == n:
            return mixed(total[:len(hashes) - n + 1])
        power = power[:-width] + power[width:] * np.uint64(pow(STEP, width, 1 << 64))
        width *= 2


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` of each start and length, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def sliced(batches: Iterator[pa.RecordBatch], text: int = -1) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts (column number ``text``) of each part
    have about ``SLICE_BYTES``; a longer text stands alone and whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
