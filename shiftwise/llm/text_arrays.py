"""Words and word hashes of Arrow text columns, computed with numpy.

A column's bytes are handled as one array, so no Python object is made per
word. Work is cut into slices of whole texts to keep the arrays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
_MULTIPLIER = 0x9E3779B97F4A7C15

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    WORD_BYTES[_low:_high] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Texts(NamedTuple):
    data: np.ndarray  # the UTF-8 bytes of all texts, one after another
    bounds: np.ndarray  # where each text starts, and the end of the last one


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array) -> Texts:
    """The bytes and bounds of a string column; a null counts as an empty text."""
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `most_bytes` of text; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    row = 0
    while row < len(batch):
        done = ends[row - 1] if row else 0
        upto = max(row + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield batch.slice(row, upto - row)
        row = upto


def column_slices(column: pa.Array) -> Iterator[pa.Array]:
    """The same for a column alone."""
    for part in slices(pa.RecordBatch.from_arrays([column], ["text"]), "text"):
        yield part["text"]


def find_words(texts: Texts, kept: np.ndarray) -> Words:
    """Maximal runs of the `kept` bytes; no word crosses from one text to the next."""
    inside = kept[texts.data]
    filled = np.diff(texts.bounds) > 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first, last = texts.bounds[:-1][filled], texts.bounds[1:][filled] - 1
    opens[first] = inside[first]
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


#: Powers are kept for so many places; those further on are products.
BLOCK = 1 << 20


@cache
def _powers(base: int) -> np.ndarray:
    """The first powers of `base`, modulo 2**64."""
    powers = np.full(BLOCK, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers_at(base: int, places: np.ndarray) -> np.ndarray:
    low = _powers(base)
    if not len(places) or places.max() < BLOCK:
        return low[places]
    high = np.array([pow(base, BLOCK * i, 1 << 64) for i in range(int(places.max()) // BLOCK + 1)], np.uint64)
    return low[places % BLOCK] * high[places // BLOCK]


def span_hasher(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives spans of the data 64-bit hashes, from running sums over all of it.

    `values` has a random number for each value that the data can have.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    for start in range(0, len(data), BLOCK):  # a long text needs no more than its sums
        part = values[data[start : start + BLOCK]]
        part *= _powers(_MULTIPLIER)[: len(part)]
        part *= np.uint64(pow(_MULTIPLIER, start, 1 << 64))
        part[0] += sums[start]
        np.cumsum(part, out=sums[start + 1 : start + 1 + len(part)])
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * _powers_at(inverse, starts) + (ends - starts).astype(np.uint64))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each `n` consecutive words, over all texts; callers drop those that cross texts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(_MULTIPLIER) + hashes[i : len(hashes) - n + 1 + i]
    return mixed(out)
