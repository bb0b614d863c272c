"""Text columns as byte arrays, and vectorised hashes of their words.

Tasks that work on text get Arrow batches. Their UTF-8 bytes are read in place, so a
word costs a few numpy operations and no Python object. Words of any length and texts
of any length are handled in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = (1 << 20) - 1
_FACTOR = 0x9E3779B97F4A7C15 | 1
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64, len(column) + 1 + column.offset)[column.offset:] \
        if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), rows


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes each; a longer row is a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(stop, rows)
        row = stop


def byte_set(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


SPACES = byte_set(_SPACES)


def lower_case() -> np.ndarray:
    """Table from each byte to itself, but A-Z to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, for blocks of fewer than 2 ** bits bytes."""
    steps = np.full(1 << bits, _FACTOR, np.uint64)
    backs = np.full(1 << bits, pow(_FACTOR, -1, 1 << 64), np.uint64)
    steps[0] = backs[0] = 1
    return np.cumprod(steps), np.cumprod(backs)


class SpanHasher:
    """Hashes of byte spans from one running sum: equal bytes get equal hashes wherever they stand."""

    def __init__(self, fold: np.ndarray | None = None):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
        self.codes = codes if fold is None else codes[fold]

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        powers, inverses = _powers(max(len(data), BLOCK_BYTES).bit_length())
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * powers[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


_LOWERED = SpanHasher(lower_case())


def _cut(data: np.ndarray, offsets: np.ndarray, begin: int, end: int, separators: np.ndarray) -> int:
    """Where a block from ``begin`` may stop without cutting a word."""
    if begin + BLOCK_BYTES >= end:
        return end
    stop = begin + BLOCK_BYTES
    row = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
    if row > begin:
        return row
    row_end = int(offsets[np.searchsorted(offsets, stop, "right")])
    gaps = np.flatnonzero(separators[data[begin:stop]])
    if len(gaps):
        return begin + int(gaps[-1]) + 1
    while stop < row_end:
        gaps = np.flatnonzero(separators[data[stop:min(stop + BLOCK_BYTES, row_end)]])
        if len(gaps):
            return stop + int(gaps[0]) + 1
        stop += BLOCK_BYTES
    return row_end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES,
                hasher: SpanHasher = _LOWERED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and per row the index of its first word (one more at the end)."""
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin, end = int(offsets[0]), int(offsets[-1])
    while begin < end:
        stop = _cut(data, offsets, begin, end, separators)
        block = data[begin:stop]
        starts, ends = word_spans(block, offsets, begin, separators)
        found.append(hasher(block, starts, ends))
        places.append(starts + begin)
        begin = stop
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets)


def word_spans(block: np.ndarray, offsets: np.ndarray, begin: int,
               separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block whose first byte is ``begin``; rows end words too."""
    inside = ~separators[block]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[np.searchsorted(offsets, begin, "right"):np.searchsorted(offsets, begin + len(block))] - begin
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of a text's runs of ``size`` words, sorted; a shorter text is one run, no words none."""
    if not len(words):
        return words
    width = min(size, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(_FACTOR) + words[k:len(words) - width + 1 + k]
    return np.unique(mix(runs + np.uint64(width)))


def word_blocks(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES,
                hasher: SpanHasher = _LOWERED) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes, starts and ends of all words in blocks of bounded size, A-Z lower-cased in the hashes."""
    begin, end = int(offsets[0]), int(offsets[-1])
    while begin < end:
        stop = _cut(data, offsets, begin, end, separators)
        block = data[begin:stop]
        starts, ends = word_spans(block, offsets, begin, separators)
        yield hasher(block, starts, ends), starts + begin, ends + begin
        begin = stop


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text of each span, A-Z lower-cased."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    text = lower_case()[data[places]]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)])
