"""Words and word shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and shingles are named by 64-bit fingerprints,
equal on every executor, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
_POSITION = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """``hashes``, ``starts`` and ``ends`` of all words; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_table(base: int, size: int) -> np.ndarray:
    """The powers of ``base`` from 0 on, ``size`` of them at least, modulo 2 to the 64."""
    if base not in _powers or len(_powers[base]) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text begins; a null is an empty text."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces whose texts fill about ``SLICE_BYTES``, so memory stays bounded."""
    for batch in batches:
        offsets = utf8(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def hashed_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of the bytes of each span, the same wherever the span lies."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power_table(BASE, len(data))[: len(data)], out=sums[1:])
    inverse = power_table(pow(BASE, -1, 1 << 64), len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def positions(size: int, *some: np.ndarray) -> np.ndarray:
    """The different positions below ``size`` among several arrays of them, ascending."""
    held = np.zeros(size + 1, bool)
    for each in some:
        held[each] = True
    return np.flatnonzero(held[:-1])


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of all texts; ``lower`` folds A-Z first."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(hashed_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``width`` words, and where those of each text begin.

    A text with fewer words, but at least one, has its whole sequence as one shingle.
    """
    hashes, first = words.hashes, words.first
    total, counts = len(hashes), np.diff(first)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64) * _POSITION[0]) | np.uint64(1)
    runs = sum(padded[j : j + total] * factors[j] for j in range(width))
    left = np.repeat(first[1:], counts) - np.arange(total)
    short = (counts > 0) & (counts < width)
    heads, sizes = first[:-1][short], counts[short]
    keep = left >= width
    if len(heads):
        keep[heads] = True
        runs[heads] = sum(np.where(j < sizes, padded[heads + j], np.uint64(0)) * factors[j] for j in range(width))
    return mixed(runs[keep]), np.concatenate([[0], np.cumsum(np.where(short, 1, np.maximum(counts - width + 1, 0)))])
