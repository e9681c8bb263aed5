"""Hashing the words of many texts at once with NumPy.

Texts arrive as Arrow string columns whose bytes lie in one buffer, so words are found and hashed by
array operations over that buffer, a few megabytes at a time, without a Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

SLICE_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z; all other characters count as they are
_LETTERS[_SPACES] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null row has no bytes."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def give_back_memory() -> None:
    """Return freed memory to the system at the end of a task: its worker process waits for the next one and keeps it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run of ``values`` from one of ``starts`` up to the next; zeros count for nothing."""
    lengths = np.diff(np.append(starts, len(values)))
    powers = np.full(int(lengths.max()), _MULTIPLIER)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0]))


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]`` one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[bounds[i]:bounds[i + 1]]``, and each text's word range.

    Words are separated by ASCII white space and compared without regard to the case of A-Z.
    """
    bounds = bounds - bounds[0]
    letters = _LETTERS[data]
    inside = letters != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] |= inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return hash_runs(letters, starts), np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``n_words`` words.

    A text of fewer words is one run as a whole; a text without words has none.
    """
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        bounds = offsets[first : last + 1]
        words, ranges = word_hashes(data[bounds[0] : bounds[-1]], bounds)
        runs = words.copy()
        for k in range(1, n_words):
            runs[: len(words) - k] = mix(runs[: len(words) - k] * _MULTIPLIER + words[k:])
        for a, b in zip(ranges[:-1], ranges[1:], strict=True):
            if b - a >= n_words:
                yield np.unique(runs[a : b - n_words + 1])
            elif b > a:
                whole = words[a]
                for word in words[a + 1 : b]:
                    whole = mix(whole[None] * _MULTIPLIER + word)[0]
                yield np.array([whole ^ np.uint64(b - a)])
            else:
                yield np.zeros(0, np.uint64)
