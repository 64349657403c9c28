"""Words, word hashes and shingles of whole texts, computed on Arrow string buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. All functions work on a slice of texts at once
(``slices``), so memory is bounded by one slice or one long text, never by a partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# White space, control characters and ASCII punctuation: what stands between plain words.
MARKS = np.zeros(256, bool)
MARKS[[k for k in range(128) if not chr(k).isalnum()]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(32)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below ``size``."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(size, SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string array; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def give_back() -> None:
    """Returns freed memory to the system.

    Python workers live on between tasks, and what their allocators keep counts against the
    executor while others work.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of texts of at most ``most`` bytes, or of one longer text."""
    data, offsets = buffers(texts)
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end
    if offsets[-1] - offsets[0] >= SLICE_BYTES:
        give_back()


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and per text the index of its first word (one more at the end).

    ``between`` tells which bytes part words.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = between[data]
    inside = ~space[1:-1]
    starts = np.flatnonzero(inside & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (space[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors from which :func:`run_hashes` gets the hash of any run of bytes."""
    powers, inverses = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
    return sums, inverses


def run_hashes(prefixes: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, the same wherever the run stands."""
    sums, inverses = prefixes
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands; A-Z count as a-z if ``fold``."""
    powers, inverses = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and per text the index of its first one.

    A text with fewer words, but at least one, gives its whole word sequence as one run.
    """
    counts = np.diff(firsts)
    long = np.maximum(len(hashes) - size + 1, 0)
    runs = np.zeros(long, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + hashes[k : k + long]
    runs = mix(runs)
    short = np.flatnonzero((counts > 0) & (counts < size))
    numbers = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(numbers)])
    whole = np.repeat(counts >= size, numbers)
    out = np.empty(bounds[-1], np.uint64)
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - firsts[:-1], numbers)
    out[whole] = runs[at[whole]]
    for k in short:
        value = np.uint64(counts[k])
        for h in hashes[firsts[k] : firsts[k + 1]]:
            value = mix(np.array([value], np.uint64) + h)[0]
        out[bounds[k]] = value
    return out, bounds


def distinct_sorted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each group in ascending order, and the new group bounds."""
    groups = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, groups))
    values, groups = values[order], groups[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (groups[1:] != groups[:-1])
    return values[keep], np.searchsorted(groups[keep], np.arange(len(bounds)))
