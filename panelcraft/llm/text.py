"""Vectorised word and shingle hashing of Arrow text columns.

Texts are handled as one byte buffer with row bounds, so the cost per word is
a few numpy operations and no Python string is made.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_GAPS = [0x20, *range(0x09, 0x0E)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_IS_GAP = np.isin(np.arange(256), _GAPS)
LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LETTERS[65:91] = LETTERS[97:123]
LETTERS[_IS_GAP] = 0
_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``size`` powers of the hash base and of its inverse modulo 2**64."""
    if size <= CHUNK_BYTES + 1:
        return tuple(x[:size] for x in _chunk_powers())
    return _new_powers(size)


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[:1] = 1
        out.append(np.cumprod(steps))
    return tuple(out)


@lru_cache(1)
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(CHUNK_BYTES + 1)


def release_memory() -> None:
    """Return freed memory to the system, as worker processes live on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # in glibc only
    if trim:
        trim(0)


_MODEL: dict[tuple, object] = {}


def one_model(build: Callable) -> Callable:
    """Keep the last result of ``build`` and drop that of any other function
    decorated so: a worker process that serves many stages holds one model."""

    @wraps(build)
    def get(*args):
        key = (build.__module__, build.__qualname__, args)
        if key not in _MODEL:
            _MODEL.clear()
            release_memory()
            _MODEL[key] = build(*args)
        return _MODEL[key]

    return get


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row bounds; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_chunks(bounds: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``most`` bytes; a longer row makes a run of its own."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield row, min(stop, rows)
        row = stop


def word_hashes(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray | None = None, alone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each row and the index of each row's first word.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    ``letters`` may give each byte another number, 0 to pass over it, and
    ``alone`` tells the bytes that begin a new word wherever they stand.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    gap = _IS_GAP[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = ~gap[heads]
    if alone is not None:
        begins |= alone[data]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    up, down = _powers(len(data))
    sums = np.add.reduceat((LETTERS if letters is None else letters)[data] * up, at) * down[at]
    return mix(sums), np.searchsorted(at, bounds)


def sequence_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each row's word sequence; 0 for a row without words."""
    up, down = _powers(len(words) + 1)
    total = np.append(np.uint64(0), np.cumsum(words * up[: len(words)]))
    return mix((total[first[1:]] - total[first[:-1]]) * down[first[:-1]])


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    data, bounds = text_buffers(column)
    for start, stop in row_chunks(bounds):
        low = bounds[start]
        words, first = word_hashes(data[low : bounds[stop]], bounds[start : stop + 1] - low)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs += words[k : k + len(runs)] * _PLACE[k]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= size:
                found = np.sort(runs[a : b - size + 1])
                yield found[np.r_[True, found[1:] != found[:-1]]]
            elif b > a:
                yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield runs[:0]
