"""Words and word shingles of whole columns of text, hashed with numpy array operations.

A column slice is one byte buffer with row offsets.  A word's hash is a difference of two running sums over
that buffer, so no Python object is made per word.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, so that memory does not grow with the batch.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240501))
_BYTE_VALUES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_PLACES = _RANDOM.integers(0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Characters between words: white space only.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

#: Characters in words: digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = True
ALPHANUMERIC[65:91] = True
ALPHANUMERIC[97:123] = True
ALPHANUMERIC[128:] = True

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for consecutive slices of a text column; NULL is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, ends: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and per row the number of the first word (one more entry than rows)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts + 1]
    stops[cuts - 1] = inside[cuts]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(stops) + 1, np.searchsorted(first, ends)


def word_hashes(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, with A-Z as a-z."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER][data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[stop] - sums[first]) * _powers_of(_BASE_INVERSE, len(data) + 1)[first])


def span_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the ``values`` (64-bit) between each ``first`` and ``end``; equal spans have equal hashes, wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values + np.uint64(1)) * _powers_of(_BASE, len(values)), out=sums[1:])
    return mix((sums[end] - sums[first]) * _powers_of(_BASE_INVERSE, len(values) + 1)[first])


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that begin at each word (fewer entries than words)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        total += hashes[k:k + n] * _PLACES[k]
    return mix(total)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text its distinct word shingles, sorted; a text of fewer words is one shingle, one of none has none."""
    for _, data, ends in text_slices(texts):
        first, stop, rows = word_spans(data, ends, SPACED)
        hashes = word_hashes(data, first, stop)
        runs = runs_of(hashes, length)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= length:
                yield np.unique(runs[a:b - length + 1])
            else:
                yield runs_of(hashes[a:b], b - a) if b > a else runs[:0]


def byte_run_hashes(data: np.ndarray, length: int | None, first: np.ndarray | None = None,
                    end: np.ndarray | None = None) -> np.ndarray:
    """Hash of the ``length`` bytes from each place, or of the bytes between each ``first`` and ``end``."""
    if length is not None:
        first = np.arange(max(0, len(data) - length + 1))
        end = first + length
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[first]) * _powers_of(_BASE_INVERSE, len(data) + 1)[first])
