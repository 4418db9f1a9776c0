"""Whole columns of text as numpy arrays: bytes, words and hashes of spans.

A text column arrives in a task as one Arrow buffer of UTF-8 bytes with
offsets.  The helpers here look at that buffer without making a Python
object per text, in blocks of a few megabytes so that the working arrays
stay small however many rows a batch has.  One text is never cut: a text
longer than a block is a block by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 5
_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)

# Letters A-Z become a-z; every other byte stays.
LOWER_CASE = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
# Bytes of a word made of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = _DIGIT | _UPPER | _LOWER | (_BYTES >= 0x80)
# Bytes of a word that ends at ASCII white space only.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each starts
    (one offset more than there are texts).  A null text has no bytes."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "")
    _, starts, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(starts, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts (first, past the last) of about ``size`` bytes."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, past the last, their bytes, their offsets) by block."""
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets, size):
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def word_spans(in_word: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes within a text, and
    for each text the index of its first word (one more than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edge = inside[1:] != inside[:-1]
    # A text's end parts two runs that touch.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    places = np.flatnonzero(edge)
    starts, ends = places[::2], places[1::2]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 2), base & _MASK, np.uint64)
        steps[0] = 1
        np.multiply.accumulate(steps, out=steps)
        if n > 4 * BLOCK_BYTES:  # one very long text: not kept
            return steps
        _POWERS[base] = have = steps
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA3B195354A39B70D)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums from which span_hashes takes any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal bytes have equal hashes wherever
    they stand."""
    inverse = pow(_BASE, -1, 1 << 64)
    h = (sums[ends] - sums[starts]) * _powers(inverse, len(sums))[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def combined(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values, by the place of the first."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = (out ^ hashes[k:k + count]) * np.uint64(0x9FB21C651E98DF25 + 2 * k)
        out ^= out >> np.uint64(31)
    return out


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one range after the other."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, np.int64) - before, lengths) + np.arange(total)


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    ends = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
