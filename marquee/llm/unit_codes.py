"""Token ids of whole texts from the ids of their distinct pieces.

Byte-level tokenisers split a text before any space that a visible
character follows, and code each piece by itself.  So it is enough to code
every distinct piece once and to put the results together; natural text
repeats most of its pieces.  Pieces are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from marquee.llm.text_arrays import prefix_hashes, span_hashes, spread, text_blocks

# First bytes of a visible character.  Left out are control characters and
# the lead bytes under which Unicode has white space (U+0085, U+00A0,
# U+1680, U+2000...): text is merely not split there.
_BYTES = np.arange(256)
_VISIBLE = ((_BYTES > 0x20) & (_BYTES < 0x7F)) | ((_BYTES >= 0xC3) & (_BYTES <= 0xF4) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3]))

MAX_KNOWN_PIECES = 1_000_000
# New pieces are coded together once they have so many bytes; coding them takes
# some 50 bytes of memory for each.
NEW_BYTES = 1 << 20


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the texts, and the pieces within them, begin."""
    first = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        first[:-2] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
    ends = offsets[1:][offsets[1:] > offsets[:-1]]
    first[ends - 1] = False  # what follows the space belongs to another text
    first[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    return np.flatnonzero(first[:-1])


class PieceCodes:
    """Codes texts with ``encode``, which gets a list of distinct pieces and
    returns their ids, end to end, and how many each has.

    Ids of known pieces are kept between calls, MAX_KNOWN_PIECES at most;
    beyond that, the oldest calls' pieces are coded again when met."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids, count = self.encode(pieces)
        start = np.cumsum(count) - count + len(self.ids)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.start = np.concatenate([self.start, start])[order]
        self.count = np.concatenate([self.count, count.astype(np.int32)])[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def texts(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """By block of texts: first, past the last, all their ids, and how
        many each text has."""
        parts, new, pieces, size = [], np.zeros(0, np.uint64), [], 0
        for first, last, data, offsets in text_blocks(column):
            starts = piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            hashes = span_hashes(prefix_hashes(data), starts, ends)
            distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
            unknown = ~(_member(distinct, self.known) | _member(distinct, new))
            raw = data.tobytes()
            own = [raw[a:b] for a, b in zip(starts[at[unknown]].tolist(), ends[at[unknown]].tolist())]
            pieces, size = pieces + own, size + sum(map(len, own))
            parts.append((first, last, distinct, which.astype(np.int32), np.searchsorted(starts, offsets), distinct[unknown]))
            new = np.sort(np.concatenate([new, distinct[unknown]]))
            if size >= NEW_BYTES:
                yield from self._coded(parts, pieces)
                parts, new, pieces, size = [], new[:0], [], 0
        yield from self._coded(parts, pieces)

    def _coded(self, parts: list[tuple], pieces: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        if pieces:
            self._learn(np.concatenate([p[5] for p in parts]), pieces)
        for first, last, distinct, which, of_text, _ in parts:
            at = np.searchsorted(self.known, distinct)
            count = self.count[at][which].astype(np.int64)
            ids = self.ids[spread(self.start[at][which], count)]
            before = np.concatenate([[0], np.cumsum(count)])
            yield first, last, ids, np.diff(before[of_text])
        if len(self.known) > MAX_KNOWN_PIECES:
            self._forget()


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    if not len(of):
        return np.zeros(len(values), bool)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values
