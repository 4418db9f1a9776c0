"""Suffix arrays by induced sorting, and the common prefixes they give.

Only the suffixes that start a rise in the text ("leftmost smaller" ones,
about a third) are sorted by themselves.  All others follow by walking the
sorted suffixes once up and once down and placing each one's predecessor.
The walk goes bucket by bucket (a bucket holds the suffixes with the same
first symbol), so numpy places whole buckets at a time and the work stays
linear.

Each stretch from one leftmost smaller suffix to the next gets a number in
sorted order, and the numbers are a shorter text with the same order.  Its
alphabet is too large to walk by bucket, so it is sorted by doubling.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.text_arrays import prefix_hashes, span_hashes, spread


def _run_ends(text: np.ndarray) -> np.ndarray:
    """The last place of each run of equal symbols."""
    return np.flatnonzero(np.append(text[1:] != text[:-1], True))


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that follows it; the
    empty suffix is the smallest of all."""
    ends = _run_ends(text)
    rises = np.zeros(len(ends), bool)
    rises[:-1] = text[ends[:-1]] < text[ends[:-1] + 1]
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _bucket_starts(symbols_of: np.ndarray, symbols: int) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.bincount(symbols_of, minlength=symbols))])


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    ends = _run_ends(text)
    sizes = np.diff(ends, prepend=-1)
    behind = np.arange(len(text), dtype=np.int32) - np.repeat((ends - sizes + 1).astype(np.int32), sizes)
    has_runs = np.zeros(symbols, bool)
    has_runs[text[ends[sizes > 1]]] = True
    new_run = np.append(False, text[1:] != text[:-1])

    def walk(order: np.ndarray, want: bool, start: np.ndarray, start_from: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
        """Fill each bucket with the suffixes whose type is ``want`` that
        precede suffixes already placed; those of ``start`` (by bucket) are
        walked after them.  ``last`` places the text's last suffix first."""
        begin = _bucket_starts(text[smaller == want], symbols)
        out, head = np.empty(begin[-1], np.int32), begin[:-1].copy()
        # Whether the suffix before each one is placed when that one is met.
        places = new_run & np.append(False, smaller[:-1] == want)
        if last:
            out[head[text[-1]]] = len(text) - 1
            head[text[-1]] += 1
        for symbol in order.tolist():
            wave = out[begin[symbol]:head[symbol]]
            if has_runs[symbol] and len(wave):
                # Behind the end of a run stand its other suffixes, the nearest first.
                many = behind[wave] + 1
                depth = spread(np.zeros(len(wave), np.int64), many)
                by = np.argsort(depth.astype(np.uint16) if len(depth) < 1 << 16 else depth, kind="stable")
                wave = (np.repeat(wave, many) - depth)[by]
                out[begin[symbol]:begin[symbol] + len(wave)] = wave
            before = np.concatenate([wave, start[start_from[symbol]:start_from[symbol + 1]]])
            before = before[places[before]] - 1
            if not len(before):
                continue
            of = text[before]
            by = np.argsort(of, kind="stable")
            of, before = of[by], before[by]
            groups = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            first, until = of[groups], np.append(groups[1:], len(of))
            out[np.repeat(head[first] - groups, until - groups) + np.arange(len(of))] = before
            head[first] += until - groups
        return out, begin

    present = np.flatnonzero(np.bincount(text, minlength=symbols))
    seeds = lms[np.argsort(text[lms], kind="stable")].astype(np.int32)
    # The suffix before the end is larger than the empty one: it comes first.
    larger, larger_from = walk(present, False, seeds, _bucket_starts(text[lms], symbols), True)
    # Downwards, every bucket is reversed.
    many = np.diff(larger_from)
    place = np.arange(len(larger))
    upside_down = larger[np.repeat(larger_from[:-1] + larger_from[1:] - 1, many) - place]
    below, below_from = walk(present[::-1], True, upside_down, larger_from, False)
    order = np.empty(len(text), np.int64)
    order[place + np.repeat(below_from[:-1], many)] = larger
    order[np.repeat(larger_from[1:] + below_from[1:] - 1 + below_from[:-1], np.diff(below_from)) - np.arange(len(below))] = below
    return order


def _hashes(text: np.ndarray, symbols: int) -> np.ndarray:
    """prefix_hashes for symbols of any number of bytes."""
    sums, shift = prefix_hashes((text & 255).astype(np.uint8)), 8
    while symbols >> shift:
        sums = sums * np.uint64(0x2545F4914F6CDD1D) + prefix_hashes(((text >> shift) & 255).astype(np.uint8))
        shift += 8
    return sums


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of ``names``, whose symbols may all differ:
    sort by 1, 2, 4, ... symbols, each time only what is still equal."""
    n = len(names)
    order = np.argsort(names, kind="stable")
    starts = np.concatenate([[True], names[order][1:] != names[order][:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    rank[n] = -1
    width = 1
    while not starts.all():
        equal = ~starts | ~np.append(starts[1:], True)
        slots = np.flatnonzero(equal)
        some = order[slots]
        key = rank[some] * (n + 1) + rank[np.minimum(some + width, n)] + 1
        by = np.argsort(key, kind="stable")
        order[slots], key = some[by], key[by]
        starts[slots] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
        width *= 2
    return order


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Places of all suffixes of ``text`` (integers under ``symbols``) in
    ascending order; a suffix comes before those that continue it."""
    # Numbers of two bytes are sorted fastest.
    text = np.asarray(text).astype(np.uint16 if symbols < 1 << 16 else np.int64)
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller_than_next(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) < 2:
        return _induce(text, smaller, lms, symbols)
    # Inducing from unsorted ones sorts the stretches between them.
    is_lms = np.zeros(len(text), bool)
    is_lms[lms] = True
    order = _induce(text, smaller, lms, symbols)
    order = order[is_lms[order]]
    ends = np.zeros(len(text), np.int64)
    ends[lms] = np.append(lms[1:] + 1, len(text) + 1)
    stretch = span_hashes(_hashes(np.append(text, symbols), symbols), order, ends[order])
    name = np.cumsum(np.concatenate([[0], stretch[1:] != stretch[:-1]]))
    count = int(name[-1]) + 1
    if count < len(lms):
        names = np.empty(len(text), np.int64)
        names[order] = name
        order = lms[_by_doubling(names[lms])]
    return _induce(text, smaller, order, symbols)


def common_prefixes(order: np.ndarray, sums: np.ndarray, ends: np.ndarray, least: int, most: int) -> np.ndarray:
    """For each place of the text, the longest prefix that its suffix shares
    with a neighbour in ``order``, from ``least`` up to ``most`` symbols; 0
    if it is shorter.  A suffix ends at ``ends``.  ``sums`` are the text's
    prefix_hashes; lengths are found by halving steps on hashes."""
    one, two = order[:-1], order[1:]
    room = np.minimum(np.minimum(ends[one] - one, ends[two] - two), most)
    may = np.flatnonzero(room >= least)
    may = may[_same(sums, one[may], two[may], least)]
    one, two, room = one[may], two[may], room[may]
    shared = np.full(len(may), least)
    step = 1 << max(0, int(most - least).bit_length() - 1) if most > least else 0
    while step:
        further = np.flatnonzero(shared + step <= room)
        further = further[_same(sums, one[further] + shared[further], two[further] + shared[further], step)]
        shared[further] += step
        step //= 2
    out = np.zeros(len(order), np.int64)
    np.maximum.at(out, one, shared)
    np.maximum.at(out, two, shared)
    return out


def _same(sums: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    return span_hashes(sums, a, a + length) == span_hashes(sums, b, b + length)
