"""Find benchmark passages that stand word for word in documents.

Each task builds suffix arrays over its documents' words, a few megabytes
of text at a time, and binary-searches every suffix of the benchmark in
them, word by word, which gives the longest verbatim match and all its
places.  A suffix that does not begin with the first words of any benchmark
window cannot match one, so it is left out of the array before sorting;
that loses no match and leaves little to sort.

The benchmark goes to the tasks in blocks of bounded size; a long item is
cut into pieces that share no window and miss none.  Documents pass through
one step per block, which adds to what earlier blocks have found.  Each step
but the last is stored, so that a task holds the windows of one block only.
Nothing is shuffled, and a benchmark of any size is searched whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table, stored_in_turn
from marquee.llm.text_arrays import (
    ALPHANUMERIC,
    LOWER_CASE,
    combined,
    list_array,
    mix,
    prefix_hashes,
    span_hashes,
    spread,
    text_blocks,
    word_spans,
)

WINDOW_WORDS = 13
# A word of a block takes some 200 bytes as a window, and has 2 bytes or more.
BLOCK_TEXT_BYTES = 2 << 20
FILTER_BITS = 22


class TestWindows:
    """The distinct word windows of some benchmark items, ready to search."""

    def __init__(self, item_ids: list[int], texts: list[str], window: int = WINDOW_WORDS):
        rows, lengths, owners = [], [], []
        column = pa.array(texts, pa.string())
        for first, last, data, offsets in text_blocks(column):
            words, of_text = _words(data, offsets)
            for k in range(last - first):
                own = words[of_text[k]:of_text[k + 1]]
                if len(own) == 0:
                    continue
                size = min(window, len(own))
                full = np.zeros((len(own) - size + 1, window), np.uint64)
                full[:, :size] = np.lib.stride_tricks.sliding_window_view(own, size)
                rows.append(full)
                lengths.append(np.full(len(full), size))
                owners.append(np.full(len(full), item_ids[first + k]))
        self.window = window
        words = np.concatenate(rows) if rows else np.zeros((0, window), np.uint64)
        length = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
        owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        both = np.column_stack([words, length.astype(np.uint64)])
        distinct, which = np.unique(both, axis=0, return_inverse=True)
        which = which.reshape(-1)
        self.words, self.lengths = distinct[:, :window], distinct[:, window].astype(np.int64)
        order = np.argsort(which, kind="stable")
        self.items = owner[order]
        self.items_from = np.searchsorted(which[order], np.arange(len(distinct) + 1))
        # Words are numbered from 1; 0 is any word that no window has.
        self.vocabulary = np.unique(self.words[np.arange(window) < self.lengths[:, None]])
        self.numbers = np.where(np.arange(window) < self.lengths[:, None],
                                np.searchsorted(self.vocabulary, self.words) + 1, 0).astype(np.int64)
        self.opening = int(min(4, self.lengths.min())) if len(distinct) else 1
        openings = np.zeros(0, np.uint64)
        if len(distinct):
            openings = np.unique(combined(self.words[:, :self.opening].reshape(-1), self.opening)[::self.opening])
        self.openings = openings
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[(mix(openings) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and each text's first word."""
    data = LOWER_CASE[data]
    starts, ends, of_text = word_spans(ALPHANUMERIC, data, offsets)
    return span_hashes(prefix_hashes(data), starts, ends), of_text


def suffix_array(words: np.ndarray, of_text: np.ndarray, tests: TestWindows) -> tuple[np.ndarray, np.ndarray]:
    """Places of the suffixes that may match, sorted by their first words,
    and those words' numbers.  A suffix ends with its text."""
    if len(words) < tests.opening or not len(tests.openings):
        return np.zeros(0, np.int64), np.zeros((0, tests.window), np.int64)
    opening = combined(words, tests.opening)
    places = np.flatnonzero(tests.maybe[(mix(opening) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
    found = np.minimum(np.searchsorted(tests.openings, opening[places]), len(tests.openings) - 1)
    places = places[tests.openings[found] == opening[places]]
    ends = of_text[np.searchsorted(of_text, places, "right")]
    each = places[:, None] + np.arange(tests.window)
    inside = each < ends[:, None]
    those = words[np.where(inside, each, 0)]
    number = np.minimum(np.searchsorted(tests.vocabulary, those), len(tests.vocabulary) - 1)
    numbers = np.where(inside & (tests.vocabulary[number] == those), number + 1, 0)
    order = np.lexsort(numbers.T[::-1])
    return places[order], numbers[order]


def search(numbers: np.ndarray, tests: TestWindows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window, its longest match in words and the range of sorted
    suffixes that begin with the whole window (empty if none does)."""
    m, size = len(tests.numbers), len(tests.vocabulary) + 2
    longest, low, high = np.zeros(m, np.int64), np.zeros(m, np.int64), np.zeros(m, np.int64)
    if not len(numbers):
        return longest, low, high
    group, seeking, sought = np.zeros(len(numbers), np.int64), np.arange(m), np.zeros(m, np.int64)
    for depth in range(tests.window):
        keys = group * size + numbers[:, depth]
        want = sought * size + tests.numbers[seeking, depth]
        left, right = np.searchsorted(keys, want, "left"), np.searchsorted(keys, want, "right")
        hit = left < right
        seeking, left, right = seeking[hit], left[hit], right[hit]
        longest[seeking] = depth + 1
        whole = tests.lengths[seeking] == depth + 1
        low[seeking[whole]], high[seeking[whole]] = left[whole], right[whole]
        group = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        seeking, sought = seeking[~whole], group[left[~whole]]
    return longest, low, high


def _scan_block(data: np.ndarray, offsets: np.ndarray, tests: TestWindows,
                old: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words, hit ranges (flat start, end pairs) and items."""
    words, of_text = _words(data, offsets)
    places, numbers = suffix_array(words, of_text, tests)
    _, low, high = search(numbers, tests)
    which = np.flatnonzero(high > low)
    step = np.zeros(len(words) + 1, np.int64)
    pairs = np.zeros((0, 2), np.int64)
    if len(which):
        count = high[which] - low[which]
        at = places[spread(low[which], count)]
        length = np.repeat(tests.lengths[which], count)
        np.add.at(step, at, 1)
        np.add.at(step, at + length, -1)
        text = np.searchsorted(of_text, at, "right") - 1
        window = np.repeat(which, count)
        owned = np.unique(np.column_stack([text, window]), axis=0)
        many = tests.items_from[owned[:, 1] + 1] - tests.items_from[owned[:, 1]]
        pairs = np.unique(np.column_stack([np.repeat(owned[:, 0], many),
                                           tests.items[spread(tests.items_from[owned[:, 1]], many)]]), axis=0)
    for k, ranges in enumerate(old):
        for a, b in zip(ranges[::2], ranges[1::2]):
            step[of_text[k] + a] += 1
            step[of_text[k] + b] -= 1
    hit = np.cumsum(step[:-1]) > 0
    # Runs of hit words, cut where a text ends.
    change = np.concatenate([hit, [False]]) != np.concatenate([[False], hit])
    places = np.flatnonzero(change)
    starts, ends = places[::2], places[1::2]
    cuts = np.unique(of_text[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(words))]
    cuts = cuts[hit[cuts] & hit[cuts - 1]] if len(cuts) else cuts
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    text = np.searchsorted(of_text, starts, "right") - 1
    ranges = np.column_stack([starts - of_text[text], ends - of_text[text]]).reshape(-1)
    runs = np.bincount(text, minlength=len(offsets) - 1)
    return np.diff(of_text), ranges, 2 * runs, pairs[:, 1], np.bincount(pairs[:, 0], minlength=len(offsets) - 1)


SCANNED = "doc_id long, text string, n_words long, hit_ranges array<long>, items array<long>"


def _scanner(tests: TestWindows):
    """A step over batches of documents that adds what ``tests`` find."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            earlier = batch.column("hit_ranges") if "hit_ranges" in batch.schema.names else None
            for first, last, data, offsets in text_blocks(text):
                old = earlier.slice(first, last - first).to_pylist() if earlier is not None else []
                words, ranges, n_ranges, items, n_items = _scan_block(data, offsets, tests, old)
                found = list_array(items, n_items, pa.int64())
                if earlier is not None:
                    before = batch.column("items").slice(first, last - first).to_pylist()
                    found = pa.array([sorted({*a, *b}) for a, b in zip(before, found.to_pylist())], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), text.slice(first, last - first),
                     pa.array(words, pa.int64()), list_array(ranges, n_ranges, pa.int64()), found],
                    ["doc_id", "text", "n_words", "hit_ranges", "items"])
    return scan


def _cut_items(window: int, piece_words: int):
    """Pieces of the items in which ``piece_words`` windows begin at most."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text")):
                raw = text.as_py().encode()
                starts, ends, _ = word_spans(ALPHANUMERIC, np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                if len(starts) == 0:
                    continue
                first = np.arange(0, max(1, len(starts) - window + 1), piece_words)
                last = np.minimum(first + piece_words + window - 1, len(starts)) - 1
                pieces = [raw[a:b].decode() for a, b in zip(starts[first], ends[last])]
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(pieces), pa.int64()), pa.array(pieces, pa.string())],
                                                 ["item_id", "text"])
    return step


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                            block_bytes: int = BLOCK_TEXT_BYTES) -> DataFrame:
    """Mark the words of each document that stand in a benchmark window.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  A
    window is ``window`` consecutive words of an item, or the whole item if
    it is shorter.  Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased.

    Returns one row per document row: doc_id, text, n_words, hit_ranges
    (start, end, start, end, ... of the hit words, in words from 0) and
    items (distinct item_id whose windows occur).  A null or empty text has
    no words.  Items without an id, text or words have no windows; repeated
    item rows count once.  Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id is not null and length(text) > 0").distinct()
    items = items.mapInArrow(_cut_items(window, max(window, block_bytes // 64)), "item_id long, text string")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = max(1, -(-size // block_bytes))

    def search_for(k: int):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect() if size else []
        scan = _scanner(TestWindows([r.item_id for r in block], [r.text for r in block], window))
        return lambda found: found.mapInArrow(scan, SCANNED)

    found = stored_in_turn(id_and_text(documents), "overlap", map(search_for, range(n_blocks - 1)))
    return search_for(n_blocks - 1)(found)


def overlap_report(found: DataFrame, *more: str) -> DataFrame:
    """Counts from find_benchmark_passages; a document is contaminated when
    at least a twentieth of its words are hit."""
    hit = F.expr("aggregate(sequence(0, size(hit_ranges) div 2), 0L, (n, k) -> "
                 "n + coalesce(try_element_at(hit_ranges, int(2 * k + 2)) - try_element_at(hit_ranges, int(2 * k + 1)), 0L))")
    names = F.expr("array_sort(array_distinct(transform(items, i -> string(i))))")
    return (found.select("doc_id", "n_words", hit.alias("n_hit"), names.alias("names"), "hit_ranges", *more)
                 .select("doc_id", "n_words", "n_hit", F.size("names").cast("long").alias("n_items"),
                         F.sha2(F.array_join("names", ","), 256).alias("items_sha256"),
                         F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"), "hit_ranges", *more))


def uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones, with all columns."""
    report = overlap_report(find_benchmark_passages(documents, benchmark), "text").where("contaminated")
    bad = report.select(F.col("doc_id").alias("bad_id"), F.xxhash64("text").alias("bad_text")).distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("bad_id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("bad_text"))
    return documents.join(bad, same, "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document in the documents table repeats the
    benchmark table, and whether that makes it contaminated."""
    return overlap_report(find_benchmark_passages(read_table(spark, folder, "documents"),
                                                  read_table(spark, folder, "benchmark")))
