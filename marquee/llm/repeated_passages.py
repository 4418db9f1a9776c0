"""Remove long passages that occur more than once in a corpus, byte for byte.

Suffix arrays find the repeats.  To sort a corpus in shards that no machine
has to hold whole, equal passages must meet in the same shard:

1. Every passage of the given length has an anchor, the smallest hash among
   its short substrings.  Neighbouring passages mostly share their anchor
   and form one stretch of text; equal passages have equal anchors.
   Stretches are told apart by a hash, so copies count as one stretch with
   a number of places.
2. Stretches whose anchor occurs once are done: equal passages within one
   stretch, as in a repeated line, have the anchor at different places of
   it.  The others are dealt out by anchor, one of each content.  Each task builds suffix arrays by induced
   sorting over a megabyte or so of stretches at a time and takes the common
   prefixes of neighbouring suffixes; where these are long enough, the
   passage occurs elsewhere.
3. The stretches of one anchor can be more than a task can hold, as with a
   phrase that much of the corpus uses.  Such stretches are dealt out again
   by passage: every start in them has the hash of its passage as key, and
   passages are counted.
4. The repeated places go back to the texts, which lose those bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.suffix_arrays import common_prefixes, suffix_array
from marquee.llm.tables import id_and_text, read_table, stored
from marquee.llm.text_arrays import mix, prefix_hashes, span_hashes, spread, text_blocks

ANCHOR_BYTES = 32
SHARD_BYTES = 1 << 20
PASSAGE_ROWS = 1 << 17


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _anchor_places(hashes: np.ndarray, anchors: np.ndarray, width: int, first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """How often the anchor of each stretch stands in it."""
    # A hash is an anchor if it equals the largest anchor of the windows around it.
    edge = np.zeros(width - 1, np.uint64)
    largest = ~_window_least(~np.concatenate([edge, anchors, edge]), width)
    at = np.flatnonzero(hashes == largest)
    values, value = np.unique(hashes[at], return_inverse=True)
    places = np.sort(value * len(hashes) + at)
    begin = np.searchsorted(values, anchors[first]) * len(hashes) + first
    return np.searchsorted(places, begin + many + width - 1) - np.searchsorted(places, begin)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passage starts that share an anchor, within each text: text,
    first start in the text, number of starts, anchor, hash of the bytes,
    places of the anchor's substring in the stretch."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64), none
    gram = min(ANCHOR_BYTES, length)
    sums = prefix_hashes(data)
    starts = np.arange(len(data) - gram + 1)
    hashes, width = span_hashes(sums, starts, starts + gram), length - gram + 1
    anchors = _window_least(hashes, width)
    # Passages that would cross the end of a text do not count.
    sizes = np.diff(offsets)
    long = np.flatnonzero(sizes >= length)
    edge = np.zeros(len(anchors) + 1, np.int64)
    np.add.at(edge, offsets[long], 1)
    np.add.at(edge, offsets[long + 1] - length + 1, -1)
    valid = np.cumsum(edge[:-1]) > 0
    new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (valid[1:] != valid[:-1])])
    new[offsets[long]] = True
    first = np.flatnonzero(new)
    many = np.diff(np.append(first, len(anchors)))
    first, many = first[valid[first]], many[valid[first]]
    text = np.searchsorted(offsets, first, "right") - 1
    return (text, first - offsets[text], many, mix(anchors[first]), span_hashes(sums, first, first + many + length - 1),
            _anchor_places(hashes, anchors, width, first, many))


def _find_stretches(length: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for first, _, data, offsets in text_blocks(batch.column("text")):
                text, start, many, anchor, content, inside = stretches(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first + text]), pa.array(start, pa.int32()), pa.array(many, pa.int32()),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(inside > 1)],
                    ["text_key", "start", "many", "anchor", "content", "recurs"])
    return step


STRETCH = "text_key long, start int, many int, anchor long, content long, recurs boolean"
REPEAT = "content long, begin int, end int"


def repeat_candidates(found: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """One place of each stretch that may hold a repeat.  It is ``large`` if
    those of its anchor, copies included, have more than ``shard_bytes``."""
    anchors = (found.groupBy("anchor").agg(F.count("*").alias("in_all"), F.max("recurs").alias("recurs"),
                                           F.sum(F.col("many") + F.lit(length - 1)).alias("size"))
                    .where("in_all > 1 or recurs").select("anchor", (F.col("size") > shard_bytes).alias("large")))
    contents = found.groupBy("anchor", "content").agg(F.count("*").alias("places"), F.min(F.struct("text_key", "start", "many")).alias("one"))
    return contents.join(stored(anchors, "anchors"), "anchor").select("one.*", "anchor", "content", "places", "large")


def _cut_out(length: int):
    """The bytes of the wanted stretches of each text."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                raw, rows = text.as_py().encode(), wanted.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["anchor"] for w in rows], pa.int64()), pa.array([w["content"] for w in rows], pa.int64()),
                     pa.array([w["places"] for w in rows], pa.int64()),
                     pa.array([w["large"] for w in rows], pa.bool_()),
                     pa.array([raw[w["start"]:w["start"] + w["many"] + length - 1] for w in rows], pa.binary())],
                    ["anchor", "content", "places", "large", "bytes"])
    return step


def repeated_starts(pieces: list[bytes], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts, in stretches with one anchor or more, whose passage
    occurs elsewhere: stretch, first start, past the last."""
    size = np.array([len(p) for p in pieces], np.int64)
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    first = np.cumsum(size + 1) - size - 1
    text = data.astype(np.int16) + 1
    text[first + size] = 0
    order = suffix_array(text, 257)
    ends = np.repeat(first + size, size + 1)
    shared = common_prefixes(order, prefix_hashes(data), ends, length, length) >= length
    # A stretch with several places is itself a repeat.
    shared |= np.repeat(places > 1, size + 1) & (np.arange(len(data)) + length <= ends)
    change = np.diff(np.concatenate([[0], shared.view(np.int8), [0]]))
    begin, end = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
    which = np.searchsorted(first, begin, "right") - 1
    return which, begin - first[which], end - first[which]


def _sort_shards(length: int, shard_bytes: int):
    """Expects the stretches of an anchor one after the other."""
    def flush(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        which, begin, end = repeated_starts([r[2] for r in rows], np.array([r[1] for r in rows]), length)
        content = np.array([r[0] for r in rows], np.int64)[which]
        return pa.RecordBatch.from_arrays([pa.array(content), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
                                          ["content", "begin", "end"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("anchor", "content", "places", "bytes")]
            for anchor, content, places, piece in zip(*columns):
                if size >= shard_bytes and anchor != last:
                    yield flush(rows)
                    rows, size = [], 0
                rows.append((content, places, piece))
                size += len(piece)
                last = anchor
        if rows:
            yield flush(rows)
    return step


def _passages(length: int):
    """Every passage of the stretches, by its hash."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, content, places = (batch.column(c).to_numpy() for c in ("anchor", "content", "places"))
            for first, last, data, offsets in text_blocks(batch.column("bytes").view(pa.string()), PASSAGE_ROWS):
                many = np.diff(offsets) - length + 1
                at = spread(offsets[:-1], many)
                which = np.repeat(np.arange(last - first), many)
                passage = span_hashes(prefix_hashes(data), at, at + length)
                rows = pa.RecordBatch.from_arrays(
                    [pa.array(anchor[first + which]), pa.array(passage.view(np.int64)), pa.array(content[first + which]),
                     pa.array(at - offsets[which], pa.int32()), pa.array(places[first + which])],
                    ["anchor", "passage", "content", "start", "places"])
                for k in range(0, len(rows), PASSAGE_ROWS):
                    yield rows.slice(k, PASSAGE_ROWS)
    return step


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of consecutive starts; expects them in order."""
    for batch in batches:
        content, start = batch.column("content").to_numpy(), batch.column("start").to_numpy()
        new = np.append(True, (content[1:] != content[:-1]) | (start[1:] != start[:-1] + 1))[:len(start)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start))[:len(first)] - 1
        yield pa.RecordBatch.from_arrays([pa.array(content[first]), pa.array(start[first]), pa.array(start[last] + 1, pa.int32())],
                                         ["content", "begin", "end"])


def _counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """What _sort_shards finds, for anchors with any number of stretches."""
    passages = pieces.mapInArrow(_passages(length), "anchor long, passage long, content long, start int, places long")
    again = passages.groupBy("anchor", "passage").agg(F.sum("places").alias("n")).where("n > 1").select("anchor", "passage")
    return (passages.join(stored(again, "passages"), ["anchor", "passage"]).select("content", "start")
                    .repartition("content").sortWithinPartitions("content", "start").mapInArrow(_runs, REPEAT))


def _remove(length: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, repeats in zip(batch.column("text"), batch.column("repeats")):
                raw, parts, runs, at = (text.as_py() or "").encode(), [], [], 0
                for r in sorted(repeats.as_py() or [], key=lambda r: r["begin"]):
                    begin, end = r["begin"], r["end"] + length - 1
                    if runs and begin <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([begin, end])
                for begin, end in runs:
                    parts.append(raw[at:begin])
                    at = end
                sizes.append(len(raw))
                removed.append(sum(b - a for a, b in runs))
                spans.append(len(runs))
                kept.append(b"".join(parts) + raw[at:])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return step


def remove_repeats(documents: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts
    anywhere else, in the same document or another.

    Texts are taken as UTF-8 bytes, and repeats are judged on the input, so
    every copy of a passage goes.  Returns one row per document row: doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept (binary: a
    passage may begin inside a character).  A null or short text keeps what
    it has; a repeated row is a repeat.  Texts, anchors and stretches are
    told apart by 64-bit hashes.  A suffix array is built over at most twice
    ``shard_bytes``.
    """
    texts = id_and_text(documents).withColumn("text_key", F.xxhash64("text"))
    long = texts.where(F.octet_length("text") >= length).select("text_key", "text")
    found = long.mapInArrow(_find_stretches(length), STRETCH)
    found = stored(found, "stretches")
    wanted = (repeat_candidates(found, length, shard_bytes)
              .groupBy("text_key").agg(F.collect_list(F.struct("start", "many", "anchor", "content", "places", "large")).alias("wanted")))
    pieces = (long.dropDuplicates(["text_key"]).join(stored(wanted, "wanted"), "text_key").select("text", "wanted")
                  .mapInArrow(_cut_out(length), "anchor long, content long, places long, large boolean, bytes binary"))
    pieces = stored(pieces, "pieces")
    repeats = (pieces.where("not large").repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(_sort_shards(length, shard_bytes), REPEAT))
    repeats = repeats.union(_counted_repeats(pieces.where("large"), length))
    repeats = stored(repeats, "repeats")
    of_text = (found.select("text_key", "start", "content").join(repeats, "content")
                    .select("text_key", F.expr("struct(start + begin as begin, start + end as end)").alias("r"))
                    .groupBy("text_key").agg(F.collect_set("r").alias("repeats")))
    return (texts.join(of_text, "text_key", "left").select("doc_id", "text", "repeats")
                 .mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What 400-byte repeats take from each text of the documents table, and
    a digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
