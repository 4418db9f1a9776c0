"""Mine phrases whose words belong together, by set-oriented joins.

The words of the corpus are an occurrence relation, sorted by piece of text
and position.  Phrases grow one word at a time:

1. group and count: how often does each phrase stand in the corpus?
2. semi-join: keep only the occurrences of frequent phrases;
3. merge-join: occurrences at adjacent positions of one piece make the next
   length (both of its parts must be frequent, or it cannot be).

A row of the relation holds one block of text in one language, so a merge
join stays within a row and only counts travel: a block sends each distinct
phrase once, however often it repeats.  Each length is written to the shared
work folder before the next one starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import read_table, stored_in_turn
from marquee.llm.text_arrays import LOWER_CASE, list_array, mix, prefix_hashes, span_hashes, text_blocks, word_spans

# Text of one language in a row of the relation, in bytes; a longer text
# still is one row.
RELATION_BYTES = 8 << 20

_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~(_ENDS_PIECE | np.isin(np.arange(256), list(b" \t")))

# n: all words of the block.  words: its vocabulary.  parts: for each distinct
# phrase, its words as places in ``words``.  ids: a 64-bit hash for each.  gaps
# and phrase: for each occurrence, its distance from the one before (1 if
# adjacent in the same piece) and which phrase it is, compressed.  found:
# frequent phrases of any length so far that this block reports.
RELATION = ("block long, lang string, n long, words array<string>, parts array<int>, ids array<long>, gaps binary, phrase binary, "
            "found array<struct<length:int,phrase:string,times:long>>")
_FOUND = pa.list_(pa.struct([("length", pa.int32()), ("phrase", pa.string()), ("times", pa.int64())]))


def _packed(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte by byte."""
    return zstandard.compress(np.ascontiguousarray(values.astype(np.int32)[:, None].view(np.uint8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def _row(block: int, lang: str, n: int, words: pa.Array, parts, ids, place, phrase, found) -> pa.RecordBatch:
    columns = [pa.array([block], pa.int64()), pa.array([lang], pa.string()), pa.array([n], pa.int64()), list_array(words, [len(words)], pa.string()),
               list_array(parts.ravel(), [parts.size], pa.int32()), list_array(ids.view(np.int64), [len(ids)], pa.int64()),
               *(pa.array([_packed(values)], pa.binary()) for values in (np.diff(place, prepend=0), phrase)), pa.array([found], _FOUND)]
    return pa.RecordBatch.from_arrays(columns, [field.split(" ")[0] for field in RELATION.split(", ")])


def _block_rows(texts: pa.Array, salt: np.uint64) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """(distinct words, their hashes, place and word of each occurrence)."""
    seen: list[tuple] = []
    size = after = 0

    def united():
        hashes, at, which = np.unique(np.concatenate([s[1] for s in seen]), return_index=True, return_inverse=True)
        words = [w for s in seen for w in s[0]]
        before = np.cumsum([0, *(len(s[0]) for s in seen)])
        return ([words[k] for k in at.tolist()], hashes, np.concatenate([s[2] for s in seen]),
                np.concatenate([which[b + s[3]] for b, s in zip(before, seen)]))

    for _, _, data, offsets in text_blocks(texts):
        data = LOWER_CASE[data]
        starts, ends, of_text = word_spans(_IN_WORD, data, offsets)
        if not len(starts):
            continue
        hashes = mix(span_hashes(prefix_hashes(data), starts, ends) ^ salt)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        # Every end of a piece or text before a word leaves a gap.
        piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts] + np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))
        place = after + 2 + np.arange(len(starts)) + piece
        seen.append((words, distinct, place, which))
        size, after = size + len(data), int(place[-1])
        if size >= RELATION_BYTES:
            yield united()
            seen, size, after = [], 0, 0
    if seen:
        yield united()


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The relation of single words, none left out yet."""
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            salt = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)[0]
            texts = batch.column("text").filter(pa.compute.equal(langs, lang))
            for words, ids, place, which in _block_rows(texts, salt):
                yield _row(block, lang, len(which), pa.array(words, pa.binary()).cast(pa.string()), np.arange(len(words)), ids, place, which, [])
                block += 1


def _adjacent(place: np.ndarray, phrase: np.ndarray, parts: np.ndarray, ids: np.ndarray):
    """Merge-join of the sorted relation with itself at the next position:
    place and phrase of each occurrence of the next length, and for each such
    phrase its parts, id and count."""
    at = np.flatnonzero(np.diff(place) == 1)
    pair, which, times = np.unique(phrase[at].astype(np.int64) * max(1, len(ids)) + phrase[at + 1], return_inverse=True, return_counts=True)
    left, right = np.divmod(pair, max(1, len(ids)))
    with np.errstate(over="ignore"):
        both = mix(ids[left] * np.uint64(0x9FB21C651E98DF25) + mix(ids[right]))
    return place[at], which, np.hstack([parts[left], parts[right, -1:]]), both, times


def _candidates(relation: pa.Table | pa.RecordBatch, length: int, k: int = 0):
    """The phrases of ``length`` words that row ``k`` of the relation of shorter
    ones may hold, as _adjacent gives them."""
    ids, parts = (relation.column(c)[k].values.to_numpy() for c in ("ids", "parts"))
    ids, parts = ids.view(np.uint64), parts.reshape(len(ids), max(1, length - 1))
    place, phrase = np.cumsum(_unpacked(relation.column("gaps")[k].as_py())), _unpacked(relation.column("phrase")[k].as_py())
    if length == 1:
        return place, phrase, parts, ids, np.bincount(phrase, minlength=len(ids))
    return _adjacent(place, phrase, parts, ids)


def _count(length: int):
    """How often each phrase of ``length`` words stands in each block."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                *_, ids, times = _candidates(batch, length, k)
                block = np.full(len(ids), batch.column("block")[k].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (block, ids.view(np.int64), times)], ["block", "id", "n"])
    return step


def _keep_frequent(length: int):
    """Semi-join of a block's occurrences with the frequent phrases."""
    def step(relation: pa.Table, frequent: pa.Table) -> pa.Table:
        place, phrase, parts, ids, _ = _candidates(relation, length)
        frequent = frequent.sort_by("id")
        known = frequent.column("id").to_numpy()
        keep = np.isin(ids.view(np.int64), known)
        inside, new = keep[phrase], np.cumsum(keep) - 1
        place, phrase, parts, ids = place[inside], new[phrase[inside]], parts[keep], ids[keep]
        own = frequent.take(pa.array(np.searchsorted(known, ids.view(np.int64))))
        report = own.column("reports").to_numpy()
        first = {c: relation.column(c)[0] for c in ("block", "lang", "n", "words", "found")}
        words = first["words"].values
        told = words.take(pa.array(parts[report].ravel())).to_pylist()
        found = [{"length": length, "phrase": " ".join(told[k * length:(k + 1) * length]), "times": times}
                 for k, times in enumerate(own.column("times").to_numpy()[report].tolist())]
        return pa.Table.from_batches([_row(*(first[c].as_py() for c in ("block", "lang", "n")), words, parts, ids, place, phrase,
                                           first["found"].as_py() + found)])
    return step


def _grow(length: int, least: int) -> Callable[[DataFrame], DataFrame]:
    """From the relation of shorter phrases to that of ``length`` words."""
    def step(relation: DataFrame) -> DataFrame:
        same = Window.partitionBy("id")
        frequent = (relation.mapInArrow(_count(length), "block long, id long, n long")
                            .withColumn("times", F.sum("n").over(same)).withColumn("reports", F.col("block") == F.min("block").over(same))
                            .where(F.col("times") >= least).select("block", "id", "times", "reports"))
        return relation.groupBy("block").cogroup(frequent.groupBy("block")).applyInArrow(_keep_frequent(length), RELATION)
    return step


def count_phrases(documents: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that stand at least ``least``
    times in the texts of one language: lang, length, phrase (words joined by
    a space), times; and the words of each language: lang, n.

    Texts are split at ``.,;:!?`` and line ends into pieces, and those at
    spaces and tabs into words; A-Z is lower-cased.  Repeats may overlap.  A
    missing language is ``und``; a missing or blank text has no words.  Rows
    count each time, whatever their ids.
    """
    texts = documents.select(F.coalesce(documents["lang"].cast("string"), F.lit("und")).alias("lang"), documents["text"].cast("string").alias("text"))
    steps = [lambda rows: rows.mapInArrow(_read_words, RELATION), *(_grow(length, least) for length in range(1, longest + 1))]
    relation = stored_in_turn(texts, "phrases", steps)
    return relation.select("lang", F.inline("found")), relation.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, per_lang: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``per_lang`` phrases of each language whose words belong together
    most: lang, rank, phrase, a, l, r, n, score.

    A phrase of ``a`` occurrences is cut into a first part (``l``) and a rest
    (``r``) where that gives the lowest score, 2,000,000 a / (l + r) rounded
    down: a million means that neither part stands without the other.  A
    phrase is left out if a longer one that contains it stands at least
    ``inside_percent`` % as often.  ``n`` is the number of the language's
    words.  Equal scores are ordered by ``a``, then by phrase in byte order.
    See :func:`count_phrases` for pieces, words and odd rows.
    """
    counts, totals = count_phrases(documents, longest, least)
    words, exact = F.split("phrase", " "), "decimal(38,0)"
    several = counts.where("length > 1").select("lang", "length", "phrase", F.col("times").alias("a"), words.alias("w"))
    part = lambda first, n: F.array_join(F.slice("w", first, n), " ")
    cuts = (several.withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
                   .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("length")).alias("rest")))
    side = lambda name, times: counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    score = (F.col("a").cast("decimal(19,0)") * 2000000).cast(exact).alias("top"), (F.col("l").cast("decimal(19,0)") + F.col("r")).cast(exact).alias("parts")
    scored = (cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
                  .select("lang", "phrase", "a", "k", "l", "r", *score).withColumn("score", F.expr("top div parts"))
                  .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (several.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)")))
                    .withColumn("from", F.explode(F.expr("sequence(1, length - size + 1)")))
                    .groupBy("lang", part(F.col("from"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    inside = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * inside_percent
    place = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False)))
                  .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= per_lang).join(totals, "lang")
                  .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("n").cast("long").alias("n"), "cut.score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents table."""
    return collocations(read_table(spark, folder, "documents"))
