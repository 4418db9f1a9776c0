"""Score the quality of documents with boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.boosted_trees import Trees, fit
from marquee.llm.labelled import labelled_sample, scored
from marquee.llm.tables import id_and_text, read_table
from marquee.llm.text_arrays import NOT_SPACE, combined, prefix_hashes, span_hashes, text_blocks, word_spans

SAMPLE_ROWS = 20_000
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3

# Bytes by kind; each kind's share of a text is a statistic.
_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "newline": b"\n",
    "space": b" \t\r",
    "sentence": b".,;:'\"()-",
    "stress": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_OF_KIND = np.stack([np.isin(np.arange(256), np.frombuffer(k, np.uint8)) for k in _KINDS.values()])


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row per text: length, shares of kinds of bytes, word lengths, and
    how much words, word pairs and lines repeat."""
    return np.concatenate([_block_statistics(data, offsets) for *_, data, offsets in text_blocks(column)] or [np.zeros((0, 20))])


def _shares_of_repeats(values: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of values that it has had before, and the
    share of its most frequent value."""
    n = np.diff(of_text)
    text = np.repeat(np.arange(len(n)), n)
    key = np.sort((text.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    owner = (key[first] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(len(n), np.int64)
    np.maximum.at(most, owner, np.diff(np.append(first, len(key))))
    return 1 - np.bincount(owner, minlength=len(n)) / np.maximum(n, 1), most / np.maximum(n, 1)


def _block_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    size = np.diff(offsets)

    def count(flags: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    columns = [np.log1p(size)] + [count(kind[data]) / np.maximum(size, 1) for kind in _OF_KIND]
    sums = prefix_hashes(data)
    starts, ends, of_text = word_spans(NOT_SPACE, data, offsets)
    words = span_hashes(sums, starts, ends)
    n = np.maximum(np.diff(of_text), 1)
    length = ends - starts
    mean = count(length, of_text) / n
    columns += [np.log1p(np.diff(of_text)), mean, np.sqrt(np.maximum(count(length ** 2, of_text) / n - mean ** 2, 0)),
                count(length <= 3, of_text) / n]
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    columns += [count(again, of_text) / n, *_shares_of_repeats(words, of_text)]
    pairs = np.append(combined(words, 2), np.zeros(min(1, len(words)), np.uint64))
    columns += [_shares_of_repeats(pairs, of_text)[0]]
    not_newline = np.arange(256) != 10
    starts, ends, of_text = word_spans(not_newline, data, offsets)
    columns += [*_shares_of_repeats(span_hashes(sums, starts, ends), of_text), size / np.maximum(np.diff(of_text), 1)]
    return np.column_stack(columns)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on up to ``sample_rows`` labelled documents outside the held-out
    part; ``labels`` has doc_id and quality (0 or 1)."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column("label")],
                                             ["statistics", "label"])
    sample = labelled_sample(documents, labels, "quality", FOLDS, HELD_OUT, sample_rows)
    rows = sample.mapInArrow(step, "statistics binary, label int").toPandas().sort_values(["label", "statistics"])
    statistics = np.frombuffer(b"".join(rows["statistics"]), np.float32)
    return fit(statistics.reshape(len(rows), len(statistics) // max(1, len(rows))).astype(float), rows["label"].to_numpy(float))


def score_quality(documents: DataFrame, trees: Trees) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document row; a
    null text counts as empty."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = trees.scores(text_statistics(batch.column("text")).astype(np.float32).astype(float))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return id_and_text(documents).mapInArrow(step, "doc_id long, score double")


def good_documents(documents: DataFrame, trees: Trees, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that score at least ``threshold``, with all
    their columns."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(trees.scores(text_statistics(text).astype(np.float32).astype(float)), pa.float64())
    return documents.where(score(F.col("text").cast("string")) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of the documents table, learnt from labels."""
    documents = read_table(spark, folder, "documents")
    trees = fit_quality(documents, read_table(spark, folder, "labels"))
    return scored(score_quality(documents, trees), FOLDS, HELD_OUT, THRESHOLD)
