"""Score how toxic documents are from the character n-grams they hold.

A linear classifier whose features are scaled by naive Bayes log-count
ratios: an n-gram counts as much as it sets toxic documents apart in the
labelled text.  N-grams that hardly do (most of them) are left out of the
model, which makes it sparse, and a single telling word weighs the same in
a long text as in a short one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labelled import labelled_sample, scored
from marquee.llm.tables import id_and_text, read_table
from marquee.llm.text_arrays import LOWER_CASE, text_blocks

SAMPLE_ROWS = 20_000
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
ORDERS = (4, 5, 6, 7)
BUCKET_BITS = 22
LEAST_RATIO = 1.5
LEAST_TOXIC = 4


def text_features(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """By block of texts: first, past the last, and the distinct (text,
    n-gram bucket) pairs as two arrays.  ``wanted`` flags buckets to keep."""
    for first, last, data, offsets in text_blocks(column, 1 << 20):
        codes = LOWER_CASE[data].astype(np.uint32)
        found = []
        h = codes
        for order in range(2, max(ORDERS) + 1):
            if len(codes) < order:
                break
            h = h[:-1] * np.uint32(0x01000193) + codes[order - 1:]
            if order not in ORDERS:
                continue
            bucket = ((h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * order)) >> np.uint32(32 - BUCKET_BITS)
            at = np.flatnonzero(wanted[bucket]) if wanted is not None else np.arange(len(bucket))
            text = np.searchsorted(offsets, at, "right") - 1
            within = at + order <= offsets[text + 1]
            found.append((text[within] << BUCKET_BITS) | bucket[at[within]])
        pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
        yield first, last, pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


class Toxicity:
    """Weights of n-gram buckets and a constant."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, constant: float):
        self.buckets, self.weights, self.constant = buckets, weights, constant

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        wanted = _flags(self.buckets)
        total = np.full(len(column), self.constant)
        for first, last, text, bucket in text_features(column, wanted):
            total[first:last] += np.bincount(text, self.weights[np.searchsorted(self.buckets, bucket)], last - first)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _documents_by_bucket(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """How many of ``texts`` hold each n-gram bucket: bucket, n."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << BUCKET_BITS, np.int32)
        for batch in batches:
            for *_, bucket in text_features(batch.column("text"), wanted):
                times += np.bincount(bucket, minlength=len(times)).astype(np.int32)
        some = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(times[some], pa.int64())], ["bucket", "n"])
    return texts.select("text").mapInArrow(step, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _flags(buckets: np.ndarray) -> np.ndarray:
    flags = np.zeros(1 << BUCKET_BITS, bool)
    flags[buckets] = True
    return flags


def _fit_linear(row: np.ndarray, feature: np.ndarray, scale: np.ndarray, labels: np.ndarray, steps: int = 400,
                penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; entries (row,
    feature) have the value ``scale[feature]``."""
    n, width = len(labels), len(scale)
    value = scale[feature]
    # The largest curvature, found by repeated products, sets the step.
    v = np.ones(width + 1)
    for _ in range(12):
        product = np.bincount(row, value * v[feature], n) + v[-1]
        v = np.append(np.bincount(feature, value * product[row], width), product.sum())
        curvature = np.linalg.norm(v)
        v /= curvature
    rate = 1 / (0.25 * curvature / n + penalty)
    w = ahead = np.zeros(width + 1)
    for k in range(steps):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * ahead[feature], n) + ahead[-1], -500, 500))) - labels
        slope = np.append(np.bincount(feature, value * error[row], width) / n + penalty * ahead[:-1], error.mean())
        new = ahead - rate * slope
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w[:-1] * scale, float(w[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Toxicity:
    """Fit on up to ``sample_rows`` labelled documents outside the held-out
    part; ``labels`` has doc_id and toxic (0 or 1).  Without toxic or clean
    examples the score is the same for all texts."""
    sample = labelled_sample(documents, labels, "toxic", FOLDS, HELD_OUT, sample_rows)
    n = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    constant = float(np.log((bad + 0.5) / (good + 0.5)))
    if not bad or not good:
        return Toxicity(np.zeros(0, np.int64), np.zeros(0), constant)
    toxic = (_documents_by_bucket(sample.where("label = 1")).where(F.col("n") >= min(LEAST_TOXIC, bad))
             .toPandas().set_index("bucket")["n"])
    clean = _documents_by_bucket(sample.where("label = 0"), _flags(toxic.index.to_numpy(np.int64))).toPandas().set_index("bucket")["n"]
    clean = clean.reindex(toxic.index, fill_value=0)
    ratio = np.log((toxic + 0.5) / (bad + 1)) - np.log((clean + 0.5) / (good + 1))
    ratio = ratio[ratio >= LEAST_RATIO].sort_index()
    buckets, scale = ratio.index.to_numpy(np.int64), ratio.to_numpy(float)
    wanted = _flags(buckets)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, text, bucket in text_features(batch.column("text"), wanted):
                parts = np.split(np.searchsorted(buckets, bucket).astype(np.int32), np.searchsorted(text, np.arange(1, last - first)))
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary()),
                                                  batch.column("label").slice(first, last - first)], ["features", "label"])
    rows = sample.mapInArrow(step, "features binary, label int").toPandas().sort_values(["label", "features"])
    features = [np.frombuffer(x, np.int32) for x in rows["features"]]
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    weights, constant = _fit_linear(row, np.concatenate(features), scale, rows["label"].to_numpy(float))
    return Toxicity(buckets, weights, constant)


def score_toxicity(documents: DataFrame, model: Toxicity) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every document
    row; a null text counts as empty."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")), pa.float64())],
                                             ["doc_id", "score"])
    return id_and_text(documents).mapInArrow(step, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of the documents table, learnt from labels."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, read_table(spark, folder, "labels"))
    return scored(score_toxicity(documents, model), FOLDS, HELD_OUT, THRESHOLD)
