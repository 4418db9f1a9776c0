"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text


def fold(folds: int) -> Column:
    """The part of ``folds`` that a document belongs to; it depends on
    doc_id alone, so a document is held out in every run alike."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    most: int) -> DataFrame:
    """(text, label) of labelled documents outside the held-out part.

    ``most`` bounds the sample: above it, the rows with the smallest hash of
    their id are taken, the same ones in every run."""
    rows = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
                  .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & (fold(folds) != held_out))
                  .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return id_and_text(documents).join(F.broadcast(rows), "doc_id").select("text", "label")


def scored(scores: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted, from doc_id and score."""
    return scores.select("doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
