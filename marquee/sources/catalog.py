"""Readers for the catalogue tables and record-level de-duplication."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schema import (
    CATALOG_FILES_SCHEMA,
    CATALOG_LINES_SCHEMA,
    MOVIE_CATALOG_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of a catalogue table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_movie_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Typed catalogue records, as stored (redelivered copies included)."""
    return spark.read.schema(MOVIE_CATALOG_SCHEMA).parquet(path)


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw delivered lines: file_path, byte_offset, line."""
    return spark.read.schema(CATALOG_LINES_SCHEMA).parquet(path)


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivery manifest: file_path, feed, delivered_at, delivery_ref."""
    return spark.read.schema(CATALOG_FILES_SCHEMA).parquet(path)


def distinct_records(df: DataFrame, *columns: str) -> DataFrame:
    """One row per ``record_id``, keeping ``columns`` (all columns if none).

    Redelivered copies share a record_id and are identical rows, so the
    distinct (record_id, columns...) rows are exactly one row per record.
    Written as ``distinct`` this is a hash aggregate with no value buffers:
    copies in the same task fold before the shuffle, no sort is needed, and
    a report's filters on these columns are pushed below the aggregate, so
    only kept rows of the needed columns are shuffled.
    """
    if columns:
        wanted = ["record_id"] + [c for c in dict.fromkeys(columns) if c != "record_id"]
        df = df.select(*wanted)
    return df.distinct()


def load_records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The catalogue of ``folder`` with each record_id once, pruned to ``columns``."""
    return distinct_records(read_movie_catalog(spark, table_path(folder, "movie_catalog")), *columns)
