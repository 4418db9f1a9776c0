"""Streaming catalogue reports over a folder of tables.

Each function streams ``movie_catalog.parquet`` of ``folder`` through one
of the streams in :mod:`marquee.streaming.catalog_streams`, with its state
and output in a fresh folder under the session's checkpoint root, runs it
on everything available now, and returns the report as it then stands.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import sql_fragments as S
from marquee.session import new_work_dir
from marquee.streaming import catalog_streams as cs

# The brackets make it a pattern, which a stream accepts for a single file as
# well as for a folder of part files.
CATALOG_TABLE = "movie_catalog.parque[t]"


def _run(spark: SparkSession, folder: str, label: str, start, **kw) -> str:
    work = new_work_dir(spark, label)
    output, checkpoint = os.path.join(work, "output"), os.path.join(work, "checkpoint")
    records = cs.read_catalog_stream(spark, os.path.join(folder, CATALOG_TABLE))
    cs.run_available(start, records, output, checkpoint, **kw)
    return output


def award_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Films of 1952-1968 per trimmed award flag, kept current as records arrive."""
    return cs.award_counts_result(spark, _run(spark, folder, "award-counts", cs.start_award_counts))


def horror_awards_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Awarded Horror films of 1952-1968, kept current as records arrive."""
    return cs.horror_awards_result(
        spark, _run(spark, folder, "horror-awards", cs.start_horror_awards))


def stable_actors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actors from per-name state kept across batches."""
    return cs.stable_people_result(
        spark, _run(spark, folder, "stable-actors", cs.start_stable_people, role="actor"))


def stable_actresses_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actresses from per-name state kept across batches."""
    return cs.stable_people_result(
        spark, _run(spark, folder, "stable-actresses", cs.start_stable_people, role="actress"))


def stable_directors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable directors from per-name state kept across batches."""
    return cs.stable_people_result(
        spark, _run(spark, folder, "stable-directors", cs.start_stable_people, role="director"))


def top_pairs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The three best actor-actress pairs from per-pair state kept across batches."""
    return cs.top_pairs_result(spark, _run(spark, folder, "top-pairs", cs.start_top_pairs))


def best_movie_by_decade_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each decade's most popular films, keeping only the current leaders as state."""
    return cs.best_movie_by_decade_result(
        spark, _run(spark, folder, "decade-blockbusters", cs.start_best_movie_by_decade))


def listing_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Records per UTC hour of listing time; late records still count."""
    return cs.listing_counts_result(
        spark, _run(spark, folder, "listing-counts", cs.start_listing_counts))


def catalog_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each record written once to the output table; later copies dropped."""
    return cs.catalog_dedup_result(
        spark, _run(spark, folder, "catalog-dedup", cs.start_catalog_dedup))


# --- expected results in DuckDB SQL ------------------------------------

LISTING_COUNTS_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT make_timestamp((epoch_us(listed_at) // 3600000000) * 3600000000) AS window_start,
       count(*) AS n_records
FROM recs GROUP BY 1
"""
