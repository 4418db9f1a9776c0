"""Each building block of the catalogue reports, run on its own over a
folder of catalogue tables.

The analyses in :mod:`marquee.plans` are compositions of a small set of
operators: reading and typing delivered lines, guards on required fields
and periods, counts, truncated means, dispersion, one-per-score, top
values per group, ordering and top-k, the text clean-ups and derived
columns, and the two report sinks.  Every function here applies one of
them to the whole catalogue, so each can be checked and timed alone.
Functions with a ``*_SQL`` constant below state their result in DuckDB SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.movie import decade_bucket, pair_key, unawarded_indicator
from marquee.functions.text import is_present, trim_text
from marquee.jobs.text_reports import write_decade_report, write_pairs_report
from marquee.operators.aggregates import count_by as _count_by
from marquee.operators.aggregates import truncated_mean as _truncated_mean
from marquee.operators.ranking import global_positions
from marquee.plans import decades, pairs
from marquee.plans import sql_fragments as S
from marquee.session import new_work_dir
from marquee.sources.catalog import load_records, read_catalog_lines, read_movie_catalog, table_path
from marquee.sources.lines import metadata_kind, parse_movie_lines

# Fields a film needs to be ranked among its decade's blockbusters.
DECADE_REQUIRED = ("year", "title", "popularity")
PERIOD = (1952, 1968)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog_lines(spark, table_path(folder, "catalog_lines"))


def drop_metadata_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines without column-name and type-name rows."""
    lines = _lines(spark, folder)
    return lines.where(metadata_kind(F.col("line")).isNull())


def typed_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Movie lines typed: numbers read leniently, text as written."""
    return parse_movie_lines(_lines(spark, folder), keep=["file_path", "byte_offset"])


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Records having every field the decade report needs (title non-empty)."""
    records = load_records(spark, folder, *DECADE_REQUIRED)
    return records.where(F.col("year").isNotNull() & F.col("popularity").isNotNull()
                         & is_present("title"))


def year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Records released within the awards period, both ends included."""
    return load_records(spark, folder, "year").where(F.col("year").between(*PERIOD))


def count_by(spark: SparkSession, folder: str) -> DataFrame:
    """Records per trimmed genre."""
    records = load_records(spark, folder, "subject").where(is_present("subject"))
    return _count_by(records.select(trim_text("subject").alias("genre")), ["genre"])


def truncated_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per actor: films and the truncated integer mean of their popularity."""
    records = load_records(spark, folder, "actor", "popularity").where(
        is_present("actor") & F.col("popularity").isNotNull())
    values = records.select(trim_text("actor").alias("name"), "popularity")
    return _truncated_mean(values, ["name"], "popularity")


def distinct_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (popularity, title, year) films with all three present."""
    movies = read_movie_catalog(spark, table_path(folder, "movie_catalog"))
    kept = movies.where(F.col("year").isNotNull() & F.col("popularity").isNotNull()
                        & is_present("title"))
    return kept.select("popularity", "title", "year").distinct()


def trim_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the names, genre and award flag trimmed of U+0000-U+0020."""
    records = load_records(spark, folder, "subject", "actor", "actress", "director", "awards")
    return records.select("record_id", *[trim_text(c).alias(c) for c in
                                         ("subject", "actor", "actress", "director", "awards")])


def pair_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per record naming both leads, its 'actor;actress' key."""
    records = load_records(spark, folder, "actor", "actress").where(
        is_present("actor") & is_present("actress"))
    return records.select("record_id", pair_key("actor", "actress").alias("pair"))


def decade_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Per dated record, its decade bucket."""
    records = load_records(spark, folder, "year").where(F.col("year").isNotNull())
    return records.select("record_id", "year", decade_bucket("year").alias("decade"))


def award_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, its raw award flag and the unawarded indicator (0 or 1)."""
    records = load_records(spark, folder, "awards")
    return records.select("record_id", "awards", unawarded_indicator("awards").alias("unawarded"))


def sink_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top pairs as a text report to a fresh folder and read its
    lines back (header included)."""
    path = os.path.join(new_work_dir(spark, "pairs-report"), "report")
    write_pairs_report(pairs.top_pairs(load_records(spark, folder, "actor", "actress",
                                                    "popularity", "awards")), path)
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def sink_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Write the decade blockbusters, one folder per decade, to a fresh
    folder and read the lines back with their decade."""
    path = os.path.join(new_work_dir(spark, "decade-report"), "report")
    movies = read_movie_catalog(spark, table_path(folder, "movie_catalog"))
    write_decade_report(decades.best_movie_by_decade(movies.select(*DECADE_REQUIRED)), path)
    return (spark.read.option("basePath", path).text(path)
                 .select(F.col("decade").cast("string").alias("decade"),
                         F.col("value").alias("line")))


def decade_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the decade blockbusters, one folder per decade, and read every
    line back with its 1-based place in its decade's folder.

    A line's place in a folder follows its part file's name, its block
    within the file and its order within the block; rows are numbered over
    that order with the distributed numbering used by the full rankings,
    and each decade's first number (at most nine rows) is subtracted.
    """
    path = os.path.join(new_work_dir(spark, "decade-report"), "report")
    movies = read_movie_catalog(spark, table_path(folder, "movie_catalog"))
    write_decade_report(decades.best_movie_by_decade(movies.select(*DECADE_REQUIRED)), path)
    lines = (spark.read.option("basePath", path).text(path)
                  .select(F.col("decade").cast("string").alias("decade"),
                          F.col("value").alias("line"),
                          F.col("_metadata.file_name").alias("_file"),
                          F.col("_metadata.file_block_start").alias("_block"),
                          F.monotonically_increasing_id().alias("_read")))
    numbered = global_positions(lines, ["decade", "_file", "_block", "_read"], "_n")
    first = numbered.groupBy("decade").agg(F.min("_n").alias("_first"))
    return (numbered.join(F.broadcast(first), on="decade")
                    .select("decade", (F.col("_n") - F.col("_first") + 1).alias("line_no"),
                            "line"))


# --- expected results in DuckDB SQL ------------------------------------

DROP_METADATA_ROWS_SQL = f"""
WITH {S.LINES_CTE}
SELECT file_path, byte_offset, line FROM ln WHERE NOT {S.IS_METADATA}
"""

TYPED_PROJECTION_SQL = f"""
WITH {S.PARSED_LINES_CTE}
SELECT * FROM parsed
"""

REQUIRE_FIELDS_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT record_id, year, title, popularity FROM recs
WHERE year IS NOT NULL AND popularity IS NOT NULL AND {S.present('title')}
"""

YEAR_RANGE_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT record_id, year FROM recs WHERE year BETWEEN 1952 AND 1968
"""

COUNT_BY_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT {S.trim('subject')} AS genre, count(*) AS n_movies FROM recs
WHERE {S.present('subject')} GROUP BY 1
"""

TRUNCATED_MEAN_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT {S.trim('actor')} AS name, count(*) AS n_movies,
       CAST(sum(popularity) // count(*) AS BIGINT) AS mean
FROM recs WHERE {S.present('actor')} AND popularity IS NOT NULL GROUP BY 1
"""

DISTINCT_ENTRIES_SQL = f"""
SELECT DISTINCT popularity, title, year FROM movie_catalog
WHERE year IS NOT NULL AND popularity IS NOT NULL AND {S.present('title')}
"""

TRIM_TEXT_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT record_id, {S.trim('subject')} AS subject, {S.trim('actor')} AS actor,
       {S.trim('actress')} AS actress, {S.trim('director')} AS director,
       {S.trim('awards')} AS awards
FROM recs
"""

PAIR_KEY_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT record_id, {S.trim('actor')} || ';' || {S.trim('actress')} AS pair FROM recs
WHERE {S.present('actor')} AND {S.present('actress')}
"""

DECADE_BUCKET_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT record_id, year, {S.decade()} AS decade FROM recs WHERE year IS NOT NULL
"""

AWARD_INDICATOR_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT record_id, awards, CASE WHEN {S.awarded()} THEN 0 ELSE 1 END AS unawarded FROM recs
"""

SINK_REPORT_SQL = f"""
WITH top AS ({pairs.TOP_PAIRS_SQL})
SELECT 'ACTOR-ACTRESS PAIR' || chr(9) || chr(9) || 'POPULARITY' || chr(9) || '0' AS line
UNION ALL
SELECT pair || chr(9) || CAST(score AS VARCHAR) FROM top
"""

SINK_BY_DECADE_SQL = f"""
WITH best AS ({decades.BEST_MOVIE_BY_DECADE_SQL})
SELECT decade, CAST(popularity AS VARCHAR) || chr(9) || title || chr(9) || CAST(year AS VARCHAR)
       AS line
FROM best
"""

DECADE_REPORT_LINES_SQL = f"""
WITH best AS ({decades.BEST_MOVIE_BY_DECADE_SQL})
SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY title, year) AS line_no,
       CAST(popularity AS VARCHAR) || chr(9) || title || chr(9) || CAST(year AS VARCHAR) AS line
FROM best
"""
