"""One master row per film, merged from the typed catalogue and delivered text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import empty_to_null
from marquee.plans import sql_fragments as S
from marquee.sources.lines import parse_movie_lines
from marquee.sources.schema import MOVIE_FIELDS, TEXT_FIELDS

KEY = ["title", "year"]
MERGED = [c for c in MOVIE_FIELDS if c not in KEY]


def _dated(rows: DataFrame, date: Column, is_line: bool) -> DataFrame:
    return rows.select(date.alias("dated"), F.lit(is_line).alias("is_line"), *(empty_to_null(c).alias(c) if c in TEXT_FIELDS else c for c in MOVIE_FIELDS))


def film_master(records: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per exact (title, year): every other field by itself holds its
    value in the newest row where it is known, wherever that came from.

    ``records`` holds each record_id once and is dated by loaded_at;
    ``lines`` are dated by the first delivery of their file, files missing from
    the manifest counting as oldest.  Of values with the same date the greatest
    wins.  ``n_records`` and ``n_lines`` count the film's rows.  Rows without a
    title or year are left out.

    One aggregation keeps a (date, value) pair per field, folded in every task
    before the shuffle, so a film listed in a third of all rows costs no
    more than another.
    """
    first = files.groupBy("file_path").agg(F.min("delivered_at").alias("delivered_at"))
    delivered = parse_movie_lines(lines, keep=["file_path"]).join(first, "file_path", "left")
    rows = _dated(records, F.col("loaded_at"), False).unionByName(_dated(delivered, F.col("delivered_at"), True))
    # In a comparison of structs a null date comes first.
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("dated", c)))[c].alias(c) for c in MERGED]
    return (rows.where(F.col("title").isNotNull() & F.col("year").isNotNull()).groupBy(*KEY)
                .agg(*newest, F.count_if(~F.col("is_line")).alias("n_records"), F.count_if("is_line").alias("n_lines"))
                .select("title", "year", *MERGED, "n_records", "n_lines"))


def film_master_job(records: DataFrame, lines: DataFrame, files: DataFrame, output: str) -> DataFrame:
    """Write the master table under ``output`` (which must not hold one yet) and return it."""
    path = os.path.join(output, "films")
    film_master(records, lines, files).write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.parquet(path)


FILM_MASTER_SQL = f"""
WITH {S.RECORDS_CTE},
{S.PARSED_LINES_CTE},
first AS (SELECT file_path, min(delivered_at) AS dated FROM catalog_files GROUP BY 1),
rows_ AS (
  SELECT loaded_at AS dated, 1 AS r, {", ".join(f"nullif({c}, '') AS {c}" if c in TEXT_FIELDS else c for c in MOVIE_FIELDS)} FROM recs
  UNION ALL
  SELECT coalesce(dated, TIMESTAMP '0001-01-01'), 0, {", ".join(MOVIE_FIELDS)} FROM parsed LEFT JOIN first USING (file_path))
SELECT title, year, {", ".join(f"(array_agg({c} ORDER BY dated DESC, {c} DESC) FILTER (WHERE {c} IS NOT NULL))[1] AS {c}" for c in MERGED)},
       count(*) FILTER (WHERE r = 1) AS n_records, count(*) FILTER (WHERE r = 0) AS n_lines
FROM rows_ WHERE title IS NOT NULL AND year IS NOT NULL GROUP BY title, year
"""
