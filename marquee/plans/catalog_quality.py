"""Catalogue health: redeliveries, completeness, arrival volume, late and
out-of-range records, conflicting listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.movie import LENGTH_DOMAIN, POPULARITY_DOMAIN, YEAR_DOMAIN
from marquee.functions.text import is_blank, is_present
from marquee.plans import sql_fragments as S
from marquee.sources.catalog import distinct_records
from marquee.sources.schema import MOVIE_FIELDS, NUMERIC_FIELDS

# A record is late when it arrives more than this long after it was listed.
LATE_AFTER_HOURS = 12
MICROS_PER_HOUR = 3_600_000_000


def distinct_movies(records: DataFrame) -> DataFrame:
    """Distinct (title, popularity, year) films with the records naming them."""
    kept = records.where(is_present("title") & F.col("popularity").isNotNull()
                         & F.col("year").isNotNull())
    return (kept.groupBy("title", "popularity", "year")
                .agg(F.count_distinct("record_id").alias("n_records")))


def dedup_catalog(records: DataFrame) -> DataFrame:
    """The catalogue with each record_id once, every column unchanged."""
    return distinct_records(records)


def catalog_redeliveries(records: DataFrame) -> DataFrame:
    """record_ids delivered more than once, with copy count and load span."""
    return (records.groupBy("record_id")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.min("loaded_at").alias("first_loaded_at"),
                        F.max("loaded_at").alias("last_loaded_at"))
                   .where(F.col("copies") > 1))


def catalog_column_profile(records: DataFrame) -> DataFrame:
    """Per film column: rows, nulls, blanks (text only) and distinct raw values.

    The nine columns are unpivoted into (column_name, value) rows so one
    aggregation, keyed by column and value, serves every column.
    """
    projected = records.select(
        *[F.col(c).cast("string").alias(f"_v_{c}") for c in MOVIE_FIELDS],
        *[(is_blank(c) if c not in NUMERIC_FIELDS else F.lit(False)).alias(f"_b_{c}")
          for c in MOVIE_FIELDS])
    args = ", ".join(f"'{c}', `_v_{c}`, `_b_{c}`" for c in MOVIE_FIELDS)
    long = projected.select(
        F.expr(f"stack({len(MOVIE_FIELDS)}, {args}) as (column_name, value, blank)"))
    return (long.groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(F.col("value").isNull()).alias("n_null"),
                     F.count_if(F.coalesce("blank", F.lit(False))).alias("n_blank"),
                     F.count_distinct("value").alias("n_distinct")))


def hour_start(ts: str) -> Column:
    """The UTC hour a timestamp falls in, independent of the session zone."""
    seconds = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def _lag_micros() -> Column:
    return F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("listed_at"))


def load_volume_by_hour(records: DataFrame) -> DataFrame:
    """Records per arrival hour, and how many were listed over 12 hours earlier."""
    late = (_lag_micros() > LATE_AFTER_HOURS * MICROS_PER_HOUR)
    return (records.select(hour_start("loaded_at").alias("hour"), late.alias("_late"))
                   .groupBy("hour")
                   .agg(F.count(F.lit(1)).alias("n_records"),
                        F.count_if("_late").alias("n_late")))


def late_records(records: DataFrame) -> DataFrame:
    """Records that arrived more than 12 hours after their listing time."""
    lag = _lag_micros()
    return (records.where(lag > LATE_AFTER_HOURS * MICROS_PER_HOUR)
                   .select("record_id", "source_file",
                           (lag.cast("double") / MICROS_PER_HOUR).alias("lag_hours")))


def out_of_range_values(records: DataFrame) -> DataFrame:
    """(record_id, column, value) for year, length or popularity outside
    their documented domains."""
    domains = {"year": YEAR_DOMAIN, "length": LENGTH_DOMAIN, "popularity": POPULARITY_DOMAIN}
    args = ", ".join(f"'{c}', `{c}`" for c in domains)
    long = records.select("record_id", F.expr(f"stack({len(domains)}, {args}) as (column, value)"))
    outside = None
    for c, (low, high) in domains.items():
        cond = (F.col("column") == c) & ~F.col("value").between(low, high)
        outside = cond if outside is None else outside | cond
    return long.where(F.col("value").isNotNull() & outside)


def title_year_conflicts(records: DataFrame) -> DataFrame:
    """(title, year) films listed under several record_ids that disagree on
    popularity or on the raw award flag."""
    kept = records.where(is_present("title") & F.col("year").isNotNull())
    agg = (kept.groupBy("title", "year")
               .agg(F.count(F.lit(1)).alias("n_records"),
                    F.min("awards").alias("_first_award"),
                    F.max("awards").alias("_last_award"),
                    F.min("popularity").alias("min_popularity"),
                    F.max("popularity").alias("max_popularity")))
    return (agg.where((F.col("n_records") > 1) & ((F.col("min_popularity") < F.col("max_popularity"))
                                                   | (F.col("_first_award") < F.col("_last_award"))))
               .drop("_first_award", "_last_award"))


# --- expected results in DuckDB SQL ------------------------------------

DISTINCT_MOVIES_SQL = f"""
SELECT title, popularity, year, count(DISTINCT record_id) AS n_records FROM movie_catalog
WHERE {S.present('title')} AND popularity IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3
"""

CATALOG_COLUMN_PROFILE_SQL = f"WITH {S.RECORDS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    + ("0::BIGINT" if c in NUMERIC_FIELDS
       else f"count(*) FILTER (WHERE {S.trim(c)} = '')")
    + f" AS n_blank, count(DISTINCT {c}) AS n_distinct FROM recs"
    for c in MOVIE_FIELDS)

CATALOG_REDELIVERIES_SQL = """
SELECT record_id, count(*) AS copies, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM movie_catalog GROUP BY record_id HAVING count(*) > 1
"""

LOAD_VOLUME_BY_HOUR_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT make_timestamp((epoch_us(loaded_at) // 3600000000) * 3600000000) AS hour,
       count(*) AS n_records,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(listed_at) > 12 * 3600000000) AS n_late
FROM recs GROUP BY 1
"""

LATE_RECORDS_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT record_id, source_file, (epoch_us(loaded_at) - epoch_us(listed_at)) / 3600000000.0 AS lag_hours
FROM recs WHERE epoch_us(loaded_at) - epoch_us(listed_at) > 12 * 3600000000
"""

OUT_OF_RANGE_VALUES_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT record_id, 'year' AS "column", year AS value FROM recs WHERE year NOT BETWEEN 1920 AND 1997
UNION ALL
SELECT record_id, 'length', length FROM recs WHERE length NOT BETWEEN 5 AND 450
UNION ALL
SELECT record_id, 'popularity', popularity FROM recs WHERE popularity NOT BETWEEN 0 AND 100
"""

TITLE_YEAR_CONFLICTS_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT title, year, count(*) AS n_records, min(popularity) AS min_popularity,
       max(popularity) AS max_popularity
FROM recs WHERE {S.present('title')} AND year IS NOT NULL GROUP BY 1, 2
HAVING count(*) > 1 AND (count(DISTINCT popularity) > 1 OR count(DISTINCT awards) > 1)
"""

DEDUP_CATALOG_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT * FROM recs
"""
