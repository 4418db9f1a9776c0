"""Award counts by period, genre, year and director.

Two readings of "awarded horror films of a period" are kept apart:
:func:`award_counts` counts films of *every* genre in the period per award
flag as written (the catalogue's long-standing report), while
:func:`genre_awards` counts awarded films of one genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.movie import decade_bucket, is_awarded
from marquee.functions.text import is_present, trim_text
from marquee.plans import sql_fragments as S
from marquee.operators.aggregates import count_by

# Period and genre of the awards report.
AWARD_PERIOD = (1952, 1968)
AWARD_GENRE = "Horror"


def award_counts(movies: DataFrame, start: int = AWARD_PERIOD[0],
                 end: int = AWARD_PERIOD[1]) -> DataFrame:
    """Films released in [start, end], any genre, per trimmed award flag."""
    kept = movies.where(F.col("year").between(start, end) & is_present("awards"))
    return count_by(kept.select(trim_text("awards").alias("awards")), ["awards"])


def genre_awards(movies: DataFrame, genre: str = AWARD_GENRE, start: int = AWARD_PERIOD[0],
                 end: int = AWARD_PERIOD[1]) -> DataFrame:
    """Awarded films of ``genre`` released in [start, end]: always one row."""
    kept = movies.where(F.col("year").between(start, end)
                        & (trim_text("subject") == F.lit(genre)) & is_awarded("awards"))
    return kept.agg(F.count(F.lit(1)).alias("n_awarded"))


def award_counts_by_year(movies: DataFrame) -> DataFrame:
    """Films per release year and trimmed award flag, all years."""
    kept = movies.where(F.col("year").isNotNull() & is_present("awards"))
    return count_by(kept.select("year", trim_text("awards").alias("awards")), ["year", "awards"])


def genre_awards_by_genre(movies: DataFrame, start: int = AWARD_PERIOD[0],
                          end: int = AWARD_PERIOD[1]) -> DataFrame:
    """Awarded films of [start, end] per trimmed genre (case kept)."""
    kept = movies.where(F.col("year").between(start, end) & is_present("subject")
                        & is_awarded("awards"))
    return count_by(kept.select(trim_text("subject").alias("subject")), ["subject"],
                    name="n_awarded")


def genre_awards_by_year(spark: SparkSession, movies: DataFrame, genre: str = AWARD_GENRE,
                         start: int = AWARD_PERIOD[0], end: int = AWARD_PERIOD[1]) -> DataFrame:
    """Awarded films of ``genre`` for every year of [start, end], 0 where none.

    The year axis is a generated range of ``end - start + 1`` rows, joined
    to the per-year counts (at most as many rows).
    """
    kept = movies.where(F.col("year").between(start, end)
                        & (trim_text("subject") == F.lit(genre)) & is_awarded("awards"))
    counts = count_by(kept.select("year"), ["year"], name="n_awarded")
    years = spark.range(start, end + 1).select(F.col("id").cast("int").alias("year"))
    return (years.join(F.broadcast(counts), on="year", how="left")
                 .select("year", F.coalesce("n_awarded", F.lit(0)).cast("bigint").alias("n_awarded")))


def award_flag_profile(records: DataFrame) -> DataFrame:
    """Every raw award flag (null included) with its count and whether it
    counts as an award."""
    return (records.groupBy("awards").agg(F.count(F.lit(1)).alias("n_records"))
                   .withColumn("counts_as_award", is_awarded("awards")))


def director_award_rates(movies: DataFrame) -> DataFrame:
    """Per director: films, awarded films and their share."""
    kept = movies.where(is_present("director") & F.col("awards").isNotNull())
    agg = (kept.select(trim_text("director").alias("name"),
                       is_awarded("awards").cast("bigint").alias("_awarded"))
               .groupBy("name")
               .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("_awarded").alias("n_awarded")))
    return agg.withColumn("award_rate", F.col("n_awarded").cast("double") / F.col("n_movies"))


def director_award_effect(records: DataFrame) -> DataFrame:
    """Per director with an awarded film: the year of the first one, and the
    number and exact mean popularity of films of earlier and of later years.

    Films are summed per director and year first, so the comparison with the
    first award sees one row for each year of a career.
    """
    kept = records.where((trim_text("director") != "") & F.col("year").isNotNull() & F.col("popularity").isNotNull())
    years = (kept.groupBy(trim_text("director").alias("name"), "year")
                 .agg(F.count("*").alias("n"), F.sum(F.col("popularity").cast("bigint")).alias("total"), F.bool_or(is_awarded("awards")).alias("won")))
    first = F.min(F.when(F.col("won"), F.col("year"))).over(Window.partitionBy("name"))
    careers = years.withColumn("first_award_year", first).where(F.col("first_award_year").isNotNull())
    sides = []
    for side, here in (("before", F.col("year") < F.col("first_award_year")), ("after", F.col("year") > F.col("first_award_year"))):
        n, total = F.sum(F.when(here, F.col("n"))), F.sum(F.when(here, F.col("total")))
        sides += [F.coalesce(n, F.lit(0)).alias(f"n_{side}"), (total / n).alias(f"mean_{side}")]
    return careers.groupBy("name", "first_award_year").agg(*sides)


def decade_genre_award_counts(movies: DataFrame) -> DataFrame:
    """Films and awarded films per decade and trimmed genre."""
    kept = movies.where(F.col("year").isNotNull() & is_present("subject"))
    return (kept.select(decade_bucket("year").alias("decade"),
                        trim_text("subject").alias("genre"),
                        is_awarded("awards").cast("bigint").alias("_awarded"))
                .groupBy("decade", "genre")
                .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("_awarded").alias("n_awarded")))


# --- expected results in DuckDB SQL ------------------------------------

AWARD_COUNTS_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT {S.trim('awards')} AS awards, count(*) AS n_movies FROM recs
WHERE year BETWEEN 1952 AND 1968 AND {S.present('awards')} GROUP BY 1
"""

GENRE_AWARDS_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT count(*) AS n_awarded FROM recs
WHERE year BETWEEN 1952 AND 1968 AND {S.trim('subject')} = 'Horror' AND {S.awarded()}
"""

AWARD_COUNTS_BY_YEAR_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT year, {S.trim('awards')} AS awards, count(*) AS n_movies FROM recs
WHERE year IS NOT NULL AND {S.present('awards')} GROUP BY 1, 2
"""

GENRE_AWARDS_BY_GENRE_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT {S.trim('subject')} AS subject, count(*) AS n_awarded FROM recs
WHERE year BETWEEN 1952 AND 1968 AND {S.present('subject')} AND {S.awarded()} GROUP BY 1
"""

HORROR_AWARDS_BY_YEAR_SQL = f"""
WITH {S.RECORDS_CTE},
h AS (SELECT year, count(*) AS n FROM recs
      WHERE year BETWEEN 1952 AND 1968 AND {S.trim('subject')} = 'Horror' AND {S.awarded()}
      GROUP BY year)
SELECT CAST(y.range AS INTEGER) AS year, coalesce(h.n, 0) AS n_awarded
FROM range(1952, 1969) y LEFT JOIN h ON h.year = y.range
"""

AWARD_FLAG_PROFILE_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT awards, count(*) AS n_records, {S.awarded()} AS counts_as_award FROM recs GROUP BY awards
"""

DIRECTOR_AWARD_RATES_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT {S.trim('director')} AS name, count(*) AS n_movies,
       CAST(sum(CASE WHEN {S.awarded()} THEN 1 ELSE 0 END) AS BIGINT) AS n_awarded,
       sum(CASE WHEN {S.awarded()} THEN 1 ELSE 0 END) / count(*) AS award_rate
FROM recs WHERE {S.present('director')} AND awards IS NOT NULL GROUP BY 1
"""

DIRECTOR_AWARD_EFFECT_SQL = f"""
WITH {S.RECORDS_CTE},
k AS (SELECT {S.trim('director')} AS name, year, popularity, {S.awarded()} AS won FROM recs
      WHERE {S.trim('director')} <> '' AND year IS NOT NULL AND popularity IS NOT NULL),
f AS (SELECT name, min(year) AS first_award_year FROM k WHERE won GROUP BY 1)
SELECT name, first_award_year,
       count(*) FILTER (WHERE year < first_award_year) AS n_before, avg(popularity) FILTER (WHERE year < first_award_year) AS mean_before,
       count(*) FILTER (WHERE year > first_award_year) AS n_after, avg(popularity) FILTER (WHERE year > first_award_year) AS mean_after
FROM k JOIN f USING (name) GROUP BY 1, 2
"""

DECADE_GENRE_AWARD_COUNTS_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT {S.decade()} AS decade, {S.trim('subject')} AS genre, count(*) AS n_movies,
       CAST(sum(CASE WHEN {S.awarded()} THEN 1 ELSE 0 END) AS BIGINT) AS n_awarded
FROM recs WHERE year IS NOT NULL AND {S.present('subject')} GROUP BY 1, 2
"""
