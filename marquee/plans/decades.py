"""Per-decade analyses: blockbusters, film counts, length leaders,
popularity distribution.

Inputs are typed movie rows (year, length, title, popularity, ...); the
caller decides whether catalogue records were de-duplicated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.movie import decade_bucket
from marquee.functions.text import is_present
from marquee.plans import sql_fragments as S
from marquee.operators.aggregates import count_by
from marquee.operators.ranking import top_per_group

# Quantiles reported per decade, and the sketch accuracy used for them
# (relative rank error about 1/accuracy).
POPULARITY_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def with_decade(movies: DataFrame) -> DataFrame:
    return movies.withColumn("decade", decade_bucket("year"))


def best_movie_by_decade(movies: DataFrame) -> DataFrame:
    """The most popular films of each decade, ties kept, repeats removed.

    Needs year, title (non-empty, compared as written) and popularity.
    The nine decade buckets bound the winners table to nine rows, so it is
    broadcast; the final ``distinct`` is keyed on the film, not the decade,
    so a crowded decade still spreads over all tasks.
    """
    rows = with_decade(movies.where(F.col("year").isNotNull() & F.col("popularity").isNotNull()
                                    & is_present("title"))
                             .select("year", "title", "popularity"))
    winners = top_per_group(rows, ["decade"], "popularity", k=1, broadcast_winners=True)
    return winners.select("decade", "popularity", "title", "year").distinct()


def best_movies_by_decade_top(movies: DataFrame, k: int = 3) -> DataFrame:
    """Films holding one of the k highest distinct popularity values of
    their decade, with that value's dense rank."""
    rows = with_decade(movies.where(F.col("year").isNotNull() & F.col("popularity").isNotNull()
                                    & is_present("title"))
                             .select("year", "title", "popularity"))
    ranked = top_per_group(rows, ["decade"], "popularity", k=k, rank_name="value_rank",
                           broadcast_winners=True)
    return (ranked.select("decade", F.col("value_rank").cast("int").alias("value_rank"),
                          "popularity", "title", "year")
                  .distinct())


def movies_per_decade(movies: DataFrame) -> DataFrame:
    """Films per decade bucket (rows with a year)."""
    return count_by(with_decade(movies.where(F.col("year").isNotNull()).select("year")),
                    ["decade"])


def longest_movies_by_decade(movies: DataFrame) -> DataFrame:
    """The longest films of each decade, ties kept, repeats removed."""
    rows = with_decade(movies.where(F.col("year").isNotNull() & F.col("length").isNotNull()
                                    & is_present("title"))
                             .select("year", "title", "length"))
    winners = top_per_group(rows, ["decade"], "length", k=1, broadcast_winners=True)
    return winners.select("decade", "length", "title", "year").distinct()


def popularity_band(popularity: str = "popularity", width: int = 10):
    """Lower edge of the popularity band of the given width (floor, so -5 -> -10)."""
    p = F.col(popularity).cast("bigint")
    return (p - F.pmod(p, F.lit(width))).cast("int")


def popularity_histogram_by_decade(movies: DataFrame, width: int = 10) -> DataFrame:
    """Rows per (decade, popularity band of ``width``)."""
    rows = with_decade(movies.where(F.col("year").isNotNull() & F.col("popularity").isNotNull())
                             .select("year", "popularity"))
    return count_by(rows.withColumn("band", popularity_band("popularity", width)),
                    ["decade", "band"])


def approx_popularity_quantiles_by_decade(movies: DataFrame,
                                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact film count and approximate p50/p90/p99 of popularity per decade.

    ``percentile_approx`` keeps a mergeable quantile sketch per decade, so
    each task sends one sketch per decade and the answer is a value that
    occurs in the data.
    """
    rows = with_decade(movies.where(F.col("year").isNotNull() & F.col("popularity").isNotNull())
                             .select("year", "popularity"))
    q = F.percentile_approx("popularity", list(POPULARITY_QUANTILES), accuracy)
    agg = rows.groupBy("decade").agg(F.count(F.lit(1)).alias("n_movies"), q.alias("_q"))
    return agg.select("decade", "n_movies",
                      *[F.col("_q")[i].cast("int").alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


# --- expected results in DuckDB SQL ------------------------------------

_M_TITLED = (f"m AS (SELECT year, title, popularity, length, {S.decade()} AS decade "
             f"FROM movie_catalog WHERE year IS NOT NULL AND {S.present('title')})")

BEST_MOVIE_BY_DECADE_SQL = f"""
WITH {_M_TITLED}
SELECT DISTINCT decade, popularity, title, year FROM m WHERE popularity IS NOT NULL
QUALIFY popularity = max(popularity) OVER (PARTITION BY decade)
"""

BEST_MOVIES_BY_DECADE_TOP3_SQL = f"""
WITH {_M_TITLED},
v AS (SELECT DISTINCT decade, popularity FROM m WHERE popularity IS NOT NULL),
r AS (SELECT decade, popularity,
             dense_rank() OVER (PARTITION BY decade ORDER BY popularity DESC) AS value_rank FROM v)
SELECT DISTINCT m.decade, CAST(r.value_rank AS INTEGER) AS value_rank, m.popularity, m.title, m.year
FROM m JOIN r ON m.decade = r.decade AND m.popularity = r.popularity
WHERE r.value_rank <= 3
"""

LONGEST_MOVIES_BY_DECADE_SQL = f"""
WITH {_M_TITLED}
SELECT DISTINCT decade, length, title, year FROM m WHERE length IS NOT NULL
QUALIFY length = max(length) OVER (PARTITION BY decade)
"""

MOVIES_PER_DECADE_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT {S.decade()} AS decade, count(*) AS n_movies FROM recs WHERE year IS NOT NULL GROUP BY 1
"""

POPULARITY_HISTOGRAM_BY_DECADE_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT {S.decade()} AS decade, CAST(floor(popularity / 10.0) * 10 AS INTEGER) AS band,
       count(*) AS n_movies
FROM recs WHERE year IS NOT NULL AND popularity IS NOT NULL GROUP BY 1, 2
"""
