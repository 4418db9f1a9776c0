"""Stability of actors, actresses and directors.

A person's films give popularity values x1..xn.  The catalogue's
stability statistics use the truncated integer mean ``m = sum div n`` and
the variance around it, ``sum((xi - m)^2) / n``; ``exact=True`` uses the
true average and the population variance instead.  "Most stable" means
highest mean first, lower variance breaking ties, then the name, so the
order is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.movie import decade_bucket
from marquee.functions.text import is_present, trim_text
from marquee.plans import sql_fragments as S
from marquee.operators.aggregates import dispersion
from marquee.operators.ranking import global_positions, top_k
from marquee.sources.schema import PERSON_ROLES

TOP_PEOPLE = 5


def stability_order() -> list:
    """Highest mean first, then lower variance, then name (a total order)."""
    return [F.desc("mean"), F.asc("variance"), F.asc("name")]


def _check_role(role: str) -> None:
    if role not in PERSON_ROLES:
        raise ValueError(f"role must be one of {PERSON_ROLES}, got {role!r}")


def role_values(movies: DataFrame, role: str, extra: list | None = None) -> DataFrame:
    """(name, popularity, *extra) for rows naming someone in ``role``."""
    _check_role(role)
    kept = movies.where(is_present(role) & F.col("popularity").isNotNull())
    return kept.select(trim_text(role).alias("name"), "popularity", *(extra or []))


def popularity_stats(movies: DataFrame, role: str, exact: bool = False) -> DataFrame:
    """Per person: n_movies, mean, variance, stddev."""
    stats = dispersion(role_values(movies, role), ["name"], "popularity", exact=exact)
    return stats.select("name", "n_movies", "mean", "variance", "stddev")


def stable_people(movies: DataFrame, role: str, k: int = TOP_PEOPLE, min_movies: int = 1,
                  exact: bool = False) -> DataFrame:
    """The k most stable people of a role, numbered 1..k."""
    stats = popularity_stats(movies, role, exact=exact)
    if min_movies > 1:
        stats = stats.where(F.col("n_movies") >= min_movies)
    best = top_k(stats, stability_order(), k)
    return best.select(F.col("position").cast("int").alias("position"),
                       "name", "mean", "variance", "stddev")


def stability_ranking(movies: DataFrame, role: str, exact: bool = False) -> DataFrame:
    """Every person of a role with a distinct position 1..N."""
    stats = popularity_stats(movies, role, exact=exact)
    ranked = global_positions(stats, stability_order())
    return ranked.select("position", "name", "mean", "variance", "stddev")


def stable_people_by_genre(movies: DataFrame, role: str = "actor", k: int = TOP_PEOPLE,
                           exact: bool = False) -> DataFrame:
    """Within each genre (trimmed subject, case kept), the k most stable people.

    ``row_number() <= k`` over a per-genre window lets Spark insert a
    partial group limit before the shuffle, so each task sends at most k
    people per genre however many people a genre has.
    """
    movies = movies.where(is_present("subject"))
    values = role_values(movies, role, extra=[trim_text("subject").alias("genre")])
    stats = dispersion(values, ["genre", "name"], "popularity", exact=exact)
    rank = F.row_number().over(Window.partitionBy("genre").orderBy(*stability_order()))
    return (stats.withColumn("position", rank).where(F.col("position") <= k)
                 .select("genre", F.col("position").cast("int").alias("position"),
                         "name", "mean", "variance", "stddev"))


def stable_people_by_decade(movies: DataFrame, role: str = "actor", k: int = TOP_PEOPLE,
                            exact: bool = False) -> DataFrame:
    """Within each decade bucket, the k most stable people of ``role``; the
    same partial group limit as the per-genre ranking keeps the shuffle to
    k people per decade and task."""
    movies = movies.where(F.col("year").isNotNull())
    values = role_values(movies, role, extra=[decade_bucket("year").alias("decade")])
    stats = dispersion(values, ["decade", "name"], "popularity", exact=exact)
    rank = F.row_number().over(Window.partitionBy("decade").orderBy(*stability_order()))
    return (stats.withColumn("position", rank).where(F.col("position") <= k)
                 .select("decade", F.col("position").cast("int").alias("position"),
                         "name", "mean", "variance", "stddev"))


def people_decade_stats(movies: DataFrame, role: str = "actor") -> DataFrame:
    """Per person and decade: film count, truncated mean and its variance."""
    movies = movies.where(F.col("year").isNotNull())
    values = role_values(movies, role, extra=[decade_bucket("year").alias("decade")])
    stats = dispersion(values, ["name", "decade"], "popularity")
    return stats.select("name", "decade", "n_movies", "mean", "variance")


# --- expected results in DuckDB SQL ------------------------------------

def _stats_sql(role: str, exact: bool = False, by: str = "") -> str:
    """Per-person statistics over de-duplicated records, as CTE ``st``."""
    keys = f"{by}, name" if by else "name"
    if exact:
        stats = f"""st AS (SELECT {keys}, count(*) AS n_movies, avg(x) AS mean,
                   var_pop(x) AS variance, stddev_pop(x) AS stddev FROM v GROUP BY {keys})"""
    else:
        stats = f"""s AS (SELECT {keys}, count(*) AS n, CAST(sum(x) // count(*) AS BIGINT) AS m
                   FROM v GROUP BY {keys}),
st AS (SELECT {keys}, n AS n_movies, CAST(m AS DOUBLE) AS mean,
              CAST(sum((x - m) * (x - m)) AS DOUBLE) / n AS variance,
              sqrt(CAST(sum((x - m) * (x - m)) AS DOUBLE) / n) AS stddev
       FROM v JOIN s USING ({keys}) GROUP BY {keys}, n, m)"""
    extra = f", {by}" if by else ""
    return f"""{S.RECORDS_CTE},
v AS (SELECT {S.trim(role)} AS name, popularity AS x{extra} FROM recs
      WHERE {S.present(role)} AND popularity IS NOT NULL),
{stats}"""


def _top_sql(role: str, exact: bool = False, min_movies: int = 1) -> str:
    return f"""WITH {_stats_sql(role, exact)}
SELECT CAST(row_number() OVER (ORDER BY mean DESC, variance, name) AS INTEGER) AS position,
       name, mean, variance, stddev
FROM st WHERE n_movies >= {min_movies}
ORDER BY mean DESC, variance, name LIMIT 5"""


def _popularity_stats_sql(role: str) -> str:
    return f"WITH {_stats_sql(role)} SELECT name, n_movies, mean, variance, stddev FROM st"


def _ranking_sql(role: str) -> str:
    return f"""WITH {_stats_sql(role)}
SELECT row_number() OVER (ORDER BY mean DESC, variance, name) AS position,
       name, mean, variance, stddev FROM st"""


STABLE_ACTORS_SQL = _top_sql("actor")
STABLE_ACTRESSES_SQL = _top_sql("actress")
STABLE_DIRECTORS_SQL = _top_sql("director")
STABLE_ACTORS_EXACT_SQL = _top_sql("actor", exact=True)
STABLE_ACTRESSES_EXACT_SQL = _top_sql("actress", exact=True)
STABLE_DIRECTORS_EXACT_SQL = _top_sql("director", exact=True)
STABLE_ACTORS_MIN_MOVIES_SQL = _top_sql("actor", min_movies=10)
STABLE_DIRECTORS_MIN_MOVIES_SQL = _top_sql("director", min_movies=10)
ACTOR_POPULARITY_STATS_SQL = _popularity_stats_sql("actor")
ACTRESS_POPULARITY_STATS_SQL = _popularity_stats_sql("actress")
DIRECTOR_POPULARITY_STATS_SQL = _popularity_stats_sql("director")
ACTOR_STABILITY_RANKING_SQL = _ranking_sql("actor")
ACTRESS_STABILITY_RANKING_SQL = _ranking_sql("actress")
DIRECTOR_STABILITY_RANKING_SQL = _ranking_sql("director")

def _by_genre_sql(role: str) -> str:
    stats = _stats_sql(role, by="genre").replace(
        "FROM recs", "FROM (SELECT *, " + S.trim("subject") + " AS genre FROM recs WHERE "
        + S.present("subject") + ")")
    return f"""
WITH {stats}
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY mean DESC, variance, name)
                   AS INTEGER) AS position, name, mean, variance, stddev
FROM st QUALIFY position <= 5
"""


def _decade_stats_sql(role: str) -> str:
    stats = _stats_sql(role, by="decade").replace(
        "FROM recs", "FROM (SELECT *, " + S.decade() + " AS decade FROM recs WHERE year IS NOT NULL)")
    return f"""
WITH {stats}
SELECT name, decade, n_movies, mean, variance FROM st
"""


STABLE_ACTORS_BY_GENRE_SQL = _by_genre_sql("actor")
STABLE_ACTORS_BY_DECADE_SQL = f"""
WITH {_stats_sql("actor", by="decade").replace(
    "FROM recs", "FROM (SELECT *, " + S.decade() + " AS decade FROM recs WHERE year IS NOT NULL)")}
SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY mean DESC, variance, name)
                    AS INTEGER) AS position, name, mean, variance, stddev
FROM st QUALIFY position <= 5
"""
STABLE_DIRECTORS_BY_GENRE_SQL = _by_genre_sql("director")
ACTOR_DECADE_STATS_SQL = _decade_stats_sql("actor")
DIRECTOR_DECADE_STATS_SQL = _decade_stats_sql("director")
STABLE_ACTRESSES_MIN_MOVIES_SQL = _top_sql("actress", min_movies=10)
