"""Actor-actress pair scoring.

A pair's score is the truncated integer mean of its films' adjusted
popularity.  By default films *without* an award gain a 10% bonus (rounded
half up, not capped), which is how the catalogue has always scored pairs;
``bonus_for='awarded'`` gives the bonus to awarded films instead.  When
several pairs share a score only the greatest pair string (code-point
order) represents it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.movie import (
    DEFAULT_PAIR_BONUS,
    adjusted_popularity,
    decade_bucket,
    is_awarded,
    pair_key,
    unawarded_indicator,
)
from marquee.functions.text import is_present
from marquee.plans import sql_fragments as S
from marquee.operators.aggregates import int_div, one_per_value
from marquee.operators.ranking import top_k
from marquee.session import checkpoint_root

TOP_PAIRS = 3


def pair_values(movies: DataFrame, bonus: float = DEFAULT_PAIR_BONUS,
                bonus_for: str = "unawarded", extra: list[str] | None = None) -> DataFrame:
    """Rows that can be scored, as (pair, value, *extra)."""
    extra = extra or []
    kept = movies.where(is_present("actor") & is_present("actress") & is_present("awards")
                        & F.col("popularity").isNotNull())
    return kept.select(pair_key("actor", "actress").alias("pair"),
                       adjusted_popularity("popularity", "awards", bonus, bonus_for).alias("value"),
                       *extra)


def _score(values: DataFrame, keys: list[str]) -> DataFrame:
    return (values.groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("value").alias("_sum"))
                  .withColumn("score", int_div("_sum", "n_movies"))
                  .drop("_sum"))


def pair_scores(movies: DataFrame, bonus: float = DEFAULT_PAIR_BONUS,
                bonus_for: str = "unawarded") -> DataFrame:
    """Every pair with its film count and score."""
    return _score(pair_values(movies, bonus, bonus_for), ["pair"]).select("pair", "n_movies", "score")


def pair_score_winners(movies: DataFrame, bonus: float = DEFAULT_PAIR_BONUS,
                       bonus_for: str = "unawarded") -> DataFrame:
    """One row per distinct score with the greatest pair holding it."""
    scores = pair_scores(movies, bonus, bonus_for)
    return one_per_value(scores, "score", "pair").select("score", "pair")


def top_pairs(movies: DataFrame, k: int = TOP_PAIRS, bonus: float = DEFAULT_PAIR_BONUS,
              bonus_for: str = "unawarded", collapse_ties: bool = True) -> DataFrame:
    """The k best pairs by score.

    ``collapse_ties=True`` keeps one pair per score (k distinct scores);
    ``False`` returns the k highest-scoring pairs, ties broken by pair.
    """
    scores = pair_scores(movies, bonus, bonus_for)
    if collapse_ties:
        scores = one_per_value(scores, "score", "pair")
    return top_k(scores.select("pair", "score"), [F.desc("score"), F.asc("pair")], k,
                 position=None)


def top_pairs_all_ties(movies: DataFrame, k: int = TOP_PAIRS,
                       bonus: float = DEFAULT_PAIR_BONUS,
                       bonus_for: str = "unawarded") -> DataFrame:
    """Every pair whose score is among the k highest distinct scores.

    The per-pair scores (far fewer rows than records) are checkpointed
    once, so the records are de-duplicated and scored only once; the k
    winning scores form a table of at most k rows, broadcast to filter them.
    """
    checkpoint_root(movies.sparkSession)
    scores = pair_scores(movies, bonus, bonus_for).select("pair", "score").checkpoint()
    best = top_k(scores.select("score").distinct(), [F.desc("score")], k, position=None)
    return scores.join(F.broadcast(best), on="score", how="inner").select("pair", "score")


def top_pairs_by_decade(movies: DataFrame, k: int = TOP_PAIRS,
                        bonus: float = DEFAULT_PAIR_BONUS,
                        bonus_for: str = "unawarded") -> DataFrame:
    """Per decade, the k highest pair scores, one pair per score.

    The ranking window runs over (decade, score) winners only, at most one
    row per distinct score in a decade, and Spark limits it per task before
    the shuffle.
    """
    movies = movies.where(F.col("year").isNotNull())
    values = pair_values(movies, bonus, bonus_for,
                         extra=[decade_bucket("year").alias("decade")])
    scores = _score(values, ["decade", "pair"])
    winners = one_per_value(scores, "score", "pair", group=["decade"])
    rank = F.row_number().over(Window.partitionBy("decade").orderBy(F.desc("score")))
    return (winners.withColumn("_rank", rank).where(F.col("_rank") <= k)
                   .select("decade", "score", "pair"))


def pair_movie_counts(movies: DataFrame) -> DataFrame:
    """Films per pair and how many of them won an award."""
    kept = movies.where(is_present("actor") & is_present("actress"))
    return (kept.select(pair_key("actor", "actress").alias("pair"),
                        is_awarded("awards").cast("bigint").alias("_awarded"))
                .groupBy("pair")
                .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("_awarded").alias("n_awarded")))


def adjusted_popularity_per_record(records: DataFrame, bonus: float = DEFAULT_PAIR_BONUS,
                                   bonus_for: str = "unawarded") -> DataFrame:
    """Per record: popularity, the unawarded indicator and the adjusted value."""
    kept = records.where(F.col("popularity").isNotNull())
    return kept.select("record_id", "popularity",
                       unawarded_indicator("awards").alias("unawarded"),
                       adjusted_popularity("popularity", "awards", bonus, bonus_for)
                       .alias("adjusted"))


# --- expected results in DuckDB SQL ------------------------------------

def _pair_values_sql(bonus_for_awarded: bool = False, extra: str = "") -> str:
    cond = "=" if bonus_for_awarded else "<>"
    return f"""v AS (
  SELECT {S.trim('actor')} || ';' || {S.trim('actress')} AS pair{extra},
         CASE WHEN {S.trim('awards')} {cond} 'Yes'
              THEN CAST(floor(popularity + popularity * 0.1::DOUBLE + 0.5) AS BIGINT)
              ELSE CAST(popularity AS BIGINT) END AS value
  FROM recs
  WHERE {S.present('actor')} AND {S.present('actress')} AND {S.present('awards')}
    AND popularity IS NOT NULL)"""


_SCORES = "sc AS (SELECT pair, count(*) AS n_movies, CAST(sum(value) // count(*) AS BIGINT) AS score FROM v GROUP BY pair)"

PAIR_SCORES_SQL = f"""
WITH {S.RECORDS_CTE}, {_pair_values_sql()}, {_SCORES}
SELECT pair, n_movies, score FROM sc
"""

PAIR_SCORE_WINNERS_SQL = f"""
WITH {S.RECORDS_CTE}, {_pair_values_sql()}, {_SCORES}
SELECT score, max(pair) AS pair FROM sc GROUP BY score
"""

TOP_PAIRS_SQL = f"""
WITH {S.RECORDS_CTE}, {_pair_values_sql()}, {_SCORES}
SELECT max(pair) AS pair, score FROM sc GROUP BY score ORDER BY score DESC LIMIT 3
"""

TOP_PAIRS_AWARDED_BONUS_SQL = f"""
WITH {S.RECORDS_CTE}, {_pair_values_sql(bonus_for_awarded=True)}, {_SCORES}
SELECT max(pair) AS pair, score FROM sc GROUP BY score ORDER BY score DESC LIMIT 3
"""

TOP_PAIRS_ALL_TIES_SQL = f"""
WITH {S.RECORDS_CTE}, {_pair_values_sql()}, {_SCORES}
SELECT pair, score FROM sc
WHERE score IN (SELECT DISTINCT score FROM sc ORDER BY score DESC LIMIT 3)
"""

TOP_PAIRS_BY_DECADE_SQL = f"""
WITH {S.RECORDS_CTE}, {_pair_values_sql(extra=", " + S.decade() + " AS decade")},
ds AS (SELECT decade, pair, CAST(sum(value) // count(*) AS BIGINT) AS score
       FROM v WHERE decade IS NOT NULL GROUP BY decade, pair),
w AS (SELECT decade, score, max(pair) AS pair FROM ds GROUP BY decade, score)
SELECT decade, score, pair FROM w
QUALIFY row_number() OVER (PARTITION BY decade ORDER BY score DESC) <= 3
"""

PAIR_MOVIE_COUNTS_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT {S.trim('actor')} || ';' || {S.trim('actress')} AS pair, count(*) AS n_movies,
       CAST(sum(CASE WHEN {S.awarded()} THEN 1 ELSE 0 END) AS BIGINT) AS n_awarded
FROM recs WHERE {S.present('actor')} AND {S.present('actress')} GROUP BY 1
"""

ADJUSTED_POPULARITY_SQL = f"""
WITH {S.RECORDS_CTE}
SELECT record_id, popularity,
       CASE WHEN {S.awarded()} THEN 0 ELSE 1 END AS unawarded,
       CASE WHEN {S.awarded()} THEN CAST(popularity AS BIGINT)
            ELSE CAST(floor(popularity + popularity * 0.1::DOUBLE + 0.5) AS BIGINT) END AS adjusted
FROM recs WHERE popularity IS NOT NULL
"""
