"""What each feed of delivered files adds to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans import sql_fragments as S
from marquee.sources.lines import parse_movie_lines

# Files that the manifest does not list count as delivered after all others.
NEVER_LISTED = "9999-12-31 00:00:00"


def feed_contribution(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed: the films (exact title and year) it delivered, those that no
    other feed delivered, and those that none delivered earlier.

    Feeds that deliver a film at the same instant are all first.  A feed
    without films has a row of zeros; files missing from the manifest make
    one more feed, null.  A film is reduced to one row per feed before feeds
    are compared, so one that stands in every file costs no more than another.
    """
    films = (parse_movie_lines(lines, keep=["file_path"]).select("file_path", "title", "year")
             .where(F.col("title").isNotNull() & F.col("year").isNotNull()).distinct())
    deliveries = files.groupBy("file_path", "feed").agg(F.min("delivered_at").alias("at"))
    at = F.coalesce("at", F.lit(NEVER_LISTED).cast("timestamp"))
    by_feed = films.join(deliveries, "file_path", "left").groupBy("title", "year", "feed").agg(F.min(at).alias("at"))
    film = Window.partitionBy("title", "year")
    compared = by_feed.select("feed", F.lit(1).alias("n_films"),
                              (F.count("*").over(film) == 1).cast("int").alias("n_exclusive"),
                              (F.col("at") == F.min("at").over(film)).cast("int").alias("n_first"))
    counts = ["n_films", "n_exclusive", "n_first"]
    known = files.where(F.col("feed").isNotNull()).select("feed").distinct().select("feed", *(F.lit(0).alias(c) for c in counts))
    return compared.unionByName(known).groupBy("feed").agg(*(F.sum(c).alias(c) for c in counts))


FEED_CONTRIBUTION_SQL = f"""
WITH {S.PARSED_LINES_CTE},
d AS (SELECT title, year, feed, min(coalesce(delivered_at, TIMESTAMP '{NEVER_LISTED}')) AS at
      FROM parsed LEFT JOIN catalog_files USING (file_path)
      WHERE title IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
feeds AS (SELECT feed FROM d UNION SELECT feed FROM catalog_files WHERE feed IS NOT NULL),
others AS (SELECT a.*, EXISTS (SELECT 1 FROM d b WHERE b.title = a.title AND b.year = a.year AND b.feed IS DISTINCT FROM a.feed) AS shared,
                  EXISTS (SELECT 1 FROM d b WHERE b.title = a.title AND b.year = a.year AND b.at < a.at) AS beaten FROM d a)
SELECT f.feed, count(title) AS n_films, count(title) FILTER (WHERE NOT shared) AS n_exclusive, count(title) FILTER (WHERE NOT beaten) AS n_first
FROM feeds f LEFT JOIN others o ON o.feed IS NOT DISTINCT FROM f.feed GROUP BY f.feed
"""
