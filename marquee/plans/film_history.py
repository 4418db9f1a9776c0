"""Dated history of each film's popularity and award flag, kept up to date
load by load."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import is_present
from marquee.plans import sql_fragments as S
from marquee.session import checkpoint_root, path_exists

FILM = ["title", "year"]
STATE = ["popularity", "awards"]
FIELDS = ["record_id", "listed_at", *FILM, *STATE]


def film_history(records: DataFrame) -> DataFrame:
    """One row per film (exact title and year) and unbroken period in one
    state: popularity, awards, valid_from and valid_to (null for the last).

    ``records`` holds each record_id once; those without title, year or
    listed_at are left out.  A record sets its film's state from listed_at on;
    a missing value leaves the last known one.  Of records listed at the same
    instant the greatest record_id counts.

    A film's days are worked on apart, each starting from the state that the
    days before left, so a film with a large share of all records does not
    end in one task.
    """
    checkpoint_root(records.sparkSession)
    said = {"popularity": F.col("popularity").isNotNull(), "awards": is_present("awards")}
    instants = (records.where(is_present("title") & F.col("year").isNotNull() & F.col("listed_at").isNotNull())
                       .groupBy(*FILM, F.col("listed_at").alias("at"))
                       .agg(*(F.max(F.when(known, F.struct("record_id", c)))[c].alias(c) for c, known in said.items()))
                       .withColumn("day", F.to_date("at")))
    days = instants.groupBy(*FILM, "day").agg(*(F.max(F.when(F.col(c).isNotNull(), F.struct("at", c)))[c].alias(c) for c in STATE))
    by_day = Window.partitionBy(*FILM).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*FILM, "day", *(F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in STATE),
                       (F.row_number().over(by_day) == 1).alias("first_day"))
    within = Window.partitionBy(*FILM, "day").orderBy("at")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    states = instants.join(days, [*FILM, "day"]).select(
        *FILM, "day", "at", "first_day", F.row_number().over(within).alias("place"),
        *(F.coalesce(F.last(c, ignorenulls=True).over(so_far), f"{c}_before").alias(c) for c in STATE), *(f"{c}_before" for c in STATE))
    same = F.lit(True)
    for c in STATE:
        previous = F.when(F.col("place") == 1, F.col(f"{c}_before")).otherwise(F.lag(c).over(within))
        same = same & F.col(c).eqNullSafe(previous)
    starts = (states.withColumn("same", same).where(~F.col("same") | (F.col("first_day") & (F.col("place") == 1)))
                    .select(*FILM, "day", "at", *STATE).checkpoint())
    next_days = starts.groupBy(*FILM, "day").agg(F.min("at").alias("at"))
    next_days = next_days.select(*FILM, "day", F.lead("at").over(by_day).alias("next_day"))
    return starts.join(next_days, [*FILM, "day"]).select(
        *FILM, *STATE, F.col("at").alias("valid_from"), F.coalesce(F.lead("at").over(within), "next_day").alias("valid_to"))


def _versions(spark: SparkSession, output: str) -> list[str]:
    """Folders of the loads committed so far, oldest first: one short row each."""
    log = os.path.join(output, "versions")
    return [r.folder for r in spark.read.parquet(log).orderBy("number").collect()] if path_exists(spark, log) else []


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """The history as of the last load written under ``output``."""
    return spark.read.parquet(os.path.join(output, _versions(spark, output)[-1], "history"))


def load_into_history(records: DataFrame, output: str) -> DataFrame:
    """Bring the history under ``output`` up to date with ``records`` (each
    record_id once) and return it.

    Records already loaded are passed over, so a load applied twice changes
    nothing.  Late ones take their place by listed_at: the films that a load
    names are worked out anew, all others are copied.  A load is written beside
    the earlier ones and counts once it is committed, so a run that stops
    halfway leaves the table as it was.
    """
    spark, earlier = records.sparkSession, _versions(records.sparkSession, output)
    folder = f"load-{uuid.uuid4().hex[:12]}"
    new = records.select(*FIELDS)
    if earlier:
        loaded = spark.read.parquet(*(os.path.join(output, f, "records") for f in earlier))
        new = new.join(loaded.select("record_id"), "record_id", "left_anti")
    new.write.parquet(os.path.join(output, folder, "records"))
    new = spark.read.parquet(os.path.join(output, folder, "records"))
    if earlier and new.isEmpty():
        return read_history(spark, output)
    history = film_history(new)
    if earlier:
        films = new.select(*FILM).distinct()
        history = film_history(loaded.join(films, FILM, "left_semi").unionByName(new))
        history = history.unionByName(read_history(spark, output).join(films, FILM, "left_anti"))
    history.write.parquet(os.path.join(output, folder, "history"))
    commit = spark.range(1).select(F.lit(len(earlier)).alias("number"), F.lit(folder).alias("folder"))
    commit.write.mode("append").parquet(os.path.join(output, "versions"))
    return read_history(spark, output)


FILM_HISTORY_SQL = f"""
WITH {S.RECORDS_CTE},
e AS (SELECT title, year, listed_at AS ts, arg_max(popularity, record_id) FILTER (WHERE popularity IS NOT NULL) AS p,
             arg_max(awards, record_id) FILTER (WHERE awards <> '') AS a
      FROM recs WHERE title <> '' AND year IS NOT NULL AND listed_at IS NOT NULL GROUP BY ALL),
s AS (SELECT title, year, ts, last_value(p IGNORE NULLS) OVER w AS popularity, last_value(a IGNORE NULLS) OVER w AS awards, row_number() OVER w AS k
      FROM e WINDOW w AS (PARTITION BY title, year ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT *, lag(popularity) OVER v AS p0, lag(awards) OVER v AS a0 FROM s WINDOW v AS (PARTITION BY title, year ORDER BY ts))
SELECT title, year, popularity, awards, ts AS valid_from, lead(ts) OVER (PARTITION BY title, year ORDER BY ts) AS valid_to
FROM c WHERE k = 1 OR popularity IS DISTINCT FROM p0 OR awards IS DISTINCT FROM a0
"""
