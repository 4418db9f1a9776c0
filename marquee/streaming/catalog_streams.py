"""Structured Streaming versions of the catalogue reports.

Catalogue records arrive as Parquet files.  Each stream keeps its state in
Spark's state store under a checkpoint folder, so a restarted query goes
on from the last committed micro-batch: nothing is lost or counted twice.

* Redelivered copies are dropped with a streaming ``dropDuplicates`` on
  ``record_id``, which remembers the id of every record that passes the
  report's filters.
* Aggregates run in update mode; each micro-batch appends the rows it
  changed to a changelog (:mod:`marquee.streaming.changelog`), and the
  report reads the latest row per key, then ranks it with the same batch
  operators the batch reports use.
* Decade blockbusters keep only each decade's current leaders: every
  micro-batch merges its films with the previous leaders and appends the
  new leaders under its batch id.
* The de-duplicated catalogue goes to the file sink, which commits each
  micro-batch's files exactly once.
* Ingested lines are appended load by load; a list of the loaded paths
  tells which loads are complete and which paths come again.

Every ``start_*`` function returns the running :class:`StreamingQuery`;
every ``*_result`` function reads the current report from the output
folder; ``run_*`` does both, processing all data available now.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from marquee.functions.movie import decade_bucket
from marquee.functions.text import is_present, trim_text
from marquee.session import path_exists
from marquee.operators.aggregates import finish_dispersion, int_div, moments, one_per_value
from marquee.operators.ranking import top_k, top_per_group
from marquee.plans import awards as award_plans
from marquee.plans.pairs import pair_values
from marquee.plans.stability import TOP_PEOPLE, role_values, stability_order
from marquee.sources.lines import parse_movie_lines_with_problems
from marquee.sources.schema import (
    CATALOG_LINES_SCHEMA,
    LOADED_MOVIE_SCHEMA,
    MOVIE_CATALOG_SCHEMA,
    MOVIE_FIELDS,
)
from marquee.streaming.changelog import BATCH_COLUMN, changelog_writer, latest_rows

CHANGES = "changes"
RECORDS = "records"


# --- sources ---------------------------------------------------------------

def read_catalog_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Catalogue records from the Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(MOVIE_CATALOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_lines_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines (file_path, byte_offset, line) arriving under ``path``."""
    reader = spark.readStream.schema(CATALOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def drop_redelivered(records: DataFrame) -> DataFrame:
    """Each record_id once; the first copy to arrive is kept."""
    return records.dropDuplicates(["record_id"])


# --- running ---------------------------------------------------------------

def _start_changelog(aggregate: DataFrame, output: str, checkpoint: str, name: str,
                     available_now: bool) -> StreamingQuery:
    writer = (aggregate.writeStream.outputMode("update")
                       .foreachBatch(changelog_writer(os.path.join(output, CHANGES)))
                       .option("checkpointLocation", checkpoint)
                       .queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _start_files(records: DataFrame, path: str, checkpoint: str, name: str,
                 available_now: bool) -> StreamingQuery:
    writer = (records.writeStream.outputMode("append").format("parquet")
                     .option("path", path)
                     .option("checkpointLocation", checkpoint)
                     .queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _changes(spark: SparkSession, output: str, keys: list[str], schema: str) -> DataFrame:
    return latest_rows(spark, os.path.join(output, CHANGES), keys, schema)


# --- award counts ------------------------------------------------------------

def award_count_changes(records: DataFrame) -> DataFrame:
    kept = drop_redelivered(records.where(
        F.col("year").between(*award_plans.AWARD_PERIOD) & is_present("awards")))
    return (kept.select(trim_text("awards").alias("awards"))
                .groupBy("awards").agg(F.count(F.lit(1)).alias("n_movies")))


def start_award_counts(records: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True, **kw) -> StreamingQuery:
    return _start_changelog(award_count_changes(records, **kw), output, checkpoint,
                            "award_counts", available_now)


def award_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return _changes(spark, output, ["awards"], "awards string, n_movies bigint")


# --- awarded horror films -----------------------------------------------------

def horror_award_changes(records: DataFrame) -> DataFrame:
    kept = drop_redelivered(records.where(
        F.col("year").between(*award_plans.AWARD_PERIOD)
        & (trim_text("subject") == F.lit(award_plans.AWARD_GENRE))
        & (trim_text("awards") == F.lit("Yes"))))
    return kept.groupBy().agg(F.count(F.lit(1)).alias("n_awarded"))


def start_horror_awards(records: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True, **kw) -> StreamingQuery:
    return _start_changelog(horror_award_changes(records, **kw), output, checkpoint,
                            "horror_awards", available_now)


def horror_awards_result(spark: SparkSession, output: str) -> DataFrame:
    """One row: the current count, 0 before any match."""
    current = _changes(spark, output, [], "n_awarded bigint")
    total = current.agg(F.max("n_awarded")).scalar()
    return spark.range(1).select(F.coalesce(total, F.lit(0)).cast("bigint").alias("n_awarded"))


# --- stable actors --------------------------------------------------------------

def stability_changes(records: DataFrame, role: str = "actor") -> DataFrame:
    """Per-name state: count, sum and sum of squares of popularity."""
    return moments(role_values(drop_redelivered(records), role),
                   ["name"], "popularity")


def start_stable_people(records: DataFrame, output: str, checkpoint: str, role: str = "actor",
                        available_now: bool = True, **kw) -> StreamingQuery:
    return _start_changelog(stability_changes(records, role, **kw), output, checkpoint,
                            f"stable_{role}s", available_now)


def stable_people_result(spark: SparkSession, output: str, k: int = TOP_PEOPLE) -> DataFrame:
    state = _changes(spark, output, ["name"], "name string, n_movies bigint, _s bigint, _q bigint")
    best = top_k(finish_dispersion(state), stability_order(), k)
    return best.select(F.col("position").cast("int").alias("position"),
                       "name", "mean", "variance", "stddev")


# --- top pairs ---------------------------------------------------------------

def pair_changes(records: DataFrame) -> DataFrame:
    """Per-pair state: film count and sum of adjusted popularity."""
    values = pair_values(drop_redelivered(records))
    return values.groupBy("pair").agg(F.count(F.lit(1)).alias("n_movies"),
                                      F.sum("value").alias("_sum"))


def start_top_pairs(records: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True, **kw) -> StreamingQuery:
    return _start_changelog(pair_changes(records, **kw), output, checkpoint, "top_pairs",
                            available_now)


def top_pairs_result(spark: SparkSession, output: str, k: int = 3) -> DataFrame:
    state = _changes(spark, output, ["pair"], "pair string, n_movies bigint, _sum bigint")
    scores = state.withColumn("score", int_div("_sum", "n_movies"))
    winners = one_per_value(scores, "score", "pair")
    return top_k(winners.select("pair", "score"), [F.desc("score")], k, position=None)


# --- decade blockbusters ------------------------------------------------------

LEADERS = "leaders"
FILM_COLUMNS = ["decade", "popularity", "title", "year"]
FILM_SCHEMA = "decade string, popularity int, title string, year int"


def _candidate_films(records: DataFrame) -> DataFrame:
    kept = records.where(F.col("year").isNotNull() & F.col("popularity").isNotNull()
                         & is_present("title"))
    return kept.select(decade_bucket("year").alias("decade"), "popularity", "title", "year")


def _leaders_before(spark: SparkSession, path: str, batch_id: int | None) -> DataFrame:
    """Leaders written by the latest batch before ``batch_id`` (all batches
    when None); a replayed batch's second copy collapses in ``distinct``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], FILM_SCHEMA)
    log = spark.read.parquet(path)
    if batch_id is not None:
        log = log.where(F.col(BATCH_COLUMN) < batch_id)
    latest = log.agg(F.max(BATCH_COLUMN)).scalar()
    return log.where(F.col(BATCH_COLUMN) == latest).select(*FILM_COLUMNS).distinct()


def leader_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function keeping only each decade's current leaders.

    The highest popularity of a decade never falls, so a film below it can
    never lead again: the state is the previous leaders plus the batch's
    candidates, ranked per decade, and it is as small as the answer.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        previous = _leaders_before(batch.sparkSession, path, batch_id)
        candidates = batch.select(*FILM_COLUMNS).unionByName(previous)
        leaders = top_per_group(candidates, ["decade"], "popularity", k=1,
                                broadcast_winners=True).select(*FILM_COLUMNS).distinct()
        leaders.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")) \
               .write.mode("append").parquet(path)
    return write


def start_best_movie_by_decade(records: DataFrame, output: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    writer = (_candidate_films(records).writeStream
              .foreachBatch(leader_writer(os.path.join(output, LEADERS)))
              .option("checkpointLocation", checkpoint)
              .queryName("best_movie_by_decade"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def best_movie_by_decade_result(spark: SparkSession, output: str) -> DataFrame:
    return _leaders_before(spark, os.path.join(output, LEADERS), None)


# --- listings per hour (event time) ----------------------------------------------

def listing_changes(records: DataFrame) -> DataFrame:
    """Records per UTC hour of ``listed_at``.

    No record is ever dropped as late: the hourly windows stay in state,
    one small row per hour.
    """
    kept = drop_redelivered(records)
    return (kept.groupBy(F.window("listed_at", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("n_records"))
                .select(F.col("w.start").alias("window_start"), "n_records"))


def start_listing_counts(records: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True, **kw) -> StreamingQuery:
    return _start_changelog(listing_changes(records, **kw), output, checkpoint,
                            "listing_counts", available_now)


def listing_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return _changes(spark, output, ["window_start"], "window_start timestamp, n_records bigint")


# --- de-duplicated catalogue --------------------------------------------------

def start_catalog_dedup(records: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    return _start_files(drop_redelivered(records),
                        os.path.join(output, RECORDS), checkpoint, "catalog_dedup",
                        available_now)


def catalog_dedup_result(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(MOVIE_CATALOG_SCHEMA).parquet(os.path.join(output, RECORDS))


# --- ingesting delivered lines ------------------------------------------------

INGESTED_SCHEMA = StructType([*LOADED_MOVIE_SCHEMA.fields, StructField("problem", StringType()),
                              StructField("n_fields", IntegerType()), StructField("load_id", StringType()),
                              StructField("rejected", BooleanType())])
LOADED_PATHS = "loaded_paths"
LOADED_PATHS_SCHEMA = "file_path string, load_id string"


def _loaded_paths(spark: SparkSession, output: str) -> DataFrame:
    path = os.path.join(output, LOADED_PATHS)
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOADED_PATHS_SCHEMA)
    return spark.read.schema(LOADED_PATHS_SCHEMA).parquet(path)


def ingest_writer(output: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending a batch's typed rows (with each line's
    layout problem) to the table under ``output``; a line already ingested, as
    in a redelivered path, is dropped.

    The table itself is the memory of what was ingested.  Its rows count once
    their paths are listed under their load, which happens last: a batch that
    stopped halfway is loaded again, and one that is repeated adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, key, load_id = batch.sparkSession, ["file_path", "byte_offset"], f"load-{uuid.uuid4().hex}"
        fresh = batch.dropDuplicates(key)
        if path_exists(spark, os.path.join(output, LOADED_PATHS)):
            # Only the rows of paths that come again are compared.
            again = _loaded_paths(spark, output).join(batch.select("file_path").distinct(), "file_path", "left_semi")
            earlier = _ingested(spark, output).join(again.select("file_path").distinct(), "file_path", "left_semi")
            fresh = fresh.join(earlier.select(*key), key, "left_anti")
        path = os.path.join(output, RECORDS, f"load_id={load_id}")
        (parse_movie_lines_with_problems(fresh, keep=key)
         .withColumn("rejected", F.col("problem").isNotNull())
         .write.partitionBy("rejected").parquet(path))
        (spark.read.schema(INGESTED_SCHEMA).parquet(path).select("file_path").distinct()
              .withColumn("load_id", F.lit(load_id))
              .write.mode("append").parquet(os.path.join(output, LOADED_PATHS)))
    return write


def start_catalog_ingest(lines: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """One query that parses each line once.  The typed table has the
    malformed lines in partitions of their own, which are the side table."""
    writer = (lines.writeStream.foreachBatch(ingest_writer(output))
                   .option("checkpointLocation", os.path.join(checkpoint, RECORDS))
                   .queryName("catalog_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _ingested(spark: SparkSession, output: str) -> DataFrame:
    if not path_exists(spark, os.path.join(output, RECORDS)):
        return spark.createDataFrame([], INGESTED_SCHEMA)
    complete = _loaded_paths(spark, output).select("load_id").distinct()
    return spark.read.schema(INGESTED_SCHEMA).parquet(os.path.join(output, RECORDS)).join(complete, "load_id", "left_semi")


def catalog_ingest_result(spark: SparkSession, output: str) -> DataFrame:
    return _ingested(spark, output).select("file_path", "byte_offset", *MOVIE_FIELDS)


def catalog_ingest_rejects(spark: SparkSession, output: str) -> DataFrame:
    return (_ingested(spark, output).where("rejected")
            .select("file_path", "byte_offset", F.col("problem").alias("reason"), "n_fields"))


# --- run to completion ----------------------------------------------------------

def run_available(start: Callable[..., StreamingQuery], *args, **kw) -> None:
    """Start a stream on everything available now and wait until it is done."""
    start(*args, available_now=True, **kw).awaitTermination()
