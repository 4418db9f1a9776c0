"""Ready-made catalogue reports over a folder of tables.

Each function takes a session and a folder holding ``movie_catalog``,
``catalog_lines`` and ``catalog_files`` (one Parquet dataset each, named
``<table>.parquet``) and returns a lazy DataFrame.  Reports over the typed
catalogue count each ``record_id`` once (redelivered copies are
identical); films listed again under a new record_id count separately.
Only the columns a report needs are read and shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.catalog_load import catalog_load_job as _catalog_load_job
from marquee.jobs.catalog_load import load_catalog, load_reconciliation, rejected_lines
from marquee.plans import (
    awards,
    catalog_quality,
    classifier,
    cleaning,
    decades,
    feeds,
    film_history,
    film_identity,
    film_master,
    forecast,
    genres,
    lines_quality,
    pairs,
    people,
    stability,
)
from marquee.session import checkpoint_root, new_work_dir, small_shuffle_partitions
from marquee.sources.catalog import (
    load_records,
    read_catalog_files,
    read_catalog_lines,
    read_movie_catalog,
    table_path,
)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_movie_catalog(spark, table_path(folder, "movie_catalog"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog_lines(spark, table_path(folder, "catalog_lines"))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog_files(spark, table_path(folder, "catalog_files"))


PAIR_COLUMNS = ("actor", "actress", "popularity", "awards")


# --- decades -------------------------------------------------------------

def best_movie_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Most popular films of each decade, ties kept, repeats removed.

    Record de-duplication is unnecessary here: the result is a set of
    distinct films, so copies collapse anyway and no record_id shuffle runs.
    """
    return decades.best_movie_by_decade(
        _catalog(spark, folder).select("year", "title", "popularity"))


def best_movies_by_decade_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Films holding one of their decade's three highest popularity values."""
    return decades.best_movies_by_decade_top(
        _catalog(spark, folder).select("year", "title", "popularity"), k=3)


def movies_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Films per decade bucket, each record once."""
    return decades.movies_per_decade(load_records(spark, folder, "year"))


def longest_movies_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """The longest films of each decade, ties kept (distinct films, so no record de-duplication)."""
    return decades.longest_movies_by_decade(
        _catalog(spark, folder).select("year", "title", "length"))


def popularity_histogram_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Films per decade and popularity band of ten."""
    return decades.popularity_histogram_by_decade(load_records(spark, folder, "year", "popularity"))


def approx_popularity_quantiles_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Exact film count and sketched p50/p90/p99 popularity per decade."""
    return decades.approx_popularity_quantiles_by_decade(
        load_records(spark, folder, "year", "popularity"))


# --- pairs ---------------------------------------------------------------

def top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Three best actor-actress pairs, one per distinct score."""
    return pairs.top_pairs(load_records(spark, folder, *PAIR_COLUMNS))


def top_pairs_awarded_bonus(spark: SparkSession, folder: str) -> DataFrame:
    """Three best pairs when the 10% bonus goes to awarded films instead."""
    return pairs.top_pairs(load_records(spark, folder, *PAIR_COLUMNS), bonus_for="awarded")


def top_pairs_all_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair holding one of the three highest pair scores."""
    return pairs.top_pairs_all_ties(load_records(spark, folder, *PAIR_COLUMNS))


def pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every actor-actress pair with its film count and score."""
    return pairs.pair_scores(load_records(spark, folder, *PAIR_COLUMNS))


def pair_score_winners(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct pair score, the greatest pair holding it."""
    return pairs.pair_score_winners(load_records(spark, folder, *PAIR_COLUMNS))


def top_pairs_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Each decade's three highest pair scores, one pair per score."""
    return pairs.top_pairs_by_decade(load_records(spark, folder, "year", *PAIR_COLUMNS))


def pair_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films and awarded films per actor-actress pair."""
    return pairs.pair_movie_counts(load_records(spark, folder, "actor", "actress", "awards"))


def adjusted_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: the unawarded indicator and the bonus-adjusted popularity."""
    return pairs.adjusted_popularity_per_record(
        load_records(spark, folder, "popularity", "awards"))


# --- stability -----------------------------------------------------------

def _people(spark: SparkSession, folder: str, role: str) -> DataFrame:
    return load_records(spark, folder, role, "popularity")


def stable_actors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actors (truncated mean, then variance, then name)."""
    return stability.stable_people(_people(spark, folder, "actor"), "actor")


def stable_actresses(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actresses."""
    return stability.stable_people(_people(spark, folder, "actress"), "actress")


def stable_directors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable directors."""
    return stability.stable_people(_people(spark, folder, "director"), "director")


def stable_actors_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actors by exact mean and population variance."""
    return stability.stable_people(_people(spark, folder, "actor"), "actor", exact=True)


def stable_actresses_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actresses by exact mean and population variance."""
    return stability.stable_people(_people(spark, folder, "actress"), "actress", exact=True)


def stable_directors_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable directors by exact mean and population variance."""
    return stability.stable_people(_people(spark, folder, "director"), "director", exact=True)


def stable_actors_min_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actors among those with at least ten films."""
    return stability.stable_people(_people(spark, folder, "actor"), "actor", min_movies=10)


def stable_directors_min_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable directors among those with at least ten films."""
    return stability.stable_people(_people(spark, folder, "director"), "director", min_movies=10)


def stable_actresses_min_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actresses among those with at least ten films."""
    return stability.stable_people(_people(spark, folder, "actress"), "actress", min_movies=10)


def actor_popularity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every actor's film count, truncated mean, variance and deviation."""
    return stability.popularity_stats(_people(spark, folder, "actor"), "actor")


def actress_popularity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every actress's film count, truncated mean, variance and deviation."""
    return stability.popularity_stats(_people(spark, folder, "actress"), "actress")


def director_popularity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every director's film count, truncated mean, variance and deviation."""
    return stability.popularity_stats(_people(spark, folder, "director"), "director")


def actor_stability_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every actor with a distinct position in stability order."""
    return stability.stability_ranking(_people(spark, folder, "actor"), "actor")


def actress_stability_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every actress with a distinct position in stability order."""
    return stability.stability_ranking(_people(spark, folder, "actress"), "actress")


def director_stability_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every director with a distinct position in stability order."""
    return stability.stability_ranking(_people(spark, folder, "director"), "director")


def stable_actors_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actors within each genre."""
    return stability.stable_people_by_genre(
        load_records(spark, folder, "actor", "subject", "popularity"), "actor")


def stable_actors_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable actors within each decade."""
    return stability.stable_people_by_decade(
        load_records(spark, folder, "actor", "year", "popularity"), "actor")


def stable_directors_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The five most stable directors within each genre."""
    return stability.stable_people_by_genre(
        load_records(spark, folder, "director", "subject", "popularity"), "director")


def director_decade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each director's film count, truncated mean and variance per decade."""
    return stability.people_decade_stats(
        load_records(spark, folder, "director", "year", "popularity"), "director")


def actor_decade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each actor's film count, truncated mean and variance per decade."""
    return stability.people_decade_stats(
        load_records(spark, folder, "actor", "year", "popularity"), "actor")


# --- awards --------------------------------------------------------------

def award_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films of 1952-1968 of every genre per trimmed award flag."""
    return awards.award_counts(load_records(spark, folder, "year", "awards"))


def genre_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Awarded Horror films of 1952-1968 (always one row)."""
    return awards.genre_awards(load_records(spark, folder, "year", "subject", "awards"))


def award_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Films per release year and trimmed award flag."""
    return awards.award_counts_by_year(load_records(spark, folder, "year", "awards"))


def genre_awards_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Awarded films of 1952-1968 per genre."""
    return awards.genre_awards_by_genre(load_records(spark, folder, "year", "subject", "awards"))


def horror_awards_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Awarded Horror films for each year of 1952-1968, zero where none."""
    return awards.genre_awards_by_year(
        spark, load_records(spark, folder, "year", "subject", "awards"))


def award_flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw award flag with its record count and whether it counts."""
    return awards.award_flag_profile(load_records(spark, folder, "awards"))


def director_award_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each director's films, awarded films and award share."""
    return awards.director_award_rates(load_records(spark, folder, "director", "awards"))


def director_award_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean popularity of each director's films before and after the first award."""
    return awards.director_award_effect(load_records(spark, folder, "year", "director", "popularity", "awards"))


def decade_genre_award_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films and awarded films per decade and genre."""
    return awards.decade_genre_award_counts(
        load_records(spark, folder, "year", "subject", "awards"))


# --- genres and directors ------------------------------------------------

def best_movie_by_director(spark: SparkSession, folder: str) -> DataFrame:
    """The most popular films of each director, ties kept."""
    return genres.best_movie_by(
        _catalog(spark, folder).select("director", "title", "year", "popularity"), "director")


def best_movie_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The most popular films of each genre, ties kept."""
    return genres.best_movie_by(
        _catalog(spark, folder).select("subject", "title", "year", "popularity"), "subject")


def genre_popularity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Films and exact mean popularity per genre and year."""
    return genres.genre_popularity_by_year(
        load_records(spark, folder, "subject", "year", "popularity"))


def length_stats_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Running-time count, minimum, maximum and mean per genre."""
    return genres.length_stats_by_genre(load_records(spark, folder, "subject", "length"))


def remade_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles released in several years; distinct (title, year) pairs make
    record de-duplication unnecessary."""
    return genres.remade_titles(_catalog(spark, folder).select("title", "year"))


# --- people --------------------------------------------------------------

def people_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every person per role with film count and distinct raw spellings."""
    return people.people_directory(load_records(spark, folder, "actor", "actress", "director"))


def multi_role_people(spark: SparkSession, folder: str) -> DataFrame:
    """People who direct and also act, with both counts."""
    return people.multi_role_people(load_records(spark, folder, "actor", "actress", "director"))


def actor_director_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """Films and mean popularity per actor-director pair."""
    return people.actor_director_collaborations(
        load_records(spark, folder, "actor", "director", "popularity"))


def costar_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, distinct co-workers and rows naming them."""
    checkpoint_root(spark)
    with small_shuffle_partitions(_catalog(spark, folder)):
        return people.costar_degrees(load_records(spark, folder, "actor", "actress", "director")).checkpoint()


def costar_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of people; links are distinct, so copies add nothing."""
    return people.costar_components(
        _catalog(spark, folder).select("actor", "actress", "director"))


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Shared films between each person and the busiest lead actor."""
    return people.collaboration_distance(load_records(spark, folder, "actor", "actress", "director"))


def person_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names written in several raw ways that normalise alike."""
    return people.person_name_variants(load_records(spark, folder, "actor", "actress", "director"))


def approx_distinct_people_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct-name estimates; copies cannot change a distinct count."""
    return people.approx_distinct_people_per_decade(
        _catalog(spark, folder).select("year", "actor", "actress", "director"))


def approx_frequent_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Actors leading at least one percent of the films."""
    return people.frequent_actors(load_records(spark, folder, "actor"))


# --- catalogue health ----------------------------------------------------

def distinct_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (title, popularity, year) films and the records naming them."""
    return catalog_quality.distinct_movies(
        _catalog(spark, folder).select("record_id", "title", "popularity", "year"))


def catalog_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, blanks and distinct values of every film column."""
    return catalog_quality.catalog_column_profile(load_records(
        spark, folder, "year", "length", "title", "subject", "actor", "actress", "director",
        "popularity", "awards"))


def dedup_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue with redelivered copies removed to a fresh folder
    under the checkpoint root and return the written table."""
    path = new_work_dir(spark, "dedup-catalog")
    catalog_quality.dedup_catalog(_catalog(spark, folder)).write.parquet(path)
    return read_movie_catalog(spark, path)


def catalog_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids delivered more than once, with copies and load span."""
    return catalog_quality.catalog_redeliveries(
        _catalog(spark, folder).select("record_id", "loaded_at"))


def load_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Records per arrival hour and how many of them were late."""
    return catalog_quality.load_volume_by_hour(load_records(spark, folder, "listed_at", "loaded_at"))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived more than 12 hours after listing."""
    return catalog_quality.late_records(
        load_records(spark, folder, "source_file", "listed_at", "loaded_at"))


def out_of_range_values(spark: SparkSession, folder: str) -> DataFrame:
    """Year, length and popularity values outside their domains."""
    return catalog_quality.out_of_range_values(
        load_records(spark, folder, "year", "length", "popularity"))


def title_year_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Films whose several records disagree on popularity or award flag."""
    return catalog_quality.title_year_conflicts(
        load_records(spark, folder, "title", "year", "popularity", "awards"))


def catalog_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned catalogue and its quarantine to a fresh folder under
    the checkpoint root and return the clean table."""
    return cleaning.clean_catalog_job(load_records(spark, folder), new_work_dir(spark, "clean-catalog"))


def film_master_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one master row per film, from the catalogue and the delivered
    lines, to a fresh folder under the checkpoint root and return the table."""
    return film_master.film_master_job(load_records(spark, folder), _lines(spark, folder), _files(spark, folder), new_work_dir(spark, "film-master"))


def film_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dated history of all films to a fresh folder under the
    checkpoint root, first without the newest load batch, then brought up to
    date with it, and return the table."""
    records, output = load_records(spark, folder, "source_file", *film_history.FIELDS), new_work_dir(spark, "film-history")
    newest = records.agg(F.max("source_file")).first()[0]
    film_history.load_into_history(records.where(~F.col("source_file").eqNullSafe(newest)), output)
    return film_history.load_into_history(records.where(F.col("source_file") == newest), output)


def film_identity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write which film each record describes to a fresh folder under the
    checkpoint root and return the table."""
    records = load_records(spark, folder, "title", "year", "actor", "actress", "director")
    with small_shuffle_partitions(_catalog(spark, folder)):
        return film_identity.film_identity_job(records, new_work_dir(spark, "film-identity"))


# --- delivered lines -----------------------------------------------------

def strict_line_check(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered movie lines breaking the strict layout, with the reason."""
    return lines_quality.strict_line_check(_lines(spark, folder))


def metadata_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Column-name and type-name rows in delivered files."""
    return lines_quality.metadata_rows(_lines(spark, folder))


def file_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, its lines by class."""
    return lines_quality.file_line_quality(_lines(spark, folder))


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest deliveries against files with lines, with a status."""
    return lines_quality.manifest_reconciliation(_files(spark, folder), _lines(spark, folder))


def feed_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, its films, those only it delivered and those it delivered first."""
    return feeds.feed_contribution(_lines(spark, folder), _files(spark, folder))


def catalog_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered lines into a fresh typed table and return the
    committed side table of malformed lines with their reason."""
    root = new_work_dir(spark, "catalog-load")
    load_catalog(spark, _lines(spark, folder), _files(spark, folder), root)
    return rejected_lines(spark, root).select("file_path", "byte_offset", "reason")


def catalog_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered lines of ``folder`` into a fresh typed table under
    the checkpoint root and return the committed rows."""
    root = new_work_dir(spark, "catalog-load")
    return _catalog_load_job(spark, _lines(spark, folder), _files(spark, folder), root)


def catalog_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered lines in two runs, the first of which stops halfway,
    and return which run loaded each file, against the manifest."""
    root, lines, files = new_work_dir(spark, "catalog-load"), _lines(spark, folder), _files(spark, folder)
    load_catalog(spark, lines, files, root, parts=2, stop_after=1)
    load_catalog(spark, lines, files, root)
    return load_reconciliation(lines, files, root)


def popularity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every film's popularity as forecast by a model that has not seen it."""
    return forecast.popularity_forecast(load_records(spark, folder, "title", "year", "length", "subject", "actor", "actress", "director", "popularity"))


def award_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the award classifier on the catalogue's training records and
    score every labelled record."""
    return classifier.award_classifier(load_records(spark, folder, "year", "length", "subject", "actor",
                                 "director", "awards"))


def award_classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy, award base rate and ROC area of the award classifier."""
    return classifier.award_classifier_metrics(award_classifier(spark, folder))
