"""End-to-end report jobs: delivered text files in, text reports out.

Each job reads every text file under ``input_path`` with the explicit
nine-column schema, skips blank lines and metadata rows, runs one analysis
and writes its report to ``output_path``.  It fails before doing any work
if the output path exists, and returns the report's rows as a DataFrame.
Repeated lines count each time: text files carry no record ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import awards, decades, pairs, stability
from marquee.session import checkpoint_root, new_work_dir
from marquee.sources.lines import read_movie_text
from marquee.sources.schema import MOVIE_SCHEMA
from marquee.sources.sinks import (
    ensure_absent,
    write_partitioned_report,
    write_report,
    write_single_value,
)

# Report header lines, exactly as the catalogue's reports have always
# printed them (the trailing 0 and 1 are fixed placeholders, not data).
PAIRS_HEADER = "ACTOR-ACTRESS PAIR\t\tPOPULARITY\t0"
AWARDS_HEADER = "HORROR_MOVIE\t\tCOUNT\t1"
STABILITY_HEADERS = {
    "actor": "Actor Name\tPopularity Variance Stdev",
    "actress": "Actress Name\tPopularity Variance Stdev",
    "director": "Director Name\tPopularity Variance Stdev",
}

# Sub-folders of the combined run, one per report.
REPORT_FOLDERS = {
    "decade": "decade_blockbusters",
    "pairs": "top_pairs",
    "actors": "stable_actors",
    "actresses": "stable_actresses",
    "directors": "stable_directors",
    "awards": "award_counts",
    "horror": "horror_awards",
}
ROLE_OF_REPORT = {"actors": "actor", "actresses": "actress", "directors": "director"}


# --- writers: one analysis result -> one report ---------------------------

def write_decade_report(result: DataFrame, path: str) -> None:
    """One folder per decade, lines 'popularity<TAB>title<TAB>year' by title, year."""
    write_partitioned_report(result, path, "decade", ["popularity", "title", "year"],
                             ["title", "year"])


def write_pairs_report(result: DataFrame, path: str) -> None:
    write_report(result, path, ["pair", "score"], [("score", False), ("pair", True)],
                 header=PAIRS_HEADER)


def write_stability_report(result: DataFrame, path: str, role: str) -> None:
    write_report(result, path, ["name", "mean", "variance", "stddev"], [("position", True)],
                 header=STABILITY_HEADERS[role])


def write_awards_report(result: DataFrame, path: str) -> None:
    write_report(result, path, ["awards", "n_movies"], [("awards", True)], header=AWARDS_HEADER)


def write_horror_report(result: DataFrame, path: str) -> None:
    write_single_value(result, path, "n_awarded")


# --- single-report jobs ---------------------------------------------------

def _movies(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    ensure_absent(spark, output_path)
    return read_movie_text(spark, input_path)


def _computed(result: DataFrame) -> DataFrame:
    """``result`` kept under the checkpoint root: sorting it for the report,
    writing it and reading it later do not each parse all text again."""
    checkpoint_root(result.sparkSession)
    return result.checkpoint()


def decade_blockbuster_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Most popular films of each decade, ties kept, one report folder per decade."""
    result = _computed(decades.best_movie_by_decade(_movies(spark, input_path, output_path)))
    write_decade_report(result, output_path)
    return result


def top_pairs_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The three best actor-actress pairs, one per distinct score."""
    result = _computed(pairs.top_pairs(_movies(spark, input_path, output_path)))
    write_pairs_report(result, output_path)
    return result


def stable_people_job(spark: SparkSession, input_path: str, output_path: str,
                      role: str) -> DataFrame:
    """The five most stable people of ``role``."""
    result = _computed(stability.stable_people(_movies(spark, input_path, output_path), role))
    write_stability_report(result, output_path, role)
    return result


def stable_actors_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    return stable_people_job(spark, input_path, output_path, "actor")


def stable_actresses_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    return stable_people_job(spark, input_path, output_path, "actress")


def stable_directors_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    return stable_people_job(spark, input_path, output_path, "director")


def award_counts_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Films of 1952-1968 (any genre) per award flag."""
    result = _computed(awards.award_counts(_movies(spark, input_path, output_path)))
    write_awards_report(result, output_path)
    return result


def horror_awards_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Awarded Horror films of 1952-1968, as a one-line report."""
    result = _computed(awards.genre_awards(_movies(spark, input_path, output_path)))
    write_horror_report(result, output_path)
    return result


# --- all reports from one parse -------------------------------------------

def analyses(movies: DataFrame) -> dict[str, DataFrame]:
    """The seven catalogue reports over one typed movie table."""
    return {
        "decade": decades.best_movie_by_decade(movies),
        "pairs": pairs.top_pairs(movies),
        "actors": stability.stable_people(movies, "actor"),
        "actresses": stability.stable_people(movies, "actress"),
        "directors": stability.stable_people(movies, "director"),
        "awards": awards.award_counts(movies),
        "horror": awards.genre_awards(movies),
    }


def write_all(results: dict[str, DataFrame], output_root: str) -> None:
    for report, result in results.items():
        path = os.path.join(output_root, REPORT_FOLDERS[report])
        if report == "decade":
            write_decade_report(result, path)
        elif report == "pairs":
            write_pairs_report(result, path)
        elif report in ROLE_OF_REPORT:
            write_stability_report(result, path, ROLE_OF_REPORT[report])
        elif report == "awards":
            write_awards_report(result, path)
        else:
            write_horror_report(result, path)


def data_line_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """(report, data_lines) read back from a finished run; headers excluded."""
    counts = None
    for report, folder in REPORT_FOLDERS.items():
        lines = spark.read.text(os.path.join(output_root, folder), lineSep="\n")
        has_header = report in ("pairs", "awards") or report in ROLE_OF_REPORT
        n = F.count(F.lit(1)) - F.lit(1 if has_header else 0)
        one = lines.agg(n.cast("bigint").alias("data_lines")).select(
            F.lit(report).alias("report"), "data_lines")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def catalog_reports(spark: SparkSession, input_path: str, output_root: str) -> DataFrame:
    """Parse the delivered files once and write all seven reports under
    ``output_root``; return each report's data line count.

    The parsed rows are written once as a Parquet table in a fresh folder
    under the cluster's checkpoint root.  Each report then reads only the
    columns it needs from that table, with its filters pushed into the
    scan, instead of parsing the text again; a lost executor costs a
    re-read of Parquet, not of the raw files.
    """
    ensure_absent(spark, output_root)
    parsed_path = new_work_dir(spark, "parsed-catalog")
    read_movie_text(spark, input_path).write.mode("errorifexists").parquet(parsed_path)
    movies = spark.read.schema(MOVIE_SCHEMA).parquet(parsed_path)
    write_all(analyses(movies), output_root)
    return data_line_counts(spark, output_root)
