"""Command line: run a catalogue report or job.

    python -m marquee list
    python -m marquee report top_pairs --tables /data/catalog --output /out/top_pairs
    python -m marquee job decade_blockbuster_job --input /landing/catalog --output /reports/decades
    python -m marquee build films --tables /data/catalog --output /warehouse/films
    python -m marquee load --tables /data/catalog --output /warehouse/movies
    python -m marquee follow --input /landing --output /warehouse/landed

On a cluster, ship the package and submit this file:

    spark-submit --py-files marquee.zip marquee/__main__.py report top_pairs ...

``report`` writes the report's rows as Parquet; ``job`` reads delivered
text files and writes the text report; ``build`` writes a table made from the
whole catalogue (one row per film, or the catalogue cleaned); ``load`` loads
delivered lines into the typed table (rerunning it loads only files not loaded
yet); ``follow`` does so for text files as they arrive, until stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee import reports
from marquee.jobs import catalog_load, text_reports
from marquee.session import build_session, small_shuffle_partitions
from marquee.plans import cleaning, film_history, film_identity, film_master
from marquee.sources.catalog import load_records, read_catalog_files, read_catalog_lines, read_movie_catalog, table_path
from marquee.streaming.landing import follow_landing_folder

JOBS = {
    "decade_blockbuster_job": text_reports.decade_blockbuster_job,
    "top_pairs_job": text_reports.top_pairs_job,
    "stable_actors_job": text_reports.stable_actors_job,
    "stable_actresses_job": text_reports.stable_actresses_job,
    "stable_directors_job": text_reports.stable_directors_job,
    "award_counts_job": text_reports.award_counts_job,
    "horror_awards_job": text_reports.horror_awards_job,
    "catalog_reports": text_reports.catalog_reports,
}


def report_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(reports, inspect.isfunction)
                  if fn.__module__ == reports.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list reports and jobs")
    report = sub.add_parser("report", help="run a report over a folder of tables")
    report.add_argument("name", choices=report_names())
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    report.add_argument("--output", required=True, help="Parquet output path (must not exist)")
    job = sub.add_parser("job", help="run a text-file job")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("--input", required=True, help="folder of delivered text files")
    job.add_argument("--output", required=True, help="report path (must not exist)")
    load = sub.add_parser("load", help="load delivered lines into the typed table")
    load.add_argument("--tables", required=True, help="folder holding catalog_lines, catalog_files")
    load.add_argument("--output", required=True, help="root of the loaded table")
    build = sub.add_parser("build", help="write a table made from the whole catalogue")
    build.add_argument("name", choices=["films", "clean", "identities", "history"])
    build.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    build.add_argument("--output", required=True, help="folder for the table (must not hold one, except a history, which takes in what is new)")
    follow = sub.add_parser("follow", help="load text files as they arrive in a folder")
    follow.add_argument("--input", required=True, help="landing folder")
    follow.add_argument("--output", required=True, help="root of the loaded table")
    follow.add_argument("--once", action="store_true", help="load what is there now, then end")
    follow.add_argument("--files-per-batch", type=int, help="at most so many files in a micro-batch")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("reports:", " ".join(report_names()))
        print("jobs:", " ".join(sorted(JOBS)))
        return 0
    spark = build_session(app_name=f"marquee-{args.command}", cluster=True)
    if args.command == "report":
        getattr(reports, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    elif args.command == "job":
        JOBS[args.name](spark, args.input, args.output)
    elif args.command == "follow":
        follow_landing_folder(spark, args.input, args.output, args.once, args.files_per_batch).awaitTermination()
    elif args.command == "build" and args.name == "clean":
        cleaning.clean_catalog_job(load_records(spark, args.tables), args.output)
    elif args.command == "build" and args.name == "history":
        film_history.load_into_history(load_records(spark, args.tables, *film_history.FIELDS), args.output)
    elif args.command == "build" and args.name == "identities":
        with small_shuffle_partitions(read_movie_catalog(spark, table_path(args.tables, "movie_catalog"))):
            film_identity.film_identity_job(load_records(spark, args.tables), args.output)
    else:
        lines = read_catalog_lines(spark, table_path(args.tables, "catalog_lines"))
        manifest = read_catalog_files(spark, table_path(args.tables, "catalog_files"))
        if args.command == "build":
            film_master.film_master_job(load_records(spark, args.tables), lines, manifest, args.output)
        else:
            print(catalog_load.load_catalog(spark, lines, manifest, args.output) or "nothing to load")
    return 0


if __name__ == "__main__":
    sys.exit(main())
