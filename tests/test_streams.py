"""Streaming reports: after a stop and a restart from the checkpoint, the
result equals the batch answer over all records."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marquee import stream_reports
from marquee.plans import awards, catalog_quality, decades, pairs, stability
from marquee.streaming import catalog_streams as cs
from tests.support import assert_same_rows

STREAMS = {
    "award_counts": (cs.start_award_counts, cs.award_counts_result, awards.AWARD_COUNTS_SQL),
    "horror_awards": (cs.start_horror_awards, cs.horror_awards_result, awards.GENRE_AWARDS_SQL),
    "stable_actors": (cs.start_stable_people, cs.stable_people_result,
                      stability.STABLE_ACTORS_SQL),
    "top_pairs": (cs.start_top_pairs, cs.top_pairs_result, pairs.TOP_PAIRS_SQL),
    "best_movie_by_decade": (cs.start_best_movie_by_decade, cs.best_movie_by_decade_result,
                             decades.BEST_MOVIE_BY_DECADE_SQL),
    "listing_counts": (cs.start_listing_counts, cs.listing_counts_result,
                       stream_reports.LISTING_COUNTS_SQL),
    "catalog_dedup": (cs.start_catalog_dedup, cs.catalog_dedup_result,
                      catalog_quality.DEDUP_CATALOG_SQL),
}


@pytest.fixture(scope="module")
def load_files(data_dir, tmp_path_factory):
    """The dirty catalogue split into one Parquet file per load batch, in
    stored order."""
    table = pq.read_table(os.path.join(data_dir, "odd", "movie_catalog.parquet"))
    out = tmp_path_factory.mktemp("loads")
    paths = []
    for i, name in enumerate(dict.fromkeys(table.column("source_file").to_pylist())):
        part = table.filter(pc.equal(table.column("source_file"), name))
        path = out / f"load-{i:04d}.parquet"
        pq.write_table(part, path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_survives_a_restart(spark, data_dir, load_files, tmp_path, name):
    start, result, sql = STREAMS[name]
    source = tmp_path / "source"
    source.mkdir()
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    half = len(load_files) // 2
    for path in load_files[:half]:
        os.link(path, source / path.name)
    records = cs.read_catalog_stream(spark, str(source), max_files_per_trigger=2)
    cs.run_available(start, records, output, checkpoint)
    for path in load_files[half:]:
        os.link(path, source / path.name)
    records = cs.read_catalog_stream(spark, str(source), max_files_per_trigger=2)
    cs.run_available(start, records, output, checkpoint)
    # A further restart with nothing new must not change the answer.
    cs.run_available(start, cs.read_catalog_stream(spark, str(source)), output, checkpoint)
    assert_same_rows(result(spark, output), sql, os.path.join(data_dir, "odd"))


OVER_FOLDER = {
    "award_counts_stream": awards.AWARD_COUNTS_SQL,
    "top_pairs_stream": pairs.TOP_PAIRS_SQL,
    "catalog_dedup_stream": catalog_quality.DEDUP_CATALOG_SQL,
    "stable_actresses_stream": stability.STABLE_ACTRESSES_SQL,
    "stable_directors_stream": stability.STABLE_DIRECTORS_SQL,
}


@pytest.mark.parametrize("name", sorted(OVER_FOLDER))
def test_stream_report_over_a_table_folder(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    sql = OVER_FOLDER[name]
    assert_same_rows(getattr(stream_reports, name)(spark, folder), sql, folder)


def test_horror_count_is_zero_before_any_match(spark, tmp_path):
    assert cs.horror_awards_result(spark, str(tmp_path / "nothing")).collect()[0].n_awarded == 0


def test_ingest_stream_equals_one_off_load(spark, data_dir, tmp_path):
    from marquee.jobs.catalog_load import CATALOG_LOAD_SQL
    from marquee.plans.lines_quality import LOAD_PROBLEMS_SQL
    folder = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(folder, "catalog_lines.parquet"))
    paths = list(dict.fromkeys(table.column("file_path").to_pylist()))
    deliveries = tmp_path / "deliveries"
    deliveries.mkdir()
    files = []
    for i, path in enumerate(paths + paths[:2]):  # the first two paths are delivered again
        out = deliveries.parent / f"delivery-{i:04d}.parquet"
        pq.write_table(table.filter(pc.equal(table.column("file_path"), path)), out)
        files.append(out)
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for batch in (files[:4], files[4:]):
        for f in batch:
            os.link(f, deliveries / f.name)
        lines = cs.read_lines_stream(spark, str(deliveries), max_files_per_trigger=3)
        cs.run_available(cs.start_catalog_ingest, lines, output, checkpoint)
    assert_same_rows(cs.catalog_ingest_result(spark, output), CATALOG_LOAD_SQL, folder)
    rejects = cs.catalog_ingest_rejects(spark, output).select("file_path", "byte_offset", "reason")
    assert_same_rows(rejects, LOAD_PROBLEMS_SQL, folder)


def test_ingest_remembers_lines_without_its_checkpoint(spark, tmp_path):
    # Made-up lines: a path whose lines arrive in two batches and come again.
    source, output = str(tmp_path / "source"), str(tmp_path / "out")
    for checkpoint, offsets in (("one", [0, 20]), ("one", [20, 40]), ("two", [])):
        rows = [("/a.txt", offset, "1960;90;Moor;Horror;Ann;Bea;Cy;55;Yes") for offset in offsets]
        if rows:
            spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string").coalesce(1).write.mode("append").parquet(source)
        cs.run_available(cs.start_catalog_ingest, cs.read_lines_stream(spark, source), output, str(tmp_path / checkpoint))
        os.makedirs(os.path.join(output, cs.RECORDS, "load_id=stopped", "rejected=false"), exist_ok=True)
    assert sorted(r.byte_offset for r in cs.catalog_ingest_result(spark, output).collect()) == [0, 20, 40]


@pytest.mark.parametrize("parts", [None, 3])
def test_stream_reads_a_table_stored_as_file_or_folder(spark, data_dir, tmp_path, parts):
    folder = os.path.join(data_dir, "odd")
    if parts:
        records = spark.read.parquet(os.path.join(folder, "movie_catalog.parquet"))
        records.repartition(parts).write.parquet(str(tmp_path / "movie_catalog.parquet"))
        read_from = str(tmp_path)
    else:
        read_from = folder
    assert_same_rows(stream_reports.award_counts_stream(spark, read_from), awards.AWARD_COUNTS_SQL, folder)
    assert_same_rows(stream_reports.catalog_dedup_stream(spark, read_from).select("record_id"),
                     "SELECT DISTINCT record_id FROM movie_catalog", folder)
