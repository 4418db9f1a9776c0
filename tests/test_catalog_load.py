"""Restartable loading of delivered lines into the typed table."""

from __future__ import annotations

import os

from marquee.jobs import catalog_load
from marquee.plans.lines_quality import LOAD_PROBLEMS_SQL
from marquee.sources.catalog import read_catalog_files, read_catalog_lines, table_path
from tests.support import assert_same_rows


def _inputs(spark, folder):
    return (read_catalog_lines(spark, table_path(folder, "catalog_lines")),
            read_catalog_files(spark, table_path(folder, "catalog_files")))


def test_load_matches_its_sql(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    lines, files = _inputs(spark, folder)
    loaded = catalog_load.catalog_load_job(spark, lines, files, os.path.join(scratch, "out"))
    assert_same_rows(loaded, catalog_load.CATALOG_LOAD_SQL, folder)


def test_restart_after_a_stop_loads_each_file_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    lines, files = _inputs(spark, folder)
    root = os.path.join(scratch, "out")
    catalog_load.load_catalog(spark, lines, files, root, stop_before_commit=True)
    assert catalog_load.loaded_movies(spark, root).count() == 0
    catalog_load.load_catalog(spark, lines, files, root)
    once = catalog_load.loaded_movies(spark, root)
    catalog_load.load_catalog(spark, lines, files, root)
    again = catalog_load.loaded_movies(spark, root)
    assert_same_rows(once, catalog_load.CATALOG_LOAD_SQL, folder)
    assert_same_rows(again, catalog_load.CATALOG_LOAD_SQL, folder)


def test_rejects_list_every_line_not_read_in_full(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    lines, files = _inputs(spark, folder)
    root = os.path.join(scratch, "out")
    catalog_load.load_catalog(spark, lines, files, root)
    rejects = catalog_load.rejected_lines(spark, root)
    assert_same_rows(rejects.select("file_path", "byte_offset", "reason"), LOAD_PROBLEMS_SQL, folder)
    assert rejects.join(lines, ["file_path", "byte_offset", "line"]).count() == rejects.count() > 0


def test_padded_numbers_are_no_problem_and_blank_files_count_as_loaded(spark, scratch):
    rows = [("a", 0, " 1960 ;90;Moor;;;;;+5;Yes"), ("a", 30, "19x;90;Tomb;;;;;7.5;Yes"), ("b", 0, "Year;Length"), ("b", 12, "  "), ("c", 0, "1;2")]
    lines = spark.createDataFrame(rows, "file_path string, byte_offset long, line string")
    files = spark.createDataFrame([("a",), ("a",), ("d",)], "file_path string")
    catalog_load.load_catalog(spark, lines, files, scratch)
    assert sorted((r.file_path, r.byte_offset, r.reason) for r in catalog_load.rejected_lines(spark, scratch).collect()) == [("a", 30, "year"), ("c", 0, "field_count")]
    assert catalog_load.load_catalog(spark, lines, files, scratch) is None
    got = catalog_load.load_reconciliation(lines, files, scratch)
    assert sorted(map(tuple, got.collect())) == [("a", 2, 1, 2, "loaded"), ("b", 0, 1, 0, "missing_from_manifest"), ("c", 0, 1, 1, "missing_from_manifest"),
                                                 ("d", 1, None, 0, "no_lines")]


def test_a_run_that_stops_between_files_is_taken_up_by_the_next(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    lines, files = _inputs(spark, folder)
    catalog_load.load_catalog(spark, lines, files, scratch, parts=3, stop_after=1)
    assert {r.status for r in catalog_load.load_reconciliation(lines, files, scratch).collect()} >= {"loaded", "waiting"}
    catalog_load.load_catalog(spark, lines, files, scratch, parts=2)
    got = catalog_load.load_reconciliation(lines, files, scratch)
    assert {r.run for r in got.where("status = 'loaded'").select("run").distinct().collect()} == {1, 2}
    assert_same_rows(got.drop("run"), catalog_load.LOAD_RECONCILIATION_SQL, folder)
    assert_same_rows(catalog_load.loaded_movies(spark, scratch), catalog_load.CATALOG_LOAD_SQL, folder)
    assert catalog_load.load_catalog(spark, lines, files, scratch) is None


def test_rejects_report(spark, data_dir):
    from marquee import reports
    folder = os.path.join(data_dir, "odd")
    assert_same_rows(reports.catalog_load_rejects(spark, folder), LOAD_PROBLEMS_SQL, folder)
