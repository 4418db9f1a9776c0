"""Report sinks on the bytes they write, empty results included."""

from __future__ import annotations

import glob
import os

import pytest

from marquee.jobs.text_reports import (
    write_awards_report,
    write_decade_report,
    write_horror_report,
    write_pairs_report,
    write_stability_report,
)


def _lines(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="\n") as handle:
            out.extend(handle.read().split("\n")[:-1])
    return out


def test_empty_results_write_only_headers(spark, scratch):
    pairs = spark.createDataFrame([], "pair string, score bigint")
    write_pairs_report(pairs, os.path.join(scratch, "pairs"))
    assert _lines(os.path.join(scratch, "pairs")) == ["ACTOR-ACTRESS PAIR\t\tPOPULARITY\t0"]
    people = spark.createDataFrame(
        [], "position int, name string, mean double, variance double, stddev double")
    write_stability_report(people, os.path.join(scratch, "actresses"), "actress")
    assert _lines(os.path.join(scratch, "actresses")) == [
        "Actress Name\tPopularity Variance Stdev"]
    films = spark.createDataFrame([], "decade string, popularity int, title string, year int")
    write_decade_report(films, os.path.join(scratch, "decades"))
    assert glob.glob(os.path.join(scratch, "decades", "decade=*")) == []


def test_values_print_as_written(spark, scratch):
    people = spark.createDataFrame(
        [(2, "B", 80.0, 0.0, 0.0), (1, "A\tB", 78.0, 187.33333333333334, 13.686976778431873)],
        "position int, name string, mean double, variance double, stddev double")
    write_stability_report(people, os.path.join(scratch, "s"), "director")
    assert _lines(os.path.join(scratch, "s"))[1:] == [
        "A\tB\t78.0\t187.33333333333334\t13.686976778431873", "B\t80.0\t0.0\t0.0"]
    flags = spark.createDataFrame([("Yes", 4), ("", 1), ("No", 2)], "awards string, n_movies bigint")
    write_awards_report(flags, os.path.join(scratch, "a"))
    assert _lines(os.path.join(scratch, "a")) == ["HORROR_MOVIE\t\tCOUNT\t1", "\t1", "No\t2", "Yes\t4"]
    write_horror_report(spark.createDataFrame([(0,)], "n_awarded bigint"),
                        os.path.join(scratch, "h"))
    assert _lines(os.path.join(scratch, "h")) == ["0"]


def test_decade_folders_hold_sorted_lines(spark, scratch):
    films = spark.createDataFrame(
        [("other", 70, "Late Reel", 2003), ("other", 70, "Early Reel", 1919),
         ("1920-1929", 41, "Dusk", 1929), ("1920-1929", 41, "Dawn", 1920),
         ("1920-1929", 41, "Dawn", 1925)],
        "decade string, popularity int, title string, year int")
    out = os.path.join(scratch, "d")
    write_decade_report(films, out)
    assert _lines(os.path.join(out, "decade=1920-1929")) == [
        "41\tDawn\t1920", "41\tDawn\t1925", "41\tDusk\t1929"]
    assert _lines(os.path.join(out, "decade=other")) == [
        "70\tEarly Reel\t1919", "70\tLate Reel\t2003"]


def test_an_existing_path_is_refused(spark, scratch):
    os.makedirs(os.path.join(scratch, "taken"))
    with pytest.raises(FileExistsError):
        write_horror_report(spark.createDataFrame([(1,)], "n_awarded bigint"),
                            os.path.join(scratch, "taken"))


def test_decade_report_lines_across_many_part_files(spark, data_dir):
    import os as _os

    from marquee.building_blocks import DECADE_REPORT_LINES_SQL, decade_report_lines
    from tests.support import assert_same_rows
    folder = _os.path.join(data_dir, "sf0.01")
    conf = {"spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        assert_same_rows(decade_report_lines(spark, folder), DECADE_REPORT_LINES_SQL, folder)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
