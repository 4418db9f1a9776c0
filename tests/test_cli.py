"""The command line runs reports, jobs and loads into fresh paths."""

from __future__ import annotations

import os

from marquee.__main__ import main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_pairs" in out and "decade_blockbuster_job" in out


def test_report_and_load(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "stable")
    assert main(["report", "stable_actors", "--tables", folder, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
    root = os.path.join(scratch, "loaded")
    assert main(["load", "--tables", folder, "--output", root]) == 0
    assert main(["load", "--tables", folder, "--output", root]) == 0
    from marquee.jobs.catalog_load import loaded_movies
    lines = spark.read.parquet(os.path.join(folder, "catalog_lines.parquet"))
    assert loaded_movies(spark, root).count() <= lines.count()
    assert loaded_movies(spark, root).select("file_path", "byte_offset").distinct().count() == \
        loaded_movies(spark, root).count()


def test_job_from_text_files(scratch):
    # A made-up delivered file: a name row, a type row (CRLF) and three movies.
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "delivery.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("Year;Length;Title;Subject;Actor;Actress;Director;Popularity;Awards\r\n"
                "INT;INT;STRING;CAT;CAT;CAT;CAT;INT;BOOL\r\n"
                "1960;90;Moor;Horror;Ann;Bea;Cy;55;Yes\n"
                "1961;95;Waltz;Comedy;Ann;Bea;Cy;80;No\n"
                "1962;99;Tomb;Horror; Dee ;Eve;Cy;70;Yes\n")
    out = os.path.join(scratch, "pairs")
    assert main(["job", "top_pairs_job", "--input", folder, "--output", out]) == 0
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                lines.extend(f.read().splitlines())
    # Ann;Bea: (55 + 88) div 2 = 71; Dee;Eve: 70.
    assert lines == ["ACTOR-ACTRESS PAIR\t\tPOPULARITY\t0", "Ann;Bea\t71", "Dee;Eve\t70"]
