"""Text files that arrive in a landing folder are loaded once each."""

from __future__ import annotations

import os

from marquee.__main__ import main
from marquee.jobs.catalog_load import loaded_files, loaded_movies, rejected_lines


def deliver(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_each_file_is_loaded_once(spark, scratch):
    # Made-up deliveries: CRLF and metadata rows, a broken line, a name with a space.
    folder, output = os.path.join(scratch, "landing zone"), os.path.join(scratch, "out")
    follow = ["follow", "--input", folder, "--output", output, "--once"]
    deliver(folder, "a/one.txt", "Year;Length\r\n1960;90;Moor;Horror;Ann;Bea;Cy;55;Yes\r\n1960;90;Moor;Horror;Ann;Bea;Cy;55;Yes\r\n")
    assert main(follow) == 0
    assert loaded_movies(spark, output).count() == 2
    deliver(folder, "b/two é+1.txt", "n/a;90;Tomb\n\n")
    deliver(folder, "a/one.txt", "Year;Length\r\n1960;90;Moor;Horror;Ann;Bea;Cy;55;Yes\r\n1960;90;Moor;Horror;Ann;Bea;Cy;55;Yes\r\n")
    assert main(follow) == 0
    assert sorted((r.file_path, r.year, r.title) for r in loaded_movies(spark, output).collect()) == [
        ("/a/one.txt", 1960, "Moor"), ("/a/one.txt", 1960, "Moor"), ("/b/two é+1.txt", None, "Tomb")]
    assert [(r.reason, r.line) for r in rejected_lines(spark, output).collect()] == [("field_count", "n/a;90;Tomb")]
    # A stream that has lost its checkpoint sees every file again.
    os.rename(os.path.join(output, "stream"), os.path.join(output, "lost"))
    assert main(follow) == 0
    assert loaded_movies(spark, output).count() == 3 and loaded_files(spark, output).count() == 2
