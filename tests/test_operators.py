"""Building-block operators on small rows built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.functions.movie import decade_bucket, with_bonus
from marquee.functions.text import trim_text
from marquee.operators.aggregates import dispersion, join_group
from marquee.operators.cleaning import drop_sentinel_rows, require_fields
from marquee.operators.ranking import global_positions, top_per_group
from marquee.sources.lines import classify_lines, parse_movie_lines


def _lines(spark, lines):
    rows = [("f.txt", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")


def test_sentinels_and_required_fields(spark):
    df = spark.createDataFrame(
        [("Year", "Title", 1), ("1960", "Title", 2), (None, "Dawn", 3), ("1970", "", 4),
         ("1980", " ", 5), ("INT", "STRING", 6)],
        "year string, title string, n int")
    kept = drop_sentinel_rows(df, {"year": ["Year", "INT"]})
    assert sorted(r.n for r in kept.collect()) == [2, 3, 4, 5]
    assert sorted(r.n for r in require_fields(kept, ["year", "title"]).collect()) == [2, 5]


def test_line_parsing_edge_cases(spark):
    lines = _lines(spark, [
        "\ufeffYear;Length;Title;Subject;Actor;Actress;Director;Popularity;Awards",
        "INT;INT;STRING;CAT;CAT;CAT;CAT;INT;BOOL\r",
        "", "   ", "\r",
        "1960;90;Short",
        " 1961;90;Padded; Drama ;A;B;C; 12 ;Yes\r",
        "1962;7.5;Odd;Drama;A;B;C;n/a;",
        "1963;99999999999;Big;Drama;A;B;C;1e2;No;extra",
        '1964;80;"Quote;Drama;A;B;C;50;No',
    ])
    rows = parse_movie_lines(lines).collect()
    assert len(rows) == 5
    short, padded, odd, big, quote = rows
    assert (short.year, short.length, short.title, short.subject) == (1960, 90, "Short", None)
    assert (padded.year, padded.popularity, padded.subject, padded.awards) == \
        (1961, 12, " Drama ", "Yes")
    assert (odd.length, odd.popularity, odd.awards) == (None, None, None)
    assert (big.length, big.popularity, big.awards) == (None, None, "No")
    assert quote.title == '"Quote'
    classes = [r.line_class for r in classify_lines(lines).orderBy("byte_offset").collect()]
    assert classes == ["metadata", "metadata", "blank", "blank", "blank",
                       "malformed", "malformed", "malformed", "malformed", "wellformed"]


def test_strict_typing_fails_on_a_padded_number(spark):
    good = _lines(spark, ["1960;90;T;Drama;A;B;C;50;Yes"])
    assert parse_movie_lines(good, strict=True).collect()[0].popularity == 50
    bad = _lines(spark, ["1960;90;T;Drama;A;B;C; 50;Yes"])
    with pytest.raises(PySparkException):
        parse_movie_lines(bad, strict=True).collect()


def test_column_functions(spark):
    df = spark.createDataFrame(
        [(1919, 100, "\t Ann "), (1920, 45, " "), (1999, -5, None), (2003, 104, "x")],
        "year int, p int, name string")
    rows = df.select(decade_bucket("year").alias("d"), with_bonus("p").alias("b"),
                     trim_text("name").alias("t")).collect()
    assert [r.d for r in rows] == ["other", "1920-1929", "1990-1999", "other"]
    assert [r.b for r in rows] == [110, 50, -5, 114]
    assert [r.t for r in rows] == ["Ann ", "", None, "x"]


def test_dispersion_uses_the_truncated_mean(spark):
    df = spark.createDataFrame([("a", 70), ("a", 41), ("b", -7), ("b", 0), ("c", None)],
                               "k string, x int")
    got = {r.k: (r.n_movies, r.mean, r.variance) for r in dispersion(df, ["k"], "x").collect()}
    assert got == {"a": (2, 55.0, 210.5), "b": (2, -3.0, 12.5)}


def test_top_per_group_keeps_ties_and_counts_distinct_values(spark):
    df = spark.createDataFrame(
        [("g", 5, "a"), ("g", 5, "b"), ("g", 4, "c"), ("g", 3, "d"), ("h", 1, "e"), ("h", None, "f")],
        "g string, v int, id string")
    top2 = top_per_group(df, ["g"], "v", k=2, rank_name="r")
    assert sorted((r.id, r.r) for r in top2.collect()) == [("a", 1), ("b", 1), ("c", 2), ("e", 1)]


def test_global_positions_match_a_plain_sort(spark):
    df = spark.createDataFrame([(i % 7, f"n{i:03d}") for i in range(200)], "m int, name string")
    ranked = global_positions(df.repartition(5), ["m", "name"]).collect()
    expected = sorted(ranked, key=lambda r: (r.m, r.name))
    assert [r.position for r in expected] == list(range(1, 201))


def test_components_on_a_long_scrambled_chain(spark):
    from marquee.operators.graph import connected_components
    import random
    rng = random.Random(7)
    names = [f"v{i:04d}" for i in range(400)]
    rng.shuffle(names)
    chain = list(zip(names, names[1:]))
    island = [("x1", "x2"), ("x2", "x3")]
    links = chain + island
    edges = spark.createDataFrame(links + [(b, a) for a, b in links], "src string, dst string")
    vertices = spark.createDataFrame([(n,) for n in names + ["x1", "x2", "x3"]], "id string")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert {got[n] for n in names} == {"v0000"}
    assert {got[n] for n in ("x1", "x2", "x3")} == {"x1"}


def test_dispersion_of_the_largest_values(spark):
    df = spark.createDataFrame([("a", 2147483647)] * 3 + [("b", 2147483647), ("b", 2147483645)], "k string, v int")
    rows = {r.k: (r.n_movies, r.mean, r.variance) for r in dispersion(df, ["k"], "v").collect()}
    assert rows == {"a": (3, 2147483647.0, 0.0), "b": (2, 2147483646.0, 1.0)}


def test_rows_without_a_key_are_spread_over_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = session.createDataFrame([(k, None if k % 2 else f"p{k % 6}") for k in range(200)], "id long, person string")
    groups = session.createDataFrame([("p0", 1), ("p2", 2), (None, 3)], "person string, n int")
    joined = join_group(rows, groups.hint("merge"), "person").withColumn("task", F.spark_partition_id()).collect()
    assert {(r.person, r.n) for r in joined} == {(None, None), ("p0", 1), ("p2", 2), ("p4", None)} and len(joined) == 200
    assert len({r.task for r in joined if r.person is None}) > 1
