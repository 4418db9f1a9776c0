"""A small hand-made delivery (every row is invented for this test) run
through the line parser and the seven catalogue analyses."""

from __future__ import annotations

import pytest

from marquee.plans import awards, decades, pairs, stability
from marquee.sources.lines import parse_movie_lines

# Made-up delivered file: a name row, a type row, 17 movie lines covering
# decade edges, ties, a repeated line, a literal quote in a title, a padded
# name, missing fields and an extra trailing field.
LINES = [
    "Year;Length;Title;Subject;Actor;Actress;Director;Popularity;Awards",
    "INT;INT;STRING;CAT;CAT;CAT;CAT;INT;BOOL",
    "1919;60;Early Reel;Drama;Abel;Ada;Dane;70;No",
    "1920;80;Dawn;Drama;Abel;Ada;Dane;41;Yes",
    "1929;85;Dusk;Comedy;Abel;Bea;Dane;41;No",
    "1951;90;Fog;Horror;Boris;Bea;Eze;15;Yes",
    "1952;91;Crypt;Horror;Boris;Bea;Eze;25;Yes",
    "1955;70;Unrated;Horror;Finn;Fern;Ivo;;No",
    "1960;95;Moor;Horror;Boris;Cleo;Eze;55;No",
    "1960;99;Waltz;Comedy;Carl;Cleo;Fay;80;Yes",
    "1968;100;Tomb;Horror;Carl;Cleo;Fay;80;Yes",
    "1968;100;Tomb;Horror;Carl;Cleo;Fay;80;Yes",
    "1969;88;Howl;Horror;Dev;Dora;Gus;65;Yes",
    "1975;102;Heir;Drama;Carl Jr;Zoe;Gus;80;Yes",
    '1985;110;"Solo;Action;Eli;Eve;Hal;95;No',
    "1994;120;Echo;Drama; Dev ;Dora;Gus;91;No",
    "1997;100;No Cast;Drama;;;Ivo;88;No",
    ";90;Undated;Drama;Finn;Fern;Ivo;30;No",
    "2003;105;Late Reel;Drama;Finn;Fern;;70;No;extra",
]


@pytest.fixture(scope="module")
def movies(spark):
    rows = [("fixture.txt", i, line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    return parse_movie_lines(lines)


def test_best_movie_by_decade(movies):
    got = sorted(tuple(r) for r in decades.best_movie_by_decade(movies).collect())
    assert got == sorted([
        ("1920-1929", 41, "Dawn", 1920), ("1920-1929", 41, "Dusk", 1929),
        ("1950-1959", 25, "Crypt", 1952),
        ("1960-1969", 80, "Tomb", 1968), ("1960-1969", 80, "Waltz", 1960),
        ("1970-1979", 80, "Heir", 1975),
        ("1980-1989", 95, '"Solo', 1985),
        ("1990-1999", 91, "Echo", 1994),
        ("other", 70, "Early Reel", 1919), ("other", 70, "Late Reel", 2003),
    ])


def test_top_pairs(movies):
    got = [tuple(r) for r in pairs.top_pairs(movies).orderBy("score", ascending=False).collect()]
    assert got == [("Eli;Eve", 105), ("Dev;Dora", 82), ("Carl;Cleo", 80)]


@pytest.mark.parametrize("role, expected", [
    ("actor", [("Eli", 95.0, 0.0, 0.0), ("Carl", 80.0, 0.0, 0.0), ("Carl Jr", 80.0, 0.0, 0.0),
               ("Dev", 78.0, 169.0, 13.0), ("Abel", 50.0, 187.33333333333334, 13.686976778431873)]),
    ("actress", [("Eve", 95.0, 0.0, 0.0), ("Zoe", 80.0, 0.0, 0.0), ("Dora", 78.0, 169.0, 13.0),
                 ("Cleo", 73.0, 117.75, 10.851267207105353),
                 ("Ada", 55.0, 210.5, 14.508618128546908)]),
    ("director", [("Hal", 95.0, 0.0, 0.0), ("Fay", 80.0, 0.0, 0.0),
                  ("Gus", 78.0, 114.0, 10.677078252031311), ("Ivo", 59.0, 841.0, 29.0),
                  ("Dane", 50.0, 187.33333333333334, 13.686976778431873)]),
])
def test_stable_people(movies, role, expected):
    got = stability.stable_people(movies, role).orderBy("position").collect()
    assert [r.position for r in got] == [1, 2, 3, 4, 5]
    assert [(r.name, r.mean, r.variance, r.stddev) for r in got] == expected


def test_award_counts_and_genre_awards(movies):
    assert sorted(tuple(r) for r in awards.award_counts(movies).collect()) == [("No", 2), ("Yes", 4)]
    assert [tuple(r) for r in awards.genre_awards(movies).collect()] == [(3,)]


def test_variance_law_against_population_variance(movies):
    """0 <= variance - population variance < 1 for every person."""
    truncated = {r.name: r.variance for r in stability.popularity_stats(movies, "actor").collect()}
    exact = {r.name: r.variance
             for r in stability.popularity_stats(movies, "actor", exact=True).collect()}
    for name, v in truncated.items():
        assert 0 <= v - exact[name] + 1e-9 and v - exact[name] < 1


def test_results_do_not_depend_on_partitioning(movies):
    one = stability.stable_people(movies.repartition(1), "actor").collect()
    many = stability.stable_people(movies.repartition(7), "actor").collect()
    assert one == many
