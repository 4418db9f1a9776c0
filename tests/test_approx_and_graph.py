"""Approximate reports against exact answers, and connected components
against a union-find over the same links."""

from __future__ import annotations

import os

import pytest

from marquee import reports
from tests.support import duckdb_rows

TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
DECADE = ("CASE WHEN year BETWEEN 1920 AND 1999 THEN CAST(year - year % 10 AS VARCHAR) || '-' || "
          "CAST(year - year % 10 + 9 AS VARCHAR) ELSE 'other' END")
RECORDS = ("recs AS (SELECT * FROM movie_catalog "
           "QUALIFY row_number() OVER (PARTITION BY record_id) = 1)")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_people_within_five_percent(spark, folder):
    roles = " UNION ALL ".join(
        f"SELECT {DECADE} AS decade, '{r}' AS role, {TRIM.format(c=r)} AS name FROM movie_catalog "
        f"WHERE year IS NOT NULL AND {r} IS NOT NULL" for r in ("actor", "actress", "director"))
    _, exact = duckdb_rows(f"SELECT decade, role, count(DISTINCT name) FROM ({roles}) "
                           "WHERE name <> '' GROUP BY 1, 2", folder)
    got = {(r.decade, r.role): r.approx_people
           for r in reports.approx_distinct_people_per_decade(spark, folder).collect()}
    assert set(got) == {(d, r) for d, r, _ in exact}
    for decade, role, n in exact:
        assert abs(got[(decade, role)] - n) <= 0.05 * n, (decade, role, n, got[(decade, role)])


def test_quantiles_within_rank_error(spark, folder):
    _, rows = duckdb_rows(f"WITH {RECORDS} SELECT {DECADE} AS decade, popularity FROM recs "
                          "WHERE year IS NOT NULL AND popularity IS NOT NULL", folder)
    values: dict[str, list[int]] = {}
    for decade, p in rows:
        values.setdefault(decade, []).append(p)
    result = reports.approx_popularity_quantiles_by_decade(spark, folder).collect()
    assert {r.decade for r in result} == set(values)
    for r in result:
        xs = values[r.decade]
        n = len(xs)
        assert r.n_movies == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n


def test_frequent_actors_bounds(spark, folder):
    _, rows = duckdb_rows(f"WITH {RECORDS} SELECT {TRIM.format(c='actor')} AS name, count(*) "
                          "FROM recs WHERE actor IS NOT NULL AND actor <> '' GROUP BY 1", folder)
    total = sum(n for _, n in rows)
    exact = dict(rows)
    got = {r.name: r.approx_movies for r in reports.approx_frequent_actors(spark, folder).collect()}
    for name, n in exact.items():
        if n >= 0.01 * total:
            assert name in got
        if n < 0.009 * total:
            assert name not in got
    for name, n in got.items():
        assert abs(n - exact[name]) <= 0.001 * total


def _union_find_components(rows):
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in rows:
        for n in names:
            parent.setdefault(n, n)
        for a, b in zip(names, names[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_components_match_union_find(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    _, rows = duckdb_rows(
        "SELECT " + ", ".join(TRIM.format(c=r) for r in ("actor", "actress", "director"))
        + " FROM movie_catalog", folder)
    names = [sorted({n for n in row if n}) for row in rows]
    expected = _union_find_components(names)
    got = {r.name: (r.component, r.component_size)
           for r in reports.costar_components(spark, folder).collect()}
    assert got == expected
