"""Which records are one film, feeds' shares and films' histories, on small
made-up catalogues."""

from __future__ import annotations

import datetime as dt

from marquee.plans.feeds import feed_contribution
from marquee.plans.film_history import FIELDS, film_history, load_into_history


def test_feeds_that_deliver_at_once_are_both_first(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    files = spark.createDataFrame([("a", "x", day(2)), ("b", "y", day(2)), ("c", "y", day(1)), ("d", "z", day(3))],
                                  "file_path string, feed string, delivered_at timestamp")
    lines = [("a", "1950;;One"), ("a", "1950;;One"), ("b", "1950;;One"), ("c", "1951;;Two"), ("a", "1951;;Two"), ("e", "1951;;Two"), ("e", "1952;;Three"), ("b", "x;;Four")]
    got = feed_contribution(spark.createDataFrame(lines, "file_path string, line string"), files).collect()
    assert {tuple(r) for r in got} == {("x", 2, 0, 1), ("y", 2, 0, 2), ("z", 0, 0, 0), (None, 2, 1, 1)}


def test_history_is_the_same_in_any_order_of_loads(spark, scratch):
    at = lambda hours: dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours)
    rows = [(1, at(0), "One", 1950, None, ""), (2, at(30), "One", 1950, 7, None), (3, at(31), "One", 1950, 7, None), (4, at(80), "One", 1950, None, "Yes"),
            (5, at(80), "One", 1950, 8, None), (6, at(5), "Two", 1950, 1, "No"), (7, at(50), "One", 1950, 7, None), (8, at(9), "", 1950, 1, "No")]
    make = lambda some: spark.createDataFrame(some, "record_id long, listed_at timestamp, title string, year int, popularity int, awards string").select(*FIELDS)
    plain = lambda frame: sorted(map(tuple, frame.collect()), key=repr)
    want = sorted([("One", 1950, None, None, at(0), at(30)), ("One", 1950, 7, None, at(30), at(80)), ("One", 1950, 8, "Yes", at(80), None),
                   ("Two", 1950, 1, "No", at(5), None)], key=repr)
    assert plain(film_history(make(rows))) == want
    load_into_history(make(rows[3:]), scratch)
    for _ in range(2):
        assert plain(load_into_history(make(rows[:4]), scratch)) == want
