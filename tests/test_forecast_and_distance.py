"""Popularity forecasts and the distance search, on small made-up catalogues."""

from __future__ import annotations

import random

import numpy as np

from marquee import reports
from marquee.plans.forecast import popularity_forecast, with_fold_sums

SCHEMA = "record_id long, title string, year int, length int, subject string, actor string, actress string, director string, popularity int"


def errors(rows) -> tuple[float, float]:
    """Root mean square error of the forecast, and of always saying the mean."""
    known = np.array([r.popularity for r in rows], float)
    return float(np.sqrt(((np.array([r.predicted for r in rows]) - known) ** 2).mean())), float(known.std())


def test_forecasts_of_the_catalogue(spark, data_dir):
    rows = reports.popularity_forecast(spark, f"{data_dir}/odd").collect()
    error, spread = errors(rows)
    assert error <= 1.1 * spread and len({r.record_id for r in rows}) == len(rows)


def test_a_director_who_decides_popularity_is_learnt(spark):
    rnd = random.Random(1)
    of = {f"d{k}": rnd.randint(0, 100) for k in range(40)}
    rows = [(k, f"t{k}", rnd.choice([None, 1950, 1971]), rnd.choice([None, 90]), "x", f"a{k % 7}", None, d, of[d]) for k, d in enumerate(list(of) * 22)]
    error, spread = errors(popularity_forecast(spark.createDataFrame(rows, SCHEMA)).collect())
    assert error <= 0.5 * spread


def test_a_film_does_not_inform_its_own_forecast(spark):
    rnd = random.Random(2)
    rows = [(k, f"t{k // 2}", None, 90, "x", f"a{k // 2}", "b", "c", rnd.randint(20, 80)) for k in range(200)]
    forecast = lambda rows: {r.record_id: r.predicted for r in popularity_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}
    before = forecast(rows)
    changed = [(*r[:-1], 10_000) if r[1] == "t7" else r for r in rows]
    after = forecast(changed)
    assert all(abs(before[k] - after[k]) < 1e-6 for k in (14, 15)) and before != after


def test_forecasts_of_few_or_no_films(spark):
    one = [(1, None, None, None, None, None, None, None, 70), (2, None, None, None, None, None, None, None, None)]
    assert [(r.record_id, r.predicted) for r in popularity_forecast(spark.createDataFrame(one, SCHEMA)).collect()] == [(1, 50.0)]
    assert popularity_forecast(spark.createDataFrame([], SCHEMA)).collect() == []


def test_films_meet_small_groups_without_a_shuffle(spark):
    films = spark.createDataFrame([(1, "a", 0, 5), (2, None, 1, 7)], "record_id long, actor string, fold int, popularity int")
    joined = with_fold_sums(films, "actor")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert {(r.record_id, tuple(r.actor_sum or ())) for r in joined.collect()} == {(1, (5, 0, 0, 0, 0)), (2, ())}
