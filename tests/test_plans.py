"""Physical plans have the shape the reports are designed for: pruned,
filtered scans, partial aggregation, bounded broadcasts, no Python in the
hot path, no single-partition sorts of whole tables."""

from __future__ import annotations

import os

import pytest

from marquee import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", [
    "best_movie_by_decade", "top_pairs", "stable_actors", "award_counts", "genre_awards",
    "actor_stability_ranking", "costar_degrees", "strict_line_check", "file_line_quality",
    "pair_scores", "catalog_column_profile",
])
def test_no_python_evaluation(spark, folder, name):
    text = plan(getattr(reports, name)(spark, folder))
    assert not any(node in text for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan(reports.stable_actors(spark, folder))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "actor" in schema_line and "popularity" in schema_line
    for unused in ("title", "director", "subject", "awards", "listed_at"):
        assert unused not in schema_line


def test_period_filter_reaches_the_scan(spark, folder):
    text = plan(reports.award_counts(spark, folder))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "year" in pushed


def test_stable_people_use_partial_aggregation_and_top_k(spark, folder):
    df = reports.stable_actors(spark, folder)
    df.collect()
    text = plan(df)
    assert "TakeOrderedAndProject" in text
    assert "partial_sum" in text or "partial_count" in text


def test_decade_winners_are_broadcast(spark, folder):
    df = reports.best_movie_by_decade(spark, folder)
    df.collect()
    assert "BroadcastHashJoin" in plan(df)


def test_full_ranking_over_many_ranges(spark, folder):
    """Positions stay 1..N in stability order when the rows are spread over
    many ranges that adaptive execution may not merge."""
    conf = {"spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        rows = reports.director_stability_ranking(spark, folder).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    ordered = sorted(rows, key=lambda r: (-r.mean, r.variance, r.name))
    assert [r.position for r in ordered] == list(range(1, len(rows) + 1))


def test_award_counts_sum_to_the_kept_records(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    counts = reports.award_counts(spark, folder)
    total = sum(r.n_movies for r in counts.collect())
    catalog = spark.read.parquet(os.path.join(folder, "movie_catalog.parquet"))
    kept = (catalog.where("year BETWEEN 1952 AND 1968 AND awards IS NOT NULL AND awards <> ''")
                   .select("record_id").distinct().count())
    assert total == kept


def test_stable_people_shuffle_twice(spark, folder):
    """Records once (de-duplication) and names once; the top five need no
    further exchange."""
    df = reports.stable_directors(spark, folder)
    df.collect()
    text = plan(df).split("== Initial Plan ==")[0]
    assert text.count("Exchange hashpartitioning") == 2
    assert "Exchange SinglePartition" not in text
