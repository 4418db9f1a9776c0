"""Shuffles of whole-catalogue jobs get more partitions as the catalogue grows."""

from __future__ import annotations

import os

from marquee import reports
from marquee.session import small_shuffle_partitions


def test_partitions_follow_the_rows_and_are_put_back(spark):
    parts, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(parts), spark.conf.get(size)
    with small_shuffle_partitions(spark.range(1000), rows_each=10):
        assert (spark.conf.get(parts), spark.conf.get(size)) == ("100", "16m")
    with small_shuffle_partitions(spark.range(1000)):
        assert spark.conf.get(parts) == before[0]
    assert (spark.conf.get(parts), spark.conf.get(size)) == before


def test_catalogue_jobs_size_their_shuffles(spark, data_dir, monkeypatch):
    sized = []

    def noted(table):
        sized.append(table.count())
        return small_shuffle_partitions(table)
    monkeypatch.setattr(reports, "small_shuffle_partitions", noted)
    folder = os.path.join(data_dir, "sf0.001")
    reports.costar_degrees(spark, folder)
    reports.film_identity_job(spark, folder)
    stored = spark.read.parquet(os.path.join(folder, "movie_catalog.parquet")).count()
    assert sized == [stored, stored]
