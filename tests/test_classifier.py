"""The award classifier scores every labelled record; on held-out records
it is at least as accurate as always predicting the majority class."""

from __future__ import annotations

import os

from marquee import reports
from marquee.plans.classifier import award_classifier_metrics


def test_classifier_scores_every_record_and_holds_out_honestly(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    scored = reports.award_classifier(spark, folder)
    rows = scored.collect()
    catalog = spark.read.parquet(os.path.join(folder, "movie_catalog.parquet"))
    labelled = catalog.where("awards IS NOT NULL").select("record_id").distinct().count()
    assert len(rows) == labelled
    assert {r.split for r in rows} == {"train", "test"}
    assert all(0.0 <= r.p_award <= 1.0 for r in rows)
    (m,) = award_classifier_metrics(scored).collect()
    majority = max(m.award_rate, 1 - m.award_rate)
    assert m.accuracy >= majority - 0.01
    assert 0.0 <= m.auc <= 1.0


def test_split_is_stable_across_partitionings(spark, data_dir):
    from marquee.plans.classifier import award_examples
    folder = os.path.join(data_dir, "odd")
    catalog = spark.read.parquet(os.path.join(folder, "movie_catalog.parquet"))
    one = award_examples(catalog.repartition(1)).select("record_id", "split").distinct()
    many = award_examples(catalog.repartition(9)).select("record_id", "split").distinct()
    assert sorted(one.collect()) == sorted(many.collect())


def test_scoring_does_not_shuffle_the_catalogue_again(spark, data_dir):
    scored = reports.award_classifier(spark, os.path.join(data_dir, "sf0.001"))
    assert "Exchange hashpartitioning" not in scored._jdf.queryExecution().executedPlan().toString()
