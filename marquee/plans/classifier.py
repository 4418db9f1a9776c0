"""Predict whether a film wins an award from its genre, decade, length and
its crew's award history.

Every record is scored.  Records are split into training and held-out
sets by a hash of ``record_id`` (stable across runs and partitionings).
Crew history is the award rate of the film's director and lead actor over
*training* films: for a training film its own label is left out, for a
held-out film no held-out label is used, so the held-out score is honest.
The history tables have one row per person and are joined back on the
name.  Examples and history tables are written before they are used, so the
catalogue is shuffled once, however often the fit reads it, and tables of known
small size are broadcast.  The model is Spark ML's logistic regression, fitted
with distributed L-BFGS.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.movie import decade_bucket, is_awarded
from marquee.functions.text import trim_text
from marquee.llm.tables import stored
from marquee.operators.aggregates import join_group

# Share of records used for training; the rest are held out.
TRAIN_SHARE = 0.8
UNKNOWN = "unknown"
HISTORY_ROLES = ("director", "actor")


def in_training(record_id: str = "record_id", share: float = TRAIN_SHARE) -> Column:
    """True for the records of the training set: a hash of the id in [0, 1)."""
    unit = (F.xxhash64(F.col(record_id)).bitwiseAND(F.lit(0x7FFFFFFF).cast("bigint"))
            .cast("double") / float(2 ** 31))
    return unit < F.lit(share)


def _name(role: str) -> Column:
    t = trim_text(role)
    return F.when(t.isNull() | (t == ""), F.lit(None)).otherwise(t)


def award_examples(records: DataFrame) -> DataFrame:
    """One labelled example per record with a known award flag."""
    kept = records.where(F.col("awards").isNotNull())
    return kept.select(
        "record_id",
        is_awarded("awards").cast("double").alias("label"),
        F.coalesce(trim_text("subject"), F.lit(UNKNOWN)).alias("genre"),
        F.coalesce(decade_bucket("year"), F.lit(UNKNOWN)).alias("decade"),
        F.col("length").cast("double").alias("length"),
        *[_name(r).alias(r) for r in HISTORY_ROLES],
        F.when(in_training(), F.lit("train")).otherwise(F.lit("test")).alias("split"))


def with_crew_history(examples: DataFrame) -> DataFrame:
    """Add ``<role>_rate``: the person's award rate over training films,
    leaving a training film's own label out; the overall training rate
    where a person has no other training film."""
    examples = stored(examples, "award-examples")
    train = examples.where(F.col("split") == "train")
    overall = train.agg(F.avg("label")).scalar()
    out = examples
    for role in HISTORY_ROLES:
        history = (train.where(F.col(role).isNotNull()).groupBy(role)
                        .agg(F.count(F.lit(1)).alias(f"_{role}_n"),
                             F.sum("label").alias(f"_{role}_won")))
        out = join_group(out, stored(history, f"{role}-history"), role)
        own = F.col("split") == "train"
        n = F.col(f"_{role}_n") - F.when(own, 1).otherwise(0)
        won = F.col(f"_{role}_won") - F.when(own, F.col("label")).otherwise(0)
        rate = F.when(n > 0, won / n)
        out = (out.withColumn(f"{role}_rate", F.coalesce(rate, overall))
                  .drop(f"_{role}_n", f"_{role}_won"))
    return out


def award_pipeline() -> Pipeline:
    stages = [
        StringIndexer(inputCols=["genre", "decade"], outputCols=["genre_ix", "decade_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["genre_ix", "decade_ix"], outputCols=["genre_vec", "decade_vec"],
                      handleInvalid="keep"),
        Imputer(inputCols=["length"], outputCols=["length_filled"], strategy="mean"),
        VectorAssembler(inputCols=["genre_vec", "decade_vec", "length_filled",
                                   *[f"{r}_rate" for r in HISTORY_ROLES]],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    return Pipeline(stages=stages)


def fit_award_model(examples: DataFrame) -> PipelineModel:
    return award_pipeline().fit(examples.where(F.col("split") == "train"))


def award_classifier(records: DataFrame) -> DataFrame:
    """Every labelled record with its split, label, predicted award
    probability and predicted class."""
    examples = stored(with_crew_history(award_examples(records)), "award-features")
    model = fit_award_model(examples)
    scored = model.transform(examples)
    return scored.select(
        "record_id", "split",
        F.col("label").cast("int").alias("awarded"),
        vector_to_array("probability")[1].alias("p_award"),
        F.col("prediction").cast("int").alias("predicted"))


def award_classifier_metrics(scored: DataFrame) -> DataFrame:
    """Held-out accuracy, base rate and area under the ROC curve."""
    held_out = scored.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_award", labelCol="awarded_d") \
        .evaluate(held_out.withColumn("awarded_d", F.col("awarded").cast("double")))
    return (held_out.agg(F.count(F.lit(1)).alias("n_test"),
                         F.avg((F.col("awarded") == F.col("predicted")).cast("double"))
                          .alias("accuracy"),
                         F.avg("awarded").alias("award_rate"))
                    .withColumn("auc", F.lit(auc)))
