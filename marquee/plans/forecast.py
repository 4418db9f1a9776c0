"""Forecast a film's popularity from what is known before its release.

Films are dealt into folds, all records of a film (equal title and year) into
the same one.  The model that forecasts a fold is a linear regression fitted
on the others.  It sees genre, people and decade as the mean popularity of
their other films, drawn towards the overall mean where they are few.  Those
means leave out the fold being forecast and, for a training record, its own
fold too, so no film's popularity ever reaches its own features.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.movie import POPULARITY_DOMAIN, decade_bucket
from marquee.functions.text import trim_text
from marquee.llm.tables import stored
from marquee.operators.aggregates import join_group

FOLDS = 5
# A person's mean counts as if so many films of average popularity were added.
PRIOR_FILMS = 3.0
GROUPS = ("subject", "actor", "actress", "director", "decade")
NUMBERS = ("year", "length")


def fold_of(*columns: str, folds: int = FOLDS) -> Column:
    """The same fold for equal columns, nulls included."""
    return F.pmod(F.xxhash64(*(F.struct(F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in columns)), F.lit(folds)).cast("int")


def with_fold_sums(films: DataFrame, group: str, folds: int = FOLDS) -> DataFrame:
    """Add ``<group>_n`` and ``<group>_sum``: films and total popularity of
    the row's group in each fold (arrays, null without a group)."""
    known = films.where(F.col(group).isNotNull())
    in_fold = [F.col("fold") == k for k in range(folds)]
    sums = known.groupBy(group).agg(F.array(*(F.count_if(f) for f in in_fold)).alias(f"{group}_n"),
                                    F.array(*(F.coalesce(F.sum(F.when(f, F.col("popularity").cast("long"))), F.lit(0)) for f in in_fold)).alias(f"{group}_sum"))
    # Once written, its size is known: a small table is broadcast and no film is shuffled.
    return join_group(films, stored(sums, f"{group}-sums"), group)


def _features(forecast: int, means: list[float]) -> list[Column]:
    """Group means without the rows of the fold to forecast and of the row's
    own fold, as differences from the mean of the other folds."""
    mean, year, length = means
    apart = F.when(F.col("fold") == forecast, F.lit(0.0)).otherwise(F.lit(1.0))

    def of(group: str) -> Column:
        n, total = F.col(f"{group}_n"), F.col(f"{group}_sum")
        rest = [reduce(lambda a, b: a + b, [x[k] for k in range(FOLDS) if k != forecast]) - apart * F.get(x, F.col("fold")) for x in (n, total)]
        return F.coalesce((rest[1] - mean * rest[0]) / (rest[0] + PRIOR_FILMS), F.lit(0.0)).alias(f"{group}_mean")
    return [*map(of, GROUPS), (F.coalesce(F.col("year").cast("double"), F.lit(year)) - year).alias("year_from_mean"),
            (F.coalesce(F.col("length").cast("double"), F.lit(length)) - length).alias("length_from_mean")]


def popularity_forecast(records: DataFrame) -> DataFrame:
    """record_id, popularity and its forecast ``predicted`` for every record
    with a popularity.

    ``records`` holds each record_id once.  Missing values, and people
    without other films, count as average.  A film that is alone in the
    catalogue is forecast at the middle of the popularity scale.
    """
    named = [F.nullif(trim_text(g), F.lit("")).alias(g) for g in GROUPS if g != "decade"]
    films = (records.where(F.col("popularity").isNotNull())
                    .select("record_id", "popularity", "year", "length", decade_bucket("year").alias("decade"), fold_of("title", "year").alias("fold"), *named))
    films = stored(films, "films")
    for group in GROUPS:
        films = with_fold_sums(films, group)
    films = stored(films, "film-features")
    sums = {r.fold: r for r in films.groupBy("fold").agg(*(f(c).cast("double").alias(f"{c}_{name}") for c in ("popularity", *NUMBERS)
                                                         for name, f in (("n", F.count), ("sum", F.sum)))).collect()}
    parts = []
    for fold in sorted(sums):
        others = [r for k, r in sums.items() if k != fold]
        total = lambda c: (sum(r[f"{c}_sum"] or 0 for r in others), sum(r[f"{c}_n"] for r in others))
        means = [s / n if n else default for (s, n), default in zip(map(total, ("popularity", *NUMBERS)), (sum(POPULARITY_DOMAIN) / 2, 0.0, 0.0))]
        features = _features(fold, means)
        names = [*(f"{g}_mean" for g in GROUPS), *(f"{c}_from_mean" for c in NUMBERS)]
        own = films.where(F.col("fold") == fold).select("record_id", "popularity", *features)
        predicted = F.lit(means[0])
        if others:
            seen = films.where(F.col("fold") != fold).select(F.col("popularity").cast("double").alias("label"), *features)
            model = LinearRegression(solver="normal", regParam=0.01).fit(VectorAssembler(inputCols=names, outputCol="features").transform(seen))
            predicted = reduce(lambda a, b: a + b, [F.col(c) * float(w) for c, w in zip(names, model.coefficients)], F.lit(float(model.intercept)))
        parts.append(own.select("record_id", "popularity", predicted.alias("predicted")))
    if not parts:
        return films.select("record_id", "popularity", F.lit(0.0).alias("predicted"))
    return reduce(DataFrame.unionByName, parts)
