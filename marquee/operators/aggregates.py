"""Grouped aggregates used by the catalogue analyses.

All of them are algebraic (count, sum, sum of squares, max), so Spark runs
a partial aggregate in every map task before the shuffle: a key that holds
a third of all rows still sends one small row per task, never its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "n_movies") -> DataFrame:
    """Rows per key; duplicates count, absent keys give no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def int_div(total: str, count: str) -> Column:
    """``total div count`` on two named columns: integral division
    truncated toward zero, as Java's long division."""
    return F.expr(f"`{total}` div `{count}`")


def truncated_mean(df: DataFrame, keys: list[str], value: str,
                   name: str = "mean") -> DataFrame:
    """Per key: n, sum and the truncated integer mean ``sum div n``."""
    return (df.groupBy(*keys)
              .agg(F.count(value).alias("n_movies"), F.sum(value).alias("_sum"))
              .withColumn(name, int_div("_sum", "n_movies"))
              .drop("_sum"))


def moments(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: ``n_movies``, ``_s = sum(x)`` and ``_q = sum(x*x)`` over
    non-null 32-bit values, the three numbers every statistic below needs.
    A few large squares would overflow a 64-bit sum, so they add up as
    decimals."""
    x = F.col(value).cast("bigint")
    return (df.where(F.col(value).isNotNull())
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n_movies"),
                   F.sum(x).alias("_s"),
                   F.sum((x * x).cast("decimal(19,0)")).alias("_q")))


def finish_dispersion(agg: DataFrame, exact: bool = False) -> DataFrame:
    """mean, variance and stddev from ``n_movies``, ``_s`` and ``_q``.

    With ``exact=False`` the mean is the truncated integer mean
    ``m = s div n`` and the variance is centred on it:
    ``sum((x - m)^2) / n = (q - 2*m*s + n*m*m) / n``.  The numerator is an
    exact integer (38-digit decimals, computed once per key after the
    aggregation, so it cannot overflow) and one division gives a correctly
    rounded double.  This equals the population variance plus
    ``(avg - m)^2``.  With ``exact=True`` the mean is the true average and
    the variance the population variance, ``(n*q - s^2) / n^2``.
    """
    dec = "decimal(38,0)"
    n = F.col("n_movies").cast(dec)
    s = F.col("_s").cast(dec)
    q = F.col("_q").cast(dec)
    n_double = F.col("n_movies").cast("double")
    if exact:
        variance = (n * q - s * s).cast("double") / (n_double * n_double)
        mean = F.col("_s").cast("double") / n_double
    else:
        m = int_div("_s", "n_movies").cast(dec)
        variance = (q - F.lit(2).cast(dec) * m * s + n * m * m).cast("double") / n_double
        mean = m.cast("double")
    return (agg.withColumn("mean", mean)
               .withColumn("variance", variance)
               .withColumn("stddev", F.sqrt("variance"))
               .drop("_s", "_q"))


def dispersion(df: DataFrame, keys: list[str], value: str, exact: bool = False) -> DataFrame:
    """Per key: n_movies, mean, variance, stddev of ``value`` (nulls ignored).

    See :func:`finish_dispersion` for the two definitions.  Only three
    numbers per key cross the shuffle, whatever the key's size.
    """
    return finish_dispersion(moments(df, keys, value), exact=exact)


def one_per_value(df: DataFrame, value: str, key: str,
                  group: list[str] | None = None) -> DataFrame:
    """For each distinct ``value`` (within ``group``), keep the greatest
    ``key`` in code-point order, as a later writer overwriting a map entry
    keyed by value would."""
    group = group or []
    return df.groupBy(*group, value).agg(F.max(key).alias(key))


def join_group(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``df`` with the row of ``groups`` (one for each ``key``) that its key
    names, if any.  Rows without a key match nothing; they are spread over all
    tasks instead of meeting in one."""
    others = F.xxhash64(*(c for c in df.columns if c != key))
    return (df.withColumn("_spread", F.when(F.col(key).isNull(), others).otherwise(F.xxhash64(key)))
              .join(groups.withColumn("_spread", F.xxhash64(key)), [key, "_spread"], "left").drop("_spread"))
