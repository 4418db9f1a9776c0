"""Ranking operators: top values per group, global top-k, full positions.

None of them gathers a whole group, or the whole table, in one task:

* :func:`top_per_group` ranks the *distinct values* of each group (a small
  table) and joins the winners back, so a group holding a third of all
  rows is never sorted as a whole.
* :func:`top_k` is ``orderBy().limit()``, planned as
  ``TakeOrderedAndProject``: every task keeps its own k best rows and a
  single task merges k rows per task.
* :func:`global_positions` numbers all rows of a total order using a range
  partitioned sort and per-range offsets, not a window without
  partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def _order(cols: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_per_group(df: DataFrame, keys: list[str], value: str, k: int = 1,
                  rank_name: str | None = None,
                  broadcast_winners: bool = False) -> DataFrame:
    """Rows whose ``value`` is among the ``k`` highest distinct values of
    their group (ties kept; k counts distinct values).

    Plan: distinct (keys, value) with a map-side partial aggregate, a
    ``dense_rank`` over that small table, then an equi-join of the winning
    (keys, value) pairs back to the rows.  Set ``broadcast_winners`` when
    the number of groups is bounded by construction (for example the nine
    decade buckets: at most ``9 * k`` winners); otherwise adaptive
    execution broadcasts the winners at run time when they prove small and
    falls back to a skew-aware sort-merge join when they do not.
    """
    ranked_values = (df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
                       .withColumn("_rank", F.dense_rank().over(
                           Window.partitionBy(*keys).orderBy(F.desc(value))))
                       .where(F.col("_rank") <= k))
    if broadcast_winners:
        ranked_values = F.broadcast(ranked_values)
    out = df.join(ranked_values, on=[*keys, value], how="inner")
    if rank_name:
        return out.withColumnRenamed("_rank", rank_name)
    return out.drop("_rank")


def top_k(df: DataFrame, order: list[Column | str], k: int,
          position: str | None = "position") -> DataFrame:
    """First ``k`` rows of a total order, with a 1-based ``position``.

    The limit runs first (``TakeOrderedAndProject``), so the numbering
    window only ever sees ``k`` rows.
    """
    best = df.orderBy(*_order(order)).limit(k)
    if not position:
        return best
    return best.withColumn(position, F.row_number().over(Window.orderBy(*_order(order))))


def global_positions(df: DataFrame, order: list[Column | str],
                     position: str = "position") -> DataFrame:
    """Number every row 1..N in a total order without a single-task window.

    1. ``repartitionByRange`` on the order keys splits the rows into
       ordered ranges (sampling picks the bounds), and each range is sorted.
    2. ``monotonically_increasing_id`` then tags every row with its range
       index (upper bits) and its place inside the range (lower bits), in
       one evaluation that is checkpointed, so every later use sees the
       same tags however adaptive execution groups the ranges.
    3. Range sizes (one row per range, a provably small table) become
       starting offsets, broadcast back to the rows.

    ``order`` must be a total order (include a unique tie-breaker) so
    positions are deterministic.
    """
    checkpoint_root(df.sparkSession)
    cols = _order(order)
    tagged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
                .withColumn("_tag", F.monotonically_increasing_id())
                .checkpoint())
    tagged = (tagged.withColumn("_part", F.shiftright("_tag", _ROW_BITS))
                    .withColumn("_local", F.col("_tag").bitwiseAND(F.lit(_ROW_MASK)) + 1))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (tagged.join(F.broadcast(offsets.select("_part", "_offset")), on="_part")
                  .withColumn(position, (F.col("_offset") + F.col("_local")).cast("bigint"))
                  .drop("_part", "_local", "_offset", "_tag"))


# monotonically_increasing_id keeps the partition index above the lowest
# 33 bits and the row's place within its partition in them.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1
