"""A restart-safe sink for streaming aggregates in update mode.

Each micro-batch appends the aggregate rows it changed, tagged with its
batch id, to a Parquet changelog.  The current result is, per key, the row
of the highest batch id.  A micro-batch replayed after a failure carries
the same batch id and, because the state it starts from is restored from
the checkpoint, the same rows: a second copy changes nothing, so the sink
never deletes or overwrites, and a restart neither loses nor double-counts.
Reading the latest rows is one aggregation keyed by the result key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import path_exists

BATCH_COLUMN = "_batch_id"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending a batch's changed rows to ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")) \
             .write.mode("append").parquet(path)
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current value of every key: its row from the latest batch.

    ``schema`` is the DDL of the aggregate rows (without the batch id),
    used when nothing has been written yet.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    if not keys:
        best = log.agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
        return best.where(F.col("_row").isNotNull()).select("_row.*")
    best = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return best.select(*keys, "_row.*")
