"""Where the text tables lie, and the columns that the operators use."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def id_and_text(documents: DataFrame) -> DataFrame:
    """Only doc_id and text, so that other columns, whatever their names,
    never meet those that an operator adds."""
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"),
                            documents["text"].cast("string").alias("text"))


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the shared work folder and read back: compact,
    computed once, and safe when executors are lost."""
    return _written(frame, new_work_dir(frame.sparkSession, label))


def stored_in_turn(frame: DataFrame, label: str, steps: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """``frame`` after all steps, each stored; what one step has stored goes
    when the next one is done, so that many steps need no more room."""
    spark, earlier = frame.sparkSession, None
    for step in steps:
        path = new_work_dir(spark, label)
        frame = _written(step(frame), path)
        if earlier is not None:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(earlier)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        earlier = path
    return frame


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.option("compression", "zstd").parquet(path)
    # Shuffle files of finished jobs stay until the driver collects garbage.
    frame.sparkSession.sparkContext._jvm.System.gc()
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
