"""Follow a landing folder of text files and load each file once.

A stream lists the folder and hands over new files; each micro-batch is a run
of the catalogue loader.  The loader's ledger, not the stream, decides what is
loaded: a file delivered again, a repeated micro-batch after a crash, or a
stream started anew without its checkpoint adds nothing twice.

Files should appear whole (moved into the folder once written).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.jobs.catalog_load import load_new_files


def landed_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files arriving under ``folder``: file_path (from the
    folder on, starting with a slash) and line."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getRawPath()
    # The reader gives a URI, in which only some characters are encoded.
    path = F.col("_metadata.file_path")
    path = path.substr(F.instr(path, F.lit(root)) + len(root), F.lit(1 << 30))
    return reader.text(folder).select(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("file_path"), F.col("value").alias("line"))


def follow_landing_folder(spark: SparkSession, folder: str, output: str, once: bool = False, files_per_batch: int | None = None) -> StreamingQuery:
    """Append the movies of every newly delivered file to the typed table under
    ``output`` (see :mod:`marquee.jobs.catalog_load`), until stopped; with
    ``once``, load what is there now and end."""
    def load(lines: DataFrame, batch: int) -> None:
        load_new_files(lines, output)
    writer = landed_lines(spark, folder, files_per_batch).writeStream.foreachBatch(load).option("checkpointLocation", os.path.join(output, "stream"))
    return (writer.trigger(availableNow=True) if once else writer).start()
