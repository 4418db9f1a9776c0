"""Text report sinks.

Reports are tab-separated text.  A header, when a report has one, belongs
to the sink and never appears in a returned DataFrame.  Every sink fails
if its output path already exists, before any work is done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import path_exists

TAB = "\t"


def ensure_absent(spark, path: str) -> None:
    """Raise FileExistsError if ``path`` exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def text_of(c: Column | str) -> Column:
    """A value as report text: doubles print Java-style (80.0), null as ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def tab_line(*cols: Column | str) -> Column:
    """Values joined by tabs; nulls become empty fields, never dropped."""
    return F.concat_ws(TAB, *[text_of(c) for c in cols])


def write_report(df: DataFrame, path: str, columns: list[str],
                 order: list[tuple[str, bool]], header: str | None = None) -> None:
    """One ordered, tab-separated text file with an optional header line.

    ``order`` lists (column, ascending) pairs.  The lines are
    gathered in one task and sorted there: meant for small final reports
    (top-k lists, per-flag counts).
    """
    ensure_absent(df.sparkSession, path)
    keys = [F.col(c).alias(f"_k{i}") for i, (c, _) in enumerate(order)]
    body = df.select(F.lit(1).alias("_section"), *keys, tab_line(*columns).alias("value"))
    if header is not None:
        head = df.sparkSession.createDataFrame([(0, header)], "_section int, value string")
        for name, dtype in body.dtypes[1:-1]:
            head = head.withColumn(name, F.lit(None).cast(dtype))
        body = body.unionByName(head)
    sort = [F.col("_section").asc()] + [
        F.col(f"_k{i}").asc() if ascending else F.col(f"_k{i}").desc()
        for i, (_, ascending) in enumerate(order)]
    (body.repartition(1).sortWithinPartitions(*sort).select("value")
         .write.mode("errorifexists").text(path))


def write_partitioned_report(df: DataFrame, path: str, partition: str, columns: list[str],
                             order: list[str]) -> None:
    """One folder per value of ``partition`` (``<partition>=<value>/``), each
    holding tab-separated lines of ``columns`` sorted by ``order``.

    Rows are range partitioned on (partition, order...), so a crowded
    partition value is spread over several tasks; its part files, read in
    name order, hold the lines in order.  Values without rows get no folder.
    """
    ensure_absent(df.sparkSession, path)
    (df.select(partition, *order, tab_line(*columns).alias("value"))
       .repartitionByRange(partition, *order)
       .sortWithinPartitions(partition, *order)
       .select(partition, "value")
       .write.mode("errorifexists").partitionBy(partition).text(path))


def write_single_value(df: DataFrame, path: str, column: str) -> None:
    """A one-line report holding the single value of a one-row result."""
    ensure_absent(df.sparkSession, path)
    df.select(text_of(column).alias("value")).coalesce(1).write.mode("errorifexists").text(path)
