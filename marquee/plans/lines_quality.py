"""Quality of delivered text: strict layout checks, metadata rows, per-file
line classes, and manifest reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans import sql_fragments as S
from marquee.sources.lines import (
    BLANK,
    MALFORMED,
    METADATA,
    WELLFORMED,
    classify_lines,
    line_is_blank,
    metadata_kind,
    problem_lines,
)


def strict_line_check(lines: DataFrame) -> DataFrame:
    """Movie lines breaking the nine-field, integer-number layout, with the
    first problem found: field_count, year, length or popularity."""
    found = problem_lines(lines, keep=["file_path", "byte_offset"])
    return found.select("file_path", "byte_offset", F.col("problem").alias("reason"))


def metadata_rows(lines: DataFrame) -> DataFrame:
    """Column-name ('names') and type-name ('types') rows, wherever they sit.

    ``at_start`` is true when no movie line precedes the row in its file.
    The first movie line of each file is one row per file, joined back on
    the file path.
    """
    df = lines.withColumn("kind", metadata_kind(F.col("line")))
    meta = df.where(F.col("kind").isNotNull()).select("file_path", "byte_offset", "kind")
    first_movie = (df.where(F.col("kind").isNull() & ~line_is_blank(F.col("line")))
                     .groupBy("file_path").agg(F.min("byte_offset").alias("_first_movie")))
    return (meta.join(first_movie, on="file_path", how="left")
                .select("file_path", "byte_offset", "kind",
                        F.coalesce(F.col("byte_offset") < F.col("_first_movie"), F.lit(True))
                        .alias("at_start")))


def file_line_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines by class (metadata, blank, well-formed, malformed)."""
    classified = classify_lines(lines)
    counts = [F.count_if(F.col("line_class") == c).alias(f"n_{c}")
              for c in (METADATA, BLANK, WELLFORMED, MALFORMED)]
    return (classified.groupBy("file_path")
                      .agg(F.count(F.lit(1)).alias("n_lines"), *counts)
                      .select("file_path", "n_lines", "n_metadata", "n_blank",
                              "n_wellformed", "n_malformed"))


def manifest_reconciliation(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every path of the manifest or the lines, with deliveries, first
    delivery time, line count and a status: missing_from_manifest,
    no_lines, redelivered or ok.  Both sides are aggregated to one row per
    path before the full outer join."""
    deliveries = (files.groupBy("file_path")
                       .agg(F.count(F.lit(1)).alias("n_deliveries"),
                            F.min("delivered_at").alias("first_delivered_at")))
    line_counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"))
    joined = deliveries.join(line_counts, on="file_path", how="full_outer")
    n_deliveries = F.coalesce("n_deliveries", F.lit(0)).cast("bigint")
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("bigint")
    status = (F.when(n_deliveries == 0, F.lit("missing_from_manifest"))
               .when(n_lines == 0, F.lit("no_lines"))
               .when(n_deliveries > 1, F.lit("redelivered"))
               .otherwise(F.lit("ok")))
    return joined.select("file_path", n_deliveries.alias("n_deliveries"), "first_delivered_at",
                         n_lines.alias("n_lines"), status.alias("status"))


# --- expected results in DuckDB SQL ------------------------------------

def _problem_sql(strict: bool = True) -> str:
    bad = (lambda f: f"NOT {S.strict_int(f)}") if strict else (lambda f: f"({S.lenient_int(f)}) IS NULL")
    checks = " ".join(
        f"WHEN {S.field(i)} IS NOT NULL AND {bad(S.field(i))} THEN '{name}'"
        for i, name in ((0, "year"), (1, "length"), (7, "popularity")))
    return f"CASE WHEN len(f) <> 9 THEN 'field_count' {checks} END"


STRICT_LINE_CHECK_SQL = f"""
WITH {S.LINES_CTE},
p AS (SELECT file_path, byte_offset, {_problem_sql()} AS reason FROM ln
      WHERE NOT {S.IS_BLANK} AND NOT {S.IS_METADATA})
SELECT file_path, byte_offset, reason FROM p WHERE reason IS NOT NULL
"""

# Lines that a load cannot read in full; padded numbers are read.
LOAD_PROBLEMS_SQL = STRICT_LINE_CHECK_SQL.replace(_problem_sql(), _problem_sql(strict=False))

METADATA_ROWS_SQL = f"""
WITH {S.LINES_CTE},
fm AS (SELECT file_path, min(byte_offset) AS first_movie FROM ln
       WHERE NOT {S.IS_BLANK} AND NOT {S.IS_METADATA} GROUP BY 1)
SELECT ln.file_path, ln.byte_offset,
       CASE WHEN {S.FIRST_FIELD} = 'Year' THEN 'names' ELSE 'types' END AS kind,
       coalesce(ln.byte_offset < fm.first_movie, true) AS at_start
FROM ln LEFT JOIN fm USING (file_path) WHERE {S.IS_METADATA}
"""

FILE_LINE_QUALITY_SQL = f"""
WITH {S.LINES_CTE},
c AS (SELECT file_path, CASE WHEN {S.IS_BLANK} THEN 'blank' WHEN {S.IS_METADATA} THEN 'metadata'
                             WHEN ({_problem_sql()}) IS NULL THEN 'wellformed'
                             ELSE 'malformed' END AS cls FROM ln)
SELECT file_path, count(*) AS n_lines,
       count(*) FILTER (WHERE cls = 'metadata') AS n_metadata,
       count(*) FILTER (WHERE cls = 'blank') AS n_blank,
       count(*) FILTER (WHERE cls = 'wellformed') AS n_wellformed,
       count(*) FILTER (WHERE cls = 'malformed') AS n_malformed
FROM c GROUP BY 1
"""

MANIFEST_RECONCILIATION_SQL = """
WITH d AS (SELECT file_path, count(*) AS n_deliveries, min(delivered_at) AS first_delivered_at
           FROM catalog_files GROUP BY 1),
l AS (SELECT file_path, count(*) AS n_lines FROM catalog_lines GROUP BY 1),
j AS (SELECT coalesce(d.file_path, l.file_path) AS file_path,
             coalesce(d.n_deliveries, 0) AS n_deliveries, d.first_delivered_at,
             coalesce(l.n_lines, 0) AS n_lines
      FROM d FULL OUTER JOIN l ON d.file_path = l.file_path)
SELECT file_path, n_deliveries, first_delivered_at, n_lines,
       CASE WHEN n_deliveries = 0 THEN 'missing_from_manifest' WHEN n_lines = 0 THEN 'no_lines'
            WHEN n_deliveries > 1 THEN 'redelivered' ELSE 'ok' END AS status
FROM j
"""
