"""Restartable load of delivered lines into the typed movie table.

Layout under ``output_root``::

    movies/load_id=<id>/      typed rows of the files loaded together
    rejects/load_id=<id>/     lines not read in full (they are loaded too) with a reason
    loaded_files/             ledger: one row per loaded file and the run that loaded it
    reconciliation/load_id=<id>/   manifest against loaded files, as each run left them

A run loads every file that has lines and is not yet in the ledger, writes
its rows and rejects, and only then appends the files to the ledger.  It may
do so in several parts, so that a stop loses one part at most.  The
table is read through the ledger (rows whose (file, load) is committed), so
a run stopped after writing rows but before its ledger entry leaves rows
nobody sees; the next run loads those files again under a new id.  Each
file is therefore loaded once, and none is lost.  Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import global_positions
from marquee.plans import sql_fragments as S
from marquee.session import checkpoint_root, path_exists
from marquee.sources.lines import parse_movie_lines_with_problems
from marquee.sources.schema import LOADED_MOVIE_SCHEMA, MOVIE_FIELDS

MOVIES, REJECTS, LEDGER, RECONCILIATION = "movies", "rejects", "loaded_files", "reconciliation"
LEDGER_SCHEMA = "file_path string, load_id string, loaded_at timestamp, run int, n_movies bigint"
# So many paths, about 10 MB, go to every task, which then reads its lines
# without a shuffle.
FEW_FILES = 100_000
REJECTS_SCHEMA = "file_path string, byte_offset bigint, reason string, n_fields int, line string, load_id string"


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: each loaded file with its run (from 1) and typed rows."""
    path = os.path.join(root, LEDGER)
    if path_exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def _committed(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    path = os.path.join(root, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    ledger = loaded_files(spark, root).select("file_path", "load_id")
    return spark.read.parquet(path).join(ledger, on=["file_path", "load_id"], how="left_semi")


def loaded_movies(spark: SparkSession, output_root: str) -> DataFrame:
    """The committed typed table; ``byte_offset`` only if the lines had one."""
    rows = _committed(spark, output_root, MOVIES, LOADED_MOVIE_SCHEMA)
    return rows.select(*(c for c in LOADED_MOVIE_SCHEMA.fieldNames() if c in rows.columns))


def rejected_lines(spark: SparkSession, output_root: str) -> DataFrame:
    """Committed lines that were not read in full, with their reason."""
    return _committed(spark, output_root, REJECTS, REJECTS_SCHEMA).drop("load_id")


def _load_files(lines: DataFrame, files: DataFrame, root: str, run: int, commit: bool, few: bool = False) -> str:
    """Load the lines of ``files`` together; the ledger entry comes last."""
    load_id = "run-" + uuid.uuid4().hex
    own = [c for c in ("file_path", "byte_offset") if c in lines.columns]
    chosen = lines.join(F.broadcast(files) if few else files, on="file_path", how="left_semi")
    parsed = parse_movie_lines_with_problems(chosen, keep=[*own, "line"])
    path = os.path.join(root, MOVIES, f"load_id={load_id}")
    # Parse once: the typed rows (with each line's problem, if any) are
    # written first; the side table and the ledger's counts are read from them.
    line = F.when(F.col("problem").isNotNull(), F.col("line")).alias("line")
    parsed.select(*own, *MOVIE_FIELDS, "problem", "n_fields", line).write.mode("errorifexists").parquet(path)
    staged = lines.sparkSession.read.parquet(path)
    (staged.where(F.col("problem").isNotNull())
           .select(*own, F.col("problem").alias("reason"), "n_fields", "line")
           .write.mode("errorifexists").parquet(os.path.join(root, REJECTS, f"load_id={load_id}")))
    if commit:
        counts = staged.groupBy("file_path").agg(F.count("*").alias("n_movies"))
        # Files with only blank lines or metadata rows are loaded as well.
        (files.join(counts, "file_path", "left")
              .select("file_path", F.lit(load_id).alias("load_id"), F.current_timestamp().alias("loaded_at"), F.lit(run).alias("run"),
                      F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"))
              .write.mode("append").parquet(os.path.join(root, LEDGER)))
    return load_id


def load_new_files(lines: DataFrame, output_root: str, parts: int = 1, stop_after: int | None = None,
                   stop_before_commit: bool = False) -> str | None:
    """One run: load the files of ``lines`` that are not in the ledger, in
    ``parts`` that are committed one after the other.  Returns the last load id,
    or None if there was nothing to load.

    ``stop_after`` ends the run after so many parts, and
    ``stop_before_commit`` before the first ledger entry, as a crash there would.
    """
    spark = lines.sparkSession
    ledger = loaded_files(spark, output_root)
    run = (ledger.agg(F.max("run")).first()[0] or 0) + 1
    todo = lines.select("file_path").distinct().join(ledger, on="file_path", how="left_anti")
    if parts > 1:
        todo = global_positions(todo, ["file_path"], "place")
    # Checkpointed: the ledger grows while the parts are loaded.
    checkpoint_root(spark)
    todo = todo.checkpoint()
    n_files, load_id = todo.count(), None
    for part in range(min(parts, n_files))[:stop_after]:
        files = todo
        if parts > 1:
            files = todo.where(F.floor((F.col("place") - 1) * min(parts, n_files) / n_files) == part)
        load_id = _load_files(lines, files.select("file_path"), output_root, run, not stop_before_commit, n_files <= FEW_FILES)
        if stop_before_commit:
            break
    return load_id


def load_reconciliation(lines: DataFrame, manifest: DataFrame, output_root: str) -> DataFrame:
    """Every path of the manifest or the lines, with its deliveries, the run
    that loaded it, its typed rows and a status: missing_from_manifest,
    no_lines, waiting (has lines, not loaded yet) or loaded."""
    ledger = loaded_files(lines.sparkSession, output_root).select("file_path", "run", "n_movies")
    deliveries = manifest.groupBy("file_path").agg(F.count("*").alias("n_deliveries"))
    present = lines.select("file_path").distinct().withColumn("has_lines", F.lit(True))
    status = (F.when(F.col("n_deliveries").isNull(), "missing_from_manifest").when(F.col("has_lines").isNull(), "no_lines")
               .when(F.col("run").isNull(), "waiting").otherwise("loaded"))
    return (deliveries.join(present, "file_path", "full_outer").join(ledger, "file_path", "left")
                      .select("file_path", F.coalesce("n_deliveries", F.lit(0)).cast("bigint").alias("n_deliveries"), "run",
                              F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"), status.alias("status")))


def load_catalog(spark: SparkSession, lines: DataFrame, manifest: DataFrame, output_root: str, parts: int = 1,
                 stop_after: int | None = None, stop_before_commit: bool = False) -> str | None:
    """Load the files not loaded yet (see :func:`load_new_files`) and write the
    run's reconciliation with the manifest."""
    load_id = load_new_files(lines, output_root, parts, stop_after, stop_before_commit)
    path = os.path.join(output_root, RECONCILIATION, f"load_id={load_id or 'run-' + uuid.uuid4().hex}")
    load_reconciliation(lines, manifest, output_root).write.mode("errorifexists").parquet(path)
    return load_id


def catalog_load_job(spark: SparkSession, lines: DataFrame, manifest: DataFrame,
                     output_root: str) -> DataFrame:
    """Run one load and return the committed typed table."""
    load_catalog(spark, lines, manifest, output_root)
    return loaded_movies(spark, output_root)


# --- expected results in DuckDB SQL ------------------------------------

CATALOG_LOAD_SQL = f"""
WITH {S.PARSED_LINES_CTE}
SELECT file_path, byte_offset, year, length, title, subject, actor, actress, director,
       popularity, awards
FROM parsed
"""

# All but the run, which depends on where a run stopped.
LOAD_RECONCILIATION_SQL = f"""
WITH {S.PARSED_LINES_CTE},
d AS (SELECT file_path, count(*) AS n_deliveries FROM catalog_files GROUP BY 1),
l AS (SELECT DISTINCT file_path, true AS has_lines FROM catalog_lines),
m AS (SELECT file_path, count(*) AS n_movies FROM parsed GROUP BY 1)
SELECT file_path, coalesce(n_deliveries, 0) AS n_deliveries, coalesce(n_movies, 0) AS n_movies,
       CASE WHEN n_deliveries IS NULL THEN 'missing_from_manifest' WHEN has_lines IS NULL THEN 'no_lines' ELSE 'loaded' END AS status
FROM d FULL JOIN l USING (file_path) LEFT JOIN m USING (file_path)
"""
