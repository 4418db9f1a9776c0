"""DuckDB SQL fragments used to state, independently of Spark, what the
catalogue reports return.  The reports' tests run these statements over
the same tables (registered as views ``movie_catalog``, ``catalog_lines``
and ``catalog_files``) and compare results."""

from __future__ import annotations


def trim(col: str) -> str:
    """Strip U+0000-U+0020 from both ends."""
    return rf"regexp_replace({col}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def present(col: str) -> str:
    """Not null and not empty."""
    return f"({col} IS NOT NULL AND {col} <> '')"


def decade(col: str = "year") -> str:
    return (f"CASE WHEN {col} BETWEEN 1920 AND 1999 THEN CAST({col} - {col} % 10 AS VARCHAR) "
            f"|| '-' || CAST({col} - {col} % 10 + 9 AS VARCHAR) "
            f"WHEN {col} IS NOT NULL THEN 'other' END")


def awarded(col: str = "awards") -> str:
    return f"coalesce({trim(col)} = 'Yes', false)"


# Catalogue records with each record_id once (copies are identical).
RECORDS_CTE = ("recs AS (SELECT * FROM movie_catalog "
               "QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) = 1)")

# Delivered lines with one trailing CR removed and split into fields.
LINES_CTE = (r"ln AS (SELECT file_path, byte_offset, line, "
             r"regexp_replace(line, '\r$', '') AS l, "
             r"string_split(regexp_replace(line, '\r$', ''), ';') AS f FROM catalog_lines)")


def field(i: int) -> str:
    """The i-th (0-based) field of ``f``, empty as null."""
    return f"nullif(f[{i + 1}], '')"


def lenient_int(expr: str) -> str:
    t = trim(expr)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END"


def strict_int(expr: str) -> str:
    return f"(regexp_matches({expr}, '^-?[0-9]+$') AND TRY_CAST({expr} AS INTEGER) IS NOT NULL)"


FIRST_FIELD = r"regexp_replace(f[1], '^\x{FEFF}', '')"
IS_METADATA = f"({FIRST_FIELD} IN ('Year', 'INT'))"
IS_BLANK = r"regexp_matches(l, '^[\x00-\x20]*$')"

# Movie rows parsed from delivered lines: blank lines and metadata rows
# skipped, numbers read leniently, text kept as written.
PARSED_LINES_CTE = LINES_CTE + f""",
parsed AS (SELECT file_path, byte_offset,
  {lenient_int(field(0))} AS year, {lenient_int(field(1))} AS length,
  {field(2)} AS title, {field(3)} AS subject, {field(4)} AS actor, {field(5)} AS actress,
  {field(6)} AS director, {lenient_int(field(7))} AS popularity, {field(8)} AS awards
  FROM ln WHERE NOT {IS_BLANK} AND NOT {IS_METADATA})"""


def over_parsed_lines(sql: str) -> str:
    """Rewrite a statement over catalogue records to run over parsed lines
    instead (every line counts; lines carry no record ids)."""
    if RECORDS_CTE in sql:
        return sql.replace(RECORDS_CTE, PARSED_LINES_CTE + ",\nrecs AS (SELECT * FROM parsed)")
    return sql.replace("FROM movie_catalog", "FROM parsed").replace(
        "WITH ", f"WITH {PARSED_LINES_CTE},\n", 1)
