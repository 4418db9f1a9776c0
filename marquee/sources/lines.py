"""Delivered text lines: reading, classifying and typing them.

A delivered file is semicolon-separated text with nine positional fields
(year, length, title, subject, actor, actress, director, popularity,
awards), no quoting and no escaping.  Files may open with a byte-order
mark, carry a column-name row and a type-name row (also repeated mid-file),
end lines with CRLF, and contain blank, short or over-long lines.

Every step is a built-in Column expression over one row, so parsing runs
as a single pipelined map stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.movie import is_strict_int, parse_int_lenient
from marquee.functions.text import empty_to_null, strip_one_trailing_cr
from marquee.sources.schema import MOVIE_FIELDS, MOVIE_TEXT_SCHEMA, NUMERIC_FIELDS

# First-field values that mark the column-name row and the type-name row.
METADATA_FIRST_FIELDS = {"Year": "names", "INT": "types"}

# A raw line whose first field, less a leading byte-order mark and with
# one trailing CR ignored, is one of the values above.  Matching the raw
# line avoids splitting it inside filters.
METADATA_LINE_PATTERN = r"^\x{FEFF}?(" + "|".join(METADATA_FIRST_FIELDS) + r")(;|\r?\z)"

# A line made only of U+0000-U+0020 (a trailing CR included) is blank.
BLANK_LINE_PATTERN = r"^[\x00-\x20]*\z"

# A line certainly free of layout problems: nine fields, with year, length
# and popularity empty or an unpadded optional '-' and digits.  A run of ten
# or more digits may overflow 32 bits, so such lines are checked exactly.
_NUMBER_OR_EMPTY = "(-?[0-9]+)?"
WELLFORMED_LINE_PATTERN = ("^" + _NUMBER_OR_EMPTY + ";" + _NUMBER_OR_EMPTY + ";"
                           + "[^;]*;" * 5 + _NUMBER_OR_EMPTY + ";[^;]*\\z")
LONG_NUMBER_PATTERN = "[0-9]{10}"

FIELD_SEPARATOR = ";"

# Line classes, in the order they are decided.
BLANK, METADATA, WELLFORMED, MALFORMED = "blank", "metadata", "wellformed", "malformed"


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path``: file_path, line.

    Lines are split on ``\\n`` only, so a CRLF file keeps its ``\\r`` until
    :func:`split_fields` removes it, exactly as for the lines table.  The
    reader splits large files into blocks, so one file is spread over many
    tasks.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(path)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("value").alias("line")))


def _fields(line: Column) -> Column:
    return F.split(strip_one_trailing_cr(line), FIELD_SEPARATOR, -1)


def split_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (array of raw fields) and ``n_fields``."""
    return (df.withColumn("_fields", _fields(F.col(line_col)))
              .withColumn("n_fields", F.size("_fields")))


def metadata_kind(line: Column) -> Column:
    """'names' or 'types' for a metadata row, else null."""
    first = F.regexp_extract(line, METADATA_LINE_PATTERN, 1)
    expr = None
    for value, kind in METADATA_FIRST_FIELDS.items():
        expr = (F.when(first == value, F.lit(kind)) if expr is None
                else expr.when(first == value, F.lit(kind)))
    return expr


def line_is_blank(line: Column) -> Column:
    return line.rlike(BLANK_LINE_PATTERN)


def raw_fields(fields: Column) -> list[Column]:
    """The nine positional fields as strings; missing or empty give null."""
    return [empty_to_null(F.get(fields, i)).alias(field.name)
            for i, field in enumerate(MOVIE_TEXT_SCHEMA.fields)]


def typed_fields(fields: Column, strict: bool = False) -> list[Column]:
    """Nine typed columns: text as written; numbers parsed leniently (null
    when unparsable), or with ``strict`` an error for a present number that
    is not exactly an optional '-' and digits fitting 32 bits."""
    out = []
    for i, name in enumerate(MOVIE_FIELDS):
        raw = empty_to_null(F.get(fields, i))
        if name not in NUMERIC_FIELDS:
            out.append(raw.alias(name))
        elif strict:
            bad = raw.isNotNull() & ~is_strict_int(raw)
            out.append(F.when(bad, F.raise_error(F.concat(
                F.lit(f"malformed {name}: "), raw))).otherwise(raw.try_cast("int")).alias(name))
        else:
            out.append(parse_int_lenient(raw).alias(name))
    return out


def problem(fields: Column, n_fields: Column, strict: bool = True) -> Column:
    """First layout problem of a movie line, or null if none: another number
    of fields than nine, or a number that is not written plainly.  Unless
    ``strict``, only a number that cannot be read at all is a problem."""
    expr = F.when(n_fields != len(MOVIE_FIELDS), F.lit("field_count"))
    for name in NUMERIC_FIELDS:
        raw = empty_to_null(F.get(fields, MOVIE_FIELDS.index(name)))
        bad = ~is_strict_int(raw) if strict else parse_int_lenient(raw).isNull()
        expr = expr.when(raw.isNotNull() & bad, F.lit(name))
    return expr


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_class`` (blank / metadata / wellformed / malformed),
    ``metadata_kind`` and ``problem`` to a frame with a ``line`` column."""
    df = split_fields(lines)
    kind = metadata_kind(F.col("line"))
    prob = problem(F.col("_fields"), F.col("n_fields"))
    return (df.withColumn("metadata_kind", kind)
              .withColumn("problem", prob)
              .withColumn("line_class",
                          F.when(line_is_blank(F.col("line")), F.lit(BLANK))
                           .when(F.col("metadata_kind").isNotNull(), F.lit(METADATA))
                           .when(F.col("problem").isNull(), F.lit(WELLFORMED))
                           .otherwise(F.lit(MALFORMED))))


def movie_lines(lines: DataFrame) -> DataFrame:
    """Keep movie lines only: drop blank lines and metadata rows."""
    line = F.col("line")
    return split_fields(lines.where(~line_is_blank(line) & metadata_kind(line).isNull()))


def problem_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Movie lines with a strict-layout problem: ``keep`` columns and ``problem``."""
    line = F.col("line")
    candidates = lines.where(~line_is_blank(line) & metadata_kind(line).isNull()
                             & may_have_problem(line))
    checked = split_fields(candidates).select(
        *keep, problem(F.col("_fields"), F.col("n_fields")).alias("problem"))
    return checked.where(F.col("problem").isNotNull())


def parse_movie_lines(lines: DataFrame, keep: list[str] | None = None,
                      strict: bool = False) -> DataFrame:
    """Typed movie rows from delivered lines.

    ``keep`` lists the identifying columns carried through (for example
    ``["file_path", "byte_offset"]``).  Repeated lines stay repeated.
    ``strict`` makes a padded or non-integer number fail the job instead of
    becoming null.
    """
    keep = keep or []
    df = movie_lines(lines)
    return df.select(*keep, *typed_fields(F.col("_fields"), strict=strict))


def may_have_problem(line: Column) -> Column:
    """Cheap test that is true for every line with a layout problem (and a
    few without): a single anchored regular expression, so the exact
    problem is only worked out for the rare candidates."""
    return ~line.rlike(WELLFORMED_LINE_PATTERN) | line.rlike(LONG_NUMBER_PATTERN)


def parse_movie_lines_with_problems(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Like :func:`parse_movie_lines`, plus ``n_fields`` and ``problem``: why a
    line is not fully loaded (see :func:`problem`), null where it is."""
    df = movie_lines(lines)
    return df.select(*keep, *typed_fields(F.col("_fields")),
                     problem(F.col("_fields"), F.col("n_fields"), strict=False).alias("problem"),
                     F.col("n_fields"))


def scan_movies(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as the nine positional
    string fields (explicit schema); metadata and blank lines included."""
    lines = split_fields(read_text_files(spark, path))
    return lines.select(*raw_fields(F.col("_fields")))


def read_movie_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed movie rows from the text files under ``path``."""
    return parse_movie_lines(read_text_files(spark, path))
