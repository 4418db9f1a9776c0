"""Explicit schemas; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine positional fields of a delivered movie line, in file order.
MOVIE_FIELDS = ["year", "length", "title", "subject", "actor", "actress",
                "director", "popularity", "awards"]
NUMERIC_FIELDS = ["year", "length", "popularity"]
TEXT_FIELDS = [f for f in MOVIE_FIELDS if f not in NUMERIC_FIELDS]
PERSON_ROLES = ["actor", "actress", "director"]

# A delivered line split by position: nine nullable strings.
MOVIE_TEXT_SCHEMA = StructType([StructField(name, StringType(), True) for name in MOVIE_FIELDS])

# The same nine fields typed.
MOVIE_SCHEMA = StructType([
    StructField(name, IntegerType() if name in NUMERIC_FIELDS else StringType(), True)
    for name in MOVIE_FIELDS
])

# Raw lines of delivered files, one row per line.
CATALOG_LINES_SCHEMA = StructType([
    StructField("file_path", StringType(), False),
    StructField("byte_offset", LongType(), False),
    StructField("line", StringType(), False),
])

# Delivery manifest, one row per delivery.
CATALOG_FILES_SCHEMA = StructType([
    StructField("file_path", StringType(), False),
    StructField("feed", StringType(), False),
    StructField("delivered_at", TimestampType(), False),
    StructField("delivery_ref", StringType(), True),
])

# Typed catalogue records loaded in batches.
MOVIE_CATALOG_SCHEMA = StructType([
    StructField("record_id", LongType(), False),
    StructField("source_file", StringType(), False),
    StructField("listed_at", TimestampType(), False),
    StructField("loaded_at", TimestampType(), False),
    *MOVIE_SCHEMA.fields,
])

# Typed table produced by loading delivered lines.
LOADED_MOVIE_SCHEMA = StructType([
    StructField("file_path", StringType(), False),
    StructField("byte_offset", LongType(), False),
    *MOVIE_SCHEMA.fields,
])
