"""Row guards: drop sentinel rows, require fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def drop_sentinel_rows(df: DataFrame, sentinels: dict[str, list[str]]) -> DataFrame:
    """Drop rows where any listed column holds one of its sentinel values
    (exact, case-sensitive), such as a column-name or type-name row.  A
    null never matches, so rows with missing values are kept."""
    hit = F.lit(False)
    for column, values in sentinels.items():
        hit = hit | F.coalesce(F.col(column).isin(values), F.lit(False))
    return df.where(~hit)


def require_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every listed field is present: not null, and for
    text columns not the empty string (whitespace-only still counts)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    keep = F.lit(True)
    for column in columns:
        present = F.col(column).isNotNull()
        if isinstance(types[column], StringType):
            present = present & (F.col(column) != F.lit(""))
        keep = keep & present
    return df.where(keep)
