"""Every report with expected-result SQL returns the same rows as DuckDB on the
same tables, at a small scale and on the deliberately dirty copy."""

from __future__ import annotations

import os

import pytest

from marquee import building_blocks
from marquee.plans import (
    awards,
)
from tests.support import assert_same_rows


BLOCKS = {
    "drop_metadata_rows": building_blocks.DROP_METADATA_ROWS_SQL,
    "typed_projection": building_blocks.TYPED_PROJECTION_SQL,
    "require_fields": building_blocks.REQUIRE_FIELDS_SQL,
    "year_range": building_blocks.YEAR_RANGE_SQL,
    "count_by": building_blocks.COUNT_BY_SQL,
    "truncated_mean": building_blocks.TRUNCATED_MEAN_SQL,
    "distinct_entries": building_blocks.DISTINCT_ENTRIES_SQL,
    "trim_text_columns": building_blocks.TRIM_TEXT_SQL,
    "pair_keys": building_blocks.PAIR_KEY_SQL,
    "decade_buckets": building_blocks.DECADE_BUCKET_SQL,
    "award_indicators": building_blocks.AWARD_INDICATOR_SQL,
    "sink_report": building_blocks.SINK_REPORT_SQL,
    "sink_by_decade": building_blocks.SINK_BY_DECADE_SQL,
    "decade_report_lines": building_blocks.DECADE_REPORT_LINES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BLOCKS))
def test_building_block_matches_its_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    df = getattr(building_blocks, name)(spark, folder)
    assert_same_rows(df, BLOCKS[name], folder)
