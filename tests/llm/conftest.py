from __future__ import annotations

import pytest

from tests.llm.brute import invented_texts


@pytest.fixture
def documents(spark):
    """(rows, DataFrame) of made-up documents; its other columns have the
    names of columns that operators return."""
    def make(seed: int = 1, n: int = 120, rows=None):
        rows = invented_texts(seed, n) if rows is None else rows
        frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_words int, text_key string")
        return rows, frame.repartition(3)
    return make


def plain(frame):
    """Rows as tuples, in an order that allows nulls."""
    return in_order([tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in frame.collect()])


def in_order(rows):
    return sorted(rows, key=repr)
