"""Link embedding vectors that point almost the same way.

Spherical-cap filters do the search.  A filter is a direction; it takes the
vectors within a cap around it.  Directions are products of small codebooks,
one for each slice of the (randomly rotated) coordinates, so the filters
that take a vector are listed slice by slice without trying all directions.
Vectors that share a filter are compared; near vectors share one almost
surely, as each joins every filter that fits it nearly as well as its best.

Equal vectors count as one with a number of copies.  A filter with many
vectors is dealt out over several tasks, one for each pair of its parts.  A
linked pair that meets in several filters counts in the first they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table
from marquee.operators.graph import connected_components
from marquee.session import checkpoint_root

SLICES = 4
CODES = 12
# A vector joins all filters whose product with it is less by at most this
# than that of its best filter.
MARGIN = 0.06
PART_VECTORS = 1024


class CapFilters:
    """Filter directions for vectors of one size."""

    def __init__(self, size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        self.bounds = np.linspace(0, size, min(SLICES, size) + 1).astype(int)
        self.codes = []
        for a, b in zip(self.bounds, self.bounds[1:]):
            code = rng.normal(size=(CODES, b - a))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) / np.sqrt(len(self.bounds) - 1))

    def of(self, vectors: np.ndarray, margin: float = MARGIN) -> tuple[np.ndarray, np.ndarray]:
        """(vector, filter) for each filter that takes each unit vector."""
        turned = vectors @ self.rotation
        row, number, behind = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        for a, b, code in zip(self.bounds, self.bounds[1:], self.codes):
            product = turned[:, a:b] @ code.T
            lost = product.max(1, keepdims=True) - product
            total = behind[:, None] + lost[row]
            which, added = np.nonzero(total <= margin)
            row, number, behind = row[which], number[which] * CODES + added, total[which, added]
        return row, number


def _unit(batch_column: pa.Array, size: int) -> np.ndarray:
    rows = batch_column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _join_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    made: dict[int, CapFilters] = {}
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            some = batch.filter(pa.array(sizes == size))
            filters = made.setdefault(size, CapFilters(size))
            for first in range(0, len(some), 1000):
                part = some.slice(first, 1000)
                row, number = filters.of(_unit(part.column("vector"), size))
                lists = np.split(number, np.searchsorted(row, np.arange(1, len(part))))
                yield pa.RecordBatch.from_arrays([part.column("vec"), pa.array(lists, pa.list_(pa.int64()))], ["vec", "filters"])


def _first_shared(filters: pa.ListArray, a: np.ndarray, b: np.ndarray, this: int) -> np.ndarray:
    """Whether ``this`` is the first filter that a row of a and one of b
    share."""
    row, number = np.repeat(np.arange(len(filters)), filters.value_lengths().to_numpy()), filters.flatten().to_numpy()
    row, (before, number) = row[number < this], np.unique(number[number < this], return_inverse=True)
    joined = np.zeros((len(filters), len(before)), np.float32)
    joined[row, number] = 1
    return joined[a] @ joined[b].T == 0


def _compare_parts(cosine: float):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One group at a time, and never as Python objects.
            for this, one, two, members in zip(*(batch.column(c) for c in ("filter", "one", "two", "members"))):
                found = _compare_group(members.values, this.as_py(), one.as_py(), two.as_py(), cosine)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], ["vec", "links", "other"])
    return step


def _compare_group(members: pa.StructArray, this: int, one: int, two: int, cosine: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between part ``one`` and part ``two`` of a filter's vectors:
    (vector, its links, a vector in its component)."""
    part = members.field("part").to_numpy()
    a, b = np.flatnonzero(part == one), np.flatnonzero(part == two)
    if not len(a) or not len(b):
        return []
    unit = _unit(members.field("vector"), len(members.field("vector")[0]))
    near = unit[a] @ unit[b].T >= cosine
    if one == two:
        np.fill_diagonal(near, False)
    a, b, near = a[near.any(1)], b[near.any(0)], near[near.any(1)][:, near.any(0)]
    if not len(a):
        return []
    some = np.union1d(a, b)
    near &= _first_shared(members.field("filters").take(pa.array(some)), np.searchsorted(some, a), np.searchsorted(some, b), this)
    vec, copies = members.field("vec").to_numpy(), members.field("copies").to_numpy()
    found = [(vec[a], near @ copies[b], vec[a])]
    if one != two:
        found.append((vec[b], near.T @ copies[a], vec[b]))
    bridges = np.array(_bridges(vec[a], vec[b], near), np.int64).reshape(-1, 2)
    return [*found, (bridges[:, 0], np.zeros(len(bridges), np.int64), bridges[:, 1])]


def _bridges(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect every group of linked vectors: at most one for
    each vector."""
    top: dict[int, int] = {}

    def find(x: int) -> int:
        while top.get(x, x) != x:
            top[x] = top.get(top[x], top[x])
            x = top[x]
        return x
    out = []
    for x, row in zip(a.tolist(), near):
        for y in b[row].tolist():
            one, two = find(x), find(y)
            if one != two:
                top[max(one, two)] = min(one, two)
                out.append((x, y))
    return out


def link_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors with the same label whose cosine is at least ``cosine``.

    ``embeddings`` has vec_id, embedding (array of floats) and label.
    Returns one row per row of it: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable, its own included)
    and kept (whether that is its own).  Rows without a label, and vectors
    that are null, empty, zero or have null or non-finite components, are
    linked with nothing.  Cosines are taken in double precision and no link
    below the limit is made; a link is missed only if its two vectors share
    no filter.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"),
                             F.col("label").cast("long").alias("label"))
    # -0.0 + 0.0 is 0.0: equal vectors are equal bytes.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0).cast("float")))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vec", F.when(fit, F.xxhash64("label", "vector")))
    vectors = (rows.where("vec is not null").groupBy("vec")
                   .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("label").alias("label"),
                        F.first("vector").alias("vector")).checkpoint())
    taken = vectors.select("vec", "vector").mapInArrow(_join_filters, "vec long, filters array<long>")
    taken = vectors.join(taken, "vec").select("label", "vec", "copies", "vector", "filters", F.explode("filters").alias("filter")).checkpoint()
    sizes = (taken.groupBy("label", "filter").agg(F.count("*").alias("n")).where("n > 1")
                  .select("label", "filter", F.ceil(F.col("n") / PART_VECTORS).cast("int").alias("parts")))
    dealt = (taken.join(sizes, ["label", "filter"]).withColumn("part", F.expr("int(pmod(xxhash64(vec), parts))"))
                  .withColumn("with", F.explode(F.expr("sequence(0, parts - 1)")))
                  .select("label", "filter", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("two"),
                          F.struct("vec", "copies", "vector", "filters", "part").alias("member")))
    found = (dealt.groupBy("label", "filter", "one", "two").agg(F.collect_list("member").alias("members"))
                  .select("filter", "one", "two", "members").mapInArrow(_compare_parts(cosine), "vec long, links long, other long").checkpoint())
    groups = connected_components(vectors.select(F.col("vec").alias("id")), found.select(F.col("vec").alias("src"), F.col("other").alias("dst")))
    placed = vectors.join(groups.withColumnRenamed("id", "vec"), "vec")
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    report = (placed.join(least, "component").join(links, "vec", "left")
                    .select("vec", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("vec_id", "vec").join(report, "vec", "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id"))
                .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of the embeddings table."""
    return link_vectors(read_table(spark, folder, "embeddings"))
