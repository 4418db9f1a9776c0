"""Connected components of an undirected graph held in DataFrames.

Alternating large-star and small-star steps (Kiveris, Lattanzi,
Mirrokni, Rastogi, Vassilvitskii: "Connected Components in MapReduce and
Beyond", SoCC 2014).  Each step rewires every edge towards the least id of
a neighbourhood, keeping the connected groups unchanged:

* large-star: every neighbour v larger than u is linked to m(u), the least
  id among u and its neighbours;
* small-star: u and every neighbour smaller than u are linked to the least
  of those smaller neighbours.

When a large-star step followed by a small-star step changes nothing, every
group is a star around its least id.  The number of steps grows with the
square of the logarithm of the number of vertices, whatever the diameter
(a long chain needs a dozen steps, not hundreds).

Each step is one grouped minimum, one join and one ``distinct`` over the
edge table.  Adaptive execution picks the join from the measured sizes and
splits hub vertices with many edges.  The
edges are checkpointed to the cluster's checkpoint folder after every
step, so lineage stays one step long and a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    mins = (both.groupBy("u").agg(F.min("v").alias("m"))
                .withColumn("m", F.least("u", "m")))
    larger = both.where(F.col("v") > F.col("u")).join(mins, on="u")
    return larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    below = _both_ways(edges).where(F.col("v") < F.col("u"))
    mins = below.groupBy("u").agg(F.min("v").alias("m"))
    moved = (below.join(mins, on="u")
             .select(F.col("v").alias("u"), F.col("m").alias("v"))
             .where(F.col("u") != F.col("v")))
    centres = mins.select("u", F.col("m").alias("v"))
    return moved.unionByName(centres).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    diff = (a.withColumn("_a", F.lit(True))
             .join(b.withColumn("_b", F.lit(True)), on=["u", "v"], how="full_outer")
             .where(F.col("_a").isNull() | F.col("_b").isNull()))
    return diff.limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex; ``component`` is the least id in
    its component.  ``vertices`` has column ``id``; ``edges`` has ``src``
    and ``dst`` (either or both directions)."""
    spark = vertices.sparkSession
    checkpoint_root(spark)
    vertices = vertices.select("id").distinct()
    current = (edges.where(F.col("src") != F.col("dst"))
                    .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
                    .distinct().checkpoint())
    while True:
        stepped = _small_star(_large_star(current).checkpoint()).checkpoint()
        if _same_edges(stepped, current):
            break
        current = stepped
    # Every group is now a star around its least id.
    centre = (_both_ways(current).groupBy("u").agg(F.min("v").alias("component"))
                                 .withColumn("component", F.least("u", "component")))
    return (vertices.join(centre.withColumnRenamed("u", "id"), on="id", how="left")
                    .select("id", F.coalesce("component", "id").alias("component")))
