"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014).

Each step is an aggregation and a join, so high-degree nodes are handled by partial aggregation and by
splitting skewed join partitions. The number of iterations grows logarithmically with component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemere.llm.frames import checkpoint_small_step
from tidemere.operators.joins import join_on


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node (`root`) in its component, given undirected (`node`, `root`) edges.

    Component roots and isolated nodes have no row in the output.
    """
    edges = pairs.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = checkpoint_small_step(
        edges.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = checkpoint_small_step(
            _small_star(_large_star(edges)).distinct(), "links"
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_on(edges, min_by_root, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_on(edges, _min_neighbours(edges), ["node"]).select(
        src.alias("node"), F.col("least").alias("root")
    )
