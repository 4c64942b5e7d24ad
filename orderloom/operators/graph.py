"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, the edge list never grows, and a node's neighbours
are only aggregated to their minimum, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import salted_join
from orderloom.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the `root` of its component, which is the smallest node in it.

    `edges` must have two columns of non-null node IDs. Root nodes have no row of their own.
    """
    endpoint_cols = edges.columns
    current_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current_edges = materialize(
        current_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(current_edges):
        large_star_edges = materialize(_large_star(current_edges))
        release(current_edges)
        current_edges = materialize(_small_star(large_star_edges))
        release(large_star_edges)
    return current_edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    def directed_edge(src_col: str, dst_col: str):
        return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("neighbour"))

    return edges.select(
        F.inline(F.array(directed_edge("node", "root"), directed_edge("root", "node")))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether all components are stars: any node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return degrees.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = salted_join(
        edges.withColumnRenamed("root", "via"), min_neighbours, "via"
    )
    return joined_df.select("node", F.coalesce("smallest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = salted_join(edges, min_neighbours, "node", "inner")
    return joined_df.select(
        relinked_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()
