"""Distributed connected components of an edge list, never collecting a component in one task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when

from corpuslens.operators.joins import lookup_join
from corpuslens.workspace import checkpoint, measure


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Every ``(high, low)`` edge must have ``high > low``. Large-star and small-star steps alternate
    until each component is a star, with an iteration count logarithmic in its size (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). Each step is a per-node minimum with
    map-side partial aggregation, followed by a join that salts high-degree nodes.
    """
    while True:
        edges_df = checkpoint(edges_df.distinct())
        nodes = measure(_neighbourhoods(edges_df), unsettled=count_if("unsettled"))
        if not nodes.figures["unsettled"]:
            return nodes.rows.select("node", "root")
        large_star_df = lookup_join(
            edges_df, nodes.renamed({"node": "low"}), ["low"], load="degree"
        )
        edges_df = _small_star(large_star_df.select("high", col("root").alias("low")))


def spanning_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(high, low)`` star edges with the same connectivity and fewer edges than nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _neighbourhoods(edges_df: DataFrame) -> DataFrame:
    """Find the minimum of each node and its neighbours, and flag nodes violating the star shape."""
    endpoints_df = edges_df.select(explode(array("high", "low")).alias("node"), "low")
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("low").alias("root"), count("*").alias("degree")
    )
    return nodes_df.withColumn(
        "unsettled", (col("root") < col("node")) & (col("degree") > 1)
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("high").agg(
        F.min("low").alias("root"), count("*").alias("degree")
    )
    new_high = when(col("low") == col("root"), col("high")).otherwise(col("low"))
    joined_df = lookup_join(edges_df, min_neighbour_df, ["high"], load="degree")
    return joined_df.select(new_high.alias("high"), col("root").alias("low"))
