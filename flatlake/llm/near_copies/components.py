"""Distributed connected components for graphs too large for one machine, including those with a giant component."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from flatlake.operators.joins import lookup
from flatlake.sources.scratch import materialize

EDGES_SCHEMA = "node long, other long"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every ``node`` that has an edge to another node to the ``root`` identifying its connected component.

    Each iteration contracts every node into the lowest-hash node of its neighbourhood and keeps the edges between the
    contracted nodes. A clique takes one iteration, a star two and a path O(log n). Every iteration is materialized to
    truncate lineage, so losing an executor only requires rerunning one task.
    """
    mapping_dfs = []
    edges_df = materialize(edges_df, "links")
    while not edges_df.isEmpty():
        mapping_dfs.append(
            materialize(_find_min_hash_neighbours(edges_df), "merged-nodes")
        )
        for _ in range(2):
            edges_df = (
                lookup(edges_df, mapping_dfs[-1], ["node"])
                .select("other", "root")
                .toDF("node", "other")
            )
        endpoints = least("node", "other").alias("node"), greatest(
            "node", "other"
        ).alias("other")
        edges_df = materialize(
            edges_df.filter(col("node") != col("other")).select(*endpoints).distinct(),
            "links",
        )

    roots_df = mapping_dfs.pop() if mapping_dfs else edges_df.toDF("node", "root")
    for mapping_df in reversed(mapping_dfs):
        joined_df = lookup(
            mapping_df, roots_df.toDF("root", "further"), ["root"], "left"
        )
        roots_df = materialize(
            joined_df.select("node", coalesce("further", "root").alias("root")), "roots"
        )
    return roots_df


def reduce_to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce a task's edges to one from each node to its component's minimum node, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    return pa.table({"node": nodes, "other": nodes[roots]}).filter(
        roots != np.arange(len(nodes))
    )


def _find_min_hash_neighbours(edges_df: DataFrame) -> DataFrame:
    min_hash_node = when(xxhash64("node") < xxhash64("other"), col("node")).otherwise(
        col("other")
    )
    candidates_df = edges_df.select(
        min_hash_node.alias("root"), explode(array("node", "other")).alias("node")
    )
    return candidates_df.groupBy("node").agg(
        min_by("root", xxhash64("root")).alias("root")
    )
