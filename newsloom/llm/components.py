"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges are never collected to the driver. A node's neighbours are only aggregated or joined, never collected into a
list, so a single component may contain any fraction of the nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from newsloom.session import checkpoint


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of edges to a star forest that links every node to the smallest node in its local component."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) as (centre, other)")


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("centre").agg(
        least(F.min("other"), "centre").alias("least")
    )
    # Checkpointing gives this side its own shuffle, which lets Spark split the skewed partition of a hot join key.
    return neighbours.join(checkpoint(min_neighbours).hint("merge"), "centre")


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > centre"
    )
    return larger_neighbours.selectExpr("other as node", "least as root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smaller_neighbours = _with_min_neighbour(edges.toDF("centre", "other"))
    return smaller_neighbours.selectExpr(
        "if(other = least, centre, other) as node", "least as root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter("least < centre and degree > 1").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    partitioned_edges = edges.hint("rebalance", "root").sortWithinPartitions(
        "root", "node"
    )
    return checkpoint(
        partitioned_edges.mapInArrow(_build_local_stars, "node bigint, root bigint")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in ``edges``, which must have two bigint columns.

    The root is the smallest node of the component.
    """
    edges = _contract_edges(edges.toDF("node", "root"))
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(checkpoint(_large_star(edges))))
    return edges
