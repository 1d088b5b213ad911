"""Distributed connected components for graphs whose edges do not fit on a single machine.

Each iteration attaches every node to its parent's minimum parent, then merges the parents of each node.
These are the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), except that the small-star step also merges any other nodes connected within a batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.joins import salted_left_join
from tillworks.session import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``root``, the minimum node ID in its connected component.

    Each input edge must link a ``node`` to a smaller ``parent``. Root nodes are omitted from the result.
    """
    previous_totals = None
    while True:
        edges_df = materialize(
            edges_df.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_to_stars, EDGE_SCHEMA)
        )
        # An iteration can only remove edges or decrease parent IDs, so unchanged totals imply convergence.
        totals = edges_df.select(
            F.count("*"), F.sum(F.col("parent").cast("decimal(38,0)"))
        ).first()
        if totals == previous_totals or not totals[0]:
            return edges_df.withColumnRenamed("parent", "root")
        grandparents_df = (
            edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges_df = salted_left_join(
            edges_df, grandparents_df, "parent", "node"
        ).selectExpr("node", "nvl(grandparent, parent) AS parent")
        previous_totals = totals


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (``left``, ``right``) pair in place. ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges, sorted by node, with one edge from each node to its minimum reachable node."""
    carryover = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [carryover, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        nodes, node_indices = np.unique(edges, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        star_edges = np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
        # Carry the last node over, since it may have more edges in the next batch.
        carryover = star_edges[:, -1:]
        yield pa.record_batch(list(star_edges[:, :-1]), ["node", "parent"])
    yield pa.record_batch(list(carryover), ["node", "parent"])
