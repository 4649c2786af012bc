"""Connected components for graphs with both high-degree nodes and long chains."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.joins import lookup
from swipewatch.session import materialize

LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``.

    ``edges`` has two columns of the same type. Each iteration contracts every partition locally,
    then applies the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of iterations is logarithmic in the chain length.
    """
    pointers = materialize(_orient_edges(edges), "edges")
    while True:
        n_tasks = pointers.count() // LINKS_PER_TASK + 1
        contracted = pointers.repartition(n_tasks).mapInPandas(
            _contract_partition, pointers.schema
        )
        pointers = materialize(contracted, "components")
        if _is_star_forest(pointers):
            roots = pointers.select(F.col("root").alias("node"), "root").distinct()
            return pointers.unionByName(roots).withColumnRenamed("root", "component")
        pointers = materialize(_small_star(_large_star(pointers)), "edges")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``root``, dropping self-loops."""
    endpoints = edges.columns
    pointers = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return pointers.where(F.col("node") != F.col("root"))


def _get_min_roots(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to the smallest node in its root's neighbourhood."""
    min_roots = _get_min_roots(pointers).withColumnRenamed("node", "root")
    joined = lookup(pointers, min_roots, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(pointers: DataFrame) -> DataFrame:
    """Point each node and its other roots at its smallest root."""
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup(pointers, _get_min_roots(pointers), "node")
    return joined.select(source.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every node with an outgoing pointer has degree 1."""
    endpoints = pointers.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("n")
    )
    return degrees.where((F.col("side") == 0) & (F.col("n") > 1)).isEmpty()


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce one partition's pointers to a star forest with the same components (union-find)."""
    pairs = [batch.to_numpy() for batch in batches]
    if not pairs:
        return
    node_ids, edges = np.unique(np.concatenate(pairs), return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(node_ids))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_leaf = root != np.arange(len(node_ids))
    yield pd.DataFrame({"node": node_ids[is_leaf], "root": node_ids[root[is_leaf]]})


def connected_components_from_groups(memberships: DataFrame) -> DataFrame:
    """Compute connected components, treating all nodes in a ``group`` as connected.

    Each member is linked only to the smallest node in its group, which preserves connectivity
    without generating every pair.
    """
    min_nodes = memberships.groupBy("group").agg(F.min("node").alias("leader"))
    return connected_components(
        lookup(memberships, min_nodes, "group").select("node", "leader")
    )
