"""Multi-source shortest paths for graphs with both high-degree vertices and long chains.

The graph is bipartite: nodes and groups are the vertices, and memberships are the edges. In each
iteration, tasks propagate labels locally until convergence, then exchange them at shared vertices.
Adjacent edge regions are merged between iterations, so longer paths fall within a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.graph import LINKS_PER_TASK
from swipewatch.operators.joins import lookup
from swipewatch.session import materialize

_EDGE_COLUMNS = ("node", "group")


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance`` to it.

    Distance is the number of shared groups traversed. Ties resolve to the smallest source.
    ``memberships`` must have distinct (``node``, ``group``) rows, and ``sources`` distinct nodes.
    Each task handles about ``links_per_task`` memberships, regardless of group or component size.
    """
    # Prefix vertex IDs with "n" or "g" so that node and group IDs cannot collide.
    vertices = [F.concat(F.lit(side[0]), side).alias(side) for side in _EDGE_COLUMNS]
    edges = memberships.select(*vertices, F.xxhash64(*_EDGE_COLUMNS).alias("region"))
    source_label = F.struct(F.lit(0).alias("steps"), F.col("node").alias("source"))
    labels = sources.select(vertices[0].alias("vertex"), source_label.alias("label"))
    n_tasks = memberships.count() // links_per_task + 1
    # Candidate label for edge relaxation: the smaller endpoint label plus one step.
    candidate = F.least("node_label", "group_label")
    candidate = candidate.withField("steps", candidate["steps"] + 1)
    can_improve = ~F.least(candidate, "node_label").eqNullSafe(F.col("node_label"))
    can_improve |= ~F.least(candidate, "group_label").eqNullSafe(F.col("group_label"))

    for iteration in count():
        edges = materialize(_with_labels(edges, labels), "labelled-edges")
        if edges.where(can_improve).isEmpty():
            break
        if iteration:
            edges = materialize(
                _merge_regions(edges, links_per_task // 2, iteration), "regions"
            )
        combined = labels.union(_propagate_labels_by_region(edges, n_tasks))
        labels = materialize(
            combined.groupBy("vertex").agg(F.min("label").alias("label")), "labels"
        )

    return labels.where(F.col("vertex").startswith("n")).select(
        F.substr("vertex", F.lit(2)).alias("node"),
        (F.col("label.steps") / 2).cast("int").alias("distance"),
        "label.source",
    )


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = edges.select(*_EDGE_COLUMNS, "region")
    for side in _EDGE_COLUMNS:
        labelled = lookup(labelled, labels.toDF(side, f"{side}_label"), side, "left")
    return labelled


def _propagate_labels_by_region(edges: DataFrame, n_tasks: int) -> DataFrame:
    fields = product(_EDGE_COLUMNS, ("steps", "source"))
    labels = [
        F.col(f"{side}_label.{field}").alias(f"{side}_{field}")
        for side, field in fields
    ]
    partitioned = edges.repartition(n_tasks, "region").select(*_EDGE_COLUMNS, *labels)
    propagated = partitioned.mapInPandas(
        _propagate_partition_labels, "vertex string, steps int, source string"
    )
    return propagated.select("vertex", F.struct("steps", "source").alias("label"))


def _merge_regions(edges: DataFrame, max_size: int, seed: int) -> DataFrame:
    """Merge a random half of the small regions into adjacent regions from the other half.

    If too many pick the same target, they are split into buckets of about ``max_size`` edges.
    """
    small_regions = edges.groupBy("region").count().where(F.col("count") < max_size)
    endpoints = edges.select(
        "region", F.explode(F.array(*_EDGE_COLUMNS)).alias("vertex")
    )
    vertices = endpoints.join(small_regions, "region")
    is_target = F.xxhash64("region", F.lit(seed)) < 0
    targets = (
        vertices.where(is_target).groupBy("vertex").agg(F.min("region").alias("host"))
    )
    candidates = lookup(vertices.where(~is_target), targets, "vertex").groupBy(
        "region", "count"
    )
    assignments = candidates.agg(F.min("host").alias("host"))
    buckets = assignments.groupBy("host").agg(
        F.ceil(F.sum("count") / max_size).alias("n_lots")
    )
    bucket = F.pmod("region", "n_lots")
    new_id = F.when(bucket == 0, F.col("host")).otherwise(
        F.xxhash64("host", bucket, F.lit(seed))
    )
    region_mapping = lookup(assignments, buckets, "host").select(
        "region", new_id.alias("merged")
    )
    joined = edges.join(region_mapping, "region", "left")
    return joined.withColumn("region", F.coalesce("merged", "region")).drop("merged")


def _propagate_partition_labels(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Propagate vertex labels along one partition's edges until they converge."""
    if not (frames := list(batches)):
        return
    edges = pd.concat(frames)

    def stack_endpoints(suffix: str) -> pd.Series:
        return pd.concat(
            [edges[side + suffix].astype(object) for side in _EDGE_COLUMNS]
        )

    tails, vertex_ids = pd.factorize(stack_endpoints(""))
    ranks, sources = pd.factorize(stack_endpoints("_source"), sort=True)
    # Encode each label as one integer that sorts by steps, then by source rank.
    stride = len(sources)
    unreached = np.iinfo(np.int64).max
    known = ranks >= 0
    best = np.full(len(vertex_ids), unreached)
    best[tails[known]] = (
        stack_endpoints("_steps")[known].to_numpy(np.int64) * stride + ranks[known]
    )

    heads = np.roll(tails, len(edges))[np.argsort(tails)]
    degrees = np.bincount(tails)
    end_offsets = np.cumsum(degrees)
    frontier = np.flatnonzero(best < unreached)
    while len(frontier):
        n_neighbours = degrees[frontier]
        offsets = np.repeat(
            end_offsets[frontier] - np.cumsum(n_neighbours), n_neighbours
        )
        neighbours = heads[offsets + np.arange(len(offsets))]
        candidates = np.repeat(best[frontier] + stride, n_neighbours)
        frontier = np.unique(neighbours[candidates < best[neighbours]])
        np.minimum.at(best, neighbours, candidates)

    if len(reached := np.flatnonzero(best < unreached)):
        steps, rank = np.divmod(best[reached], stride)
        yield pd.DataFrame(
            {"vertex": vertex_ids[reached], "steps": steps, "source": sources[rank]}
        )
