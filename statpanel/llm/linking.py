"""Merge the groups found by separate tasks into connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
)

from statpanel.llm.frames import hash_bucket
from statpanel.plans.components import component_roots
from statpanel.plans.joins import lookup
from statpanel.plans.staging import materialise_as_parquet, checkpoint_with_stats

# Approximate number of inter-group edges contracted per task. Affects memory use, not the resulting components.
CELL_BRIDGES = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with its ``component``, the smallest id in its connected component.

    ``edges`` maps each document to a ``partner``, the smallest id of a group it belongs to. Only documents in multiple
    groups can connect groups, so the search runs on these inter-group edges instead of the full edge list.
    Each hash bucket of edges is first contracted to star graphs, so the joins only resolve paths that span buckets.
    """
    memberships = edges.select(
        explode(array("doc_id", "partner")).alias("doc_id"), "partner"
    )
    doc_groups = memberships.groupBy("doc_id").agg(
        collect_set("partner").alias("groups")
    )
    documents = materialise_as_parquet(doc_groups).withColumn(
        "group", array_min("groups")
    )
    other_groups = explode(array_remove("groups", col("group")))
    group_edges = checkpoint_with_stats(
        documents.select(other_groups.alias("other"), "group").distinct()
    )
    bucket = hash_bucket(
        max(math.ceil(group_edges.rows / CELL_BRIDGES), 1), "other", "group"
    )
    star_edges = (
        group_edges.frame.withColumn("cell", bucket)
        .groupBy("cell")
        .applyInArrow(_to_star_edges, "high long, low long")
    )
    roots = component_roots(star_edges)
    joined_df = lookup(
        documents.drop("groups"), roots.toDF("group", "root"), ["group"], "left"
    )
    return joined_df.select("doc_id", coalesce("root", "group").alias("component"))


def find_component_roots(
    n_nodes: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component.

    Node ids lie in ``[0, n_nodes)``. ``one`` and ``other`` hold the two endpoints of each edge.
    """
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[one] != roots[other]).any():
        one = roots[one[is_unmerged]]
        other = roots[other[is_unmerged]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_star_edges(bridges: pa.Table) -> pa.Table:
    endpoints = np.stack(
        [bridges[col_name].to_numpy() for col_name in ("other", "group")]
    )
    ids, node_idx = np.unique(endpoints, return_inverse=True)
    roots = ids[find_component_roots(len(ids), *node_idx.reshape(endpoints.shape))]
    return pa.table({"high": ids, "low": roots}).filter(ids != roots)
