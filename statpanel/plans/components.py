"""Connected components by alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from statpanel.functions.columns import all_not_null
from statpanel.plans.joins import lookup
from statpanel.plans.staging import materialise_as_parquet


def group_by_shared_links(
    nodes: DataFrame, links: DataFrame, id_col: str, link_key: Sequence[str]
) -> DataFrame:
    """Group nodes that share a non-null ``link_key`` value, directly or transitively.

    Each node is connected only to the smallest node with the same key, so the number of edges per key is
    linear rather than quadratic.
    """
    valid_links = links.filter(all_not_null(link_key))
    hubs = valid_links.groupBy(*link_key).agg(
        F.min(id_col).alias("_hub"), F.max(id_col).alias("_last")
    )
    shared_hubs = hubs.filter(col("_hub") != col("_last")).drop("_last")
    return find_connected_components(
        nodes, lookup(valid_links, shared_hubs, link_key).select(id_col, "_hub"), id_col
    )


def find_connected_components(
    nodes: DataFrame, edges: DataFrame, id_col: str
) -> DataFrame:
    """Add ``group``, the smallest node ID in each node's component, and ``group_size``.

    ``nodes`` has one row per node, and ``edges`` has two columns of node IDs.
    """
    roots = component_roots(edges)
    sizes = roots.groupBy(col("low").alias("group")).agg(
        (count("*") + 1).alias("group_size")
    )
    labelled_nodes = (
        nodes.join(roots.withColumnRenamed("high", id_col), id_col, "left")
        .withColumn("group", coalesce("low", id_col))
        .drop("low")
    )
    return lookup(labelled_nodes, sizes, ["group"], "left").fillna({"group_size": 1})


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) to its root (``low``), the smallest node in its component."""
    src, dst = edges.columns
    non_loop_edges = edges.filter(col(src) != col(dst))
    edges = materialise_as_parquet(
        non_loop_edges.select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialise_as_parquet(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        lookup(edges, min_neighbours, ["high"])
        .select(node.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "member")
    degrees = endpoints.groupBy("member").agg(
        count("*").alias("all"), count_if(col("end") == "high").alias("down")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).isEmpty()
