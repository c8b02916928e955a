"""Connected components of items that share keys.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020): every node merges into the neighbour with the lowest hash. Each
iteration takes one aggregation and two joins and removes a constant fraction of the nodes, so the
number of iterations is logarithmic even for a long chain. Iteration stops when no edges remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize, materialize_with_count


def link_by_shared_keys(
    item_keys: DataFrame, max_holders: int | None = None
) -> DataFrame:
    """Return ``(item, component)`` for each item connected to another by a shared key.

    ``item_keys`` has one row per pair of bigint ``item`` and ``key``. Keys shared by more than
    ``max_holders`` items are ignored. Each component is identified by one of its items.
    """
    item_count = count("*")
    is_linking_key = (
        item_count > 1 if max_holders is None else item_count.between(2, max_holders)
    )
    anchors = (
        item_keys.groupBy("key")
        .agg(F.min("item").alias("anchor"), is_linking_key.alias("links"))
        .filter("links")
    )
    # A star graph around one anchor item gives the same connectivity as generating all pairs.
    edges = skew_join(item_keys, anchors, ["key"], spread_by=["item"]).select(
        "item", "anchor"
    )
    return connected_components(edges).toDF("item", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with a neighbour, given two bigint edge columns.

    Both sides of every join are materialised and no downstream operator needs their partitioning.
    This plan shape lets adaptive query execution split the skewed partitions of high-degree nodes
    in any session.
    """
    edges, num_edges = materialize_with_count(_normalize_edges(edges))
    mappings = []
    while num_edges:
        mapping = materialize(_merges(edges, seed=len(mappings)))
        contracted = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges, num_edges = materialize_with_count(
            _normalize_edges(contracted.select("new_a", "new_b"))
        )
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        labels = materialize(
            mapping.join(labels.toDF("target", "component"), "target", "left").select(
                "node", coalesce("component", "target").alias("component")
            )
        )
    return labels.toDF("node", "component")


def summarize_components(
    items: DataFrame, labels: DataFrame, value_column: str
) -> DataFrame:
    """Add each item's component ``size`` and the component's minimum ``value_column`` as ``lowest``.

    An item without a label is treated as a singleton component.
    """
    component_stats = (
        items.join(labels, "item")
        .groupBy("component")
        .agg(F.min(value_column).alias("lowest"), count("*").alias("size"))
    )
    item_stats = skew_join(
        labels, component_stats, ["component"], spread_by=["item"], how="left"
    )
    return items.join(item_stats.drop("component"), "item", "left").withColumns(
        {"lowest": coalesce("lowest", value_column), "size": coalesce("size", lit(1))}
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints as ``a < b``, dropping self-loops and duplicates."""
    endpoints = edges.columns
    ordered = edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return ordered.filter("a < b").distinct()


def _merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the ``target`` with the lowest hash among itself and its neighbours."""
    salt = lit(seed)
    a_is_lower = xxhash64("a", salt) < xxhash64("b", salt)
    min_hash_endpoint = when(a_is_lower, col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("target")
        )
        .groupBy("node")
        .agg(min_by("target", xxhash64("target", salt)).alias("target"))
    )
