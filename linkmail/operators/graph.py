"""Graph algorithms on the link store: a bipartite graph of groups and tabs, with membership edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    when,
    xxhash64,
)

from linkmail.links import Links
from linkmail.operators.components import link_by_shared_keys, summarize_components
from linkmail.workspace import materialize, materialize_with_metrics, prepare_for_join

EDGES_PER_CHUNK = 5_000
STEPS_PER_CHECKPOINT = 5


def find_group_families(links: Links, max_groups_per_tab: int = 50) -> DataFrame:
    """Assign each group to its family: the connected component of groups linked by shared tabs.

    Tabs in more than ``max_groups_per_tab`` groups are ignored. They are pinned or common pages
    and don't indicate that the groups are related.
    """
    members = prepare_for_join(links.memberships(), partner=links.tab)
    item_keys = members.withColumnsRenamed({"group_id": "item", "tab_id": "key"})
    labels = link_by_shared_keys(item_keys, max_holders=max_groups_per_tab)
    groups = links.groups(col("id").alias("item"))
    return summarize_components(groups, labels, "group_id").select(
        "group_id", col("lowest").alias("family_id"), col("size").alias("family_size")
    )


def score_related_urls(
    links: Links,
    name: str,
    steps: int = 10,
    restart: float = 0.15,
    edges_per_part: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Score every grouped tab by its proximity to a collection, using personalised PageRank.

    The seeds are the tabs in any version of the collection, and they share a base score of 1
    equally. In each step, every tab splits its score among its groups and every group splits what
    it received among its members. A tab's new score is ``restart`` times its base score plus
    ``1 - restart`` times what it received. The scores sum to 1.

    Neighbours are stored as adjacency lists, so each step joins nodes rather than edges. The list
    of a high-degree node is split into chunks, and the node's score is replicated to each chunk.
    """
    matches_name = (lower("name") == lower(lit(name))).alias("is_named")
    members = materialize(
        links.bridge()
        .join(links.tabs(), "tab_id", "left_semi")
        .join(links.groups(matches_name), "group_id")
    )
    tabs, metrics = materialize_with_metrics(
        _build_nodes(members, "tab_id"), seeds=count_if("is_seed")
    )
    groups = prepare_for_join(_build_nodes(members, "group_id"), partner=members)
    num_chunks = ceil(col("degree") / edges_per_part)
    tab_adjacency = _build_adjacency_lists(
        members.select("tab_id", "group_id"), tabs, num_chunks
    )
    group_adjacency = _build_adjacency_lists(
        members.select("group_id", "tab_id"), groups, num_chunks
    )

    base_score = when(col("is_seed"), 1 / max(metrics["seeds"], 1)).otherwise(0.0)
    score = restart * base_score + (1 - restart) * col("received")
    incoming = tabs.withColumn("received", base_score)
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            incoming = materialize(incoming)
        incoming = _propagate_scores(incoming, tab_adjacency, num_chunks, amount=score)
        incoming = _propagate_scores(
            incoming, group_adjacency, num_chunks, amount=col("received")
        )
    return (
        tabs.join(incoming.select("node", "received"), "node")
        .join(links.tabs("url"), col("node") == col("tab_id"))
        .select("tab_id", "url", score.alias("score"))
    )


def _build_nodes(members: DataFrame, id_column: str) -> DataFrame:
    return members.groupBy(col(id_column).alias("node")).agg(
        count("*").alias("degree"), bool_or("is_named").alias("is_seed")
    )


def _build_adjacency_lists(
    edges: DataFrame, nodes: DataFrame, num_chunks: Column
) -> DataFrame:
    return materialize(
        edges.toDF("node", "neighbour")
        .join(nodes, "node")
        .groupBy(*nodes.columns, pmod(xxhash64("neighbour"), num_chunks).alias("part"))
        .agg(collect_list("neighbour").alias("neighbours"))
    )


def _propagate_scores(
    incoming: DataFrame, adjacency: DataFrame, num_chunks: Column, amount: Column
) -> DataFrame:
    """Split each node's ``amount`` equally among its neighbours and sum what each one receives."""
    chunk_index = explode(sequence(lit(0), num_chunks - 1)).alias("part")
    return (
        adjacency.join(
            incoming.select("node", chunk_index, "received"), ["node", "part"]
        )
        .select(
            explode("neighbours").alias("node"), (amount / col("degree")).alias("share")
        )
        .groupBy("node")
        .agg(F.sum("share").alias("received"), count("*").alias("degree"))
    )
