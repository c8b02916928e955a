"""Group tags, and the tags that links inherit from their groups.

A group's *combined* tags are its explicit tags plus the words of its name. A link's *inherited*
tags are the combined tags of every group it was ever saved in. Tags are matched exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_xor,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from linkmail.functions.groups import combine_tags
from linkmail.links import Links
from linkmail.operators.keyed import semi_join_batch
from linkmail.operators.pairs import generate_self_pairs
from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize, prepare_for_join


def get_group_tags(tab_group: DataFrame) -> DataFrame:
    """Return ``(id, tags)`` with the sorted combined tags of each group."""
    return tab_group.select("id", sort_array(combine_tags()).alias("tags"))


def tagged_groups(tab_group: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``group_id`` and combined ``tag``, with the given group columns."""
    tag = explode(combine_tags()).alias("tag")
    return tab_group.select(col("id").alias("group_id"), tag, *columns)


def get_distinct_tags(tab_group: DataFrame) -> DataFrame:
    """Return all distinct searchable tags."""
    return tagged_groups(tab_group).select(col("tag").alias("unique_tag")).distinct()


def explode_member_tags(links: Links, *columns: str) -> DataFrame:
    """Return one row per bridge row and group ``tag``, without checking that the tab exists.

    Tags are exploded after the join, so they are shuffled only once per group.
    """
    members = links.bridge(*columns).join(
        links.groups(combine_tags().alias("tags")), "group_id"
    )
    return members.select("tab_id", explode("tags").alias("tag"), *columns)


def get_url_tags(links: Links) -> DataFrame:
    """Return ``(id, url, tags)`` with the sorted inherited tags of each tab that is in a group."""
    inherited_tags = (
        explode_member_tags(links)
        .groupBy("tab_id")
        .agg(collect_set("tag").alias("tags"))
    )
    return (
        links.tabs("url")
        .join(inherited_tags, "tab_id")
        .select(col("tab_id").alias("id"), "url", sort_array("tags").alias("tags"))
    )


def find_urls_with_all_tags(links: Links, tags: Sequence[str]) -> DataFrame:
    """Return the ``url`` of each tab that inherits all of ``tags``, possibly from different groups.

    Only groups with a requested tag are joined, which avoids building each tab's full tag set.
    """
    requested_tags = list(dict.fromkeys(tags))
    if not requested_tags:
        raise ValueError("Give at least one tag.")
    matched_groups = tagged_groups(links.tab_group).filter(
        col("tag").isin(requested_tags)
    )
    matched_tab_ids = (
        links.bridge()
        .join(prepare_for_join(matched_groups, partner=links.tab_group_tab), "group_id")
        .groupBy("tab_id")
        .agg(
            array(
                *(bool_or(col("tag").eqNullSafe(tag)) for tag in requested_tags)
            ).alias("has")
        )
        .filter(array_min("has"))
        .select("tab_id")
    )
    tabs = links.tabs("url").join(
        prepare_for_join(matched_tab_ids, partner=links.tab), "tab_id", "left_semi"
    )
    return tabs.select("url")


def build_tag_index(links: Links) -> DataFrame:
    """Return the URL, group count and earliest ``added_at`` for each tag and tab."""
    keys = ["tag", "tab_id"]
    tag_stats = (
        explode_member_tags(links, "added_at")
        .groupBy(*keys)
        .agg(count("*").alias("group_count"), F.min("added_at").alias("first_added_at"))
    )
    urls = semi_join_batch(links.tabs("url"), links.tab_group_tab, ["tab_id"])
    return tag_stats.join(urls, "tab_id").select(
        *keys, "url", "group_count", "first_added_at"
    )


def compute_tag_usage(links: Links) -> DataFrame:
    """Return each tag's group count, distinct link count, last save time and most frequent link."""
    group_stats = (
        tagged_groups(links.tab_group, "saved_at")
        .groupBy("tag")
        .agg(count("*").alias("group_count"), F.max("saved_at").alias("last_saved_at"))
    )
    url_stats = (
        explode_member_tags(links)
        .groupBy("tag", "tab_id")
        .agg(count("*").alias("groups"))
        .join(links.tabs("url"), "tab_id")
        .groupBy("tag")
        .agg(
            count("*").alias("url_count"),
            min_by("url", struct(-col("groups"), "url")).alias("top_url"),
            F.max("groups").alias("top_url_groups"),
        )
    )
    return (
        group_stats.join(url_stats, "tag", "left")
        .fillna(0, ["url_count", "top_url_groups"])
        .select(
            "tag",
            "group_count",
            "url_count",
            "last_saved_at",
            "top_url",
            "top_url_groups",
        )
    )


def compute_tag_cooccurrence(tab_group: DataFrame, min_support: int = 2) -> DataFrame:
    """Return confidence and lift for ordered tag pairs that share at least ``min_support`` groups.

    Two steps limit pair generation. Tags below the minimum support can't be in a frequent pair and
    are pruned first; groups left with identical tags are then deduplicated into one weighted
    basket.
    """
    tag_sets = (
        tab_group.groupBy(sort_array(combine_tags()).alias("tags"))
        .agg(F.min("id").alias("set_id"), count("*").alias("weight"))
        .select("set_id", "weight", explode("tags").alias("tag"))
    )
    tag_sets = materialize(tag_sets)
    frequent_tags = (
        tag_sets.groupBy("tag")
        .agg(F.sum("weight").alias("groups"))
        .filter(col("groups") >= min_support)
    )
    baskets = _deduplicate_baskets(
        skew_join(tag_sets, frequent_tags, ["tag"], spread_by=["set_id"])
    )
    pairs = (
        generate_self_pairs(baskets, ["set_id", "weight"], "tag")
        .toDF("set_id", "weight", "low", "high")
        .groupBy("low", "high")
        .agg(F.sum("weight").alias("together"))
        .filter(col("together") >= min_support)
    )
    both_directions = array(
        struct(col("low").alias("this"), col("high").alias("other")),
        struct(col("high").alias("this"), col("low").alias("other")),
    )
    confidence = col("together") / col("this.groups")
    total_groups = tab_group.agg(count("*")).scalar()
    return pairs.select("together", inline(both_directions)).select(
        "this.tag",
        col("other.tag").alias("other_tag"),
        "together",
        confidence.alias("confidence"),
        (confidence / (col("other.groups") / total_groups)).alias("lift"),
    )


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate tag sets by a 128-bit signature, returning ``(set_id, weight, tag)`` rows."""
    basket_items = materialize(basket_items)
    hash_cols = [
        bit_xor(xxhash64(lit(seed), "tag")).alias(f"hash_{seed}") for seed in (0, 1)
    ]
    unique_baskets = (
        basket_items.groupBy("set_id", "weight")
        .agg(count("*").alias("size"), *hash_cols)
        .groupBy("size", "hash_0", "hash_1")
        .agg(F.min("set_id").alias("set_id"), F.sum("weight").alias("weight"))
        .filter("size > 1")
    )
    tags = basket_items.select("set_id", struct("tag", "groups").alias("tag"))
    return tags.join(unique_baskets.select("set_id", "weight"), "set_id")
