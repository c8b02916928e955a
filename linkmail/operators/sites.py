"""Site-level link operators: host rules, host statistics and video URL deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    lower,
)

from linkmail.functions.groups import name_key
from linkmail.functions.urls import (
    VIDEO_MARKER,
    host,
    host_suffixes,
    strip_playback_offset,
)
from linkmail.links import Links
from linkmail.operators.keyed import last_per_key
from linkmail.workspace import broadcast_if_small, materialize, prepare_for_join


def derive_host_tags(tab: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply ``tag_host`` rules, returning the lowest matching ``rule_id`` per tab and tag.

    A rule matches its host and all subdomains.
    """
    tag_rules = rules.filter("kind = 'tag_host' AND tag IS NOT NULL").select(
        lower("applies_to").alias("suffix"), "tag", "rule_id"
    )
    return (
        tab.select(col("id").alias("tab_id"), "url")
        .withColumn("suffix", explode(host_suffixes(host("url"))))
        .join(broadcast_if_small(tag_rules), "suffix")
        .groupBy("tab_id", "tag", "url")
        .agg(F.min("rule_id").alias("rule_id"))
    )


def with_blocked_by(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``blocked_by``: the lowest ``rule_id`` that blocks a row's ``url``, or null if none does.

    A ``block_host`` rule matches its host and all subdomains; a ``block_url`` rule matches one
    exact URL. Host rules are resolved once per distinct host, so the input rows never fan out.
    """

    def build_rule_lookup(kind: str, join_key: Column) -> DataFrame:
        filtered_rules = rules.filter(col("kind") == kind)
        return broadcast_if_small(
            filtered_rules.groupBy(join_key).agg(F.min("rule_id").alias(f"_{kind}"))
        )

    with_host = df.withColumn("_host", host("url"))
    blocked_hosts = materialize(
        with_host.select("_host")
        .distinct()
        .withColumn("suffix", explode(host_suffixes("_host")))
        .join(
            build_rule_lookup("block_host", lower("applies_to").alias("suffix")),
            "suffix",
        )
        .groupBy("_host")
        .agg(F.min("_block_host").alias("_block_host"))
    )
    return (
        with_host.join(broadcast_if_small(blocked_hosts), "_host", "left")
        .join(
            build_rule_lookup("block_url", col("applies_to").alias("url")),
            "url",
            "left",
        )
        .select(*df.columns, least("_block_url", "_block_host").alias("blocked_by"))
    )


def summarize_hosts(links: Links) -> DataFrame:
    """Return the tab, ungrouped tab and collection counts and the active period for each host."""
    tabs = links.tabs(host("url").alias("host"), "created_at", "updated_at")
    tab_collections = (
        links.bridge()
        .join(links.groups(name_key()), "group_id")
        .drop("group_id")
        .distinct()
    )
    tab_collections = prepare_for_join(tab_collections, partner=links.tab)
    grouped_tabs = tab_collections.select(
        "tab_id", lit(True).alias("is_grouped")
    ).distinct()
    host_stats = (
        tabs.join(grouped_tabs, "tab_id", "left")
        .groupBy("host")
        .agg(
            count("*").alias("tab_count"),
            count_if(col("is_grouped").isNull()).alias("ungrouped_count"),
            F.min("created_at").alias("first_created_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )
    collection_counts = (
        tab_collections.join(tabs, "tab_id")
        .groupBy(col("host").alias("used_host"))
        .agg(count_distinct("name_key").alias("collections"))
    )
    return host_stats.join(
        collection_counts, col("host").eqNullSafe(col("used_host")), "left"
    ).select(
        "host",
        "tab_count",
        "ungrouped_count",
        coalesce("collections", lit(0)).alias("collection_count"),
        "first_created_at",
        "last_updated_at",
    )


def merge_video_urls(links: Links, marker: str = VIDEO_MARKER) -> DataFrame:
    """Return one row per video, deduplicating URLs that differ only in playback offset."""
    url = col("url")
    variants = links.tabs("url", "title", "updated_at").filter(url.contains(marker))
    variants = variants.withColumn("canonical_url", strip_playback_offset(url))
    videos = last_per_key(
        variants, ["canonical_url"], ["updated_at", "tab_id"], variant_count=count("*")
    )
    group_counts = (
        links.bridge()
        .join(variants.select("tab_id", "canonical_url"), "tab_id")
        .join(links.groups(), "group_id", "left_semi")
        .groupBy("canonical_url")
        .agg(count_distinct("group_id").alias("groups"))
    )
    return videos.join(group_counts, "canonical_url", "left").select(
        "canonical_url",
        "variant_count",
        url.alias("latest_url"),
        "title",
        coalesce("groups", lit(0)).alias("group_count"),
    )
