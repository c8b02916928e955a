"""Retrieve saved links by collection name, tags, URL pattern, recency or random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkmail.functions.groups import name_key
from linkmail.links import Links
from linkmail.operators.keyed import last_per_key, semi_join_batch
from linkmail.operators.tags import tagged_groups, find_urls_with_all_tags
from linkmail.operators.versions import VERSION_ORDER, versions
from linkmail.workspace import broadcast_if_small, prepare_for_join


def get_links_to_open(
    links: Links,
    name: str | None = None,
    tags: Sequence[str] | None = None,
    merge: bool = False,
) -> DataFrame:
    """Return the links to open. ``tags`` overrides ``name``; ``merge`` includes all versions."""
    if tags:
        return find_urls_with_all_tags(links, tags)
    return (
        get_merged_group_urls(links, name)
        if merge
        else get_latest_group_urls(links, name)
    )


def get_group_names(tab_group: DataFrame) -> DataFrame:
    """Return the distinct group names, keeping case variants separate."""
    return tab_group.select("name").distinct()


def find_groups_by_name(tab_group: DataFrame, name: str | None) -> DataFrame:
    """Filter groups by case-insensitive name, without trimming. ``None`` matches nothing."""
    return tab_group.filter(lower("name") == lower(lit(name).cast("string")))


def get_latest_group_urls(links: Links, name: str | None) -> DataFrame:
    """Return the links of a collection's latest version in saved order, or none if it is empty."""
    latest_group = (
        find_groups_by_name(links.tab_group, name)
        .orderBy(desc_nulls_last("saved_at"), desc("id"))
        .limit(1)
        .select("id")
    )
    # Unlike a join, a scalar subquery is pushed down to the scan, which enables file skipping.
    members = links.bridge("position").filter(col("group_id") == latest_group.scalar())
    urls = _with_urls(links, members).select("url", "group_id", "position")
    return urls.orderBy(asc_nulls_last("position"), "url")


def get_merged_group_urls(links: Links, name: str | None) -> DataFrame:
    """Return the links of all versions of a collection, ordered by position, keeping duplicates."""
    matched_groups = find_groups_by_name(links.tab_group, name).select(
        col("id").alias("group_id")
    )
    bridge = links.bridge("position")
    members = bridge.join(prepare_for_join(matched_groups, partner=bridge), "group_id")
    urls = _with_urls(links, members).select("group_id", "url", "position")
    return urls.orderBy(asc_nulls_last("position"), "group_id", "url")


def _with_urls(links: Links, members: DataFrame) -> DataFrame:
    return links.tabs("url").join(
        prepare_for_join(members, partner=links.tab), "tab_id"
    )


def request_mode() -> Column:
    """Return a request's lookup mode: ``tags`` if it has any, else ``merged`` or ``latest``."""
    name_mode = when(col("merge_versions"), "merged").otherwise("latest")
    return when(size("tags") > 0, "tags").otherwise(name_mode)


def resolve_open_requests(links: Links, requests: DataFrame) -> DataFrame:
    """Batch version of :func:`get_links_to_open` that shares table scans across requests."""
    is_tag_request = request_mode() == "tags"
    matches = _resolve_by_name(links, requests.filter(~is_tag_request)).unionByName(
        _resolve_by_tags(links, requests.filter(is_tag_request)),
        allowMissingColumns=True,
    )
    return (
        links.tabs("url")
        .join(prepare_for_join(matches, partner=links.tab), "tab_id")
        .select("request_id", "group_id", "url", "mode", "position")
    )


def _resolve_by_name(links: Links, requests: DataFrame) -> DataFrame:
    keyed_requests = requests.select(
        "request_id", name_key("group_name"), request_mode().alias("mode")
    )
    matched_versions = versions(links.tab_group).join(
        broadcast_if_small(keyed_requests), "name_key"
    )
    selected_versions = matched_versions.filter("mode = 'merged'").union(
        last_per_key(
            matched_versions.filter("mode = 'latest'"), ["request_id"], VERSION_ORDER
        )
    )
    groups = prepare_for_join(
        selected_versions.select("request_id", "group_id", "mode"),
        partner=links.tab_group_tab,
    )
    return links.bridge("position").join(groups, "group_id")


def _resolve_by_tags(links: Links, requests: DataFrame) -> DataFrame:
    # A null tag counts toward ``needed`` but never joins, so its request returns no rows.
    distinct_tags = array_distinct("tags")
    requested_tags = requests.select(
        "request_id",
        size(distinct_tags).alias("needed"),
        explode(distinct_tags).alias("tag"),
    )
    requested_tags = broadcast_if_small(requested_tags)
    matched_groups = tagged_groups(links.tab_group).join(
        requested_tags, "tag", "left_semi"
    )
    return (
        links.bridge()
        .join(prepare_for_join(matched_groups, partner=links.tab_group_tab), "group_id")
        .select("tab_id", "tag")
        .distinct()
        .join(requested_tags, "tag")
        .groupBy("request_id", "tab_id", "needed")
        .count()
        .filter("count = needed")
        .select("request_id", "tab_id", lit("tags").alias("mode"))
    )


def find_unmatched_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return the requests that have no results."""
    return requests.join(
        results.select("request_id").distinct(), "request_id", "left_anti"
    )


def compute_request_outcomes(
    requests: DataFrame, flagged_results: DataFrame, tab_group: DataFrame
) -> DataFrame:
    """Return each request's ``mode``, ``outcome``, and ``opened`` and ``blocked`` link counts.

    ``flagged_results`` must include ``blocked_by``. The outcome is ``opened``, or the reason no
    link opens: ``all_blocked``, ``no_tag_match``, ``unknown_name`` or ``empty_group``.
    """
    keyed_requests = requests.select(
        "request_id", name_key("group_name"), request_mode().alias("mode")
    )
    stored_names = tab_group.select(name_key(), lit(True).alias("is_known"))
    matched_names = semi_join_batch(stored_names, keyed_requests, ["name_key"])
    counts = flagged_results.groupBy("request_id").agg(
        count_if(isnull("blocked_by")).alias("opened"),
        F.count("blocked_by").alias("blocked"),
    )
    outcome = (
        when(col("opened") > 0, "opened")
        .when(col("blocked") > 0, "all_blocked")
        .when(col("mode") == "tags", "no_tag_match")
        .when(isnull("is_known"), "unknown_name")
        .otherwise("empty_group")
    )
    return (
        keyed_requests.join(matched_names.distinct(), "name_key", "left")
        .join(counts, "request_id", "left")
        .fillna(0, ["opened", "blocked"])
        .select("request_id", "mode", outcome.alias("outcome"), "opened", "blocked")
    )


def join_tabs_with_groups(links: Links) -> DataFrame:
    """Denormalize the link tables: one row per membership, and one with nulls per ungrouped tab."""
    groups = links.groups(
        col("name").alias("group_name"), "tags", "url_hash", "saved_at"
    )
    tabs = links.tab.select(
        "id", "title", "url", "favicon_url", "created_at", "updated_at"
    )
    bridge = links.bridge("position").dropna(subset=["tab_id", "group_id"])
    missing_groups = (
        bridge.select("group_id")
        .distinct()
        .join(links.groups(), "group_id", "left_anti")
    )
    memberships = bridge.join(
        prepare_for_join(missing_groups, partner=bridge), "group_id", "left_anti"
    )
    ungrouped = links.tabs().join(
        memberships.select("tab_id").distinct(), "tab_id", "left_anti"
    )
    # A left join from tabs could not split a hot tab's memberships across tasks, so ungrouped
    # tabs get a bridge row with a null group and a single inner join covers all tabs.
    # Join groups last to avoid shuffling their incompressible hashes once per membership.
    return (
        memberships.unionByName(ungrouped.distinct(), allowMissingColumns=True)
        .join(tabs, col("tab_id").eqNullSafe(col("id")))
        .join(groups, "group_id", "left")
        .select(*bridge.columns, *groups.columns[1:], *tabs.columns[1:])
    )


def filter_urls_like(tab: DataFrame, pattern: str) -> DataFrame:
    """Return the tabs whose full URL matches a case-sensitive SQL ``LIKE`` pattern."""
    return tab.filter(col("url").like(pattern))


def recent_tabs(tab: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recently updated tabs, ranked in ``place``. Null timestamps sort first."""
    age = lit("9999-12-31").cast("timestamp_ntz") - col("updated_at")
    top_tabs = (
        tab.select(age.alias("age"), "url", "updated_at")
        .orderBy("age", "url")
        .limit(count)
    )
    return (
        top_tabs.agg(sort_array(collect_list(struct(*top_tabs.columns))).alias("top"))
        .select(posexplode("top").alias("index", "tab"))
        .select((col("index") + 1).alias("place"), "tab.url", "tab.updated_at")
    )


def sample_tabs(tab: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample tabs uniformly without replacement. The result depends only on the seed and URLs."""
    return tab.orderBy(xxhash64(lit(seed).cast("bigint"), "url"), "url").limit(count)
