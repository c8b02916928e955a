"""Incrementally maintained materialized views. Each job writes to the store table ``name``.

Partial aggregation before the shuffle prevents skew from hot hosts, tags or senders. Each table is
bucketed by the lookup key used by later batches, so it is never shuffled.
"""

from dataclasses import replace
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    shiftright,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from linkmail.functions.groups import name_key
from linkmail.functions.snapshots import normalize_export_name
from linkmail.functions.urls import host
from linkmail.links import Links
from linkmail.operators import saves
from linkmail.operators.captures import deduplicate_captured_tabs, get_first_seen_urls
from linkmail.operators.keyed import first_per_key, last_per_key, upsert_rows
from linkmail.operators.search import DEFAULT_SEARCH_TERM, search_mail_by_year
from linkmail.operators.tags import build_tag_index
from linkmail.sources.store import Append, Change, Replace, Store, Upsert
from linkmail.streaming.sink import (
    create_store_writer,
    create_table_writer,
    create_snapshot_writer,
)
from linkmail.workspace import materialize


def host_activity(
    store: Store, captures: DataFrame, name: str = "host_activity"
) -> DataStreamWriter:
    """Count captured tabs and tabs playing video per day and host, deduplicating resent rows."""

    def update_counts(batch_df: DataFrame, label: str) -> None:
        tabs_df, dedup_changes = _deduplicate_across_batches(
            store,
            name,
            batch_df,
            col("captured_at").cast("date").alias("day"),
            host("url").alias("host"),
            isnotnull("playback_seconds").alias("is_playing"),
        )
        counts_df = tabs_df.groupBy("day", "host").agg(
            count("*").alias("tab_count"), count_if("is_playing").alias("playing_count")
        )
        counts_upsert = Upsert(
            counts_df, ["day", "host"], combine={"tab_count": add, "playing_count": add}
        )
        store.commit({name: counts_upsert, **dedup_changes}, label)

    return create_store_writer(captures, store, name, update_counts)


def url_tag_index(
    store: Store, links: Links, name: str = "url_tag_index"
) -> DataStreamWriter:
    """Index links by tag. ``links.tab_group_tab`` is streaming; the other tables are static.

    Each micro-batch is indexed as a static DataFrame and merged into the existing entries. A join
    inside a stateful stream would run without adaptive query execution, so it could not split the
    skewed partition caused by a pinned tab.
    """

    def update_index(batch_df: DataFrame, label: str) -> None:
        entries_df = build_tag_index(replace(links, tab_group_tab=batch_df))
        merge_functions = {"group_count": add, "first_added_at": least}
        store.commit(
            {name: Upsert(entries_df, ["tag", "tab_id"], merge_functions)}, label
        )

    return create_store_writer(links.tab_group_tab, store, name, update_index)


def standing_search(
    store: Store,
    email: DataFrame,
    term: str = DEFAULT_SEARCH_TERM,
    name: str = "standing_search",
) -> DataStreamWriter:
    """Maintain the latest match and the match count for each year and sender domain."""
    matches_df = search_mail_by_year(email, term)
    return create_table_writer(
        matches_df, store, name, key=["target_year", "sender_domain"]
    )


def track_new_urls(
    store: Store, captures: DataFrame, name: str = "new_url"
) -> DataStreamWriter:
    """Record the first occurrence of each URL that is not in the store's ``tab`` table.

    New rows are deduplicated against the output table, so no other state is needed.
    """

    def append_new_urls(batch_df: DataFrame, label: str) -> None:
        first_seen_df = store.aligned("tab", get_first_seen_urls(batch_df, "title"))
        unsaved_df = first_seen_df.join(store.table("tab"), "url", "left_anti")
        new_urls_df = unsaved_df.select("url", "capture_id", "received_at", "title")
        store.commit({name: Append(new_urls_df, key=["url"])}, label)

    return create_store_writer(captures, store, name, append_new_urls)


def track_latest_captures(
    store: Store, captures: DataFrame, name: str = "latest_capture"
) -> DataStreamWriter:
    """Maintain the latest capture and its tab count for each collection name.

    A capture's rows may arrive out of order and across batches. Its name and timestamp come from
    the lowest position seen so far, so a late row can change them. The ``<name>_candidates`` table
    retains every capture so that the latest one can be recomputed when that happens.
    """
    candidates_table = f"{name}_candidates"
    merge_functions = {"head": least, "tab_count": add}

    def update_latest_captures(batch_df: DataFrame, label: str) -> None:
        head = struct(
            "position", name_key(normalize_export_name("group_name")), "captured_at"
        )
        tabs_df, dedup_changes = _deduplicate_across_batches(
            store, name, batch_df, head.alias("head")
        )
        candidates_df = incoming_df = first_per_key(
            tabs_df.select("capture_id", "head"),
            ["capture_id"],
            ["head"],
            tab_count=count("*"),
        )
        if store.has(candidates_table):
            aligned_df = store.aligned(candidates_table, incoming_df)
            candidates_df = upsert_rows(
                store.table(candidates_table), aligned_df, "capture_id", merge_functions
            )
        flattened_df = candidates_df.select(
            "head.name_key", "capture_id", "head.captured_at", "tab_count"
        )
        latest_df = last_per_key(
            flattened_df.filter("name_key IS NOT NULL"),
            ["name_key"],
            ["captured_at", "capture_id"],
        )
        changes = {
            name: Replace(latest_df),
            candidates_table: Upsert(incoming_df, ["capture_id"], merge_functions),
        }
        store.commit(changes | dedup_changes, label)

    return create_store_writer(captures, store, name, update_latest_captures)


def save_log(
    store: Store,
    source: str | DataFrame,
    name: str = "save_log",
    files_per_batch: int = 100_000,
) -> DataStreamWriter:
    """Log each save from a directory or a stream of file records, and whether its content changed.

    A path may be saved any number of times. The ``<name>_latest`` table holds its latest save.
    """
    latest_table = f"{name}_latest"

    def append_saves(files_df: DataFrame, label: str) -> None:
        incoming_df = materialize(saves.hash_file_contents(files_df))
        previous_df = None
        if store.has(latest_table):
            paths_df = store.aligned(
                latest_table, incoming_df.select("path").distinct()
            )
            previous_df = store.table(latest_table).join(paths_df, "path", "left_semi")
        log_df = materialize(saves.numbered(incoming_df, previous_df))
        latest_upsert = Upsert(saves.get_latest_save_per_path(log_df), ["path"])
        store.commit({name: Append(log_df), latest_table: latest_upsert}, label)

    return create_snapshot_writer(
        source, store, name, append_saves, name, files_per_batch
    )


def _deduplicate_across_batches(
    store: Store, name: str, captures: DataFrame, *columns: Column
) -> tuple[DataFrame, dict[str, Change]]:
    """Return distinct tabs not seen in earlier batches, and the change that marks them as seen.

    The ``<name>_seen`` table is a bitmap with one bit per tab, stored as one row per capture and
    block of 64 positions.
    """
    seen_table = f"{name}_seen"
    block_key = struct("capture_id", shiftright("position", 6).alias("number"))
    tabs_df = deduplicate_captured_tabs(captures, *columns).withColumns(
        {"block": block_key, "bit": expr("shiftleft(1L, position & 63)")}
    )
    if store.has(seen_table):
        tabs_df = store.aligned(seen_table, tabs_df).join(
            store.table(seen_table), "block", "left"
        )
        tabs_df = tabs_df.filter("coalesce(bits, 0) & bit = 0").drop("bits")
    tabs_df = materialize(tabs_df)
    bitmaps_df = tabs_df.groupBy("block").agg(bit_or("bit").alias("bits"))
    merge_functions = {"bits": lambda existing, incoming: existing.bitwiseOR(incoming)}
    return tabs_df, {seen_table: Upsert(bitmaps_df, ["block"], merge_functions)}
