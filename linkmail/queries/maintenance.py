"""Queries that edit, audit and profile the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from linkmail.operators import integrity, profiles
from linkmail.plans import backup, link_changes
from linkmail.plans.database_dump import (
    verify_tables_match,
    read_dump_lines,
    export_dump,
    import_dump,
)
from linkmail.queries.common import VIDEO_SITE, create_working_store
from linkmail.schemas import LINK_TABLES, STORE_TABLES
from linkmail.sources.store import Store
from linkmail.sources.tables import read_links, read_table
from linkmail.workspace import new_scratch_path


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def membership_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ``add_member`` edits and return the bridge table with inserted rows flagged.

    A tab-group pair that already exists, or appears earlier in the batch, keeps its position.
    """
    store = create_working_store(spark, data_dir, *LINK_TABLES)
    is_new = (col("id") > store.last_id("tab_group_tab")).alias("is_new")
    link_changes.add_members(store, read_table(spark, data_dir, "store_edit"))
    return store.links().bridge("position", "added_at", is_new)


def group_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ``update_group`` edits and return the new hash and status of each edit.

    Only the latest edit per group is applied, and only if its hash remains unique.
    """
    store = create_working_store(spark, data_dir, "tab_group")
    edit_results = link_changes.update_groups(
        store, read_table(spark, data_dir, "store_edit")
    )
    return edit_results.select("edit_id", "group_id", "url_hash", "status")


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete edits and return the table name and id of every remaining row.

    Deleting a tab or a group cascades to its memberships only.
    """
    store = create_working_store(spark, data_dir, *LINK_TABLES)
    link_changes.delete_links(store, read_table(spark, data_dir, "store_edit"))
    return _union_tables({name: store.table(name).select("id") for name in LINK_TABLES})


def replay_store_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full edit log against the link tables, as if edits were applied sequentially.

    Returns one row per edit with its status and, for a delete, the memberships removed by cascade.
    """
    store = create_working_store(spark, data_dir, *LINK_TABLES)
    return link_changes.replay_edits(store, read_table(spark, data_dir, "store_edit"))


def blocklist_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete saved links that match a block rule and return both retained and deleted rows.

    ``blocked_by`` is the lowest matching rule id for a deleted tab or membership, otherwise null.
    """
    store = create_working_store(spark, data_dir, *LINK_TABLES)
    link_changes.remove_blocked_links(store, read_table(spark, data_dir, "url_rule"))
    remaining = _union_tables(
        {name: store.table(name).select("id") for name in LINK_TABLES}
    )
    return remaining.unionByName(store.table("blocked_link"), allowMissingColumns=True)


def video_tab_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all playback variants of each video into one tab and list the updated link tables.

    Returns one row per membership, joined to its tab, plus one row per ungrouped tab.
    """
    store = create_working_store(spark, data_dir, *LINK_TABLES)
    link_changes.consolidate_videos(store, VIDEO_SITE)
    links = store.links()
    tabs = links.tabs("url", "title", "favicon_url", "created_at", "updated_at")
    members = links.bridge(col("id").alias("membership_id"), "position", "added_at")
    ungrouped = tabs.join(members.select("tab_id").distinct(), "tab_id", "left_anti")
    return members.join(tabs, "tab_id").unionByName(ungrouped, allowMissingColumns=True)


def database_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four tables as bulk-load text, verify the round trip and return the dump lines."""
    tables = {name: read_table(spark, data_dir, name) for name in STORE_TABLES}
    dump_dir = new_scratch_path(spark, "dump")
    export_dump(spark, tables, dump_dir)
    store = Store.create(spark, new_scratch_path(spark, "store"))
    import_dump(store, dump_dir)
    verify_tables_match(store, tables)
    row_id = substring_index("line", "\t", 1).cast("bigint").alias("id")
    return _union_tables(
        {
            name: read_dump_lines(spark, dump_dir, name).select(row_id, "line")
            for name in STORE_TABLES
        }
    )


def group_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored group hashes against current members, as needed after importing a store.

    Returns each group that has a stale hash or the same members as a group with a lower id.
    """
    return integrity.audit_group_hashes(read_links(spark, data_dir))


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, reset, reload and reopen the store to check that it preserves rows.

    Returns the row, null and distinct counts of each column in the reopened store.
    """
    tables = {name: read_table(spark, data_dir, name) for name in STORE_TABLES}
    root = new_scratch_path(spark, "store")
    store = Store.create(spark, root)
    backup.import_tables(store, tables)
    store.reset()
    backup.import_tables(store, tables)
    reopened = Store(spark, root)
    return _union_tables(
        {
            name: profiles.profile_column_counts(reopened.table(name))
            for name in STORE_TABLES
        }
    )


def table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logical size in bytes of each ``email`` column, plus a total row."""
    return profiles.profile_column_sizes(read_table(spark, data_dir, "email"))
