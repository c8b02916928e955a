"""Jobs over captured browser windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from linkmail.operators import captures, exports
from linkmail.operators.ids import highest_id
from linkmail.operators.tab_writes import changed_tabs
from linkmail.plans import backup, link_changes, reports
from linkmail.queries.common import VIDEO_SITE, build_link_listing, create_working_store
from linkmail.schemas import LINK_TABLES
from linkmail.sources.documents import read_documents
from linkmail.sources.tables import read_table
from linkmail.workspace import new_scratch_path


def _read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tab_capture")


def video_resume_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured tab with a ``resume_url`` that includes any video playback position."""
    return captures.build_resume_urls(_read_captures(spark, data_dir), VIDEO_SITE)


def capture_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each capture in the browser's format and read it back as one row per tab.

    URLs of playing videos include the playback position. Unnamed captures have no group.
    """
    export_dir = new_scratch_path(spark, "export")
    backup.export_captures(_read_captures(spark, data_dir), export_dir, VIDEO_SITE)
    return exports.explode_document_tabs(
        read_documents(spark, export_dir, parsed=True)
    ).select(
        col("source_id").alias("capture_id"),
        col("position").alias("tab_index"),
        "file_name",
        col("timestamp").alias("timestamp_text"),
        "group_name",
        "browser_tab_id",
        "title",
        "url",
        "favicon_url",
    )


def tab_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all captured tabs that have a title into ``tab`` and return the updated table.

    The last capture received for each URL sets its title, favicon and ``updated_at``. Existing
    tabs keep their id and ``created_at``.
    """
    store = create_working_store(spark, data_dir, "tab")
    link_changes.upsert_tabs(store, _read_captures(spark, data_dir))
    return store.table("tab").select(
        "url", "id", "title", "favicon_url", "created_at", "updated_at"
    )


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``created_at`` and ``updated_at`` each affected tab would have after an upsert."""
    tab = read_table(spark, data_dir, "tab")
    changed = changed_tabs(
        tab, captures.get_latest_tab_values(_read_captures(spark, data_dir))
    )
    operation = when(isnull("id"), "inserted").otherwise("updated")
    return changed.select(
        "url", operation.alias("operation"), "created_at", "updated_at"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each captured tab to a tab id for use as the membership foreign key.

    New URLs get consecutive ids after the highest existing id, in order of first arrival.
    """
    tab = read_table(spark, data_dir, "tab")
    return captures.with_tab_ids(_read_captures(spark, data_dir), tab, highest_id(tab))


def group_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert named captures as new group versions and return the status of each.

    Groups are deduplicated by their URLs, so a capture may be skipped as ``already_stored`` or
    ``repeat_in_batch``.
    """
    store = create_working_store(spark, data_dir, "tab_group")
    return link_changes.insert_groups(store, _read_captures(spark, data_dir)).drop(
        "received_at"
    )


def ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each captured window atomically into the link tables and return their contents.

    Blocked links are excluded, and URLs of playing videos include the playback position. The
    result has one row per membership and one per ungrouped tab.
    """
    store = create_working_store(spark, data_dir, *LINK_TABLES)
    rules = read_table(spark, data_dir, "url_rule")
    link_changes.ingest_captures(
        store, _read_captures(spark, data_dir), rules, VIDEO_SITE
    )
    return build_link_listing(store)


def blocklist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter captured tabs against the blocklist.

    Allowed tabs are written to a table. The result has a row for every tab, with the lowest
    matching rule id in ``blocked_by``.
    """
    rules = read_table(spark, data_dir, "url_rule")
    output_dir = new_scratch_path(spark, "allowed")
    flagged = reports.apply_blocklist(
        _read_captures(spark, data_dir), rules, output_dir
    )
    return flagged.select("capture_id", "position", "url", "blocked_by")


def tab_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title history of each URL; ``tab`` stores only the latest title.

    Each row is a validity interval during which the title was unchanged (SCD Type 2).
    """
    return captures.build_title_history(_read_captures(spark, data_dir))
