"""Export stored groups and captured windows as browser snapshot documents.

Each document is a single value, so all of its tabs are collected into one row. A window must
therefore fit in one task, just as its file must when it is loaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    min_by,
    size,
    sort_array,
    struct,
)

from linkmail.functions.snapshots import (
    build_export_envelope,
    export_file_name,
    normalize_export_name,
)
from linkmail.functions.urls import VIDEO_MARKER, resume_url
from linkmail.links import Links
from linkmail.operators.snapshots import file_tabs


def build_group_documents(links: Links) -> DataFrame:
    """Build one document per group, with members sorted by position (nulls last), then tab id."""
    member_struct = struct(
        col("position").isNull().alias("unplaced"),
        "position",
        col("tab_id").alias("id"),
        "title",
        "url",
        "favicon_url",
    )
    members = (
        links.bridge("position")
        .join(links.tabs("title", "url", "favicon_url"), "tab_id")
        .groupBy("group_id")
        .agg(sort_array(collect_list(member_struct)).alias("tabs"))
    )
    groups = links.groups("name", "saved_at").join(members, "group_id", "left")
    return _build_documents(
        groups, "group_id", "name", "saved_at", coalesce("tabs", array())
    )


def build_capture_documents(
    captures: DataFrame, marker: str = VIDEO_MARKER
) -> DataFrame:
    """Build one document per capture, with video URLs set to resume at the playback position."""
    tab_struct = struct(
        "position",
        col("browser_tab_id").alias("id"),
        "title",
        resume_url(col("url"), col("playback_seconds"), marker).alias("url"),
        "favicon_url",
    )
    # collect_set deduplicates resent rows before the shuffle.
    windows = captures.groupBy("capture_id").agg(
        min_by(struct("group_name", "captured_at"), "position").alias("first"),
        sort_array(collect_set(tab_struct)).alias("tabs"),
    )
    return _build_documents(
        windows, "capture_id", "first.group_name", "first.captured_at", col("tabs")
    )


def _build_documents(
    windows: DataFrame,
    id_column: str,
    name_column: str,
    saved_at_column: str,
    tabs: Column,
) -> DataFrame:
    export_name = col("saved_as")
    return windows.withColumn("saved_as", normalize_export_name(name_column)).select(
        col(id_column).alias("source_id"),
        export_file_name(export_name).alias("file_name"),
        size(tabs).cast("bigint").alias("tab_count"),
        build_export_envelope(export_name, col(saved_at_column), tabs).alias(
            "document"
        ),
    )


def explode_document_tabs(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per tab, keeping the raw ``timestamp`` string."""
    return file_tabs(
        documents.select("*", "document.*"), "source_id", "file_name", "timestamp"
    )
