"""Validate captured windows for a load and build the rows to insert.

Blocked links are filtered out first, and the URLs of playing videos are rewritten to resume
playback. A window is then rejected if it has no tabs left, if a tab has no title, or if it is named
and the same URLs are already stored at that point. The result is equivalent to applying the windows
sequentially in arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    struct,
    when,
)

from linkmail.functions.urls import resume_url
from linkmail.operators.captures import (
    ROW_KEY,
    get_first_capture_per_hash,
    summarize_captures,
)
from linkmail.operators.fingerprints import compute_fingerprints
from linkmail.operators.ids import fill_ids
from linkmail.operators.sites import with_blocked_by
from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize, materialize_distinct, prepare_for_join

# A range of positions in one window. Most windows fit in one chunk; large ones are split across tasks.
CHUNK_COLUMN = "_part"
POSITIONS_PER_CHUNK = 256


def apply_block_rules(
    captures: DataFrame, rules: DataFrame, video_marker: str
) -> DataFrame:
    """Deduplicate tabs, add ``blocked_by`` and rewrite allowed URLs to resume playback.

    The result is bucketed by ``CHUNK_COLUMN`` so that per-window results can be joined back without
    shuffling the tabs.
    """
    url = col("url")
    resumed_url = when(
        isnull("blocked_by"), resume_url(url, col("playback_seconds"), video_marker)
    )
    chunk = struct(
        "capture_id", floor(col("position") / POSITIONS_PER_CHUNK).alias("run")
    )
    flagged_tabs = with_blocked_by(captures, rules).withColumns(
        {"url": resumed_url.otherwise(url), CHUNK_COLUMN: chunk}
    )
    return materialize_distinct(flagged_tabs, bucket_by=CHUNK_COLUMN)


def get_blocked_tabs(flagged_tabs: DataFrame) -> DataFrame:
    """Return the blocked tabs with their original values and ``blocked_by``."""
    return flagged_tabs.filter("blocked_by IS NOT NULL").drop(CHUNK_COLUMN)


def validate_captures(flagged_tabs: DataFrame, tab_group: DataFrame) -> DataFrame:
    """Return each window's name, timestamps, ``url_hash`` and rejection ``reason``.

    The reason is ``all_blocked``, ``missing_title``, ``duplicate_group``, or null if accepted.
    """
    allowed_tabs = flagged_tabs.filter("blocked_by IS NULL")
    has_missing_title = bool_or(isnull("title") & isnull("blocked_by"))
    validation_error = when(isnull("url_hash"), "all_blocked").when(
        col("untitled"), "missing_title"
    )
    windows = materialize(
        summarize_captures(flagged_tabs, untitled=has_missing_title)
        .join(
            compute_fingerprints(allowed_tabs, "capture_id", source=allowed_tabs),
            "capture_id",
            "left",
        )
        .select(
            "capture_id",
            "name",
            "url_hash",
            "saved_at",
            "received_at",
            validation_error.alias("defect"),
        )
    )
    candidates = windows.filter("defect IS NULL AND name IS NOT NULL")
    first_captures = get_first_capture_per_hash(candidates, tab_group).select(
        col("first").alias("capture_id")
    )
    duplicates = candidates.select(
        "capture_id", lit("duplicate_group").alias("repeat")
    ).join(first_captures, "capture_id", "left_anti")
    reason = coalesce("defect", "repeat").alias("reason")
    return windows.join(
        prepare_for_join(duplicates, partner=windows), "capture_id", "left"
    ).select("url_hash", "capture_id", "name", "saved_at", "received_at", reason)


def get_accepted_tabs(
    flagged_tabs: DataFrame, accepted_windows: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return the allowed tabs of accepted windows, with each window's ``received_at`` and ``columns``.

    Only one row per chunk is shuffled; the tabs themselves are not.
    """
    windows = accepted_windows.select("capture_id", "received_at", *columns)
    chunks = (
        flagged_tabs.select(CHUNK_COLUMN, "capture_id")
        .distinct()
        .join(windows, "capture_id")
    )
    tabs = flagged_tabs.filter("blocked_by IS NULL").select(
        CHUNK_COLUMN, *ROW_KEY, "url", "title", "favicon_url"
    )
    return tabs.join(chunks.drop("capture_id"), CHUNK_COLUMN).drop(CHUNK_COLUMN)


def build_new_memberships(
    flagged_tabs: DataFrame, groups: DataFrame, tabs: DataFrame, after_id: int
) -> DataFrame:
    """Build ``tab_group_tab`` rows for the new groups. A duplicate URL keeps its first position."""
    group_tabs = get_accepted_tabs(flagged_tabs, groups, col("id").alias("group_id"))
    tab_ids = tabs.select("url", col("id").alias("tab_id"))
    members = (
        skew_join(group_tabs, tab_ids, ["url"], spread_by=["group_id", "position"])
        .groupBy("tab_id", "group_id", col("received_at").alias("added_at"))
        .agg(F.min("position").alias("position"))
    )
    return fill_ids(members, ["tab_id", "group_id"], after_id)
