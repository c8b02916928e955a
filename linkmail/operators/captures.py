"""Transformations for captured browser windows: one row per tab open when "save" was clicked.

Rows with the same ``ROW_KEY`` are duplicates caused by repeated delivery.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, isnull, min_by, struct, when

from linkmail.functions.snapshots import normalize_export_name
from linkmail.functions.urls import VIDEO_MARKER, resume_url
from linkmail.operators.fingerprints import compute_fingerprints
from linkmail.operators.ids import with_ordered_ids
from linkmail.operators.keyed import first_per_key, semi_join_batch
from linkmail.operators.ordering import RangeSlices, with_rank
from linkmail.operators.skew import skew_join
from linkmail.operators.tab_writes import latest_tab_values
from linkmail.workspace import materialize

ROW_KEY = ("capture_id", "position")
ARRIVAL_ORDER = ("received_at", *ROW_KEY)


def deduplicate_captured_tabs(captures: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``ROW_KEY`` and the given columns, dropping duplicate rows."""
    return captures.select(*ROW_KEY, *columns).distinct()


def build_resume_urls(
    captures: DataFrame, video_marker: str = VIDEO_MARKER
) -> DataFrame:
    """Return each captured tab's ``url`` and a ``resume_url`` that opens at its playback offset."""
    resumed_url = resume_url(col("url"), col("playback_seconds"), video_marker)
    tabs = deduplicate_captured_tabs(captures, "url", "playback_seconds")
    return tabs.select(*ROW_KEY, "url", resumed_url.alias("resume_url"))


def get_latest_tab_values(captures: DataFrame) -> DataFrame:
    """Return the latest tab values for each URL, ignoring captured tabs without a title."""
    return latest_tab_values(
        captures.filter("title IS NOT NULL"), "received_at", then=ROW_KEY
    )


def get_first_seen_urls(captures: DataFrame, *columns: str) -> DataFrame:
    """Return the first row for each URL in ``ARRIVAL_ORDER``."""
    return first_per_key(
        captures.select("url", *ARRIVAL_ORDER, *columns), ["url"], ARRIVAL_ORDER
    )


def with_tab_ids(captures: DataFrame, tab: DataFrame, after_id: int) -> DataFrame:
    """Return each captured tab's ``tab_id``, assigning ids to new URLs in first-seen order."""
    first_seen = get_first_seen_urls(captures).join(
        tab.select("url", "id"), "url", "left"
    )
    # URLs without an id sort first, so their ranks are the new ids.
    ranked = with_rank(first_seen, ["id", *ARRIVAL_ORDER], "new_id", start=after_id + 1)
    tab_ids = ranked.select(
        "url", coalesce("id", "new_id").alias("tab_id"), isnull("id").alias("is_new")
    )
    return skew_join(
        deduplicate_captured_tabs(captures, "url"), tab_ids, ["url"], spread_by=ROW_KEY
    ).drop("url")


def summarize_captures(captures: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Return one row per capture with its ``name``, timestamps and the given aggregates.

    The name (null if blank) and timestamps come from the row with the lowest position.
    """
    metadata = struct("group_name", col("captured_at").alias("saved_at"), "received_at")
    summaries = captures.groupBy("capture_id").agg(
        min_by(metadata, "position").alias("head"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    name = normalize_export_name("head.group_name").alias("name")
    return summaries.select(
        "capture_id", name, "head.saved_at", "head.received_at", *aggregates
    )


def get_first_capture_per_hash(windows: DataFrame, tab_group: DataFrame) -> DataFrame:
    """Return the id of the earliest capture, as ``first``, for each ``url_hash`` not yet stored."""
    return (
        windows.groupBy("url_hash")
        .agg(min_by("capture_id", struct("received_at", "capture_id")).alias("first"))
        .join(
            semi_join_batch(tab_group, windows, ["url_hash"]), "url_hash", "left_anti"
        )
    )


def classify_windows(captures: DataFrame, tab_group: DataFrame) -> DataFrame:
    """Classify each named capture as a new group or a duplicate of one with the same URLs.

    ``status`` is ``already_stored``, ``inserted`` for the earliest capture with a new hash, or
    ``repeat_in_batch``.
    """
    named_captures = summarize_captures(captures).filter("name IS NOT NULL")
    hashes = compute_fingerprints(
        deduplicate_captured_tabs(captures, "url"), "capture_id", source=captures
    )
    windows = materialize(named_captures.join(hashes, "capture_id"))

    first_captures = get_first_capture_per_hash(windows, tab_group)
    status = (
        when(col("first").isNull(), "already_stored")
        .when(col("first") == col("capture_id"), "inserted")
        .otherwise("repeat_in_batch")
    )
    return skew_join(
        windows, first_captures, ["url_hash"], spread_by=["capture_id"], how="left"
    ).select(
        "capture_id",
        "name",
        "url_hash",
        "saved_at",
        "received_at",
        status.alias("status"),
    )


def build_new_groups(windows: DataFrame, after_id: int) -> DataFrame:
    """Build ``tab_group`` rows for the given windows, assigning ids in arrival order."""
    return with_ordered_ids(
        windows, ["received_at", "capture_id"], after_id
    ).withColumns(
        {
            "tags": array(),
            "created_at": col("received_at"),
            "updated_at": col("received_at"),
        }
    )


def build_title_history(captures: DataFrame) -> DataFrame:
    """Build an SCD Type 2 title history: one row per URL and period with an unchanged title.

    Observations are ordered by event time (``captured_at``), so late-arriving rows fall into the
    correct period.
    """
    order_by = ["captured_at", *ROW_KEY]
    titled_tabs = deduplicate_captured_tabs(
        captures.filter("title IS NOT NULL"), "url", "captured_at", "title"
    )
    slices = RangeSlices.cut(titled_tabs, "url", order_by)
    period_starts = (
        slices.numbered(previous=["title"])
        .filter(~col("title").eqNullSafe(col("previous_title")))
        .withColumns({"start": col("number"), "end": col("total") + 1})
        .drop("number", "total", "previous_title")
    )
    periods = replace(slices, rows=materialize(period_starts)).numbered(
        following=["start", "captured_at"]
    )
    return periods.select(
        "url",
        col("number").alias("period"),
        "title",
        (coalesce("next_start", "end") - col("start")).alias("sightings"),
        col("captured_at").alias("valid_from"),
        col("next_captured_at").alias("valid_to"),
    )
