"""Remove blocked links from the link tables and merge duplicate video links.

Groups, including their hashes, are never modified. Orphaned bridge rows, whose tab or group is
missing, are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkmail.functions.urls import strip_playback_offset
from linkmail.links import Links
from linkmail.operators.keyed import first_per_key, last_per_key
from linkmail.operators.sites import with_blocked_by
from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize

_MEMBERSHIP_VALUE_COLUMNS = ("id", "position", "added_at")


def remove_blocked_links(links: Links, rules: DataFrame) -> tuple[Links, DataFrame]:
    """Return the filtered tables and ``(table_name, id, blocked_by)`` for each removed row."""
    flagged_tabs = with_blocked_by(links.tabs("url"), rules)
    blocked = materialize(flagged_tabs.filter("blocked_by IS NOT NULL").drop("url"))
    members = materialize(
        skew_join(
            links.memberships(*_MEMBERSHIP_VALUE_COLUMNS),
            blocked,
            ["tab_id"],
            ["id"],
            how="left",
        )
    )
    blocked_tabs = blocked.withColumnRenamed("tab_id", "id")
    remaining = Links(
        links.tab.join(blocked_tabs, "id", "left_anti"),
        links.tab_group,
        members.filter("blocked_by IS NULL").select(links.tab_group_tab.columns),
    )
    removed = blocked_tabs.select(
        lit("tab").alias("table_name"), "id", "blocked_by"
    ).union(
        members.filter("blocked_by IS NOT NULL").select(
            lit("tab_group_tab"), "id", "blocked_by"
        )
    )
    return remaining, removed


def merge_duplicate_videos(links: Links, video_marker: str) -> Links:
    """Merge video links that differ only in playback offset into a single tab.

    The merged tab takes the lowest id and earliest ``created_at`` of the variants. All other values
    come from the most recently updated variant (ties: highest id), which preserves its offset.
    Memberships are remapped to the merged tab. If a group contained several variants, the
    membership with the lowest id is kept.
    """
    is_video = col("url").contains(video_marker)
    variants = links.tab.filter(is_video).withColumn(
        "video", strip_playback_offset(col("url"))
    )
    aggregates = {"kept_id": F.min("id"), "first_created_at": F.min("created_at")}
    videos = materialize(
        last_per_key(variants, ["video"], ["updated_at", "id"], **aggregates)
    )
    merged_tabs = videos.withColumns(
        {"id": col("kept_id"), "created_at": col("first_created_at")}
    )

    variant_ids = variants.select(col("id").alias("tab_id"), "video")
    id_mapping = skew_join(
        variant_ids, videos.select("video", "kept_id"), ["video"], ["tab_id"]
    )
    id_mapping = materialize(id_mapping.drop("video"))
    members = materialize(
        skew_join(
            links.memberships(*_MEMBERSHIP_VALUE_COLUMNS),
            id_mapping,
            ["tab_id"],
            ["id"],
            how="left",
        )
    )
    remapped = members.filter("kept_id IS NOT NULL").withColumn(
        "tab_id", col("kept_id")
    )
    deduplicated = first_per_key(remapped, ["tab_id", "group_id"], ["id"])
    merged_members = members.filter("kept_id IS NULL").union(deduplicated)
    return Links(
        links.tab.filter(~is_video).union(merged_tabs.select(links.tab.columns)),
        links.tab_group,
        merged_members.select(links.tab_group_tab.columns),
    )
