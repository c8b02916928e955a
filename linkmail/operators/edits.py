"""Validate and apply edits to the link tables. Rows with the same ``edit_id`` are duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from linkmail.functions.groups import url_hash
from linkmail.links import Links
from linkmail.operators.ids import fill_ids
from linkmail.operators.keyed import first_per_key, semi_join_batch, anti_join_table
from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize, prepare_for_join

EDIT_ORDER = ("edited_at", "edit_id")
MEMBERSHIP_KEY = ("tab_id", "group_id")


def validate_additions(edits: DataFrame, links: Links) -> DataFrame:
    """Return the distinct ``add_member`` edits, with ``refusal`` set if the tab or group is unknown."""
    additions = edits.filter("kind = 'add_member'").select(
        *EDIT_ORDER, *MEMBERSHIP_KEY, "position"
    )
    tabs = semi_join_batch(
        links.tabs(lit(True).alias("has_tab")), additions, ["tab_id"]
    )
    groups = semi_join_batch(
        links.groups(lit(True).alias("has_group")), additions, ["group_id"]
    )
    rejection_reason = when(col("has_tab").isNull(), "unknown_tab").when(
        col("has_group").isNull(), "unknown_group"
    )
    joined = skew_join(
        additions.distinct(), tabs, ["tab_id"], spread_by=["edit_id"], how="left"
    )
    joined = skew_join(joined, groups, ["group_id"], spread_by=["edit_id"], how="left")
    return joined.select(*additions.columns, rejection_reason.alias("refusal"))


def build_new_memberships(
    validated_additions: DataFrame, tab_group_tab: DataFrame, after_id: int
) -> DataFrame:
    """Build ``tab_group_tab`` rows from the first accepted edit for each new tab-group pair."""
    new_additions = anti_join_table(
        validated_additions.filter("refusal IS NULL"), tab_group_tab, MEMBERSHIP_KEY
    )
    first_additions = first_per_key(new_additions, MEMBERSHIP_KEY, EDIT_ORDER)
    new_members = first_additions.select(
        *MEMBERSHIP_KEY, "position", col("edited_at").alias("added_at")
    )
    return fill_ids(new_members, MEMBERSHIP_KEY, after_id)


def validate_updates(edits: DataFrame, tab_group: DataFrame) -> DataFrame:
    """Return the distinct ``update_group`` edits with their ``url_hash`` and ``status``.

    The status is the first that applies: ``unknown_group``; ``superseded`` by a later update of
    the group, valid or not; ``missing_field``; ``hash_taken`` if another group had the hash before
    the batch; ``hash_clash`` if an update for a lower group id sets the same hash; otherwise
    ``updated``. This keeps hashes unique across groups.
    """
    updates = materialize(
        edits.filter("kind = 'update_group'")
        .select(
            *EDIT_ORDER, "group_id", "name", "tags", url_hash("urls").alias("url_hash")
        )
        .distinct()
    )
    groups = tab_group.select(col("id").alias("group_id"))
    latest_edits = (
        updates.groupBy("group_id")
        .agg(max_by("edit_id", struct(*EDIT_ORDER)).alias("last_edit"))
        .join(semi_join_batch(groups, updates, ["group_id"]), "group_id", "left_semi")
    )
    existing_hashes = tab_group.select("url_hash", col("id").alias("holder"))
    hash_owners = semi_join_batch(existing_hashes, updates, ["url_hash"])
    rejection_reason = (
        when(col("last_edit").isNull(), "unknown_group")
        .when(col("last_edit") != col("edit_id"), "superseded")
        .when(col("name").isNull() | col("url_hash").isNull(), "missing_field")
        .when(col("holder") != col("group_id"), "hash_taken")
    )
    validated = (
        updates.join(
            prepare_for_join(latest_edits, partner=updates), "group_id", "left"
        )
        .join(prepare_for_join(hash_owners, partner=updates), "url_hash", "left")
        .select(*updates.columns, rejection_reason.alias("refusal"))
    )
    candidates = validated.filter("refusal IS NULL")
    min_group_per_hash = candidates.groupBy("url_hash").agg(
        F.min("group_id").alias("winner")
    )
    conflict_status = when(col("winner") == col("group_id"), "updated").otherwise(
        "hash_clash"
    )
    return validated.join(
        prepare_for_join(min_group_per_hash, partner=updates), "url_hash", "left"
    ).select(*updates.columns, coalesce("refusal", conflict_status).alias("status"))


def apply_group_updates(updates: DataFrame, tab_group: DataFrame) -> DataFrame:
    """Return the updated ``tab_group`` rows, given at most one accepted update per group."""
    new_values = updates.select(
        col("group_id").alias("id"),
        "name",
        "tags",
        "url_hash",
        col("edited_at").alias("updated_at"),
    )
    unchanged_values = tab_group.select("id", "saved_at", "created_at")
    return unchanged_values.join(new_values, "id").select(*tab_group.columns)


def apply_deletions(links: Links, edits: DataFrame) -> Links:
    """Remove the deleted tabs and groups, cascading the deletes to their memberships."""

    def drop_deleted_rows(table: DataFrame, kind: str, id_column: str) -> DataFrame:
        deleted_ids = (
            edits.filter(col("kind") == kind)
            .select(col(id_column).alias("id"))
            .distinct()
        )
        return table.join(deleted_ids, "id", "left_anti")

    tab = drop_deleted_rows(links.tab, "delete_tab", "tab_id")
    tab_group = drop_deleted_rows(links.tab_group, "delete_group", "group_id")
    remaining_members = Links(tab, tab_group, links.tab_group_tab).memberships(
        "id", "position", "added_at"
    )
    return Links(tab, tab_group, remaining_members.select(*links.tab_group_tab.columns))
