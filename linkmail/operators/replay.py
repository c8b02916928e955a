"""Replay a log of mixed edits in bulk, with the same outcome as applying them sequentially.

Ids are never reused, so deletions and additions depend only on when each tab and group is first
deleted. Updates depend on each other: one may take a hash that an earlier one has just released,
or fail because an earlier one failed to release it. They are resolved by fixed-point iteration:
assume that all succeed, find those whose hash would then be held by another group, and repeat
until nothing changes. Each pass corrects at least the earliest wrong assumption, so the number of
passes is determined by the longest chain of dependent rejections.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from linkmail.functions.groups import url_hash
from linkmail.links import Links
from linkmail.operators.edits import EDIT_ORDER, MEMBERSHIP_KEY
from linkmail.operators.keyed import (
    first_per_key,
    last_per_key,
    semi_join_batch,
    anti_join_table,
)
from linkmail.operators.ordering import with_preceding_max, with_rank
from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize, materialize_with_metrics, run_concurrently

APPLIED = "applied"
EDIT_KINDS = ("update_group", "add_member", "delete_group", "delete_tab")

# Sentinel deletion ``turn`` for tabs and groups that are never deleted.
_END_TURN_SENTINEL = 2**61


def validate_edits(edits: DataFrame, links: Links) -> DataFrame:
    """Deduplicate edits and add ``turn`` (a sequence number from 1), ``url_hash`` and ``status``.

    The status is the first of these that applies: ``unknown_kind``; ``unknown_target`` if a
    referenced id is null, was never stored or is already deleted; ``missing_field``; ``duplicate``
    if the membership to add already exists or another group holds the new hash; and ``applied``.
    """
    hashed = edits.withColumn("url_hash", url_hash("urls")).drop("urls").distinct()
    ordered = with_rank(hashed, EDIT_ORDER, "turn")
    tab_deletions, group_deletions = run_concurrently(
        edits.sparkSession,
        lambda: _find_first_deletions(links.tabs(), ordered, "tab"),
        lambda: _find_first_deletions(links.groups(), ordered, "group"),
    )
    kind = col("kind")
    is_tab_valid = ~kind.isin("add_member", "delete_tab") | expr(
        "coalesce(turn <= tab_end, false)"
    )
    is_group_valid = (kind == "delete_tab") | expr("coalesce(turn <= group_end, false)")
    reject_reason = (
        when(~kind.isin(*EDIT_KINDS), "unknown_kind")
        .when(~(is_tab_valid & is_group_valid), "unknown_target")
        .when(
            (kind == "update_group") & (isnull("name") | isnull("url_hash")),
            "missing_field",
        )
    )
    checked = skew_join(
        ordered, tab_deletions, ["tab_id"], spread_by=["turn"], how="left"
    )
    checked = skew_join(
        checked, group_deletions, ["group_id"], spread_by=["turn"], how="left"
    )
    checked = materialize(
        checked.select(*ordered.columns, reject_reason.alias("refusal"))
    )

    valid_edits = checked.filter("refusal IS NULL")
    additions = valid_edits.filter(kind == "add_member").select(*MEMBERSHIP_KEY, "turn")
    updates = valid_edits.filter(kind == "update_group").select(
        "group_id", "turn", "url_hash"
    )
    successful_edits = (
        anti_join_table(
            first_per_key(additions, MEMBERSHIP_KEY, ["turn"]),
            links.tab_group_tab,
            MEMBERSHIP_KEY,
        )
        .select("turn")
        .union(_find_successful_updates(updates, links.tab_group, group_deletions))
        .withColumn("wins", lit(True))
    )
    outcome = when(col("wins") | kind.startswith("delete"), APPLIED).otherwise(
        "duplicate"
    )
    return checked.join(successful_edits, "turn", "left").select(
        *ordered.columns, coalesce("refusal", outcome).alias("status")
    )


def build_added_memberships(applied_edits: DataFrame) -> DataFrame:
    """Build ``tab_group_tab`` rows for the applied additions. Ids are not assigned yet."""
    additions = applied_edits.filter("kind = 'add_member'")
    return additions.select(
        *MEMBERSHIP_KEY, "position", col("edited_at").alias("added_at")
    )


def get_latest_updates(applied_edits: DataFrame) -> DataFrame:
    return last_per_key(
        applied_edits.filter("kind = 'update_group'"), ["group_id"], ["turn"]
    )


def compute_edit_outcomes(
    validated_edits: DataFrame, links_with_additions: Links
) -> DataFrame:
    """Return ``(edit_id, kind, status, memberships_removed)``, given the tables with all additions.

    A removed membership is attributed to the deletion of its tab or its group, whichever is first.
    """
    members = links_with_additions.memberships()
    for entity in ("tab", "group"):
        deletions = validated_edits.filter(
            (col("kind") == f"delete_{entity}") & (col("status") == APPLIED)
        )
        deletion_turns = deletions.select(
            f"{entity}_id", col("turn").alias(f"{entity}_end")
        )
        members = members.join(deletion_turns, f"{entity}_id", "left")
    removed_counts = members.groupBy(
        least("tab_end", "group_end").alias("turn")
    ).count()
    return validated_edits.join(removed_counts, "turn", "left").select(
        "edit_id",
        "kind",
        "status",
        coalesce("count", lit(0)).alias("memberships_removed"),
    )


def _find_first_deletions(
    stored: DataFrame, edits: DataFrame, entity: str
) -> DataFrame:
    """Return the first deletion ``turn`` of each stored tab or group that an edit references."""
    first_deletion = F.min(when(col("kind") == f"delete_{entity}", col("turn")))
    deletion_turns = edits.groupBy(f"{entity}_id").agg(
        coalesce(first_deletion, lit(_END_TURN_SENTINEL)).alias(f"{entity}_end")
    )
    return materialize(deletion_turns.join(stored, f"{entity}_id"))


def _find_successful_updates(
    updates: DataFrame, tab_group: DataFrame, group_deletions: DataFrame
) -> DataFrame:
    """Return the ``turn`` of each update whose hash no other group holds at that point."""
    stored = tab_group.select(
        col("id").alias("group_id"), lit(0).alias("turn"), "url_hash"
    )
    events = updates.unionByName(semi_join_batch(stored, updates, ["url_hash"]))
    # Each event starts an interval that ends at the group's next event, or else at its deletion.
    turn = col("turn")
    events = with_preceding_max(
        materialize(events), "group_id", order=-turn, value=-turn, name="next"
    )
    intervals = materialize(
        skew_join(
            events, group_deletions, ["group_id"], spread_by=["turn"], how="left"
        ).select(
            *updates.columns,
            coalesce(-col("next"), "group_end", lit(_END_TURN_SENTINEL)).alias("until"),
            lit(True).alias("succeeds"),
        )
    )
    while True:
        revised = intervals.join(
            _find_conflicting_updates(intervals), ["group_id", "turn"], "left"
        ).withColumns({"assumed": col("succeeds"), "succeeds": isnull("is_blocked")})
        revised, metrics = materialize_with_metrics(
            revised, wrong=expr("count_if(assumed != succeeds)")
        )
        intervals = revised.select(intervals.columns)
        if not metrics["wrong"]:
            return intervals.filter("succeeds AND turn > 0").select("turn")


def _find_conflicting_updates(intervals: DataFrame) -> DataFrame:
    """Return the updates that fall within another group's interval for the same hash.

    A group's intervals end at each of its updates, so it never conflicts with itself.
    """
    turn = col("turn")
    acquired = when(col("succeeds"), struct("turn", "url_hash"))
    effective_hash = coalesce(acquired, "taken_before")["url_hash"].alias("url_hash")
    ownership = with_preceding_max(
        intervals, "group_id", order=turn, value=acquired, name="taken_before"
    )
    updates = intervals.filter(turn > 0).select("group_id", "turn", "url_hash")
    timeline = updates.unionByName(
        ownership.select("turn", effective_hash, "until"), allowMissingColumns=True
    )
    # Within the same turn, sort the update before the interval that it starts.
    order = 2 * turn + isnotnull("until").cast("int")
    return (
        with_preceding_max(
            materialize(timeline), "url_hash", order, col("until"), name="held_until"
        )
        .filter("until IS NULL AND held_until > turn")
        .select("group_id", "turn", lit(True).alias("is_blocked"))
    )
