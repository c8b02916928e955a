"""Recommend additional links for a group based on co-occurrence with its existing links.

Adjacent tabs in a window tend to be related, like neighbouring words in text. Training only on
neighbouring pairs keeps the cost linear in the number of memberships, regardless of group size or
how many groups contain a tab.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from linkmail.models.features import top_n_per_key, deterministic_sum
from linkmail.operators.ordering import with_sequence_columns, with_rank
from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize_with_metrics, prepare_for_join

# Maximum distance, in positions, at which two tabs count as neighbours.
NEIGHBOUR_DISTANCE = 3
# A rule A -> B requires B to be A's neighbour in at least this fraction of A's groups.
MIN_CONFIDENCE = 0.1


def recommend_tabs(memberships: DataFrame, n: int = 5) -> DataFrame:
    """Return ``(group_id, place, tab_id)`` for the top ``n`` tabs not already in each group.

    ``memberships`` has ``group_id``, ``tab_id`` and ``position``. A tab's score is the summed
    confidence of the rules from the group's members to it, plus the fraction of all groups that
    contain it.
    """
    members, metrics = materialize_with_metrics(
        with_sequence_columns(memberships, "group_id", ["position", "tab_id"]).drop(
            "position", "total"
        ),
        groups=count_if(col("number") == 1),
    )
    tab_counts = members.groupBy("tab_id").agg(count("*").alias("uses"))
    popularity = with_rank(tab_counts, [desc("uses"), "tab_id"], "rank")

    rules = prepare_for_join(
        _mine_association_rules(members, popularity), partner=members
    )
    rule_candidates = members.join(rules, "tab_id").select(
        "group_id", col("implied").alias("tab_id"), "confidence"
    )
    popular_candidates = _get_popular_candidates(members, popularity, n).withColumn(
        "confidence", lit(0.0)
    )
    # Union in existing members with a null confidence so they can be flagged and filtered out.
    candidates = (
        rule_candidates.union(popular_candidates)
        .union(members.select("group_id", "tab_id", lit(None)))
        .groupBy("group_id", "tab_id")
        .agg(
            deterministic_sum("confidence").alias("implied"),
            bool_or(isnull("confidence")).alias("is_held"),
        )
        .filter("NOT is_held")
    )
    scored = skew_join(
        candidates, popularity, ["tab_id"], spread_by=["group_id"]
    ).withColumn("score", col("implied") + col("uses") / max(metrics["groups"], 1))
    return top_n_per_key(scored, "group_id", "tab_id", n)


def _mine_association_rules(members: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return ``(tab_id, implied, confidence)`` rules for tabs that are frequently neighbours.

    Tabs in only one group are skipped as antecedents, since their rules could only recommend tabs
    already in that group.
    """
    next_positions = explode(
        sequence(col("number") + 1, col("number") + NEIGHBOUR_DISTANCE)
    )
    preceding_tabs = members.select(
        "group_id", col("tab_id").alias("earlier"), next_positions.alias("number")
    )
    symmetric_pairs = array(
        struct("tab_id", col("earlier").alias("implied")),
        struct(col("earlier").alias("tab_id"), col("tab_id").alias("implied")),
    )
    return (
        preceding_tabs.join(members, ["group_id", "number"])
        .select(inline(symmetric_pairs))
        .groupBy("tab_id", "implied")
        .count()
        .join(popularity.filter("uses > 1"), "tab_id")
        .select("tab_id", "implied", (col("count") / col("uses")).alias("confidence"))
        .filter(col("confidence") >= MIN_CONFIDENCE)
    )


def _get_popular_candidates(
    members: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return the ``group size + n`` most popular tabs for each group.

    At least ``n`` of them are not in the group, so no other tab could reach the top ``n`` on
    popularity alone.
    """
    row_number = col("number")
    ranks = sequence(
        when(row_number == 1, row_number).otherwise(row_number + n), row_number + n
    )
    group_ranks = members.select("group_id", explode(ranks).alias("rank"))
    return skew_join(group_ranks, popularity, ["rank"], spread_by=["group_id"]).select(
        "group_id", "tab_id"
    )
