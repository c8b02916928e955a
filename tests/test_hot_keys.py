"""Compare skew-handling operators with brute force, using limits low enough to split hot keys."""

from collections import defaultdict
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from linkmail.operators import captures, graph
from linkmail.operators.components import connected_components
from linkmail.operators.fingerprints import compute_fingerprints
from linkmail.operators.ordering import (
    SLICE_COLUMN,
    RangeSlices,
    with_sequence_columns,
    with_rank,
)
from linkmail.operators.pairs import generate_self_pairs
from linkmail.operators.similarity import find_similar_groups
from linkmail.operators.skew import skew_join
from linkmail.operators.tags import compute_tag_cooccurrence
from tests.support import (
    to_multiset,
    day,
    fingerprint,
    make_links,
    rows,
    get_shuffled_columns,
    table,
)


def skewed_rows() -> list[tuple]:
    rng = Random(0)
    keys = ["hot"] * 400 + [rng.choice("abcxyz") for _ in range(100)]
    return [
        (k, rng.choice([None, 1]), i, rng.choice([None, i])) for i, k in enumerate(keys)
    ]


SKEWED_SCHEMA = "key string, time int, id int, value int"


def test_hot_key_with_tied_times_is_spread_across_slices(spark, cluster_like):
    slices = RangeSlices.cut(
        table(spark, SKEWED_SCHEMA, skewed_rows()), "key", ["time", "id"]
    )
    sizes = [size for _, size in rows(slices.rows.groupBy(SLICE_COLUMN).count())]
    assert len(sizes) == slices.count == 4
    assert max(sizes) < 200


def test_sequences_continue_across_slices(spark, cluster_like):
    expected = {}
    sorted_rows = sorted(skewed_rows(), key=lambda row: (row[0], row[1] or 0, row[2]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        values = [None, *(row[3] for row in group), None]
        for index, row in enumerate(group):
            expected[row[2]] = [index + 1, len(group), values[index], values[index + 2]]

    source_df = table(spark, SKEWED_SCHEMA, skewed_rows())
    sequenced_df = with_sequence_columns(
        source_df, "key", ["time", "id"], previous=["value"], following=["value"]
    )
    actual = rows(
        sequenced_df.select("id", "number", "total", "previous_value", "next_value")
    )
    assert {row_id: rest for row_id, *rest in actual} == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_ranks_are_consecutive_regardless_of_partitioning(
    spark, cluster_like, partitions
):
    ranked_df = with_rank(
        spark.range(500).repartition(partitions), [desc("id")], "rank", start=-9
    )
    assert sorted(rows(ranked_df)) == [(value, 490 - value) for value in range(500)]


def test_fingerprints_match_reference_for_normal_and_oversized_groups(
    spark, cluster_like
):
    rng = Random(1)
    groups = {
        key: [
            rng.choice(["", "a", "～", "🌱"]) + "b" * rng.randrange(9)
            for _ in range(size)
        ]
        for key, size in enumerate([1, 10, 11, 300, 45, 12, 13, 14])
    }
    member_rows = [(key, url) for key, urls in groups.items() for url in urls]
    members_df = table(spark, "key bigint, url string", member_rows)
    fingerprints_df = compute_fingerprints(
        members_df, "key", source=members_df, max_collected=10
    )
    assert sorted(rows(fingerprints_df)) == [
        (k, len(urls), fingerprint(urls)) for k, urls in groups.items()
    ]


def test_connected_components_on_chain_star_cycle_and_pairs(spark):
    chain = Random(2).sample(range(200), 200)
    subgraphs = [
        list(zip(chain, chain[1:])),
        [(leaf, 1100) for leaf in range(1000, 1100)],
        [(-1, -2), (-2, -3), (-3, -1), (-1, -1), (-2, -1)],
        *([(node, node + 1)] for node in range(2000, 2020, 2)),
    ]
    edges_df = table(
        spark,
        "x bigint, y bigint",
        [edge for subgraph in subgraphs for edge in subgraph],
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(rows(connected_components(edges_df))):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        sorted(set(sum(subgraph, ()))) for subgraph in subgraphs
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_groups_match_brute_force_jaccard(spark, threshold):
    rng = Random(4)
    members = {}
    for group in range(150):
        base_tabs = range(
            10 * (group % 5) + 1, 10 * (group % 5) + rng.choice([2, 5, 6, 16])
        )
        members[group] = {tab for tab in (0, *base_tabs) if rng.random() < 0.85}
    expected = [
        (a, b, len(tabs_a & tabs_b), len(tabs_a & tabs_b) / len(tabs_a | tabs_b))
        for (a, tabs_a), (b, tabs_b) in combinations(members.items(), 2)
        if tabs_a and len(tabs_a & tabs_b) / len(tabs_a | tabs_b) >= threshold
    ]
    assert (
        sorted(rows(find_similar_groups(make_links(spark, members), threshold)))
        == expected
    )


def get_partition_sizes(df) -> list[int]:
    return [size for _, size in rows(df.groupBy(spark_partition_id()).count())]


def test_identical_group_pairs_are_spread_across_partitions(spark, cluster_like):
    sizes = get_partition_sizes(
        find_similar_groups(make_links(spark, dict.fromkeys(range(4000), [1, 2])))
    )
    assert sum(sizes) == 4000 * 3999 // 2
    assert len(sizes) == 4 and max(sizes) < 0.35 * sum(sizes)


def test_hot_key_self_pairs_are_spread_across_partitions(spark, cluster_like):
    hot_key_df = spark.range(3000).selectExpr("0 AS key", "id")
    sizes = get_partition_sizes(generate_self_pairs(hot_key_df, ["key"], "id"))
    assert sum(sizes) == 3000 * 2999 // 2
    assert len(sizes) == 4 and max(sizes) < 0.4 * sum(sizes)
    groups_df = table(
        spark, "tab_group", [(n, f"g{n}", list(map(str, range(600)))) for n in (1, 2)]
    )
    assert compute_tag_cooccurrence(groups_df).count() == 600 * 599


def test_skew_join_spreads_hot_key_and_preserves_all_rows(spark, cluster_like):
    facts_df = spark.range(4000).selectExpr(
        "id", "if(id < 3900, 0, nullif(id, 3999)) AS key"
    )
    lookup_df = spark.range(3950).selectExpr("id AS key", "-id AS name")
    joined_df = skew_join(facts_df, lookup_df, ["key"], spread_by=["id"], how="left")
    assert to_multiset(joined_df) == to_multiset(
        facts_df.join(lookup_df, "key", "left")
    )
    assert max(get_partition_sizes(joined_df)) < 3000


@pytest.mark.parametrize("hot_rows", [0, 2000])
def test_skew_join_shuffles_each_side_once(spark, cluster_like, hot_rows):
    facts_df = spark.range(4000).selectExpr(
        "id", f"int(if(id < {hot_rows}, 7, id)) AS key"
    )
    lookup_df = spark.range(3950).selectExpr(
        "id AS key", "explode(array(id, -id)) AS name"
    )
    joined_df = skew_join(facts_df, lookup_df, ["key"], spread_by=["id"])
    assert len(get_shuffled_columns(joined_df)) == 2
    assert to_multiset(joined_df) == to_multiset(facts_df.join(lookup_df, "key"))


def test_related_url_scores_are_unaffected_by_hot_node_splitting(spark):
    members = {
        0: range(30),
        **{group: [0, group, group + 30] for group in range(1, 20)},
        20: [99],
    }
    groups_by_tab = defaultdict(list)
    for group, tabs in members.items():
        for tab in tabs:
            groups_by_tab[tab].append(group)
    scores = seed_scores = {tab: (tab in members[3]) / 3 for tab in groups_by_tab}
    for _ in range(3):
        contributions = {
            group: sum(scores[tab] / len(groups_by_tab[tab]) for tab in tabs)
            / len(tabs)
            for group, tabs in members.items()
        }
        scores = {
            t: 0.15 * seed_scores[t]
            + 0.85 * sum(map(contributions.get, groups_by_tab[t]))
            for t in seed_scores
        }

    scores_df = graph.score_related_urls(
        make_links(spark, members, g3="Seed"), "seed", 3, edges_per_part=4
    )
    assert dict(rows(scores_df.select("tab_id", "score"))) == pytest.approx(scores)


def test_group_families_ignore_tabs_in_too_many_groups(spark):
    links = make_links(spark, {1: [7], 2: [7, 8], 3: [7, 8], 4: []})
    families_df = graph.find_group_families(links, max_groups_per_tab=2)
    assert sorted(rows(families_df)) == [(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 4, 1)]


def test_title_period_can_span_entire_slices(spark, cluster_like):
    titles = ["a"] * 5 + ["b"] * 290 + ["a"] * 5
    capture_rows = [
        {
            "capture_id": i,
            "position": 0,
            "captured_at": day(i),
            "url": "hot",
            "title": title,
        }
        for i, title in enumerate(titles)
    ]
    assert sorted(
        rows(
            captures.build_title_history(table(spark, "tab_capture", capture_rows * 2))
        )
    ) == [
        ("hot", 1, "a", 5, day(0), day(5)),
        ("hot", 2, "b", 290, day(5), day(295)),
        ("hot", 3, "a", 5, day(295), None),
    ]
