"""Test the models against naive baselines on held-out rows, and on edge-case and empty archives."""

from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from linkmail import Links
from linkmail.models import tab_drops, topics
from linkmail.models.mail_categories import CategoryModel
from linkmail.models.recommendations import recommend_tabs
from linkmail.models.tag_suggestions import TagModel
from linkmail.queries import learning
from linkmail.queries.common_sql import MEMBERS_CTE
from tests.support import run_duckdb, make_links, rows, table

parametrize_archives = pytest.mark.parametrize(
    "archive", ["sample_dir", "awkward_dir", "empty_dir"]
)


def collect_ranked_lists(df, key_col: str, item_col: str) -> dict[int, list]:
    items_by_key = defaultdict(list)
    for key, rank, item in sorted(rows(df.select(key_col, "place", item_col))):
        assert rank == len(items_by_key[key]) + 1
        assert item not in items_by_key[key]
        items_by_key[key].append(item)
    return dict(items_by_key)


@parametrize_archives
def test_mail_categories(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    labels_sql = "SELECT id, list_min([l FOR l IN labels IF starts_with(l, 'CATEGORY_')]) FROM email"
    true_labels = dict(rows(run_duckdb(data_dir, labels_sql)))
    train_counts = Counter(
        label for email_id, label in true_labels.items() if label and email_id % 5
    )

    predictions = rows(learning.mail_category_model(spark, data_dir))
    unseen_rows = [
        (email_id, label)
        for email_id, label in true_labels.items()
        if not (label and email_id % 5)
    ]
    assert sorted(row[:2] for row in predictions) == sorted(unseen_rows)
    assert {row[2] for row in predictions} <= (set(train_counts) or {None})
    if archive == "sample_dir":
        [(majority_class, _)] = train_counts.most_common(1)
        gains = [
            (predicted == label) - (majority_class == label)
            for _, label, predicted in predictions
            if label
        ]
        assert np.mean(gains) > 0.4


@pytest.mark.parametrize("second", ["CATEGORY_A", "CATEGORY_B"])
def test_saved_category_model_scores_new_mail(spark, tmp_path, second):
    train_rows = [{"body": "sale", "labels": ["CATEGORY_A"]}] * 9 + [
        {"body": "hi", "labels": [second]}
    ]
    CategoryModel.fit(table(spark, "email", train_rows), str(tmp_path / "model"))
    model = CategoryModel.load(spark, str(tmp_path / "model"))
    subjects = enumerate(["SALE", "Hi", "?"])
    test_df = table(
        spark, "email", [{"id": i, "subject": subject} for i, subject in subjects]
    )
    predictions_df = model.predict(test_df).orderBy("id").select("predicted_category")
    assert rows(predictions_df) == [("CATEGORY_A",), (second,), ("CATEGORY_A",)]


def test_category_model_supports_hundreds_of_classes(spark, tmp_path, cluster_like):
    train_rows = [
        {"id": n, "body": f"about topic{n}", "labels": [f"CATEGORY_{n}"]}
        for n in range(300)
    ]
    email_df = table(spark, "email", train_rows)
    predictions_df = CategoryModel.fit(email_df, str(tmp_path / "model")).predict(
        email_df
    )
    assert dict(rows(predictions_df.select("id", "predicted_category"))) == {
        n: f"CATEGORY_{n}" for n in range(300)
    }


@parametrize_archives
def test_tag_suggestions(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    true_tags = {
        tab: set() for (tab,) in rows(run_duckdb(data_dir, "SELECT id FROM tab"))
    }
    tags_sql = f"""WITH {MEMBERS_CTE} SELECT tab_id, unnest(list_distinct(tags))
                  FROM members JOIN tab_group g ON g.id = group_id"""
    for tab, tag in rows(run_duckdb(data_dir, tags_sql)):
        true_tags[tab].add(tag)
    unseen_tabs = {tab for tab, tags in true_tags.items() if not (tags and tab % 5)}
    train_counts = Counter(
        tag for tab in true_tags.keys() - unseen_tabs for tag in true_tags[tab]
    )

    suggestions = collect_ranked_lists(
        learning.tag_suggestions(spark, data_dir), "tab_id", "tag"
    )
    assert suggestions.keys() == unseen_tabs
    assert all(
        len(tags) == 3 and set(tags) <= train_counts.keys()
        for tags in suggestions.values()
    )
    if archive == "sample_dir":
        baseline_tags = {tag for tag, _ in train_counts.most_common(3)}
        gain = sum(
            len(true_tags[t] & set(suggestions[t])) - len(true_tags[t] & baseline_tags)
            for t in unseen_tabs
        )
        assert gain / sum(len(true_tags[tab]) for tab in unseen_tabs) > 0.08


def test_saved_tag_model_scores_new_links(spark, tmp_path):
    tags = ["bread"] * 10 + ["ferry"] * 20
    schema = "tab_id bigint, title string, url string"
    train_df = table(spark, schema, [(tab, tag, "") for tab, tag in enumerate(tags)])
    TagModel.fit(
        train_df,
        table(spark, "tab_id bigint, tag string", enumerate(tags)),
        str(tmp_path),
    )
    test_df = table(spark, schema, [(100, "Bread", "about:blank"), (101, "", "")])
    suggestions_df = TagModel.load(spark, str(tmp_path)).suggest(test_df)
    assert collect_ranked_lists(suggestions_df, "tab_id", "tag") == {
        100: ["bread", "ferry"],
        101: ["ferry", "bread"],
    }


def test_tag_model_suggests_tag_shared_by_all_links(spark, tmp_path):
    tabs_df = make_links(spark, {1: range(4)}).tabs("title", "url")
    model = TagModel.fit(
        tabs_df, tabs_df.selectExpr("tab_id", "'all' AS tag"), str(tmp_path)
    )
    assert rows(model.suggest(tabs_df.filter("tab_id = 0"))) == [(0, 1, "all")]


@parametrize_archives
def test_recommendations(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    members = rows(
        run_duckdb(
            data_dir, f"WITH {MEMBERS_CTE} SELECT id, group_id, tab_id FROM members"
        )
    )
    train_tabs = defaultdict(set)
    tab_counts = Counter(tab for row_id, _, tab in members if row_id % 10)
    for row_id, group, tab in members:
        if row_id % 10:
            train_tabs[group].add(tab)

    result_df = learning.group_url_recommendations(spark, data_dir)
    recommendations = collect_ranked_lists(result_df, "group_id", "tab_id")
    assert recommendations.keys() == train_tabs.keys()
    for group, tabs in recommendations.items():
        assert len(tabs) == 5
        assert all(tab in tab_counts and tab not in train_tabs[group] for tab in tabs)
    if archive == "sample_dir":
        popular_tabs = sorted(tab_counts, key=lambda tab: (-tab_counts[tab], tab))
        holdout = [
            (group, tab)
            for row_id, group, tab in members
            if row_id % 10 == 0 and group in train_tabs
        ]
        baseline_hits = sum(
            tab in [t for t in popular_tabs if t not in train_tabs[g]][:5]
            for g, tab in holdout
        )
        assert (
            sum(tab in recommendations[group] for group, tab in holdout)
            > 3 * baseline_hits
        )


def test_group_gets_fewer_recommendations_only_when_candidates_run_out(spark):
    links = make_links(spark, {1: range(9), 2: range(7), 3: [8]})
    result_df = recommend_tabs(links.memberships("position"))
    recommendations = collect_ranked_lists(result_df, "group_id", "tab_id")
    assert {group: len(tabs) for group, tabs in recommendations.items()} == {2: 2, 3: 5}


@parametrize_archives
def test_tab_drops(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    unseen_sql = f"""WITH {MEMBERS_CTE}, successors AS (
        SELECT id AS group_id, lead(id) OVER (
            PARTITION BY lower(name) ORDER BY saved_at NULLS FIRST, id) AS successor
        FROM tab_group)
    SELECT group_id, tab_id, CASE WHEN successor IS NOT NULL THEN NOT EXISTS (
        SELECT 1 FROM members n WHERE n.group_id = successor AND n.tab_id = m.tab_id) END
    FROM members m JOIN successors USING (group_id) WHERE successor IS NULL OR group_id % 5 = 0"""

    predictions = sorted(rows(learning.tab_drop_model(spark, data_dir)))
    assert [row[:3] for row in predictions] == sorted(
        rows(run_duckdb(data_dir, unseen_sql))
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    if archive == "sample_dir":
        dropped_scores, retained_scores = (
            [row[3] for row in predictions if row[2] is label]
            for label in (True, False)
        )
        assert np.greater.outer(dropped_scores, retained_scores).mean() > 0.7


def test_later_versions_do_not_leak_into_features(spark):
    def collect_features(members):
        links = make_links(spark, members, g1="w", g2="w", g3="w")
        features_df = tab_drops.build_membership_features(links)
        return sorted(rows(features_df.filter("group_id < 3").drop("dropped")))

    assert collect_features({1: [1, 2], 2: [2, 3]}) == collect_features(
        {1: [1, 2], 2: [2, 3], 3: [1, 3, 4]}
    )


def test_drop_model_fits_without_positive_labels(spark, tmp_path):
    features_df = tab_drops.build_membership_features(
        make_links(spark, {1: [1], 2: [1]}, g1="w", g2="w")
    )
    predictions_df = tab_drops.predict(
        tab_drops.fit(features_df, str(tmp_path / "model")), features_df
    )
    assert rows(predictions_df.select("drop_probability")) == [(0.0,), (0.0,)]


@parametrize_archives
def test_each_ungrouped_link_is_assigned_to_one_named_cluster(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    ungrouped_sql = (
        f"WITH {MEMBERS_CTE} SELECT id FROM tab EXCEPT SELECT tab_id FROM members"
    )
    result_df = learning.tab_topic_clusters(spark, data_dir)
    assignments = rows(
        result_df.select("tab_id", "cluster_id", "cluster_name", "cluster_size")
    )
    assert sorted(row[:1] for row in assignments) == sorted(
        rows(run_duckdb(data_dir, ungrouped_sql))
    )
    for (_, name, size), count in Counter(row[1:] for row in assignments).items():
        assert name and size == count


@pytest.mark.parametrize(
    ("titles", "clusters"), [(["same"], 1), (["bread", "ferry"], 2)]
)
def test_clustering_handles_few_distinct_titles(spark, titles, clusters):
    tabs = [(tab, titles[tab % len(titles)], "") for tab in range(30)]
    links = replace(make_links(spark, {}), tab=table(spark, "tab", tabs))
    assignments = rows(
        topics.propose_collections(links, max_topics=32).select("title", "cluster_id")
    )
    assert len(assignments) == 30
    assert (
        len(set(assignments))
        == len({cluster for _, cluster in assignments})
        == clusters
    )


def test_large_vocabulary_leaves_no_link_unclustered(spark):
    tabs_df = spark.range(66_000).selectExpr(
        "id", "concat('word', id div 3) AS title", "'' AS url"
    )
    clusters_df = topics.propose_collections(
        replace(make_links(spark, {}), tab=tabs_df), max_topics=4
    )
    assert (
        clusters_df.filter(clusters_df.cluster_id != topics.UNSORTED_ID).count()
        == 66_000
    )


def test_clustering_recovers_synthetic_topics(spark):
    rng = Random(5)
    true_topics = ["bread", "ferry", "orbit", "tulip"]

    def make_title(tab: int) -> str:
        topic_words = [f"{true_topics[tab % 4]}{n}" for n in rng.sample(range(20), 2)]
        return " ".join([*topic_words, rng.choice(["the", "best", "new"])])

    tabs = [
        (tab, make_title(tab), f"https://site.example/{tab}") for tab in range(1400)
    ]
    members = [(tab, tab, tab % 200) for tab in range(1200)]
    links = Links(
        table(spark, "tab", [*tabs, (1400, "", "")]),
        table(spark, "tab_group", [(group, f"g{group}") for group in range(200)]),
        table(spark, "tab_group_tab", members),
    )
    clusters_df = topics.propose_collections(links, max_topics=12)
    cluster_names = dict(rows(clusters_df.select("tab_id", "cluster_name")))
    assert cluster_names.pop(1400) == topics.UNSORTED_NAME
    assert len(cluster_names) == 200
    assert len(set(cluster_names.values())) == 4
    assert all(
        name.count(true_topics[tab % 4]) == 3 for tab, name in cluster_names.items()
    )
