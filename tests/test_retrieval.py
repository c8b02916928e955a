from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from linkmail.operators import retrieval
from linkmail.plans import adhoc_sql, reports
from linkmail.queries import lookups, mailbox
from tests.support import run_duckdb, fingerprint, make_links, rows, table


@pytest.fixture
def links(spark):
    members = {1: [1, 2], 2: [1, 3], 3: [2], 4: [4], 5: []}
    return make_links(
        spark, members, g1="Work", g2="work", g3="x y", g4="gone", g5="gone"
    )


def urls(df: DataFrame) -> list[str]:
    return [url for (url,) in rows(df.select("url"))]


def test_get_links_to_open_by_name_merged_versions_and_tags(links):
    assert urls(retrieval.get_links_to_open(links, "WORK")) == ["u1", "u3"]
    assert urls(retrieval.get_links_to_open(links, "WORK", [], merge=True)) == [
        "u1",
        "u1",
        "u2",
        "u3",
    ]
    assert urls(
        retrieval.get_links_to_open(links, "gone", ["Work", "y", "y"], merge=True)
    ) == ["u2"]


@pytest.mark.parametrize(
    "request_fields",
    [{}, {"name": "work "}, {"name": "gone"}, {"tags": ["X"]}, {"tags": ["x", None]}],
)
def test_get_links_to_open_returns_empty_when_no_links_match(links, request_fields):
    assert urls(retrieval.get_links_to_open(links, **request_fields)) == []


def test_unanswered_requests_are_reported(spark, links, tmp_path):
    requests_df = table(
        spark, "open_request", [(1, "work"), (2, "gone"), (3, None, ["none"])]
    )
    reports.serve_open_requests(links, requests_df, str(tmp_path))
    unanswered_df = spark.read.parquet(str(tmp_path / "unanswered.parquet"))
    assert sorted(rows(unanswered_df.select("request_id"))) == [(2,), (3,)]


def test_results_are_sorted_with_nulls_last(spark, awkward_dir, cluster_like):
    def nulls_last_key(row):
        return [(value is None, value) for value in row]

    for result_df in (
        lookups.latest_group_urls(spark, awkward_dir).select("position"),
        lookups.merged_group_urls(spark, awkward_dir).select("position", "group_id"),
        mailbox.mail_search(spark, awkward_dir).select("sender_domain"),
    ):
        actual = rows(result_df)
        assert actual == sorted(actual, key=nulls_last_key)


def test_random_urls_samples_three_distinct_candidates(spark, sample_dir, empty_dir):
    videos_sql = "SELECT url, title FROM tab WHERE contains(url, 'tube.example/watch')"
    sampled_rows = set(rows(lookups.random_urls(spark, sample_dir)))
    assert len(sampled_rows) == 3
    assert sampled_rows <= set(rows(run_duckdb(sample_dir, videos_sql)))
    assert lookups.random_urls(spark, empty_dir).isEmpty()


def test_sample_tabs_is_deterministic_and_uniform(spark):
    tabs_df = table(spark, "url string", [(f"u{i}",) for i in range(6)])
    sampled_urls = urls(retrieval.sample_tabs(tabs_df, 3, seed=7))
    assert (
        urls(retrieval.sample_tabs(tabs_df.repartition(4), 3, seed=7)) == sampled_urls
    )
    samples_df = reduce(
        DataFrame.union, (retrieval.sample_tabs(tabs_df, 3, seed) for seed in range(60))
    )
    counts = Counter(urls(samples_df))
    assert len(counts) == 6
    assert all(18 <= count <= 42 for count in counts.values())


def test_run_sql_exposes_tables_views_and_hash_function(spark, links):
    def run_query(statement, parameters=()):
        return rows(
            adhoc_sql.run_sql(links, table(spark, "email", []), statement, parameters)
        )

    assert len(run_query("SELECT url FROM tab ORDER BY updated_at DESC LIMIT 10")) == 4
    assert (
        len(
            run_query(
                "SELECT url FROM tab WHERE url LIKE '%u%' ORDER BY random() LIMIT 3"
            )
        )
        == 3
    )
    combined_tags = run_query(
        "SELECT tags FROM combined_tags_per_url WHERE id = ?", [2]
    )
    assert combined_tags == [(["Work", "x", "y"],)]
    assert run_query("SELECT calculate_group_hash(array('b', 'a'))") == [
        (fingerprint("ab"),)
    ]
    assert run_query("SELECT count(*) FROM email") == [(0,)]
    # A synthetic SQL injection attempt, which must be bound as a literal.
    assert (
        run_query("SELECT id FROM tab_group WHERE name = :name", {"name": "' OR ''='"})
        == []
    )
