"""Tests that compare approximate queries with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from linkmail.operators import sketches
from linkmail.queries import estimates
from linkmail.queries.common_sql import UTC_DATE
from linkmail.queries.tagging_sql import TAG_USAGE
from tests.support import run_duckdb, rows


@pytest.fixture(params=["large", "awkward_dir", "empty_dir"])
def data_dir(request, data_root) -> str:
    if request.param == "large":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(request.param)


def test_urls_per_tag(spark, data_dir):
    exact_sql = f"SELECT tag, url_count FROM ({TAG_USAGE}) WHERE url_count > 0"
    exact = dict(rows(run_duckdb(data_dir, exact_sql)))
    estimated = dict(rows(estimates.approx_urls_per_tag(spark, data_dir)))
    assert estimated == pytest.approx(exact, rel=0.03)


def test_hot_urls(spark, data_dir):
    exact_sql = """SELECT url, count(*) FROM tab_capture GROUP BY url
               HAVING 500 * count(*) >= (SELECT count(*) FROM tab_capture)"""
    hot_urls_df = estimates.approx_hot_urls(spark, data_dir)
    assert sorted(rows(hot_urls_df)) == sorted(rows(run_duckdb(data_dir, exact_sql)))


def test_finds_hot_url_at_exact_threshold_among_rare_urls(spark):
    urls_df = spark.range(100_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id < 200 THEN 'short' ELSE string(id) END AS url"
    )
    assert rows(sketches.find_hot_urls(urls_df, 0.002)) == [("spread", 200)]


def test_sender_counts(spark, data_dir):
    exact_sql = f"""
        SELECT period, count(*), count(DISTINCT lower(sender))
        FROM (SELECT sender, unnest([strftime({UTC_DATE}, '%Y-%m'), strftime({UTC_DATE}, '%Y'),
                                     'all']) AS period
              FROM email WHERE sender IS NOT NULL AND date IS NOT NULL)
        GROUP BY period ORDER BY period"""
    assert sorted(rows(estimates.approx_sender_counts(spark, data_dir))) == [
        (period, message_count, pytest.approx(sender_count, rel=0.03))
        for period, message_count, sender_count in rows(run_duckdb(data_dir, exact_sql))
    ]


def test_mail_sizes(spark, data_dir):
    exact_sql = """SELECT label, list(size ORDER BY size)
                 FROM (SELECT unnest(list_distinct(labels)) AS label, strlen(body) AS size
                       FROM email WHERE body IS NOT NULL)
                 GROUP BY label"""
    exact = dict(rows(run_duckdb(data_dir, exact_sql)))
    estimated = rows(estimates.approx_mail_sizes(spark, data_dir))
    assert sorted(row[0] for row in estimated) == sorted(exact)
    for label, message_count, *quantiles in estimated:
        sizes = exact[label]
        assert message_count == len(sizes)
        assert quantiles == sorted(quantiles)
        for probability, size in zip([0.5, 0.9, 0.99], quantiles):
            assert size in sizes
            assert (
                bisect_right(sizes, size) >= (probability - 0.002) * message_count - 1
            )
            assert bisect_left(sizes, size) <= (probability + 0.002) * message_count + 1
