"""Jobs that reopen and list saved links."""

from pyspark.sql import DataFrame, SparkSession

from linkmail.operators import retrieval, search, tags
from linkmail.plans import adhoc_sql, reports
from linkmail.queries.common import VIDEO_SITE, stringify_arrays
from linkmail.sources.tables import read_links, read_table
from linkmail.workspace import new_scratch_path

COLLECTION = "Work"
TAGS = ("work", "todo")
ARCHIVE_TERM = "Café"
VIDEO_PATTERN = f"%{VIDEO_SITE}%"

TAG_REPORT = """
    WITH tagged AS (
        SELECT member.tab_id, count(*) AS groups
        FROM tab_group_tab AS member
        JOIN tab_group_with_combined_tags AS combined ON combined.id = member.group_id
        WHERE array_contains(combined.tags, :tag)
        GROUP BY member.tab_id
    )
    SELECT tab.url, tab.title,
           CAST(size(pooled.tags) AS BIGINT) AS tag_count,
           coalesce(tagged.groups, 0) AS tagged_groups
    FROM tab
    JOIN combined_tags_per_url AS pooled ON pooled.id = tab.id
    LEFT JOIN tagged ON tagged.tab_id = tab.id
    WHERE tab.updated_at >= CAST(:since AS TIMESTAMP_NTZ)
"""
TAG_REPORT_PARAMETERS = {"tag": "it's done", "since": "2023-07-01 00:00:00"}


def latest_group_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links in the latest version of ``COLLECTION``, by position."""
    return retrieval.get_links_to_open(read_links(spark, data_dir), COLLECTION)


def merged_group_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links in all versions of ``COLLECTION`` by position, without deduplicating."""
    return retrieval.get_links_to_open(
        read_links(spark, data_dir), COLLECTION, merge=True
    )


def urls_with_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose tags, combined across their groups, include all of ``TAGS``."""
    return tags.find_urls_with_all_tags(read_links(spark, data_dir), TAGS)


def open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the whole ``open_request`` table in one job, returning a row per request and link.

    ``mode`` shows how a request was resolved: by ``tags``, from ``merged`` versions, or from the
    ``latest`` version. Unmatched requests are written to a separate table.
    """
    requests = read_table(spark, data_dir, "open_request")
    output_dir = new_scratch_path(spark, "requests")
    return reports.serve_open_requests(
        read_links(spark, data_dir), requests, output_dir
    )


def open_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's opened and blocked link counts, and the reason if none opened.

    The allowed links are written to a separate directory.
    """
    requests = read_table(spark, data_dir, "open_request")
    rules = read_table(spark, data_dir, "url_rule")
    links = read_links(spark, data_dir)
    return reports.serve_allowed_links(
        links, requests, rules, new_scratch_path(spark, "requests")
    )


def group_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct group names (case-sensitive) for display in a picker."""
    return retrieval.get_group_names(read_table(spark, data_dir, "tab_group"))


def groups_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved versions of ``COLLECTION``, matching the name case-insensitively."""
    groups = retrieval.find_groups_by_name(
        read_table(spark, data_dir, "tab_group"), COLLECTION
    )
    return groups.select("id", "name", "saved_at")


def tabs_with_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the link tables for browsing, with one row per membership and one per ungrouped tab."""
    listing = retrieval.join_tabs_with_groups(read_links(spark, data_dir))
    return stringify_arrays(
        listing.select(
            "tab_id", "group_id", "title", "url", "favicon_url", "group_name", "tags"
        )
    )


def urls_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video tabs, whose URLs match the ``LIKE`` pattern ``VIDEO_PATTERN``."""
    videos = retrieval.filter_urls_like(
        read_table(spark, data_dir, "tab"), VIDEO_PATTERN
    )
    return videos.select("url", "id", "title")


def recent_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tabs by ``updated_at``, breaking ties by URL."""
    return retrieval.recent_tabs(read_table(spark, data_dir, "tab"), count=10)


def random_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three video tabs using a fixed seed."""
    videos = retrieval.filter_urls_like(
        read_table(spark, data_dir, "tab"), VIDEO_PATTERN
    )
    return retrieval.sample_tabs(videos.select("url", "title"), count=3, seed=7)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized ad hoc query that counts the tags of links updated since a cutoff."""
    links = read_links(spark, data_dir)
    email = read_table(spark, data_dir, "email")
    return adhoc_sql.run_sql(links, email, TAG_REPORT, TAG_REPORT_PARAMETERS)


def archive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search tabs, groups and mail for ``ARCHIVE_TERM``.

    Hits share one schema (source table, id, heading, UTC timestamp) so they can be listed together.
    """
    links = read_links(spark, data_dir)
    email = read_table(spark, data_dir, "email")
    return search.search_archive(links, email, ARCHIVE_TERM)
