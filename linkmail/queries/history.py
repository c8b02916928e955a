"""Jobs over collection version history and the relationships between groups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linkmail.operators import graph, similarity, versions
from linkmail.sources.tables import read_links, read_table

AS_OF_TIMESTAMP = datetime(2024, 7, 1)
SEED_COLLECTION = "work"


def latest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest group and the version count for each collection."""
    return versions.latest_versions(read_table(spark, data_dir, "tab_group"))


def groups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links in each collection's latest version as of ``AS_OF_TIMESTAMP``."""
    return versions.links_as_of(read_links(spark, data_dir), AS_OF_TIMESTAMP).drop(
        "title"
    )


def group_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's version number and its membership changes since the previous version."""
    return versions.version_diffs(read_links(spark, data_dir))


def tab_retention_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight a merged collection's links, decaying with each version since a link was dropped."""
    return versions.retention_weights(read_links(spark, data_dir))


def stale_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tabs that are in no collection's latest version, as candidates for deletion."""
    return versions.stale_tabs(read_links(spark, data_dir))


def group_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of groups that share links, to detect renamed collections.

    Each group is labelled with the lowest group id in its component and the component's size.
    """
    return graph.find_group_families(read_links(spark, data_dir))


def related_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grouped tabs by personalized PageRank from ``SEED_COLLECTION`` over memberships."""
    return graph.score_related_urls(read_links(spark, data_dir), SEED_COLLECTION)


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate groups: pairs whose members have a Jaccard similarity of at least 0.8."""
    return similarity.find_similar_groups(read_links(spark, data_dir))
