"""Tag and site queries over the saved links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from linkmail.operators import sites, tags
from linkmail.queries.common import VIDEO_SITE, stringify_arrays
from linkmail.sources.tables import read_links, read_table


def _with_tag_count(df: DataFrame) -> DataFrame:
    return stringify_arrays(df.withColumn("tag_count", size("tags").cast("bigint")))


def group_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's searchable tags: its explicit tags plus the words in its name."""
    return _with_tag_count(
        tags.get_group_tags(read_table(spark, data_dir, "tab_group"))
    )


def url_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grouped tab with the union of its groups' tags, including old group versions."""
    return _with_tag_count(tags.get_url_tags(read_links(spark, data_dir)))


def all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tags and group-name words offered as tag search options."""
    return tags.get_distinct_tags(read_table(spark, data_dir, "tab_group"))


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group count, URL count, last save time and most frequent URL for each tag."""
    return tags.compute_tag_usage(read_links(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur in at least two groups, for refining a tag search.

    ``confidence`` is the probability of ``other_tag`` given ``tag``, and ``lift`` is that value
    divided by the probability of ``other_tag`` across all groups.
    """
    return tags.compute_tag_cooccurrence(read_table(spark, data_dir, "tab_group"))


def domain_auto_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ``tag_host`` rules on host or parent domain and return one row per tab and tag."""
    tab = read_table(spark, data_dir, "tab")
    rules = read_table(spark, data_dir, "url_rule")
    return sites.derive_host_tags(tab, rules)


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tab count, ungrouped tab count, collection count and time range for each host."""
    return sites.summarize_hosts(read_links(spark, data_dir))


def video_url_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate video tabs saved at different playback offsets, keeping the latest per video."""
    return sites.merge_video_urls(read_links(spark, data_dir), VIDEO_SITE)
