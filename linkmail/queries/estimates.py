"""Approximate aggregations based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from linkmail.operators import sketches
from linkmail.plans import reports
from linkmail.sources.tables import read_links, read_table
from linkmail.workspace import new_scratch_path

HOT_URL_MIN_SHARE = 0.002


def approx_urls_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tabs per tag, to warn before opening too many."""
    return sketches.estimate_urls_per_tag(read_links(spark, data_dir))


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: URLs that appear in at least ``HOT_URL_MIN_SHARE`` of captured rows."""
    return sketches.find_hot_urls(
        read_table(spark, data_dir, "tab_capture"), HOT_URL_MIN_SHARE
    )


def approx_sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender counts per month, per year and overall from stored sketches."""
    return reports.count_senders(
        read_table(spark, data_dir, "email"), new_scratch_path(spark, "senders")
    )


def approx_mail_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the body size in bytes for each label."""
    return sketches.estimate_body_size_quantiles(read_table(spark, data_dir, "email"))
