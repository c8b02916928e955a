"""Approximate aggregations using fixed-size sketches, where exact results need a large shuffle.

Each scan task builds one sketch per key. Sketches are merged in two stages, first within buckets of
tasks (the ``lane`` column), so that no single task receives a sketch from every other task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    lower,
    octet_length,
    spark_partition_id,
    trunc,
    xxhash64,
)

from linkmail.functions.times import utc_date
from linkmail.links import Links
from linkmail.operators.tags import tagged_groups
from linkmail.workspace import get_shuffle_partitions

# HyperLogLog sketches of 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14
# KLL sketches of this size have a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 4_000


def estimate_urls_per_tag(links: Links) -> DataFrame:
    """Estimate the number of distinct links for each tag.

    Each group is sketched once and the sketches are merged per tag, which avoids exploding
    memberships by tag.
    """
    return (
        links.bridge()
        .join(links.tabs(), "tab_id", "left_semi")
        .groupBy("group_id")
        .agg(hll_sketch_agg("tab_id", SKETCH_BITS).alias("tabs"))
        .join(tagged_groups(links.tab_group), "group_id")
        .groupBy("tag")
        .agg(hll_sketch_estimate(hll_union_agg("tabs")).alias("url_estimate"))
    )


def find_hot_urls(df: DataFrame, min_share: float) -> DataFrame:
    """Return the URLs that account for at least ``min_share`` of the rows, with their row counts.

    A frequent-items sketch selects candidates with no false negatives. A second scan counts only
    those candidates, so the long tail of rare URLs is never shuffled.
    """
    if not 2e-4 <= min_share <= 1:
        raise ValueError("min_share must be from 0.0002 to 1.")
    # Compare in integer parts per million so that a URL exactly at the threshold is included.
    scaled_threshold = df.agg(count("*")).scalar().cast("decimal(20)") * math.floor(
        min_share * 1e6
    )
    # Sketches of this size undercount by less than three quarters of the threshold, and at most
    # ``max_items_tracked`` URLs can reach the remaining quarter.
    max_items_tracked = math.ceil(8 / min_share)
    candidates = broadcast(
        df.groupBy(_scan_task_key(df))
        .agg(
            expr(f"approx_top_k(url, {max_items_tracked}, {max_items_tracked})").alias(
                "frequent"
            )
        )
        .select(inline("frequent").alias("url", "estimate"))
        .groupBy("url")
        .agg(F.sum("estimate").alias("estimate"))
        .filter(col("estimate").cast("decimal(20)") * 4_000_000 >= scaled_threshold)
    )
    return (
        df.join(candidates, "url", "left_semi")
        .groupBy("url")
        .agg(count("*").alias("row_estimate"))
        .filter(col("row_estimate").cast("decimal(20)") * 1_000_000 >= scaled_threshold)
    )


def estimate_body_size_quantiles(email: DataFrame) -> DataFrame:
    """Count messages with a body per label and estimate their p50, p90 and p99 size in bytes."""
    quantiles = kll_sketch_get_quantile_bigint("sizes", lit([0.5, 0.9, 0.99]))
    return (
        email.filter("body IS NOT NULL")
        .select(octet_length("body").cast("bigint").alias("size"), "labels")
        .select("size", explode(array_distinct("labels")).alias("label"))
        .filter("label IS NOT NULL")
        .groupBy("label", _scan_task_key(email))
        .agg(kll_sketch_agg_bigint("size", QUANTILE_SKETCH_SIZE).alias("sizes"))
        .groupBy("label")
        .agg(kll_merge_agg_bigint("sizes", QUANTILE_SKETCH_SIZE).alias("sizes"))
        .select(
            "label",
            kll_sketch_get_n_bigint("sizes").alias("messages"),
            quantiles[0].alias("p50_bytes"),
            quantiles[1].alias("p90_bytes"),
            quantiles[2].alias("p99_bytes"),
        )
    )


def build_monthly_sender_sketches(email: DataFrame) -> DataFrame:
    """Count messages with a sender per UTC month and build a mergeable sketch of the senders."""
    # Hash first, because the sketch ignores empty strings.
    sender_sketch = hll_sketch_agg(xxhash64(lower("sender")), SKETCH_BITS)
    return (
        email.filter("sender IS NOT NULL AND date IS NOT NULL")
        .groupBy(trunc(utc_date("date"), "month").alias("month"), _scan_task_key(email))
        .agg(count("*").alias("messages"), sender_sketch.alias("senders"))
        .groupBy("month")
        .agg(
            F.sum("messages").alias("messages"),
            hll_union_agg("senders").alias("senders"),
        )
    )


def estimate_sender_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up message counts and distinct sender estimates by month, by year and for ``all``."""
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    periods = array(month, year, lit("all"))
    return (
        monthly_sketches.select(explode(periods).alias("period"), "messages", "senders")
        .groupBy("period")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("sender_estimate"),
        )
    )


def _scan_task_key(df: DataFrame) -> Column:
    """Return a grouping key that is constant within each scan task."""
    return (spark_partition_id() % get_shuffle_partitions(df.sparkSession)).alias(
        "lane"
    )
