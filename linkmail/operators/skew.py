"""Salted joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from linkmail.functions.binding import unique_column_name
from linkmail.workspace import can_broadcast, get_shuffle_partitions

# Number of hash buckets per task used to count rows by join key when detecting skew.
BUCKETS_PER_TASK = 64
# A bucket is split if it holds more than 1 / SPLITS_PER_TASK of the average rows per task.
SPLITS_PER_TASK = 4


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Unless ``lookup`` is small enough to broadcast, an eager pass over the keys of ``df`` detects
    hot keys. Their rows are salted with a hash of ``spread_by``, and the matching lookup rows are
    replicated for each salt. Each side is shuffled once. ``how`` must be an inner or left join.
    """
    if can_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    bucket = _key_bucket(df, lookup, keys)
    hot_buckets = _find_hot_buckets(df, bucket)
    if not hot_buckets:
        return df.join(lookup, list(keys), how)
    map_entries = ", ".join(
        f"{bucket_id}, {count}" for bucket_id, count in hot_buckets.items()
    )
    num_splits = coalesce(try_element_at(expr(f"map({map_entries})"), bucket), lit(1))
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(salt_col, pmod(xxhash64(*spread_by), num_splits).cast("int"))
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), num_splits - 1)))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def _key_bucket(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Return the join key's hash bucket. Hashes depend on type, so keys use their common type."""
    common_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(
        *(col(key).cast(field.dataType) for key, field in zip(keys, common_schema))
    )
    return pmod(
        key_hash, lit(BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession))
    ).cast("int")


def _find_hot_buckets(df: DataFrame, bucket: Column) -> dict[int, int]:
    """Map each hot bucket to its split count. The shuffle partition count bounds the map's size."""
    total_splits = SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    counts = df.select(bucket.alias("slot")).rollup("slot").count()
    bucket_sizes = dict(counts.orderBy(desc("count")).limit(total_splits + 1).collect())
    split_size = ceil(bucket_sizes.pop(None, 0) / total_splits)
    return {
        bucket_id: ceil(size / split_size)
        for bucket_id, size in bucket_sizes.items()
        if size > split_size
    }


def spread(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition ``df`` across all shuffle partitions ahead of a step with high fan-out.

    Adaptive query execution sizes tasks by their input and would otherwise coalesce it into one.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_cols)
