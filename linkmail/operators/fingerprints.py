"""Compute group fingerprints from URLs stored one per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    sort_array,
)

from linkmail.functions.groups import url_hash
from linkmail.operators.ordering import with_rank
from linkmail.workspace import materialize

MAX_COLLECTED_URLS = 10_000


def compute_fingerprints(
    members: DataFrame,
    key: str,
    source: DataFrame,
    max_collected: int = MAX_COLLECTED_URLS,
) -> DataFrame:
    """Return ``(key, member_count, url_hash)`` for rows with a bigint ``key`` and a ``url``.

    Groups of up to ``max_collected`` rows are collected into one array and hashed with a built-in
    function. Oversized groups are never collected whole: their URLs are sorted across the cluster,
    concatenated into chunks and streamed through the digest in order. SHA-256 can't be
    parallelised, so only that last step is serial.

    Oversized groups are detected in ``source``, the table that the members are derived from. It is
    cheaper to count and has at least as many rows for each key.
    """
    members = members.select(key, "url")
    oversized_keys = (
        source.groupBy(key).count().filter(col("count") > max_collected).select(key)
    )
    oversized_keys = materialize(oversized_keys)
    return _hash_collected_urls(
        members.join(oversized_keys, key, "left_anti"), key
    ).union(
        _hash_urls_in_chunks(
            members.join(oversized_keys, key, "left_semi"), key, max_collected
        )
    )


def _hash_collected_urls(members: DataFrame, key: str) -> DataFrame:
    return members.groupBy(key).agg(
        count("*").alias("member_count"),
        url_hash(collect_list("url")).alias("url_hash"),
    )


def _hash_urls_in_chunks(members: DataFrame, key: str, chunk_size: int) -> DataFrame:
    def hash_chunks(batches):
        import hashlib
        from itertools import groupby

        import pyarrow as pa

        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for key_value, key_chunks in groupby(chunks, key=lambda chunk: chunk[key]):
            digest, url_count = hashlib.sha256(), 0
            for chunk in key_chunks:
                digest.update(chunk["text"])
                url_count += chunk["urls"]
            yield pa.record_batch(
                {
                    key: [key_value],
                    "member_count": [url_count],
                    "url_hash": [digest.hexdigest()],
                }
            )

    chunk_bytes = array_join(sort_array(collect_list("url")), "").cast("binary")
    return (
        with_rank(members, [key, "url"], "rank")
        .groupBy(key, floor(col("rank") / chunk_size).alias("chunk"))
        .agg(count("*").alias("urls"), chunk_bytes.alias("text"))
        .repartition(key)
        .sortWithinPartitions(key, "chunk")
        .mapInArrow(hash_chunks, f"{key} bigint, member_count bigint, url_hash string")
    )
