"""Count tokens once per distinct text and cache the results.

The cache is a Parquet directory of ``(digest, n_tokens)``, partitioned by the tokenizer's version
digest. It is append-only. Concurrent jobs may append duplicate entries, which is harmless.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
    when,
    xxhash64,
)

from linkmail.llm.tables import select_id_and_text
from linkmail.llm.tasks import map_batches
from linkmail.llm.tokenizer import Tokenizer
from linkmail.operators.skew import skew_join
from linkmail.sources.files import Location
from linkmail.sources.tables import empty_table
from linkmail.workspace import materialize

CACHE_SCHEMA = "digest binary, n_tokens bigint, tokenizer string"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` per row, updating the cache.

    Texts are counted in full, without added special tokens. Null text is treated as empty. Rows
    with null or duplicate ids and duplicate rows are all preserved, other columns are ignored, and
    empty input returns no rows. For each uncached digest, only one document is fetched and encoded,
    however many duplicates it has.
    """
    spark = docs.sparkSession
    version = tokenizer.version
    # This hash is the join key for fetching texts; it avoids skew when many rows share an id or text.
    texts = select_id_and_text(docs).withColumn("holder", xxhash64("doc_id", "text"))
    digest = content_digest(col("text"), tokenizer)
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    doc_digests = materialize(
        texts.select("doc_id", n_bytes, "holder", digest.alias("digest"))
    )

    distinct_digests = doc_digests.groupBy("digest").agg(
        F.min("holder").alias("holder")
    )
    distinct_digests = materialize(
        distinct_digests.join(read_cache(spark, cache_path, version), "digest", "left")
    )
    cache_misses = materialize(
        distinct_digests.filter(col("n_tokens").isNull()).select("digest", "holder")
    )
    uncached_texts = texts.join(cache_misses, "holder").select(
        "digest", when(digest == col("digest"), col("text")).alias("text")
    )
    new_counts = materialize(_compute_token_counts(uncached_texts, tokenizer))
    new_entries = new_counts.withColumn("tokenizer", lit(version))
    new_entries.write.partitionBy("tokenizer").parquet(cache_path, mode="append")

    cache_hits = distinct_digests.filter(col("n_tokens").isNotNull()).select(
        "digest", "n_tokens"
    )
    counts = cache_hits.withColumn("was_cached", lit(True)).unionByName(
        new_counts.withColumn("was_cached", lit(False))
    )
    return skew_join(doc_digests, counts, ["digest"], spread_by=["holder"]).drop(
        "digest", "holder"
    )


def content_digest(text: Column, tokenizer: Tokenizer) -> Column:
    """Return the SHA-256 of ``text`` after normalisation that preserves its token count.

    If the tokenizer drops whitespace, texts that differ only in spacing have the same digest.
    """
    if tokenizer.ignores_spacing:
        text = trim(regexp_replace(text, r"\s{2,}+|[\x09-\x0D]", " "))
    return unhex(sha2(text, 256))


def read_cache(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """Read the deduplicated ``(digest, n_tokens)`` cache entries for a tokenizer version."""
    cache_dir = Location(spark, cache_path)
    if not cache_dir.exists():
        return empty_table(spark, CACHE_SCHEMA).drop("tokenizer")
    entries = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_dir.pattern)
        .filter(col("tokenizer") == version)
    )
    return entries.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _compute_token_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return distinct ``(digest, n_tokens)``. Null texts mark hash collisions and are skipped."""
    broadcast_tokenizer = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch(batch):
        valid_rows = batch.drop_null()
        # Duplicate rows all match the same join key, so deduplicate before encoding.
        digests = valid_rows["digest"].unique()
        distinct_texts = valid_rows["text"].take(
            pc.index_in(digests, valid_rows["digest"])
        )
        return [
            digests,
            pc.list_value_length(broadcast_tokenizer.value.encode(distinct_texts)),
        ]

    return map_batches(texts, count_batch, "digest binary, n_tokens bigint").distinct()
