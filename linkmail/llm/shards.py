"""Split documents into contiguous shards of near-equal byte size using global prefix sums."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, octet_length

from linkmail.functions.binding import unique_column_name
from linkmail.llm.prefix_sums import PrefixSums, value_at
from linkmail.llm.tables import text_checksum, text_or_empty
from linkmail.sources.files import escape_glob
from linkmail.workspace import materialize


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a contiguous 0-based index within the shard) columns.

    The size is the text's UTF-8 byte length plus one for a separator, so a null or empty text has
    size 1. Documents are ordered by ``doc_id``, their cumulative byte range is split into
    ``num_shards`` equal intervals, and each document is assigned by its midpoint. A shard therefore
    deviates from its target size by at most the largest document, and is empty only if a single
    document spans its whole interval.

    Null ids sort first. Rows with equal ids, including duplicate rows, each get a slot, with ties
    broken by the text's CRC-32, size and bytes. Other columns are preserved unless they share a
    name with a new column. An empty input returns no rows. The texts are shuffled once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    tiebreak_col, byte_offset_col, row_offset_col = (
        unique_column_name(docs, prefix) for prefix in ("tie", "bytes", "rows")
    )
    size = octet_length(text_or_empty()).cast("bigint") + 1
    docs_with_size = docs.withColumns({"size": size, tiebreak_col: text_checksum()})
    sizes_df = materialize(docs_with_size.select("doc_id", tiebreak_col, "size"))
    prefix_sums = PrefixSums.of(
        sizes_df,
        col("doc_id"),
        col(tiebreak_col),
        {byte_offset_col: col("size"), row_offset_col: lit(1)},
    )
    shard_id = _compute_shard_id(
        col(byte_offset_col),
        col("size"),
        prefix_sums.total(byte_offset_col),
        num_shards,
    )

    rows_per_shard = dict(
        prefix_sums.added_to(sizes_df, then=["size"])
        .groupBy(shard_id)
        .count()
        .collect()
    )
    shard_row_offsets = [
        0,
        *accumulate(rows_per_shard.get(i, 0) for i in range(num_shards)),
    ]
    return (
        prefix_sums.added_to(docs_with_size, then=["size", "text"])
        .withColumn("shard", shard_id)
        .withColumn(
            "slot", col(row_offset_col) - value_at(shard_row_offsets, col("shard"))
        )
        .drop(tiebreak_col, byte_offset_col, row_offset_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Write the :func:`assign_shards` output to new ``path/shard=N`` partitions and read it back.

    Multiple tasks write each shard. Reading its files in name order yields rows in slot order.
    """
    sharded_df = assign_shards(docs, num_shards)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(escape_glob(path))


def _compute_shard_id(
    byte_offset: Column, size: Column, total_bytes: int, num_shards: int
) -> Column:
    """Return the shard containing the document's midpoint, using decimals to avoid overflow."""
    twice_midpoint = (2 * byte_offset + size).cast("decimal(20, 0)")
    return call_function(
        "div", twice_midpoint * num_shards, lit(2 * max(total_bytes, 1))
    ).cast("int")
