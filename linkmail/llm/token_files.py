"""Read and write a tokenised corpus as Simple-8b files, in ascending ``doc_id`` order.

A corpus directory has two tables. ``documents`` has one file per ``doc_id`` range, ordered by file
name, and one record per document. A record holds the encoded ``words`` and ``escapes`` streams of
:mod:`linkmail.llm.simple8b`, plus the word offset in each stream of every block of ``BLOCK_SIZE``
token ids. Records are stored in uncompressed Parquet, which provides atomic task commits on any
file system and lookups by id. ``parts`` is written last and holds each file's global token offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from linkmail.llm import simple8b
from linkmail.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    counts_to_offsets,
)
from linkmail.llm.prefix_sums import KeyRanges
from linkmail.llm.tables import select_id_and_text, text_checksum
from linkmail.llm.tasks import map_batches, map_partitions
from linkmail.llm.tokenizer import Tokenizer
from linkmail.sources.files import escape_glob

BLOCK_SIZE = 256

DOCUMENTS_SCHEMA = """doc_id bigint, part int, start_in_part bigint, n_tokens bigint,
    words binary, word_offsets array<int>, escapes binary, escape_offsets array<int>"""
PARTS_SCHEMA = "part int, part_start bigint, part_tokens bigint"
TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: Tokenizer, end_id: int
) -> None:
    """Tokenise each text in full, append ``end_id`` and write the ids to a new directory ``path``.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with the same
    id, including duplicate rows, are all written, ordered by the text's CRC-32 and then its bytes.
    Other columns are ignored, and empty input produces an empty corpus. The texts are shuffled
    once, before encoding.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tokens_written = 0
        for batch in batches:
            ids, offsets = broadcast_tokenizer.value.encode_documents(
                batch["text"], end_id
            )
            lengths = np.diff(offsets)
            block_sizes, doc_block_offsets = simple8b.split_into_blocks(
                lengths, BLOCK_SIZE
            )
            main_stream, escape_stream = simple8b.encode(ids, block_sizes)
            encoded_columns = [
                *_split_stream_by_document(main_stream, doc_block_offsets),
                *_split_stream_by_document(escape_stream, doc_block_offsets),
            ]
            yield [
                batch["doc_id"],
                batch["part"],
                tokens_written + offsets[:-1],
                lengths,
                *encoded_columns,
            ]
            tokens_written += len(ids)

    texts = select_id_and_text(docs).withColumn("tie", text_checksum())
    partitioned_texts = KeyRanges.of(texts, col("doc_id"), col("tie")).partitioned(
        texts, "part"
    )
    records = map_partitions(
        partitioned_texts.sortWithinPartitions("doc_id", "tie", "text"),
        encode_partition,
        DOCUMENTS_SCHEMA,
    )
    records.write.option("parquet.enable.dictionary", False).parquet(
        f"{path}/documents", compression="none"
    )

    # There is one row per file, so the unpartitioned window stays small at any corpus size.
    part_totals = (
        _read_document_records(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    part_totals.select(
        "part", part_start.alias("part_start"), "part_tokens"
    ).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    The ids are little-endian unsigned 32-bit integers: ``numpy.frombuffer(ids, "<u4")``.
    """
    parts = spark.read.schema(PARTS_SCHEMA).parquet(escape_glob(f"{path}/parts"))
    records = _read_document_records(spark, path).join(broadcast(parts), "part")
    records_with_start = records.withColumn(
        "start", col("part_start") + col("start_in_part")
    )
    return map_batches(
        records_with_start, _decode_batch, TOKENS_SCHEMA, sized_by="words"
    )


def _read_document_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(escape_glob(f"{path}/documents"))


def _decode_batch(batch: pa.RecordBatch) -> list:
    lengths = batch["n_tokens"].to_numpy()
    ids = simple8b.decode(
        _concat_document_streams(batch["words"], batch["word_offsets"]),
        _concat_document_streams(batch["escapes"], batch["escape_offsets"]),
        simple8b.split_into_blocks(lengths, BLOCK_SIZE)[0],
    )
    return [
        batch["doc_id"],
        batch["start"],
        lengths,
        to_binary_array(ids, counts_to_offsets(lengths)),
    ]


def _split_stream_by_document(
    stream: simple8b.PackedStream, doc_block_offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Split a stream into each document's packed words and its block offsets within them."""
    doc_word_offsets = stream.block_offsets[doc_block_offsets]
    offsets = stream.block_offsets[:-1] - np.repeat(
        doc_word_offsets[:-1], np.diff(doc_block_offsets)
    )
    return (
        to_binary_array(stream.words, doc_word_offsets),
        to_list_array(offsets.astype(np.int32), doc_block_offsets),
    )


def _concat_document_streams(
    words: pa.Array, block_offsets: pa.ListArray
) -> simple8b.PackedStream:
    """Concatenate per-document streams; the inverse of :func:`_split_stream_by_document`."""
    data, doc_byte_offsets = flatten_bytes(words)
    doc_word_offsets = doc_byte_offsets // simple8b.WORD_DTYPE.itemsize
    offsets, doc_block_offsets = flatten_lists(block_offsets)
    offsets = offsets + np.repeat(doc_word_offsets[:-1], np.diff(doc_block_offsets))
    return simple8b.PackedStream(
        data.view(simple8b.WORD_DTYPE), np.append(offsets, doc_word_offsets[-1])
    )
