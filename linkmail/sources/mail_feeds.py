"""Normalize fetched mail from a message table or JSON Lines exports to a common schema.

A *fetch* record contains the mail service's ``id``, ``internaldate``, ``labelids`` and ``payload``,
a ``seq`` that orders fetches of the same message, and the source ``file_name``, if any. Lines that
are not valid messages have a null ``id`` and keep their raw text in ``corrupt_line``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    schema_of_variant,
    struct,
    when,
)

from linkmail.functions.binding import with_computed_columns
from linkmail.functions.json_text import parse_json
from linkmail.schemas import EXPORTED_MESSAGE_SCHEMA, build_mail_payload_schema
from linkmail.sources.files import UNLIMITED_FILE_AGE, Location


def parse_fetches(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Parse fetches from a message table, an export line table, or a JSON Lines file or directory."""
    if not isinstance(source, DataFrame):
        source = _select_lines_with_metadata(
            spark.read.text(Location(spark, source).pattern)
        )
    return (
        _fetches_from_lines(source)
        if "json_line" in source.columns
        else _fetches_from_messages(source)
    )


def stream_export_lines(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from files arriving in ``path``. Parse each batch with :func:`parse_fetches`."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return _select_lines_with_metadata(reader.text(Location(spark, path).pattern))


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    file_split = struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return text_df.select(
        file_split.alias("file_split"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("json_line"),
    )


def _fetches_from_messages(messages_df: DataFrame) -> DataFrame:
    null_string = lit(None).cast("string")
    return messages_df.withColumnRenamed("fetch_seq", "seq").withColumns(
        {"file_name": null_string, "corrupt_line": null_string}
    )


def _fetches_from_lines(lines_df: DataFrame) -> DataFrame:
    if "line_id" in lines_df.columns:
        seq = col("line_id")
    else:
        # Each split is read sequentially by one task, so the generated ids preserve line order.
        seq = struct("file_split", monotonically_increasing_id().alias("line"))
    json_line = col("json_line")
    message = col("message")
    parsed_df = with_computed_columns(
        lines_df.filter(json_line.rlike(r"(?U)\S")), message=_parse_line_expr()
    )
    has_string_id = schema_of_variant(message["id"]) == "STRING"
    message_id = when(has_string_id, message["id"].cast("string"))
    return parsed_df.select(
        seq.alias("seq"),
        message_id.alias("id"),
        message["internalDate"].alias("internaldate"),
        message["labelIds"].alias("labelids"),
        message["payload"].cast(build_mail_payload_schema("mimetype")).alias("payload"),
        "file_name",
        when(message_id.isNull(), json_line).alias("corrupt_line"),
    )


@cache
def _parse_line_expr() -> Column:
    """Build the large JSON parsing expression, cached to avoid rebuilding it per micro-batch."""
    return parse_json(col("json_line"), EXPORTED_MESSAGE_SCHEMA)
