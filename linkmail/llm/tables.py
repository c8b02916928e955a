"""Helpers for reading the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from linkmail.sources.files import escape_glob
from linkmail.sources.tables import table_path


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``labels`` table."""
    return spark.read.parquet(escape_glob(table_path(corpus_dir, name)))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_checksum() -> Column:
    """Return the CRC-32 of the text, used as a tiebreaker for rows with the same id."""
    return crc32(text_or_empty().cast("binary"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    doc_id = col("doc_id").cast("bigint")
    return docs.select(doc_id.alias("doc_id"), text_or_empty().alias("text"))
