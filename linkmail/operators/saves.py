"""Track the save history of each landing folder path, since browsers reuse the same file name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, when

from linkmail.operators.keyed import last_per_key
from linkmail.operators.ordering import with_sequence_columns
from linkmail.operators.skew import skew_join
from linkmail.sources.tables import empty_table

LAST_SAVE_SCHEMA = (
    "path string, last_number bigint, last_file_id bigint, last_content_hash string"
)


def hash_file_contents(files: DataFrame) -> DataFrame:
    """Replace each file's content with its SHA-256 ``content_hash``."""
    content_hash = sha2("content", 256).alias("content_hash")
    return files.select("file_id", "path", "modified_at", content_hash)


def numbered(new_saves: DataFrame, last_saves: DataFrame | None) -> DataFrame:
    """Add ``save_number``, ``previous_file_id`` and ``change`` to :func:`hash_file_contents` rows.

    Saves are ordered per path by time and id, continuing from ``last_saves`` if it has the path.
    ``change`` is ``first``, ``same`` or ``changed``, relative to the previous save.
    """
    if last_saves is None:
        last_saves = empty_table(new_saves.sparkSession, LAST_SAVE_SCHEMA)
    sequenced = with_sequence_columns(
        new_saves, "path", ["modified_at", "file_id"], ["file_id", "content_hash"]
    )
    previous_hash = coalesce("previous_content_hash", "last_content_hash")
    change = when(previous_hash.isNull(), "first").when(
        previous_hash == col("content_hash"), "same"
    )
    return skew_join(
        sequenced, last_saves, ["path"], spread_by=["file_id"], how="left"
    ).select(
        *new_saves.columns,
        (col("number") + coalesce("last_number", lit(0))).alias("save_number"),
        coalesce("previous_file_id", "last_file_id").alias("previous_file_id"),
        change.otherwise("changed").alias("change"),
    )


def get_latest_save_per_path(save_log: DataFrame) -> DataFrame:
    """Return the latest :func:`numbered` save for each path, as state for the next batch."""
    saves = save_log.select(
        "path",
        col("save_number").alias("last_number"),
        col("file_id").alias("last_file_id"),
        col("content_hash").alias("last_content_hash"),
    )
    return last_per_key(saves, ["path"], ["last_number"])
