"""Shared helpers for the predefined jobs: a working store and flat views of its tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from linkmail.functions.text import join_with_pipe
from linkmail.operators.mail_load import MESSAGE_VALUE_COLUMNS
from linkmail.operators.retrieval import join_tabs_with_groups
from linkmail.sources.store import Store
from linkmail.workspace import new_scratch_path

# URL substring that identifies video pages in the archives these jobs target.
VIDEO_SITE = "tube.example/watch"


def create_working_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a store initialized from the given tables in ``data_dir``."""
    return Store.from_tables(spark, new_scratch_path(spark, "store"), data_dir, tables)


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert every array column to a pipe-delimited string."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: join_with_pipe(name) for name in array_columns})


def build_link_listing(store: Store) -> DataFrame:
    """Return one row per membership and one per ungrouped tab, without surrogate keys."""
    return join_tabs_with_groups(store.links()).select(
        "url",
        "url_hash",
        "title",
        "favicon_url",
        "created_at",
        "updated_at",
        "group_name",
        "saved_at",
        "position",
    )


def build_mail_listing(store: Store) -> DataFrame:
    return stringify_arrays(
        store.table("email").select("message_id", "id", *MESSAGE_VALUE_COLUMNS)
    )
