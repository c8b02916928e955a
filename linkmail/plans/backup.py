"""Store backup and restore: table imports, snapshot exports and restores."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from linkmail.functions.times import utc_timestamp_to_ntz
from linkmail.functions.urls import VIDEO_MARKER
from linkmail.links import Links
from linkmail.operators.exports import build_capture_documents, build_group_documents
from linkmail.operators.snapshot_load import INGESTED
from linkmail.plans.snapshot_ingest import load_files
from linkmail.sources.documents import read_documents, write_documents
from linkmail.sources.store import Replace, Store

log = logging.getLogger(__name__)


def import_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given store tables with the supplied rows, preserving their ids."""
    store.commit({name: Replace(df) for name, df in tables.items()})


def export_groups(links: Links, folder: str) -> None:
    """Write every group as a snapshot document to a new folder."""
    write_documents(build_group_documents(links), folder)


def export_captures(
    captures: DataFrame, folder: str, marker: str = VIDEO_MARKER
) -> None:
    """Write every capture as a snapshot document to a new folder."""
    write_documents(build_capture_documents(captures, marker), folder)


def restore(store: Store, folder: str) -> DataFrame:
    """Ingest exported documents as snapshot files, in id order.

    Returns the ``source_id`` and ``status`` of rejected documents, such as a group whose URLs now
    duplicate those of an older group.
    """
    # Use the same path and timestamp for all documents so that they are ordered by id alone.
    files = read_documents(store.spark, folder).select(
        col("source_id").alias("file_id"),
        lit("backup").alias("path"),
        utc_timestamp_to_ntz(lit(datetime.now(UTC))).alias("modified_at"),
        col("document").alias("content"),
    )
    rejected = load_files(store, files).filter(col("status") != INGESTED)
    log.info("Restored %s; %d documents were refused.", folder, rejected.count())
    return rejected.select(col("file_id").alias("source_id"), "status")
