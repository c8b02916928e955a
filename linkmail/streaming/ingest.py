"""Streaming ingestion of snapshots and mail into the store's core tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linkmail.operators.mail_load import filter_received_since
from linkmail.plans.mail_ingest import LoadCounts, load_fetches
from linkmail.plans.snapshot_ingest import LOG, load_files
from linkmail.sources.mail_feeds import parse_fetches, stream_export_lines
from linkmail.sources.store import Store
from linkmail.streaming.sink import create_store_writer, create_snapshot_writer


def watch_snapshots(
    store: Store,
    source: str | DataFrame,
    files_per_batch: int = 100_000,
    name: str = "snapshots",
) -> DataStreamWriter:
    """Ingest existing and new snapshots from a directory, or from a stream of file records.

    Each micro-batch runs a regular batch load, so the result matches loading all files at once. A
    file saved again under the same name is treated as a new file. Each stream of file records that
    writes to the same store needs a unique ``name``.
    """
    load_batch = partial(load_files, store)
    return create_snapshot_writer(source, store, name, load_batch, LOG, files_per_batch)


def follow_mail(
    store: Store,
    source: str | DataFrame,
    since: date | None = None,
    report: Callable[[LoadCounts], object] | None = None,
    files_per_batch: int = 1_000,
    name: str = "mail",
) -> DataStreamWriter:
    """Upsert mail from JSON Lines files arriving in a directory, or a stream of messages or lines.

    The latest valid fetch of each message is kept, even if an older one arrives in a later batch.
    Each batch's counts are logged and passed to ``report``.
    """
    if not isinstance(source, DataFrame):
        source = stream_export_lines(store.spark, source, files_per_batch)

    def load_batch(batch_df: DataFrame, label: str) -> None:
        fetches_df = parse_fetches(store.spark, batch_df)
        if since:
            fetches_df = filter_received_since(fetches_df, since)
        counts = load_fetches(store, fetches_df, f"{name}_sequence", label)
        if report:
            report(counts)

    return create_store_writer(source, store, name, load_batch)
