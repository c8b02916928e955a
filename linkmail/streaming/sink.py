"""Streaming sinks that commit micro-batches to a store exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linkmail.sources.files import Location
from linkmail.sources.snapshot_files import only_snapshots, unseen_snapshots
from linkmail.sources.store import Store, Upsert
from linkmail.workspace import ScratchFolder, scratch_scope

# A callback that takes a micro-batch and the label it must commit its changes with.
BatchJob = Callable[[DataFrame, str], object]


def create_store_writer(
    stream_df: DataFrame, store: Store, name: str, job: BatchJob
) -> DataStreamWriter:
    """Create a writer that runs ``job`` per micro-batch. The caller sets a trigger and starts it.

    On restart, Spark replays the batch that was in progress. To keep writes idempotent, ``job`` is
    skipped if the batch's label has already been committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Include the query id, because a new checkpoint gets a new one and restarts batch ids at 0.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = f"{name}-{query_id}-{batch_id}"
        if store.times_committed(label):
            # Stateful operators only commit their state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                job(batch_df, label)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.stream_folder(name))
        .foreachBatch(process_batch)
    )


def create_table_writer(
    updates_df: DataFrame, store: Store, name: str, key: Sequence[str]
) -> DataStreamWriter:
    """Create a writer that upserts the updates of a streaming aggregation into a table."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        store.commit({name: Upsert(batch_df, key)}, label)

    return create_store_writer(updates_df, store, name, upsert_batch)


def create_snapshot_writer(
    source: str | DataFrame,
    store: Store,
    name: str,
    job: BatchJob,
    log_table: str,
    files_per_batch: int,
) -> DataStreamWriter:
    """Like :func:`create_store_writer`, for snapshots in a stream of file records or a directory.

    A directory is listed non-recursively on every trigger. ``job`` must record each ``file_id`` in
    ``log_table``, which is then the only progress tracking: a new file that reuses an earlier name
    is processed like any other unlogged file.
    """
    if isinstance(source, DataFrame):
        return create_store_writer(only_snapshots(source), store, name, job)
    spark = store.spark
    source_dir = Location(store.spark, source)
    if not source_dir.is_folder():
        raise FileNotFoundError(f"There is no folder at {source_dir.uri}.")

    def process_new_files(trigger_df: DataFrame, batch_id: int) -> None:
        processed_df = store.table(log_table) if store.has(log_table) else None
        for files_df in unseen_snapshots(
            spark, source_dir, processed_df, files_per_batch
        ):
            with scratch_scope():
                job(files_df, name)

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    checkpoint_uri = ScratchFolder(spark, lasting=True).uri
    return trigger_stream.writeStream.option(
        "checkpointLocation", checkpoint_uri
    ).foreachBatch(process_new_files)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
