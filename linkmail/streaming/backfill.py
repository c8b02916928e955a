"""Backfill a streaming job's state and output by replaying a historical table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from linkmail.streaming.sink import run_available_now
from linkmail.workspace import ScratchFolder


def backfill(
    history_df: DataFrame,
    arrival_column: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay ``history_df`` unchanged through ``job``, in batches of ascending ``arrival_column``.

    Batch boundaries are quantiles of that timestamp or numeric column, so the rows aren't shuffled.
    The job stops after each batch and resumes from its checkpoint, as a scheduled job would.
    """
    spark = history_df.sparkSession
    scratch_dir = ScratchFolder(spark)
    staging_dir = scratch_dir / "waiting"
    landing_dir = scratch_dir / "landed"
    quantiles = [(index + 1) / num_batches for index in range(num_batches)]
    upper_bounds = history_df.agg(
        percentile_approx(arrival_column, quantiles, accuracy=100)
    ).scalar()
    batch_index = array_size(
        F.filter("_ends", lambda bound: bound < col(arrival_column))
    )
    (
        history_df.withColumn("_ends", upper_bounds)
        .select(*history_df.columns, coalesce(batch_index, lit(0)).alias("batch"))
        .write.partitionBy("batch")
        .parquet(staging_dir.uri)
    )
    landing_dir.make_folder()
    reader = spark.readStream.schema(history_df.schema).option(
        "recursiveFileLookup", True
    )
    writer = job(reader.parquet(landing_dir.pattern))
    for index in range(num_batches):
        batch_dir = staging_dir / f"batch={index}"
        target_dir = landing_dir / str(index)
        if batch_dir.exists():
            batch_dir.rename(target_dir)
        else:
            # Write an empty batch so that the job still runs and creates its tables.
            history_df.limit(0).write.parquet(target_dir.uri)
        run_available_now(writer)
