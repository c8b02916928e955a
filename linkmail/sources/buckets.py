"""Read and write bucketed Parquet, so that joins on the bucket column avoid a shuffle.

Spark only exposes bucketing metadata through catalog tables. The tables used here are external and
dropped immediately, so the session's in-memory catalog is sufficient and no data files are deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linkmail.sources.files import NO_GLOB_OPTIONS


def write_bucketed(
    df: DataFrame, path: str, bucket_column: str, num_buckets: int, sort_by: str
) -> None:
    """Write ``df``, which must already have ``num_buckets`` partitions on ``bucket_column``."""
    writer = df.write.bucketBy(num_buckets, bucket_column).sortBy(sort_by)
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, **NO_GLOB_OPTIONS)


def read_bucketed(
    spark: SparkSession, pattern: str, schema: str, bucket_column: str, num_buckets: int
) -> DataFrame:
    """Read the directories matching ``pattern``, which must share a bucket column and count."""
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.linkmail_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
