"""Read and write Parquet tables stored as ``<name>.parquet`` under a base directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from linkmail.links import Links
from linkmail.schemas import LINK_TABLES, TABLES
from linkmail.sources.files import escape_glob


def table_path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :mod:`linkmail.schemas`."""
    return spark.read.schema(TABLES[name]).parquet(
        escape_glob(table_path(base_dir, name))
    )


def read_links(spark: SparkSession, base_dir: str) -> Links:
    return Links(*(read_table(spark, base_dir, name) for name in LINK_TABLES))


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write a new table and read it back. Fails if the table already exists."""
    path = table_path(base_dir, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)
