"""Export and import an archive as bulk-load text files for a relational database.

A dump has one folder per table, with files that ``COPY <table> FROM`` can load directly. Neither
direction connects to a database or shuffles more than the store's bucketing requires.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, sha2, struct, to_json, unhex
from pyspark.sql.types import StructType

from linkmail.functions.bulk_text import END_OF_DATA, format_line, parse_line
from linkmail.plans.backup import import_tables
from linkmail.schemas import STORE_TABLES
from linkmail.sources.files import Location
from linkmail.sources.store import Store
from linkmail.workspace import run_concurrently

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_dump(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each of the store's tables to the new folder ``folder/<name>``."""

    def write_table(name: str) -> None:
        lines = tables[name].select(format_line(StructType.fromDDL(STORE_TABLES[name])))
        lines.write.text(f"{folder}/{name}", lineSep="\n")

    run_concurrently(spark, *(partial(write_table, name) for name in tables))


def read_dump_lines(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a dumped table from its folder or single file, with one ``line`` per row."""
    location = Location(spark, f"{folder}/{table_name}")
    if not location.exists():
        raise FileNotFoundError(f"The dump has no table at {location.uri}.")
    return (
        spark.read.text(location.pattern)
        .toDF("line")
        .filter(col("line") != END_OF_DATA)
    )


def import_dump(store: Store, folder: str) -> None:
    """Overwrite the store's four tables from a dump. A malformed line fails the whole import."""

    def parse_table(name: str) -> DataFrame:
        row = parse_line(col("line"), StructType.fromDDL(STORE_TABLES[name]))
        return read_dump_lines(store.spark, folder, name).select(inline(array(row)))

    import_tables(store, {name: parse_table(name) for name in STORE_TABLES})


def verify_tables_match(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` unless the store has exactly these rows. Only hashes are shuffled."""

    def compare_table(name: str) -> None:
        row_json = to_json(struct(*tables[name].columns), _TIMESTAMP_FORMAT_OPTIONS)
        row_hash = unhex(sha2(row_json, 256)).alias("digest")
        expected = tables[name].select(row_hash, lit(1).alias("sign"))
        signed_counts = expected.union(store.table(name).select(row_hash, lit(-1)))
        count_diffs = signed_counts.groupBy("digest").agg(
            F.sum("sign").alias("surplus")
        )
        if mismatch_count := count_diffs.filter("surplus != 0").count():
            raise ValueError(f"{mismatch_count} rows of {name} differ.")

    run_concurrently(store.spark, *(partial(compare_table, name) for name in tables))
