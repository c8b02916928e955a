"""Column-level profiling of table sizes and value counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from linkmail.functions.text import pretty_size


def profile_column_sizes(table: DataFrame) -> DataFrame:
    """Compute each column's non-null count and logical bytes, plus a ``total`` row, in one pass.

    Logical bytes measure the values themselves, regardless of file layout and compression.
    """
    sizes = {
        field.name: coalesce(F.sum(_bytes(field)), lit(0)) for field in table.schema
    }
    column_stats = [(name, F.count(name), size) for name, size in sizes.items()]
    column_stats.append(("total", F.count("*"), sum(sizes.values())))
    report = array(
        *(
            struct(
                lit(name).alias("column_name"),
                count.alias("value_count"),
                size.alias("logical_bytes"),
            )
            for name, count, size in column_stats
        )
    )
    return (
        table.agg(report.alias("report"))
        .select(inline("report"))
        .withColumn("pretty_size", pretty_size(col("logical_bytes")))
    )


def _bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return octet_length(value)
    if isinstance(field.dataType, ArrayType):
        return octet_length(array_join(value, ""))
    return when(value.isNotNull(), 4 if isinstance(field.dataType, IntegerType) else 8)


def profile_column_counts(table: DataFrame) -> DataFrame:
    """Compute the row count, null count and exact distinct count for each column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name in table.columns
    ]
    return table.agg(array(*column_stats).alias("report")).select(inline("report"))
