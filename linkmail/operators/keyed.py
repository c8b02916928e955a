"""Deduplication by key, upserts, and lookups of a batch's keys in a much larger table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when

# Computes a column's merged value from its stored and incoming values.
MergeFunction = Callable[[Column, Column], Column]


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the last row of each key by ``order`` (nulls first), plus any ``aggregates``.

    This runs as an aggregation, so each task reduces its rows before the shuffle and a hot key
    costs no more than any other.
    """
    return _select_one_per_key(max_by, rows, keys, order, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Like :func:`last_per_key`, but return the first row of each key."""
    return _select_one_per_key(min_by, rows, keys, order, aggregates)


def _select_one_per_key(
    selector: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        selector(struct(*value_columns), struct(*order)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return deduplicated.select(*columns, *aggregates)


def upsert_rows(
    stored: DataFrame,
    rows: DataFrame,
    key: str,
    combine: Mapping[str, MergeFunction] | None = None,
) -> DataFrame:
    """Upsert ``rows``, which must be unique by ``key``, into ``stored``.

    An incoming value, even a null, overwrites the stored one unless ``combine`` provides a merge
    function for its column.
    """
    value_columns = [name for name in stored.columns if name != key]
    old, new = col("_old"), col("_new")

    def merge_column(name: str) -> Column:
        value = when(new.isNull(), old[name])
        if name in (combine or {}):
            value = value.when(old.isNotNull(), combine[name](old[name], new[name]))
        return value.otherwise(new[name]).alias(name)

    return (
        stored.select(key, struct(*value_columns).alias("_old"))
        .join(rows.select(key, struct(*value_columns).alias("_new")), key, "full")
        .select(
            *(name if name == key else merge_column(name) for name in stored.columns)
        )
    )


def semi_join_batch(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``batch``.

    An outer or anti join from a batch to a table can't broadcast the batch, so it shuffles the
    whole table however small the batch is. Filtering the table first reduces that to a scan.
    """
    return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def anti_join_table(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``table``. The batch is read twice."""
    return batch.join(
        semi_join_batch(table.select(*keys), batch, keys), list(keys), "left_anti"
    )
