"""Helpers that evaluate an expensive expression once and reuse the result.

Catalyst inlines an expression into every filter and lambda that references it. That is harmless
for arithmetic, but would parse the same document several times.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def with_computed_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that downstream filters and projections reuse instead of recomputing."""
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(values)))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
