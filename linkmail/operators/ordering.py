"""Skew-resistant row numbering and lag/lead that avoid sorting a whole key in a single task.

A regular window sends all rows of a key to one task, and an unpartitioned window sends every row.
Here the rows are range partitioned into consecutive *slices* of similar size, which spreads a hot
key over as many slices as it needs. Each slice is numbered independently, and a few summary rows
per slice carry offsets and neighbouring values across the slice boundaries.

The slices are materialized because the boundaries are sampled and would change on recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from linkmail.workspace import materialize_with_metrics

SLICE_COLUMN = "_slice"

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33
# Number of consecutive values of an integer sort key that share a window partition.
ORDER_VALUES_PER_SLICE = 100_000


def with_rank(
    df: DataFrame, order: Sequence[str | Column], name: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global row number, sorted by ``order``. Only identical rows may tie."""
    index_in_slice = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    numbered, num_slices = _materialize_slices(
        df.orderBy(*order).withColumn(name, index_in_slice)
    )
    slice_sizes = (
        dict(numbered.groupBy(SLICE_COLUMN).count().collect()) if num_slices > 1 else {}
    )
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(num_slices - 1)), initial=start
    )
    slice_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), SLICE_COLUMN
    )
    return numbered.withColumn(name, col(name) + slice_offset).drop(SLICE_COLUMN)


def with_sequence_columns(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add row number, count and lag/lead columns per key, by ascending ``order`` with nulls first.

    Adds ``number`` (from 1), ``total`` (the key's row count), ``previous_<column>`` for each
    column in ``previous`` and ``next_<column>`` for each in ``following``. The key must not be
    null and the order must have no ties within a key.
    """
    return (
        RangeSlices.cut(df, key, order).numbered(previous, following).drop(SLICE_COLUMN)
    )


def with_preceding_max(
    df: DataFrame, key: str, order: Column, value: Column, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of the same key, sorted by ``order``.

    ``order`` must be a dense integer, such as a rank, so fixed-width ranges split a hot key evenly.
    """
    sliced = df.withColumn(SLICE_COLUMN, floor(order / ORDER_VALUES_PER_SLICE))
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_slices_max = F.max("_top").over(
        Window.partitionBy(key).orderBy(SLICE_COLUMN).rowsBetween(*preceding_frame)
    )
    in_slice_max = F.max(value).over(
        Window.partitionBy(key, SLICE_COLUMN)
        .orderBy(order)
        .rowsBetween(*preceding_frame)
    )
    slice_maxima = sliced.groupBy(key, SLICE_COLUMN).agg(F.max(value).alias("_top"))
    return (
        sliced.join(
            slice_maxima.select(key, SLICE_COLUMN, prior_slices_max.alias("_carried")),
            [key, SLICE_COLUMN],
        )
        .withColumn(name, greatest("_carried", in_slice_max))
        .drop(SLICE_COLUMN, "_carried")
    )


@dataclass(frozen=True)
class RangeSlices:
    """The partitioning and numbering steps of :func:`with_sequence_columns`.

    The same slice boundaries can be reused for any subset of the rows.
    """

    rows: DataFrame
    key: str
    order: Sequence[str]
    count: int

    @classmethod
    def cut(cls, df: DataFrame, key: str, order: Sequence[str]) -> RangeSlices:
        sliced, num_slices = _materialize_slices(df.repartitionByRange(key, *order))
        return cls(sliced, key, order, num_slices)

    def numbered(
        self, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> DataFrame:
        slice_window = Window.partitionBy(self.key, SLICE_COLUMN).orderBy(*self.order)
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number = F.row_number().over(slice_window).cast("bigint")
        row_count = F.count("*").over(full_window)
        new_columns = {
            "number": row_number + coalesce("_seam.rows_before", lit(0)),
            "total": coalesce("_seam.rows_in_all", row_count),
        }
        for name in previous:
            boundary_value = when(row_number == 1, col(f"_seam.row_before.{name}"))
            new_columns[f"previous_{name}"] = boundary_value.otherwise(
                lag(name).over(slice_window)
            )
        for name in following:
            boundary_value = when(
                row_number == row_count, col(f"_seam.row_after.{name}")
            )
            new_columns[f"next_{name}"] = boundary_value.otherwise(
                lead(name).over(slice_window)
            )

        boundaries = self._seams(sorted({*self.order, *previous, *following}))
        boundaries = broadcast(boundaries) if self.count > 1 else boundaries.limit(0)
        return (
            self.rows.join(boundaries, [self.key, SLICE_COLUMN], "left")
            .withColumns(new_columns)
            .drop("_seam")
        )

    def _seams(self, columns: Sequence[str]) -> DataFrame:
        """Compute per-slice offsets, totals and adjacent rows for keys that may span several slices.

        Only a slice's first and last key can do so, so the result has at most two rows per slice.
        """
        key = self.key
        row = struct(*columns)
        order = struct(*self.order)
        boundary_keys = (
            self.rows.groupBy(SLICE_COLUMN)
            .agg(array(F.min(key), F.max(key)).alias("ends"))
            .select(SLICE_COLUMN, explode("ends").alias(key))
        )
        slice_summaries = (
            self.rows.join(broadcast(boundary_keys), [key, SLICE_COLUMN], "left_semi")
            .groupBy(key, SLICE_COLUMN)
            .agg(
                F.count("*").alias("rows"),
                min_by(row, order).alias("first_row"),
                max_by(row, order).alias("last_row"),
            )
        )
        key_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
        boundary = struct(
            (F.sum("rows").over(key_window) - col("rows")).alias("rows_before"),
            F.sum("rows").over(Window.partitionBy(key)).alias("rows_in_all"),
            lag("last_row").over(key_window).alias("row_before"),
            lead("first_row").over(key_window).alias("row_after"),
        )
        return slice_summaries.select(key, SLICE_COLUMN, boundary.alias("_seam"))


def _materialize_slices(partitioned: DataFrame) -> tuple[DataFrame, int]:
    sliced = partitioned.withColumn(SLICE_COLUMN, spark_partition_id())
    materialized, metrics = materialize_with_metrics(
        sliced, slices=coalesce(F.max(SLICE_COLUMN), lit(0)) + 1
    )
    return materialized, metrics["slices"]
