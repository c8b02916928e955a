"""Compute running totals over a whole table without a global window.

The table is range-partitioned by key. One aggregation computes the total of each partition, and
the running sum of those totals gives each partition's base offset. A window then adds the preceding
rows within the partition. Range boundaries are fixed values, so a retried task gets the same rows.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, shiftright

from linkmail.functions.binding import unique_column_name
from linkmail.workspace import get_shuffle_partitions

# Keys are compared as doubles, which lose integer precision beyond this value.
MAX_EXACT_KEY = 2**53
NULL_KEY = -sys.float_info.max
TIEBREAKER_BITS = 32


@dataclass(frozen=True)
class KeyRanges:
    """Balanced range partitioning by a numeric ``key`` (nulls first) and then by ``tie``.

    ``tie`` is an unsigned 32-bit hash used as a tiebreaker. A hot key with enough rows for several
    ranges is split across that many, each covering an equal share of the hash space, to avoid skew.
    """

    key: Column
    tie: Column
    cuts: list[float]
    # Number of ranges in each interval: before the first boundary, then from each to the next.
    widths: list[int]

    @classmethod
    def of(cls, df: DataFrame, key: Column, tiebreaker: Column) -> KeyRanges:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        probabilities = [i / num_partitions for i in range(1, num_partitions)] or [0.0]
        keys_df = df.select(_as_double(key).alias("key"))
        quantile_counts = Counter(
            keys_df.approxQuantile("key", probabilities, 0.1 / num_partitions) or [0.0]
        )
        hot_keys = {
            value: count
            for value, count in quantile_counts.items()
            if count > 1 and (abs(value) < MAX_EXACT_KEY or value == NULL_KEY)
        }
        boundaries = sorted(
            {*quantile_counts, *(math.nextafter(value, math.inf) for value in hot_keys)}
        )
        return cls(
            key,
            tiebreaker,
            boundaries,
            [1, *(hot_keys.get(boundary, 1) for boundary in boundaries)],
        )

    @property
    def count(self) -> int:
        return sum(self.widths)

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's range id as ``output_col``."""
        key_col = unique_column_name(df, "key")
        bucket = col(output_col).cast("int")
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=key_col,
            outputCol=output_col,
        )
        first_range_id = value_at([0, *accumulate(self.widths)], bucket)
        range_offset = shiftright(
            self.tie * value_at(self.widths, bucket), TIEBREAKER_BITS
        )
        bucketed_df = bucketizer.transform(df.withColumn(key_col, _as_double(self.key)))
        return bucketed_df.withColumn(
            output_col, (first_range_id + range_offset).cast("int")
        ).drop(key_col)

    def partitioned(self, df: DataFrame, output_col: str) -> DataFrame:
        """Apply :meth:`numbered` and repartition, using the range id as the partition id."""
        return self.numbered(df, output_col).repartitionById(
            self.count, col(output_col)
        )


@dataclass(frozen=True)
class PrefixSums:
    """Prefix sums of named integer weights.

    For each weight, ``bases`` holds the sum before each key range, followed by the grand total.
    """

    ranges: KeyRanges
    weights: Mapping[str, Column]
    bases: Mapping[str, list[int]]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        tiebreaker: Column,
        weights: Mapping[str, Column],
    ) -> PrefixSums:
        """Compute the base offsets for ``df``, collecting only one row per partition."""
        ranges = KeyRanges.of(df, key, tiebreaker)
        partition_col = unique_column_name(df, "part")
        sum_exprs = [F.sum(weight).alias(name) for name, weight in weights.items()]
        totals_df = (
            ranges.numbered(df, partition_col).groupBy(partition_col).agg(*sum_exprs)
        )
        totals = {row[partition_col]: row for row in totals_df.collect()}
        zero_totals = dict.fromkeys(weights, 0)
        ordered_totals = [
            totals.get(partition_id, zero_totals)
            for partition_id in range(ranges.count)
        ]
        bases = {
            name: [0, *accumulate(row[name] for row in ordered_totals)]
            for name in weights
        }
        return cls(ranges, weights, bases)

    def total(self, name: str) -> int:
        return self.bases[name][-1]

    def added_to(self, df: DataFrame, then: Sequence[str | Column] = ()) -> DataFrame:
        """Add one exclusive prefix sum column per weight, named after that weight.

        Rows are ordered by the key, the tiebreaker and finally the ``then`` columns.
        """
        partition_col = unique_column_name(df, "part")
        running_window = (
            Window.partitionBy(partition_col)
            .orderBy(self.ranges.key, self.ranges.tie, *then)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        exclusive_sums = {
            name: value_at(self.bases[name], col(partition_col))
            + F.sum(weight).over(running_window)
            - weight
            for name, weight in self.weights.items()
        }
        return (
            self.ranges.partitioned(df, partition_col)
            .withColumns(exclusive_sums)
            .drop(partition_col)
        )


def value_at(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]`` as a bigint column."""
    return get(expr(f"array({', '.join(f'{value}L' for value in values)})"), index)


def _as_double(key: Column) -> Column:
    return coalesce(key.cast("double"), lit(NULL_KEY))
