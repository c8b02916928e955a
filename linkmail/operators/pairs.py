"""Generate all pairs of rows that share a key, for results that are inherently pairwise.

A plain self-join produces all pairs of a key in one task. Here each key's rows are split into
tiles of bounded size, so each pair of tiles can be processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from linkmail.operators.skew import skew_join, spread
from linkmail.workspace import materialize

ROWS_PER_TILE = 256


def split_into_tiles(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Hash each key's values into tiles, returning one row per key and ``tile``.

    ``tiles`` is the key's tile count and ``members`` lists the tile's values. Values are not
    deduplicated, so they should already be distinct within a key.
    """
    tile_counts = df.groupBy(*keys).agg(ceil(count("*") / ROWS_PER_TILE).alias("tiles"))
    hot_keys = materialize(tile_counts.filter("tiles > 1"))
    return materialize(
        skew_join(
            df.select(*keys, value_column),
            hot_keys,
            keys,
            spread_by=[value_column],
            how="left",
        )
        .fillna({"tiles": 1})
        .groupBy(*keys, "tiles", pmod(xxhash64(value_column), "tiles").alias("tile"))
        .agg(collect_list(value_column).alias("members"))
    )


def generate_cross_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair every left member (``one``) with every right member (``other``) of the same key.

    Both inputs must come from :func:`split_into_tiles`.
    """

    def replicate_tiles(
        tiles: DataFrame, opposite_tiles: DataFrame, side: str, opposite_side: str
    ) -> DataFrame:
        opposite_counts = opposite_tiles.select(
            *keys, col("tiles").alias("facing")
        ).distinct()
        opposite_index = explode(sequence(lit(0), col("facing") - 1)).alias(
            f"{opposite_side}_tile"
        )
        return spread(tiles.join(opposite_counts, list(keys)), *keys, "tile").select(
            *keys,
            col("tile").alias(f"{side}_tile"),
            opposite_index,
            col("members").alias(side),
        )

    join_keys = [*keys, "one_tile", "other_tile"]
    left_tiles = replicate_tiles(left, right, "one", "other")
    right_tiles = replicate_tiles(right, left, "other", "one")
    return (
        spread(left_tiles, *join_keys)
        .join(spread(right_tiles, *join_keys), join_keys)
        .select(*keys, explode("one").alias("one"), "other")
        .select(*keys, "one", explode("other").alias("other"))
    )


def generate_self_pairs(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each pair of values that share a key, ordered so that ``one < other``."""
    tiles = split_into_tiles(df, keys, value_column)
    return generate_cross_pairs(tiles, tiles, keys).filter("one < other")
