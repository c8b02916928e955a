"""Find near-duplicate groups with an exact Jaccard similarity self-join.

Uses prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", WWW 2008). With each set's tabs sorted by ascending frequency, two similar sets must
share a tab in their prefixes, so only prefixes are joined. A pinned tab sorts last in every set and
generates no candidates. Groups with identical members are first deduplicated into one set, so
copies are compared only once. A bitmap per set prunes most candidates before verification
(Sandes, Teodoro and Melo, "Bitmap filter", Information Systems 88, 2020). Neither filter produces
false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from linkmail.links import Links
from linkmail.operators.ordering import with_sequence_columns
from linkmail.operators.pairs import split_into_tiles, generate_cross_pairs
from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize, prepare_for_join


def find_similar_groups(links: Links, threshold: float = 0.8) -> DataFrame:
    """Return group pairs, lower id first, whose Jaccard similarity is at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    members = prepare_for_join(links.memberships(), partner=links.tab)
    groups = _with_set_ids(members)
    sets = groups.filter("group_id = set_id").select("group_id", "set_id", "bitmap")
    elements = _rank_by_rarity(members.join(sets, "group_id").drop("group_id"))

    # Pair each duplicated set with itself so that groups with identical members are matched.
    size = col("size")
    self_pairs = groups.filter("group_id = set_id AND copies > 1").select(
        "set_id",
        col("set_id").alias("other_set_id"),
        size.alias("shared"),
        size.alias("either"),
    )
    set_pairs = _find_similar_sets(
        elements, Fraction(threshold).limit_denominator(10_000)
    )
    set_pairs = materialize(set_pairs.union(self_pairs))
    group_tiles = split_into_tiles(groups, ["set_id"], "group_id")
    other_group_tiles = group_tiles.withColumnRenamed("set_id", "other_set_id")
    join_sides = set_pairs.join(group_tiles, "set_id"), set_pairs.join(
        other_group_tiles, "other_set_id"
    )
    return (
        generate_cross_pairs(*join_sides, keys=set_pairs.columns)
        .filter("set_id != other_set_id OR one < other")
        .select(
            least("one", "other").alias("group_id"),
            greatest("one", "other").alias("other_group_id"),
            "shared",
            (col("shared") / col("either")).alias("similarity"),
        )
    )


def _with_set_ids(members: DataFrame) -> DataFrame:
    """Assign each group a ``set_id``: the lowest group id with the same 128-bit member hash."""
    signature_cols = ["size", "hash_0", "hash_1"]
    group_signatures = materialize(
        members.groupBy("group_id").agg(
            count("*").alias("size"),
            bit_xor(xxhash64(lit(0), "tab_id")).alias("hash_0"),
            bit_xor(xxhash64(lit(1), "tab_id")).alias("hash_1"),
            expr("bit_xor(shiftleft(1L, hash(tab_id) & 63))").alias("bitmap"),
        )
    )
    sets = group_signatures.groupBy(*signature_cols).agg(
        F.min("group_id").alias("set_id"), count("*").alias("copies")
    )
    return materialize(
        skew_join(group_signatures, sets, signature_cols, spread_by=["group_id"]).drop(
            "hash_0", "hash_1"
        )
    )


def _rank_by_rarity(elements: DataFrame) -> DataFrame:
    """Add the set ``size`` and ``remaining``, the count of tabs from this one on, rarest first."""
    elements = materialize(elements)
    with_frequency = skew_join(
        elements, elements.groupBy("tab_id").count(), ["tab_id"], spread_by=["set_id"]
    )
    return materialize(
        with_sequence_columns(with_frequency, "set_id", ["count", "tab_id"]).selectExpr(
            *elements.columns, "total AS size", "total - number + 1 AS remaining"
        )
    )


def _find_similar_sets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(set_id, other_set_id, shared, either)`` for each similar pair of distinct sets."""
    size = col("size")
    other_size = col("other_size")
    remaining = col("remaining")

    def meets_threshold(overlap: Column, union_size: Column) -> Column:
        return overlap * threshold.denominator >= union_size * threshold.numerator

    # At the first tab two sets share, ``remaining`` is an upper bound on their overlap. The best
    # case is a subset for the larger set, and a set of equal size for the smaller one.
    fields = ["set_id", "size", "remaining", "bitmap"]
    entries = elements.withColumn("entry", struct(*fields))
    probe_prefixes = split_into_tiles(
        entries.filter(meets_threshold(remaining, size)), ["tab_id"], "entry"
    )
    index_prefixes = split_into_tiles(
        entries.filter(meets_threshold(remaining, 2 * size - remaining)),
        ["tab_id"],
        "entry",
    )
    # Each bit that differs between the bitmaps implies a tab in the sets' symmetric difference.
    bitmap_bound = expr("(size + other_size - bit_count(bitmap ^ other_bitmap)) div 2")
    max_overlap = least("remaining", "other_remaining", bitmap_bound)
    candidates = (
        generate_cross_pairs(probe_prefixes, index_prefixes, ["tab_id"])
        .select("one.*", "other.*")
        .toDF(*fields, *(f"other_{name}" for name in fields))
        .filter("size > other_size OR size = other_size AND set_id > other_set_id")
        .filter(meets_threshold(max_overlap, size + other_size - max_overlap))
        .select("set_id", "other_set_id", (size + other_size).alias("sizes"))
        .distinct()
    )
    set_members = elements.select("set_id", "tab_id")
    return (
        candidates.join(set_members.toDF("other_set_id", "tab_id"), "other_set_id")
        .join(set_members, ["set_id", "tab_id"], "left_semi")
        .groupBy("set_id", "other_set_id", "sizes")
        .agg(count("*").alias("shared"))
        .selectExpr("set_id", "other_set_id", "shared", "sizes - shared AS either")
        .filter(meets_threshold(col("shared"), col("either")))
    )
