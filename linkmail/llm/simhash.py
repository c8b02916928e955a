"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits differ in even fewer within one of their segments (Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012). Each segment
is therefore indexed separately. A fingerprint probes each index with a small Hamming ball around
its own segment, and candidates are verified on all 64 bits. Only distinct fingerprints are
searched, and only the final filter shuffles any text.
"""

from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from linkmail.functions.binding import let, unique_column_name
from linkmail.llm.tables import select_id_and_text, text_or_empty
from linkmail.llm.text import ascii_lower, split_words
from linkmail.operators.components import connected_components, summarize_components
from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize

FINGERPRINT_BITS = 64


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a bigint) and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null, empty and blank
    texts have fingerprint zero and are matched like any other. Rows with the same id and text count
    as one document. ``component_id`` is null only if all ids in the component are null. Other
    columns are ignored, and an empty input returns no rows.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_size))
    components_df = _assign_representatives(fingerprints_df, max_distance).select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    labelled_df = skew_join(
        fingerprints_df,
        components_df,
        ["fingerprint"],
        spread_by=["doc_id", "text_hash"],
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping the one row with the smallest id in each near-duplicate group.

    A row with a null id is kept only if all ids in its group are null, and groups that share their
    smallest id each keep a row. Within a group, ties on id are broken by the text hash and then by
    the other columns serialised as JSON. All columns are preserved, regardless of their names.
    """
    representatives_df = _assign_representatives(
        compute_fingerprints(docs, shingle_size), max_distance
    ).filter("first = leader")
    key_col, tiebreak_col, row_num_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "others", "copy")
    )
    # Use a struct as the join key so that null ids compare equal.
    representative_key = struct("leader.doc_id", "leader.text_hash")
    doc_key = struct(col("doc_id").cast("bigint").alias("doc_id"), _text_hash())
    retained_keys_df = materialize(
        representatives_df.select(representative_key.alias(key_col), "leader.n_rows")
    )
    keyed_df = docs.withColumn(key_col, doc_key)
    unique_df = keyed_df.join(
        retained_keys_df.filter("n_rows = 1"), key_col, "left_semi"
    )
    # Only rows with duplicate keys are sorted. If there are none, AQE skips their scan.
    duplicates_df = (
        keyed_df.join(
            materialize(retained_keys_df.filter("n_rows > 1")), key_col, "left_semi"
        )
        .withColumn(tiebreak_col, to_json(struct("*").dropFields("text", key_col)))
        .withColumn(
            row_num_col,
            row_number().over(
                Window.partitionBy(key_col).orderBy(tiebreak_col, "text")
            ),
        )
    )
    return unique_df.union(
        duplicates_df.filter(col(row_num_col) == 1).drop(tiebreak_col, row_num_col)
    ).drop(key_col)


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` of each full text.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of the text's word
    shingles, including duplicates. A-Z are lower-cased; a text with fewer than ``shingle_size``
    words forms one shingle. Bit counts are aggregated map-side, so only one row per document is
    shuffled. ``n_rows`` counts the rows with that id and text.
    """
    hashes = let(
        split_words(ascii_lower(col("text"))),
        lambda words: _hash_shingles(words, shingle_size),
    )
    texts_df = select_id_and_text(docs).select("*", _text_hash())
    shingles_df = texts_df.select(
        "doc_id", "text_hash", posexplode_outer(hashes).alias("at", "hash")
    )
    bit_exprs = [
        f"if(2 * sum(getbit(hash, {bit})) > count(hash), {_to_signed(1 << bit)}L, 0L)"
        for bit in range(FINGERPRINT_BITS)
    ]
    fingerprint = expr(" | ".join(bit_exprs)).alias("fingerprint")
    n_rows = expr("count_if(coalesce(at, 0) = 0)").alias("n_rows")
    return shingles_df.groupBy("doc_id", "text_hash").agg(fingerprint, n_rows)


def find_hamming_pairs(
    values_df: DataFrame,
    max_distance: int,
    segments: int = 2,
    bucket_limit: int | None = None,
) -> DataFrame:
    """Return all pairs ``(a, b)`` of distinct bigints within Hamming distance ``max_distance``.

    ``values_df`` must have one column, and the result may contain duplicate pairs. Two 32-bit
    segments keep buckets small up to tens of billions of values. Many near duplicates can still
    create a hot bucket, which would make the self-join quadratic. Values in a bucket larger than
    ``bucket_limit`` therefore probe their full Hamming ball instead, which is also exact and has a
    fixed cost per value. The limit defaults to the size of that ball, the break-even point.
    """
    values_df = values_df.toDF("a")
    if bucket_limit is None:
        bucket_limit = sum(
            comb(FINGERPRINT_BITS, distance) for distance in range(max_distance + 1)
        )
    index_df = _generate_probes(values_df, radii=[0] * segments)
    hot_buckets_df = (
        index_df.groupBy("segment", "key").count().filter(col("count") > bucket_limit)
    )
    hot_entries_df = index_df.join(
        materialize(hot_buckets_df), ["segment", "key"], "left_semi"
    ).select("a")
    skewed_df = materialize(hot_entries_df.distinct())
    non_skewed_df = values_df.join(skewed_df, "a", "left_anti")
    return _multi_index_search(
        non_skewed_df, non_skewed_df, max_distance, segments, mutual=True
    ).unionByName(
        _multi_index_search(
            skewed_df.repartition("a"),
            values_df,
            max_distance,
            segments=1,
            mutual=False,
        )
    )


def _assign_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``first`` document and its group's ``leader``."""
    document = struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash", "n_rows"
    )
    vertices_df = materialize(
        fingerprints_df.groupBy(col("fingerprint").alias("item")).agg(
            F.min(document).alias("first")
        )
    )
    edges_df = find_hamming_pairs(vertices_df.select("item"), max_distance)
    components_df = connected_components(edges_df).toDF("item", "component")
    return summarize_components(vertices_df, components_df, "first").select(
        col("item").alias("fingerprint"), "first", col("lowest").alias("leader")
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _hash_shingles(words: Column, shingle_size: int) -> Column:
    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            concat_ws(" ", *(get(words, start + i) for i in range(shingle_size)))
        )

    starts = sequence(lit(0), greatest(size(words) - shingle_size, lit(0)))
    return when(size(words) > 0, transform(starts, hash_shingle))


def _multi_index_search(
    queries_df: DataFrame,
    targets_df: DataFrame,
    max_distance: int,
    segments: int,
    mutual: bool,
) -> DataFrame:
    """Return query-target pairs within ``max_distance``. If ``mutual``, probe one direction only.

    The radii sum to ``max_distance - segments + 1``, so a pair that exceeds the radius in every
    segment also exceeds ``max_distance``. Segments with a negative radius are not probed.
    """
    radii = [(max_distance - segment) // segments for segment in range(segments)]
    probes_df = _generate_probes(queries_df, radii)
    index_df = _generate_probes(targets_df, [min(radius, 0) for radius in radii])
    if mutual:
        probes_df = probes_df.filter("key <= own_key")
    candidates_df = probes_df.join(
        index_df.select(col("a").alias("b"), "segment", "key"), ["segment", "key"]
    )
    pair_filter = expr("key < own_key OR a < b" if mutual else "a != b")
    return candidates_df.filter(
        pair_filter & (expr("bit_count(a ^ b)") <= max_distance)
    ).select("a", "b")


def _generate_probes(values_df: DataFrame, radii: list[int]) -> DataFrame:
    """Return the ``own_key`` and every probe ``key`` within the radius, per value and segment.

    Each iteration flips one more bit above the previous one. The segment's ``stop`` position is a
    sentinel that flips no bit.
    """
    bounds = [
        FINGERPRINT_BITS * segment // len(radii) for segment in range(len(radii) + 1)
    ]
    segment_exprs = [
        f"({segment} AS segment, {radius} AS radius, {start - 1} AS bit, {stop} AS stop, "
        f"a & {_to_signed(2**stop - 2**start)}L AS own_key)"
        for segment, (radius, start, stop) in enumerate(zip(radii, bounds, bounds[1:]))
        if radius >= 0
    ]
    probes_df = values_df.selectExpr("a", f"inline(array({', '.join(segment_exprs)}))")
    probes_df = probes_df.withColumn("key", col("own_key"))
    for num_flipped in range(max(radii)):
        next_bits_expr = (
            f"sequence(if(radius > {num_flipped}, least(bit + 1, stop), stop), stop)"
        )
        probes_df = probes_df.withColumn(
            "bit", explode(expr(next_bits_expr))
        ).withColumn("key", expr("if(bit < stop, key ^ shiftleft(1L, bit), key)"))
    return probes_df.select("a", "segment", "own_key", "key")


def _to_signed(unsigned: int) -> int:
    return (
        unsigned - 2**FINGERPRINT_BITS
        if unsigned >> (FINGERPRINT_BITS - 1)
        else unsigned
    )
