"""Exact top-k search by integer inner product, using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", PODS 2001. Candidates
and queries are hash-partitioned into blocks of bounded size, and each task searches one candidate
block for one query block. It sorts the candidates once per dimension and scans the sorted lists
inward from both ends, scoring each new vector. The values at the cursors give an upper bound on
the score of any unseen vector, so a query stops as soon as that bound can't beat its k-th result.

The bound is tight for low dimensions, sparse queries or uneven norms. On dense vectors of equal
norm it prunes little, and the search costs as much as a blocked matrix multiplication.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from linkmail.llm.arrays import flatten_lists, concat_ranges, offsets_to_parent_indices
from linkmail.llm.tasks import ship_package_to_executors
from linkmail.operators.skew import spread
from linkmail.workspace import materialize_with_metrics, get_shuffle_partitions

# Number of vector components per block, and number of scores a task holds in memory at once.
BLOCK_CELLS = 2**21
SCORE_CELLS = 2**20

HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null unless all components are finite."""
    values = embedding.cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs have a ``vec_id`` and an integer array ``vector``. A query never matches its own id
    and returns all candidates if there are fewer than ``k``. Ties go to the smaller id. Rows with a
    null id, vector or component are dropped. Rows are deduplicated by id, keeping the maximum
    vector. Shorter vectors are zero-padded. Ranking is exact for any score that fits in a bigint;
    larger scores are clamped to the bigint range, both in the output and when merging blocks. Other
    columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    ship_package_to_executors(spark)
    min_blocks = math.isqrt(get_shuffle_partitions(spark) - 1) + 1
    queries, n_query_blocks = _assign_blocks(
        queries, min_blocks, block_cells, result_cells=3 * k
    )
    candidates, n_candidate_blocks = _assign_blocks(candidates, min_blocks, block_cells)

    def replicate_to_cells(
        df: DataFrame, n_other_blocks: int, cell_expr: str
    ) -> DataFrame:
        replicated = df.selectExpr(
            "*", f"explode(sequence(0L, {n_other_blocks - 1})) AS facing"
        )
        return spread(
            replicated.selectExpr(f"{cell_expr} AS cell", "vec_id", "vector"), "cell"
        )

    replicated_queries = replicate_to_cells(
        queries, n_candidate_blocks, f"facing * {n_query_blocks} + block"
    )
    replicated_candidates = replicate_to_cells(
        candidates, n_query_blocks, f"block * {n_query_blocks} + facing"
    )
    hits = (
        replicated_queries.groupBy("cell")
        .cogroup(replicated_candidates.groupBy("cell"))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def threshold_search(
    queries: np.ndarray, vectors: np.ndarray, excluded_rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` keys and the number of vectors scored for it.

    With ``n`` vectors, a key is ``score * n + (n - 1 - row)``, so a single comparison also breaks
    ties. Missing results are negative infinity. ``excluded_rows`` holds one row index to skip per
    query, or -1 for none.
    """
    n = len(vectors)
    sorted_rows = np.argsort(vectors, axis=0)
    dimensions = np.arange(vectors.shape[1])
    top_keys = np.full((len(queries), k), -np.inf, vectors.dtype)
    n_scored = np.zeros(len(queries), np.int64)
    unseen = np.ones(n, bool)
    active = np.arange(len(queries))
    depth = 0
    while len(active):
        # Sorted access, shared by all queries: positive weights need one end, negative the other.
        prev_depth = depth
        depth = min(n, depth + 1 + depth // 2)
        new_rows = np.unique(
            [sorted_rows[prev_depth:depth], sorted_rows[n - depth : n - prev_depth]]
        )
        new_rows = new_rows[unseen[new_rows]]
        unseen[new_rows] = False

        # Random access: compute the full score of each newly seen vector.
        scaled_vectors = vectors[new_rows].T * n
        for chunk in np.array_split(
            active, 1 + len(active) * len(new_rows) // SCORE_CELLS
        ):
            keys = queries[chunk] @ scaled_vectors + (n - 1 - new_rows).astype(
                vectors.dtype
            )
            keys[excluded_rows[chunk, None] == new_rows] = -np.inf
            top_keys[chunk] = np.partition(
                np.hstack([top_keys[chunk], keys]), -k, axis=1
            )[:, -k:]
        n_scored[active] += len(new_rows)
        if not unseen.any():
            break

        weights = queries[active]
        min_values, max_values = vectors[
            sorted_rows[[depth, n - 1 - depth]], dimensions
        ]
        upper_bound = (
            np.maximum(weights, 0) @ max_values + np.minimum(weights, 0) @ min_values
        )
        active = active[
            top_keys[active].min(axis=1)
            < upper_bound * n + (n - 1 - int(unseen.argmax()))
        ]
    return top_keys, n_scored


def _assign_blocks(
    df: DataFrame, min_blocks: int, block_cells: int, result_cells: int = 0
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a ``block`` column, and the number of blocks."""
    vector = col("vector").cast("array<bigint>")
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall(vector, lambda x: x.isNotNull())
    )
    deduplicated_df = valid_df.groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    ).agg(F.max(vector).alias("vector"))
    materialized_df, metrics = materialize_with_metrics(
        deduplicated_df, rows=count("*"), width=coalesce(F.max(size("vector")), lit(0))
    )
    total_cells = metrics["rows"] * (metrics["width"] + 1 + result_cells)
    n_blocks = max(min_blocks, math.ceil(total_cells / block_cells))
    return (
        materialized_df.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks))),
        n_blocks,
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return HITS_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    n = len(candidate_ids)
    all_vectors = pa.concat_arrays(
        [*queries["vector"].chunks, *candidates["vector"].chunks]
    )
    query_matrix, candidate_matrix = np.split(
        _to_exact_matrix(all_vectors, n), [len(queries)]
    )
    positions = np.minimum(np.searchsorted(candidate_ids, query_ids), n - 1)

    top_keys, _ = threshold_search(
        query_matrix,
        candidate_matrix,
        np.where(candidate_ids[positions] == query_ids, positions, -1),
        k,
    )
    is_hit = top_keys > -np.inf
    keys = top_keys[is_hit]
    limits = np.iinfo(np.int64)
    scores = np.clip(keys // n, limits.min, limits.max).astype(np.int64)
    rows = n - 1 - (keys % n).astype(np.int64)
    return pa.table(
        [query_ids[is_hit.nonzero()[0]], candidate_ids[rows], scores],
        schema=HITS_SCHEMA,
    )


def _to_exact_matrix(vectors: pa.ListArray, n_candidates: int) -> np.ndarray:
    """Build a matrix of float64 (enabling BLAS) if every key fits exactly, else of Python ints."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(int(lengths.max()), 1)), np.int64)
    matrix[offsets_to_parent_indices(offsets), concat_ranges(0, lengths)] = values
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    fits_float64 = (max_abs**2 * matrix.shape[1] + 1) * n_candidates < 2**53
    return matrix.astype(np.float64 if fits_float64 else object)
