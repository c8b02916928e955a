import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from linkmail.llm.top_k import quantize, threshold_search, top_k_inner_products
from tests.llm.corpus import add_conflicting_columns
from tests.support import evaluate, rows, table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in sorted(queries.items()):
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(neg_scores)[:k], start=1)
        hits += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return hits


@pytest.mark.parametrize(
    ("dimensions", "largest", "k"),
    [(1, 3, 4), (2, 1, 7), (3, 50, 1), (24, 30, 20), (4, 2**29, 500)],
)
def test_top_k_matches_brute_force(spark, dimensions, largest, k):
    rng = random.Random(dimensions)
    vectors = {
        i: rng.choices(range(-largest, largest + 1), k=dimensions)
        for i in range(-9, 300)
    }
    queries = {i: vector for i, vector in vectors.items() if i % 9 == 0}
    top_k_df = top_k_inner_products(
        table(spark, VECTORS_SCHEMA, queries.items()),
        table(spark, VECTORS_SCHEMA, vectors.items()),
        k,
        2000,
    )
    assert sorted(rows(top_k_df)) == brute_force_top_k(queries, vectors, k)


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 99, (20_000, 3)).round()
    queries = rng.normal(0, 9, (30, 3)).round()
    keys, num_scored = threshold_search(queries, vectors, np.full(30, -1), 5)
    assert (np.sort(keys) // len(vectors) == np.sort(queries @ vectors.T)[:, -5:]).all()
    assert num_scored.max() < len(vectors) / 4


def test_handles_null_duplicate_and_variable_length_vectors(spark):
    valid_vectors = {1: [2, 1], 2: [], 3: [1], 4: [0, 5, 7], 5: [2, 1]}
    ignored_rows = [(1, [2, 1]), (3, [0, 9]), (6, None), (7, [1, None]), (None, [9, 9])]
    vectors_df = add_conflicting_columns(
        table(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *ignored_rows])
    )
    actual = sorted(rows(top_k_inner_products(vectors_df, vectors_df, 3)))
    assert actual == brute_force_top_k(valid_vectors, valid_vectors, 3)
    assert rows(top_k_inner_products(vectors_df, vectors_df.limit(0), 3)) == []
    assert rows(top_k_inner_products(vectors_df.limit(0), vectors_df, 3)) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    inputs = [[0.5, -0.01, 0.99], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized = evaluate(spark, "v array<float>", inputs, quantize(col("v"), 64))
    assert quantized == [[32, -1, 63], [], None, None, None, None]
