import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from linkmail.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_docs_df,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import rows, table


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(docs: list[tuple]) -> list[tuple]:
    simhashes = [
        (doc_id, reference_simhash(text)) for doc_id, text in dict.fromkeys(docs)
    ]
    groups = [{index} for index in range(len(simhashes))]
    for (i, (_, a)), (j, (_, b)) in combinations(enumerate(simhashes), 2):
        if (a ^ b).bit_count() <= 2 and groups[i] is not groups[j]:
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    non_null_ids = [
        [simhashes[m][0] for m in group if simhashes[m][0] is not None]
        for group in groups
    ]
    return [(*row, min(ids, default=None)) for row, ids in zip(simhashes, non_null_ids)]


def generate_near_duplicate_chain() -> list[tuple]:
    """Generate texts that each differ from the previous by one word, linking distant ones transitively."""
    words, docs = prose(77, 600).split(), []
    for i in range(60):
        words[i * 10] = "changed"
        docs.append((2000 - i, " ".join(words)))
    return [*docs, (3000, docs[0][1].upper())]


def test_near_duplicate_groups_match_brute_force(spark, cluster_like):
    docs = edge_case_rows() + generate_near_duplicate_chain()
    actual = rows(
        find_near_duplicate_groups(add_conflicting_columns(create_docs_df(spark, docs)))
    )
    expected = brute_force_groups(docs)
    assert Counter(
        (i, value % 2**64, group) for i, value, group in actual
    ) == Counter(expected)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected, 2)
    )


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_limit"),
    [
        (0, 2, None),
        (1, 2, None),
        (2, 2, None),
        (2, 2, 12),
        (2, 2, 0),
        (3, 2, None),
        (5, 3, 10**6),
    ],
)
def test_finds_all_hamming_pairs_in_normal_and_oversized_buckets(
    spark, distance, segments, bucket_limit
):
    rng = random.Random(distance)
    base_hashes = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [0, 1, 20, 21, 31, 32, 42, 43, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4))) for _ in range(400)
    )
    values = {rng.choice(base_hashes) ^ mask for mask in flip_masks}
    signed_df = table(
        spark, "value bigint", [(value - (value >> 63 << 64),) for value in values]
    )
    pairs = rows(find_hamming_pairs(signed_df, distance, segments, bucket_limit))
    assert {frozenset(value % 2**64 for value in pair) for pair in pairs} == {
        frozenset((a, b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= distance
    }


def test_keeps_one_row_per_group(spark):
    first, second = prose(1, 300), prose(2, 300)
    docs = [
        (5, first),
        (3, first),
        (3, first),
        (None, first),
        (4, second),
        (9, None),
        (8, " "),
    ]
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(create_docs_df(spark, docs))
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert sorted(row[:2] for row in rows(deduped_df)) == [
        (3, first),
        (4, second),
        (8, " "),
    ]


def test_keeps_one_row_per_group_when_all_ids_are_null(spark, cluster_like):
    unique_text = prose(1, 300)
    duplicate_text = prose(2, 300)
    docs = [
        (None, unique_text),
        (None, duplicate_text),
        (None, duplicate_text.upper()),
        (None, duplicate_text),
    ]
    deduped_rows = rows(drop_near_duplicates(create_docs_df(spark, docs)))
    assert sorted(text.lower() for _, text in deduped_rows) == sorted(
        [unique_text, duplicate_text]
    )


def test_groups_with_same_min_id_each_keep_one_row(spark):
    docs = [(7, prose(seed, 300)) for seed in range(3)]
    assert sorted(rows(drop_near_duplicates(create_docs_df(spark, docs)))) == sorted(
        docs
    )


def test_other_columns_break_ties_on_id_and_text(spark):
    docs = [(1, prose(1, 60), source) for source in ("web", "books", "news")]
    deduped_df = drop_near_duplicates(
        create_docs_df(spark, docs, "doc_id bigint, text string, source string")
    )
    assert rows(deduped_df.select("source")) == [("books",)]


def test_empty_input_produces_no_groups(spark):
    assert rows(find_near_duplicate_groups(create_docs_df(spark, []))) == []
