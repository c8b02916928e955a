import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from linkmail.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing_runs,
)
from linkmail.llm.queries import BYTE_TOKENIZER_FILE
from linkmail.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    create_docs_df,
    reference_token_ids,
    edge_case_rows,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import rows, table
from tests.support import override_conf as spark_settings

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
CAPACITY_AND_LENGTHS = st.integers(1, 40).flatmap(
    lambda capacity: st.tuples(st.just(capacity), st.lists(st.integers(1, capacity)))
)


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if best_fit := next(
            (other for other in large_lengths if bins[-1][0] + other <= capacity), None
        ):
            large_lengths.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def get_sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return sorted sequence lengths from ``(sequence_id, offset, length)`` placements.

    Asserts that the placements have no gaps or overlaps.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(CAPACITY_AND_LENGTHS, st.integers(1, 5))
def test_packing_plan_matches_reference_bin_packing(case, repeats):
    capacity, lengths = case[0], case[1] * repeats
    placements = {}
    for run in plan_packing_runs(Counter(lengths), capacity):
        for i in range(run.sequences * run.copies):
            sequence_index, copy_index = divmod(i, run.copies)
            offset = run.offset + copy_index * run.length
            placements[run.first_rank + i] = (
                run.first_sequence + sequence_index,
                offset,
                run.length,
            )
    assert [placements[rank][2] for rank in range(len(placements))] == sorted(lengths)
    assert get_sequence_lengths(placements.values()) == sorted(
        map(sum, reference_bin_packing(lengths, capacity))
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**12) for length in range(1, 1025)}
    assert len(plan_packing_runs(histogram, 1024)) < 5000


def test_placements_are_independent_of_partitioning_with_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [rng.choice([7, rng.randint(1, 100)]) for _ in range(1500)]
    pieces_df = add_conflicting_columns(
        table(spark, PIECES_SCHEMA, [(i, 0, size) for i, size in enumerate(lengths)])
    )

    def collect_placements() -> list[tuple]:
        packed_df = pack_pieces(pieces_df, 100).orderBy("doc_id")
        return rows(packed_df.select("sequence_id", "offset", "length"))

    baseline = collect_placements()
    assert get_sequence_lengths(baseline) == sorted(
        map(sum, reference_bin_packing(lengths, 100))
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_placements() == baseline


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    tokenizer = Tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    docs = edge_case_rows()
    packed_df = pack_pieces(
        split_into_pieces(
            add_conflicting_columns(create_docs_df(spark, docs)), tokenizer, 2, 128
        ),
        128,
    )
    sequences = {
        row[0]: unpack_token_ids(row[1]) for row in rows(assemble_sequences(packed_df))
    }
    assert max(map(len, sequences.values())) == 128

    expected = Counter()
    for (doc_id, _), ids in zip(
        docs, reference_token_ids(BYTE_TOKENIZER_FILE, [text for _, text in docs])
    ):
        ids = (*ids, 2)
        boundaries = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        expected.update(
            (doc_id, n, a, ids[a:b])
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        )
    assert expected == Counter(
        (doc_id, piece, start, tuple(sequences[sequence_id][offset : offset + length]))
        for doc_id, piece, start, length, _, sequence_id, offset in rows(packed_df)
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert rows(pack_pieces(table(spark, PIECES_SCHEMA, []), 10)) == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark, PIECES_SCHEMA, [(1, 0, 11), (2, 0, 0), (3, 0, None), (4, 0, 5)]
            ),
            10,
        )


def test_full_pieces_with_null_ids_are_spread_across_partitions(spark):
    full_pieces = [(None, 1, 8, i.to_bytes(32, "little")) for i in range(2000)]
    pieces_df = table(spark, f"{PIECES_SCHEMA}, ids binary", full_pieces)
    assignments = rows(
        pack_pieces(pieces_df, 8).select("sequence_id", spark_partition_id())
    )
    sequence_ids, partition_ids = zip(*assignments)
    assert sorted(sequence_ids) == list(range(2000))
    assert max(map(partition_ids.count, set(partition_ids))) < 500
