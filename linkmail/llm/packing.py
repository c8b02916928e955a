"""Bin-pack tokenised documents into fixed-capacity sequences, splitting only oversized documents.

Pieces longer than a third of the capacity are *large*: at most two fit in a sequence. Each one,
longest first, is paired with the longest remaining large piece that fits. Smaller pieces are then
packed with best-fit decreasing: each goes into the smallest gap that fits it, and a new sequence is
opened only if there is none.

Placement depends only on lengths, so it is planned on the length histogram, which has at most
``capacity`` entries regardless of corpus size. The result matches a single sequential pass over
the whole corpus. Each piece is then joined to the plan on its rank in length order.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkmail.functions.binding import unique_column_name
from linkmail.llm.arrays import (
    to_binary_array,
    concat_ranges,
    counts_to_offsets,
    offsets_to_parent_indices,
)
from linkmail.llm.prefix_sums import TIEBREAKER_BITS, PrefixSums
from linkmail.llm.tables import select_id_and_text
from linkmail.llm.tasks import map_batches
from linkmail.llm.tokenizer import Tokenizer
from linkmail.workspace import materialize

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Columns that identify a piece, where present. doc_id alone may be duplicated or null.
PIECE_KEY_COLUMNS = ("doc_id", "piece", "ids", "ids_crc32")


def split_into_pieces(
    docs_df: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each full text, append ``end_id`` and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Every piece of a document except the first
    has exactly ``capacity`` tokens. A null or empty text yields one piece containing only the end
    id. Rows with null or duplicate ids are processed normally, other columns are ignored, and empty
    input returns no rows.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def split_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = broadcast_tokenizer.value.encode_documents(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = offsets_to_parent_indices(counts_to_offsets(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.where(
            piece_indices == 0, (doc_lengths[doc_indices] - 1) % capacity + 1, capacity
        )
        piece_offsets = counts_to_offsets(lengths)
        starts = piece_offsets[:-1] - offsets[doc_indices]
        return [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            starts,
            lengths,
            to_binary_array(ids, piece_offsets),
        ]

    return map_batches(select_id_and_text(docs_df), split_batch, PIECES_SCHEMA)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces_df`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Pieces of equal length are ordered by a hash of their
    ``PIECE_KEY_COLUMNS``, which mixes the corpus deterministically. Duplicate rows are each packed
    separately. Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are
    overwritten.
    """
    tiebreaker_col, rank_col, run_col = (
        unique_column_name(pieces_df, prefix) for prefix in ("tie", "rank", "run")
    )
    # The hash lets a hot length, such as that of full pieces, be split across key ranges.
    key_hash = xxhash64(
        *(name for name in PIECE_KEY_COLUMNS if name in pieces_df.columns)
    )
    pieces_df = materialize(
        pieces_df.withColumn(tiebreaker_col, pmod(key_hash, lit(2**TIEBREAKER_BITS)))
    )
    length = col("length")
    histogram = dict(
        pieces_df.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    prefix_sums = PrefixSums.of(
        pieces_df, length, col(tiebreaker_col), {rank_col: lit(1)}
    )
    ranked_df = prefix_sums.added_to(pieces_df, then=["doc_id", "piece"])

    planned_runs = np.array(plan_packing_runs(histogram, capacity), np.int64).reshape(
        -1, len(PackingRun._fields)
    )
    runs_df = pieces_df.sparkSession.createDataFrame(
        pa.table(list(planned_runs.T), names=PackingRun._fields)
    )
    run = col(run_col)
    rank_in_run = col(rank_col) - run["first_rank"]
    joined_df = ranked_df.join(
        broadcast(runs_df.select(struct("*").alias(run_col))),
        (length == run["length"])
        & (rank_in_run >= 0)
        & (rank_in_run < run["sequences"] * run["copies"]),
    )
    return joined_df.withColumns(
        {
            "sequence_id": run["first_sequence"]
            + call_function("div", rank_in_run, run["copies"]),
            "offset": run["offset"] + rank_in_run % run["copies"] * length,
        }
    ).drop(tiebreaker_col, rank_col, run_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    A sequence has at most ``capacity`` ids, which bounds the size of each ``collect_list``.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    empty_ids = lit(b"")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            aggregate(
                "members.ids", empty_ids, lambda acc, ids: concat(acc, ids)
            ).alias("ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


class PackingRun(NamedTuple):
    """Consecutive sequences that each hold ``copies`` equal-length pieces from ``offset`` on."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    copies: int
    offset: int


def plan_packing_runs(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Plan the packing of ``histogram[length]`` pieces per length, ranked by ascending length.

    Each length opens or splits only a few ranges of identically packed sequences, and a sequence
    holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so the plan's size is bounded by a
    function of the capacity alone.
    """
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    plan.match_large([length for length in lengths if 3 * length > capacity])
    for length in lengths:
        plan.best_fit(length)
    return plan.runs


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.runs: list[PackingRun] = []
        self._capacity = capacity
        self._left = dict(sorted(histogram.items()))
        self._end_rank = dict(zip(self._left, accumulate(self._left.values())))
        self._opened = 0
        self._gaps: list[int] = []
        self._ranges_by_gap: dict[int, list[range]] = defaultdict(list)

    def match_large(self, lengths_desc: list[int]) -> None:
        remaining, capacity = self._left, self._capacity
        for index, length in enumerate(lengths_desc):
            candidates = [
                other for other in lengths_desc[index:] if length + other <= capacity
            ]
            for candidate in candidates:
                num_pairs = (
                    remaining[length] // 2
                    if candidate == length
                    else min(remaining[length], remaining[candidate])
                )
                if num_pairs:
                    sequences = self._open(num_pairs)
                    gap = self._place(length, sequences, 1, capacity)
                    self._shelve(sequences, self._place(candidate, sequences, 1, gap))
            if remaining[length]:
                unpaired = self._open(remaining[length])
                self._shelve(unpaired, self._place(length, unpaired, 1, capacity))

    def best_fit(self, length: int) -> None:
        """Place all remaining pieces of ``length`` using best fit.

        The smallest gap that fits stays the best fit until no more pieces fit, so it is filled in
        bulk.
        """
        while num_remaining := self._left[length]:
            if not self._gaps or self._gaps[-1] < length:
                num_sequences = -(-num_remaining // (self._capacity // length))
                self._shelve(self._open(num_sequences), self._capacity)
            gap = self._gaps.pop(bisect_left(self._gaps, length))
            sequences = self._ranges_by_gap[gap].pop()
            copies = min(gap // length, num_remaining)
            filled = sequences[: num_remaining // copies]
            unused = sequences[num_remaining // copies :]
            self._shelve(filled, self._place(length, filled, copies, gap))
            self._shelve(unused, gap)

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _place(self, length: int, sequences: range, copies: int, gap: int) -> int:
        """Assign pieces to sequences with ``gap`` free tokens and return the remaining gap."""
        rank = self._end_rank[length] - self._left[length]
        offset = self._capacity - gap
        self.runs.append(
            PackingRun(length, rank, sequences.start, len(sequences), copies, offset)
        )
        self._left[length] -= len(sequences) * copies
        return gap - copies * length

    def _shelve(self, sequences: range, gap: int) -> None:
        if sequences and gap:
            insort(self._gaps, gap)
            self._ranges_by_gap[gap].append(sequences)
