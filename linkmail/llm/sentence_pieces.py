"""SentencePiece encoding and decoding by suffix-array matching.

Each task concatenates the uncached words of a batch and indexes that text with a suffix array. A
binary search per piece finds all its occurrences; these lattice edges are sorted by position and
relaxed. A unigram model selects the highest-scoring path, and a BPE model the unique path
consistent with its merge order. In both cases the ids match those of the sentencepiece library,
which is used only to read the model file and to normalise text.
"""

import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from linkmail.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    to_string_array,
)
from linkmail.llm.lattice import NO_PIECE, Lattice, PieceIndex
from linkmail.llm.merge_order import MergeOrder
from linkmail.llm.tables import select_id_and_text
from linkmail.llm.tasks import map_batches
from linkmail.llm.words import ASCII_SPACES, WordCache

# The SentencePiece whitespace marker, and the decoded text of an unknown piece.
SPACE_SYMBOL = "▁"
UNKNOWN_TEXT = " ⁇ "


class SentencePieceModel:
    """A broadcastable unigram or BPE model from a ``.model`` file without user-defined symbols."""

    def __init__(self, path: str | Path):
        model = self._processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        piece_ids = range(model.get_piece_size())
        self._scores = np.array(
            [model.get_score(piece_id) for piece_id in piece_ids], np.float32
        )
        self._byte_ids = np.array(
            [piece_id for piece_id in piece_ids if model.is_byte(piece_id)], np.int32
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id).replace(SPACE_SYMBOL, " "): piece_id
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        # BPE models store merge ranks as scores, whereas unigram models store log probabilities.
        is_bpe = (self._scores == np.round(self._scores)).all()
        self._merges = MergeOrder(vocab, self._scores) if is_bpe else None
        self._index = PieceIndex(self._merges.reachable if is_bpe else vocab)

        non_initial_bytes = set(
            "".join(piece.lstrip(" ")[1:] for piece in vocab).encode()
        )
        spaces = ASCII_SPACES if len(self._byte_ids) else b" "
        self._word_spaces = bytes(
            space for space in spaces if space not in non_initial_bytes
        )
        self._adds_space = model.normalize("a").startswith(SPACE_SYMBOL)
        self._trims_spaces = not model.normalize(" ")
        # Surface forms of all pieces in mid-text position, followed by their start-of-text forms.
        self._surfaces = pa.array(
            [
                self._surface(piece_id, at_start)
                for at_start in (False, True)
                for piece_id in piece_ids
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalize = self._processor.normalize
        normalized = [
            normalize(text).replace(SPACE_SYMBOL, " ") for text in texts.to_pylist()
        ]
        return self._cache.encode(pa.array(normalized, pa.string()), self._encode_words)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        vocab_size = len(self._scores)
        unk_id = self._processor.unk_id()
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)

        # A piece is at the start of its text if all preceding pieces decode to nothing.
        surface_lengths = pc.binary_length(self._surfaces).to_numpy()
        bytes_before = counts_to_offsets(
            surface_lengths[ids + vocab_size if self._trims_spaces else ids]
        )
        at_start = (
            bytes_before[:-1]
            == bytes_before[offsets[:-1]][offsets_to_parent_indices(offsets)]
        )
        data, piece_offsets = flatten_bytes(
            self._surfaces.take(np.where(at_start, ids + vocab_size, ids))
        )
        # A control id ends a run of byte pieces, so a UTF-8 sequence cannot span it.
        run_bounds = np.union1d(offsets, np.flatnonzero(surface_lengths[ids] == 0))
        data, run_offsets = flatten_bytes(
            _decode_utf8(to_binary_array(data, piece_offsets[run_bounds]))
        )
        return to_string_array(data, run_offsets[np.searchsorted(run_bounds, offsets)])

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._word_spaces)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        lattice = Lattice.of(words, self._index)
        if self._merges:
            path_ids = lattice.agreeing_path(self._merges.may_follow)
        else:
            path_ids = lattice.highest_scoring_path(self._scores)
        data, offsets = flatten_bytes(words)
        unk_positions = lattice.uncovered()
        if len(self._byte_ids):
            path_ids[unk_positions] = self._byte_ids[data[unk_positions]]
        else:
            is_run_start = (np.diff(unk_positions, prepend=-2) > 1) | np.isin(
                unk_positions, offsets
            )
            path_ids[unk_positions[is_run_start]] = self._processor.unk_id()
        starts = np.flatnonzero(path_ids != NO_PIECE)
        return to_list_array(path_ids[starts], np.searchsorted(starts, offsets))

    def _surface(self, piece_id: int, at_start: bool) -> bytes:
        model = self._processor
        piece = model.id_to_piece(piece_id)
        if model.is_control(piece_id):
            return b""
        if model.is_unknown(piece_id):
            return UNKNOWN_TEXT.encode()
        if model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if at_start and (self._adds_space or self._trims_spaces):
            piece = piece.removeprefix(SPACE_SYMBOL)
        return piece.replace(SPACE_SYMBOL, " ").encode()


def encode_pieces(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without BOS or EOS ids.

    A null or empty text has no ids. Out-of-vocabulary characters fall back to byte pieces if the
    model has them, otherwise to one unknown id per run. Rows are encoded independently, so null or
    duplicate ids and duplicate rows don't affect the result. Other columns are ignored, and an
    empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        select_id_and_text(docs),
        lambda batch: [batch["doc_id"], broadcast_model.value.encode(batch["text"])],
        "doc_id bigint, ids array<int>",
    )


def decode_pieces(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``.

    A null list decodes to an empty string. Control ids produce no output, null and out-of-range ids
    are treated as unknown, and each byte piece that isn't part of valid UTF-8 becomes U+FFFD.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        encoded_df.select(col("doc_id").cast("bigint"), col("ids").cast("array<int>")),
        lambda batch: [batch["doc_id"], broadcast_model.value.decode(batch["ids"])],
        "doc_id bigint, text string",
        sized_by="ids",
    )


def round_trip_pieces(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return the :func:`encode_pieces` output plus ``decoded`` and ``lossless``, in one pass.

    A round trip is lossy only because of the model's normalisation, unknown pieces or a literal
    U+2581 in the text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        ids = broadcast_model.value.encode(batch["text"])
        decoded = broadcast_model.value.decode(ids)
        return [batch["doc_id"], ids, decoded, pc.equal(decoded, batch["text"])]

    schema = "doc_id bigint, ids array<int>, decoded string, lossless boolean"
    return map_batches(select_id_and_text(docs), round_trip_batch, schema)


def _decode_utf8(values: pa.BinaryArray) -> pa.StringArray:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in values.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
