import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from linkmail.llm.lattice import PieceIndex
from linkmail.llm.queries import SENTENCEPIECE_MODEL_FILE
from linkmail.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
    round_trip_pieces,
)
from linkmail.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import create_docs_df, edge_case_rows, add_conflicting_columns
from tests.support import rows, table


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic vocabulary as a unigram model in protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))


def test_suffix_array_finds_all_occurrences():
    pieces = ["a", "an", "ana", "n", "nä", "ä", "zz"]
    text = "bananä anana".encode()
    index = PieceIndex({piece: piece_id for piece_id, piece in enumerate(pieces)})
    assert sorted(zip(*index.occurrences(np.frombuffer(text, np.uint8)))) == sorted(
        (start, start + len(piece.encode()), piece_id)
        for piece_id, piece in enumerate(pieces)
        for start in range(len(text))
        if text.startswith(piece.encode(), start)
    )


def test_encode_and_decode_match_reference_on_random_pieces(model, library):
    rng = random.Random(0)
    id_limits = [300, 2000, library.get_piece_size()]
    id_lists = [
        rng.choices(range(rng.choice(id_limits)), k=rng.randint(0, 12))
        for _ in range(6000)
    ]
    texts = [library.decode(ids) or "" for ids in id_lists]
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == texts
    texts += [char * count + "a" for char in " =-.a*" for count in range(1, 70)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_long_texts_without_word_boundaries(model, library):
    texts = [
        "a" * 300_000,
        " " * 50_001,
        "".join(random.Random(2).choices("aeinrst", k=20_000)),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_selects_highest_scoring_path(tmp_path):
    rng = random.Random(1)
    words = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("abé", repeat=size)
    ]
    vocab = [
        "▁",
        *words[:3],
        *rng.sample(words[3:], 40),
        *(f"▁{w}" for w in rng.sample(words, 20)),
    ]
    # Multiples of 1/64 sum exactly in floating point, so both implementations see the same ties.
    scores = {piece: -rng.randint(65, 640) / 64 for piece in vocab}
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(scores))
    unigram_model = SentencePieceModel(path)
    reference = SentencePieceProcessor(model_file=str(path))

    samples = [
        "".join(rng.choices("aaabbbéé x語", k=rng.randint(0, 40))) for _ in range(2000)
    ]
    encoded = unigram_model.encode(pa.array(samples))
    assert encoded.to_pylist() == reference.encode(samples)
    assert unigram_model.decode(encoded).to_pylist() == [
        reference.decode(ids) or "" for ids in encoded.to_pylist()
    ]


def test_round_trips_edge_case_rows(spark, model, library):
    docs_df = add_conflicting_columns(create_docs_df(spark, edge_case_rows()))
    expected_encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text in edge_case_rows()
    ]
    expected_decoded = [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in edge_case_rows()
    ]
    encoded_df = encode_pieces(docs_df, model)
    assert rows(encoded_df) == expected_encoded
    assert rows(decode_pieces(encoded_df, model)) == expected_decoded
    lossless = rows(round_trip_pieces(docs_df, model).select("lossless"))
    assert lossless == [("▁" not in (text or ""),) for _, text in edge_case_rows()]
    assert rows(decode_pieces(encode_pieces(docs_df.limit(0), model), model)) == []


def test_decodes_null_control_and_out_of_range_ids(spark, model):
    id_lists = [None, [1, 2], [None, -1, 10**6]]
    ids_df = table(spark, "doc_id bigint, ids array<bigint>", enumerate(id_lists))
    assert rows(decode_pieces(ids_df, model)) == [(0, ""), (1, ""), (2, " ⁇ " * 3)]
