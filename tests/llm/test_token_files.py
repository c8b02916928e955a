from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkmail.llm import simple8b
from linkmail.llm.queries import WORD_TOKENIZER_FILE
from linkmail.llm.token_files import read_token_files, write_token_files
from linkmail.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    create_docs_df,
    sort_by_id,
    reference_token_ids,
    edge_case_rows,
    rows_with_skewed_ids,
    unpack_token_ids,
    add_conflicting_columns,
)
from tests.support import rows

EDGE_VALUES = [
    0,
    1,
    simple8b.ESCAPE - 1,
    simple8b.ESCAPE,
    simple8b.ESCAPE + 1,
    2**32 - 1,
]
ANY_BIT_WIDTH_INTS = st.integers(0, 32).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)
VALUES = st.sampled_from(EDGE_VALUES) | ANY_BIT_WIDTH_INTS
RUNS = st.lists(
    st.tuples(VALUES, st.sampled_from([1, 1, 1, 2, 7, 130, 250])), max_size=30
)


def reference_simple8b_encode(values: list[int]) -> list[int]:
    words = []
    while values:
        for selector, (count, width) in enumerate(
            zip(simple8b.SELECTOR_COUNTS, simple8b.SELECTOR_BIT_WIDTHS.tolist())
        ):
            if max(values[:count]) < 2**width:
                payload = sum(
                    value << slot * width for slot, value in enumerate(values[:count])
                )
                words.append(selector << 60 | payload)
                values = values[count:]
                break
    return words


@settings(max_examples=200, deadline=None, database=None)
@given(RUNS, st.sampled_from([1, 5, 256, 1000]))
def test_blocks_match_greedy_encoding_and_round_trip(runs, block_size):
    ids = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    sizes, _ = simple8b.split_into_blocks(np.array([len(ids)]), block_size)
    main, escapes = simple8b.encode(ids, sizes)
    for block_index, words in enumerate(
        np.split(main.words, main.block_offsets[1:])[:-1]
    ):
        block = ids[block_index * block_size :][:block_size]
        assert words.tolist() == reference_simple8b_encode(
            np.minimum(block, simple8b.ESCAPE).tolist()
        )
    assert simple8b.decode(main, escapes, sizes).tolist() == ids.tolist()


def test_large_id_is_escaped_without_increasing_bit_width():
    main, escapes = simple8b.encode(
        np.array([5, 2**31, 6, 7], np.uint32), np.array([4])
    )
    assert main.words.tolist() == [
        12 << 60 | 7 << 45 | 6 << 30 | simple8b.ESCAPE << 15 | 5
    ]
    assert escapes.words.tolist() == [15 << 60 | 2**31 - simple8b.ESCAPE]


@pytest.mark.parametrize("stated", [3, 40])
def test_unpack_raises_on_count_mismatch(stated):
    stream = simple8b.pack(np.full(12, 20_000, np.uint32), np.array([0, 12]))
    with pytest.raises(ValueError, match="stated number"):
        simple8b.unpack(stream, np.array([0, stated]))


def test_files_contain_all_documents_in_id_order(spark, tmp_path):
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    write_token_files(
        add_conflicting_columns(create_docs_df(spark, edge_case_rows())),
        path,
        tokenizer,
        end_id=2,
    )

    doc_ids, texts = zip(*sort_by_id(edge_case_rows()))
    token_ids = [
        [*encoded, 2] for encoded in reference_token_ids(WORD_TOKENIZER_FILE, texts)
    ]
    lengths = list(map(len, token_ids))
    actual = rows(read_token_files(spark, path).orderBy("start"))
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == list(
        zip(doc_ids, accumulate(lengths, initial=0), lengths, token_ids)
    )

    files = sorted((tmp_path / "tokens" / "documents").glob("*.parquet"))
    assert len(files) > 4
    assert [
        i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(doc_ids)


def test_skewed_ids_are_spread_across_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    docs = rows_with_skewed_ids()
    write_token_files(
        create_docs_df(spark, docs),
        path,
        Tokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE)),
        2,
    )

    doc_ids, texts = zip(*sort_by_id(docs))
    actual = rows(
        read_token_files(spark, path).orderBy("start").select("doc_id", "ids")
    )
    expected = zip(doc_ids, reference_token_ids(WORD_TOKENIZER_FILE, texts))
    assert [(doc_id, unpack_token_ids(ids)[:-1]) for doc_id, ids in actual] == list(
        expected
    )
    files = (tmp_path / "tokens" / "documents").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < len(docs) / 5


def test_empty_corpus_round_trips(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(
        create_docs_df(spark, []),
        path,
        Tokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE)),
        end_id=2,
    )
    assert rows(read_token_files(spark, path)) == []
