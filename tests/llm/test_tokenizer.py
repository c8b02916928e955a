import json
import pickle

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from linkmail.llm import words
from linkmail.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from linkmail.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, prose

# Fragments that exercise edge cases in word-boundary splitting.
WHITESPACE_CHARS = " \n\t\r\v\f\x1c\x85\xa0    　"
FRAGMENTS = [*WHITESPACE_CHARS, *"'.,1àéΣİ́😀", "s", "ll", "The", "~", "~ "]
TEXTS = st.lists(
    st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join), max_size=6
)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE])
def test_token_ids_match_reference_regardless_of_cache_state(name):
    tokenizer = Tokenizer(resolve_tokenizer_path(name))
    reference = tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(name)))

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS | st.just([text or "" for text in EDGE_CASE_TEXTS]))
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_reference()


def test_cache_resets_when_full_and_is_not_pickled(monkeypatch):
    monkeypatch.setattr(words, "CACHE_BYTES", 2000)
    tokenizer = Tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    pickled_size = len(pickle.dumps(tokenizer))
    texts = [prose(seed, 200) for seed in range(5)]
    encoded = [tokenizer.encode(pa.array([text]))[0].as_py() for text in texts]
    assert encoded == reference_token_ids(BYTE_TOKENIZER_FILE, texts)
    assert len(pickle.dumps(tokenizer)) == pickled_size


def test_context_dependent_tokenizer_encodes_whole_texts(tmp_path):
    config = json.loads(resolve_tokenizer_path(BYTE_TOKENIZER_FILE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    text = "first\nsecond third"
    expected = tokenizers.Tokenizer.from_file(str(path)).encode(text).ids
    assert Tokenizer(path).encode(pa.array([text])).to_pylist() == [expected]


@pytest.mark.parametrize("added", ["node.js", "js~"])
def test_added_token_is_not_split_or_falsely_matched(tmp_path, added):
    reference = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    )
    reference.add_tokens([added])
    reference.save(str(path := tmp_path / "extended.json"))
    text = "run node.js now, or js~ later"
    assert Tokenizer(path).encode(pa.array([text])).to_pylist() == [
        reference.encode(text).ids
    ]
