"""Batches of texts to token ids, with a ``tokenizer.json`` of the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from linkmail.llm.arrays import (
    ID_DTYPE,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    counts_to_offsets,
    to_string_array,
)
from linkmail.llm.words import ASCII_SPACES, WordCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORDS_PER_CALL = 32
# No word holds this, as a word ends before a space that follows a visible character.
_WORD_SEPARATOR = "~ "
# Both splits below part these from a letter, so a word needn't be encoded again with each of them.
_PUNCTUATION = ".,"

# Steps of a tokenizer that treat a word alike whatever stands beyond the white space around it.
_COLLAPSE_SPACES_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_LOCAL_NORMALIZERS = [
    _COLLAPSE_SPACES_NORMALIZER,
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
]
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR]) / name


class Tokenizer:
    """Gives the library's ids without added special tokens, truncation or padding.

    The file is read where the job is submitted and broadcast with this object. If its steps show
    that no token spans two words, each distinct word is encoded once per worker and job.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        first_split = next(iter(_steps(config["pre_tokenizer"], "pretokenizers")), {})
        word_local = _has_only_word_local_steps(config)
        self.ignores_spacing = word_local and first_split == _SPLIT_PRE_TOKENIZER
        self._by_word = self.ignores_spacing or (
            word_local and _BYTE_LEVEL_PRE_TOKENIZER.items() <= first_split.items()
        )

    def __getstate__(self) -> dict:
        per_worker = ("_library", "_cache")
        return {
            name: value for name, value in vars(self).items() if name not in per_worker
        }

    @property
    def version(self) -> str:
        """A digest of all that decides the ids: the file and the library's release."""
        return hashlib.sha256(
            f"{tokenizers.__version__}\n{self._definition}".encode()
        ).hexdigest()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, which must not be null."""
        if self._by_word:
            return self._cache.encode(texts, self._encode_words)
        encodings = self._library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, with ``end_id`` after each text, and the offsets of the texts."""
        ids, offsets = flatten_lists(self.encode(texts))
        ended = np.insert(ids.view(ID_DTYPE), offsets[1:], end_id)
        return ended, offsets + np.arange(len(offsets))

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(ASCII_SPACES, _PUNCTUATION.encode())

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # The post-processor only adds special tokens and moves offsets.
        config = json.loads(self._definition) | dict.fromkeys(
            ("post_processor", "truncation", "padding")
        )
        library = tokenizers.Tokenizer.from_str(json.dumps(config))
        if self._by_word:
            library.add_special_tokens([_WORD_SEPARATOR])
        return library

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """A call costs more than a word, so words go in as phrases, each closed by a divider."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(words, _WORD_SEPARATOR, "")
        )
        phrases = to_string_array(
            data, np.append(offsets[:-1:WORDS_PER_CALL], len(data))
        ).to_pylist()
        encodings = self._library.encode_batch_fast(phrases, add_special_tokens=False)

        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        divides = ids == self._library.token_to_id(_WORD_SEPARATOR)
        counts = np.diff(np.flatnonzero(divides), prepend=-1) - 1
        return to_list_array(ids[~divides], counts_to_offsets(counts))


def _steps(stage: dict | None, members: str) -> list[dict]:
    return stage.get(members, [stage]) if stage else []


def _has_only_word_local_steps(config: dict) -> bool:
    normalizers = _steps(config["normalizer"], "normalizers")
    added_tokens = config["added_tokens"]
    return (
        not config["model"].get("dropout")
        and all(step in _WORD_LOCAL_NORMALIZERS for step in normalizers)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
        and all(
            set(token["content"]).isdisjoint(_WORD_SEPARATOR + _PUNCTUATION)
            for token in added_tokens
        )
    )
