from collections import Counter

import pytest

from linkmail.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from linkmail.llm import token_counts
from linkmail.llm.tasks import map_batches
from linkmail.llm.token_counts import count_tokens
from linkmail.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    create_docs_df,
    reference_token_ids,
    edge_case_rows,
    rows_with_skewed_ids,
    add_conflicting_columns,
)
from tests.support import to_multiset, rows


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE])
def test_counts_match_reference_with_cold_and_warm_cache(
    spark, tmp_path, cluster_like, name
):
    docs_df = add_conflicting_columns(create_docs_df(spark, edge_case_rows()))
    tokenizer = Tokenizer(resolve_tokenizer_path(name))
    expected_ids = reference_token_ids(name, [text for _, text in edge_case_rows()])
    for was_cached in (False, True):
        assert to_multiset(
            count_tokens(docs_df, tokenizer, str(tmp_path / "cache"))
        ) == Counter(
            (doc_id, len((text or "").encode()), len(ids), was_cached)
            for (doc_id, text), ids in zip(edge_case_rows(), expected_ids)
        )


def test_appends_only_distinct_cache_misses_per_tokenizer(spark, tmp_path):
    cache_path = str(tmp_path / "cache")

    def run_count(name: str, *texts: str) -> tuple[list[bool], int]:
        tokenizer = Tokenizer(resolve_tokenizer_path(name))
        counts_df = count_tokens(
            create_docs_df(spark, enumerate(texts)), tokenizer, cache_path
        )
        cache_hits = [row[-1] for row in rows(counts_df.orderBy("doc_id"))]
        return cache_hits, spark.read.parquet(cache_path).count()

    assert run_count(WORD_TOKENIZER_FILE, "a b", "a b", " a\n\tb ", "c") == (
        [False] * 4,
        2,
    )
    assert run_count(WORD_TOKENIZER_FILE, "a  b", "d") == ([True, False], 3)
    assert run_count(BYTE_TOKENIZER_FILE, "a b", "a  b") == ([False, False], 5)


def test_cache_is_usable_after_empty_input(spark, tmp_path):
    tokenizer = Tokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    cache_path = str(tmp_path / "cache")
    assert rows(count_tokens(create_docs_df(spark, []), tokenizer, cache_path)) == []
    assert rows(
        count_tokens(create_docs_df(spark, [(1, "a b")]), tokenizer, cache_path)
    ) == [(1, 3, 2, False)]


def test_tokenizes_each_distinct_text_once_with_duplicate_ids(
    spark, tmp_path, cluster_like, monkeypatch
):
    input_counts = []

    def spy_map_batches(texts_df, *args):
        input_counts.append(texts_df.count())
        return map_batches(texts_df, *args)

    monkeypatch.setattr(token_counts, "map_batches", spy_map_batches)
    docs = rows_with_skewed_ids()
    name = WORD_TOKENIZER_FILE
    tokenizer = Tokenizer(resolve_tokenizer_path(name))
    counts_df = count_tokens(
        create_docs_df(spark, docs), tokenizer, str(tmp_path / "cache")
    )
    doc_ids, texts = zip(*docs)
    expected = Counter(zip(doc_ids, map(len, reference_token_ids(name, texts))))
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == expected
    assert input_counts == [len(set(texts))]
