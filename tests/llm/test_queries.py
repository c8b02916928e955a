"""Tests for the built-in queries and the corpus pipeline on the sample corpus."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from linkmail.llm import queries, queries_sql
from linkmail.llm.tables import read_corpus_table
from linkmail.llm.tokenizer import resolve_tokenizer_path
from linkmail.workspace import materialize
from tests.llm.corpus import (
    create_docs_df,
    reference_token_ids,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.llm.test_simhash import brute_force_groups
from tests.support import to_multiset, rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(
        sorted(rows(pq.read_table(f"{sample_dir}/documents.parquet").select([0, 1])))
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_quality, queries_sql.BASE_QUALITY_MEASURES),
        (queries.balanced_shards, queries_sql.SHARD_LAYOUT),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["line_quality", "balanced_shards", "nearest_embeddings"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    assert to_multiset(
        query(spark, sample_dir).select(expected.column_names)
    ) == to_multiset(expected)


def test_quality_rules_drop_junk_and_keep_clean_documents(spark, sample_dir):
    assessed_df = queries.line_quality(spark, sample_dir).filter("NOT base_failed")
    labelled_df = assessed_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        rows(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def test_token_files_and_counts_match_reference_tokenizer(spark, sample_dir, texts):
    token_ids = dict(
        zip(texts, reference_token_ids(queries.WORD_TOKENIZER_FILE, texts.values()))
    )
    checksums_df = queries.token_file_round_trip(spark, sample_dir).select(
        "doc_id", "ids_crc32"
    )
    expected_checksums = {
        i: zlib.crc32(np.array([*ids, 2], "<u4")) for i, ids in token_ids.items()
    }
    assert dict(rows(checksums_df)) == expected_checksums
    assert sorted(rows(queries.cached_token_counts(spark, sample_dir))) == [
        (i, len(texts[i].encode()), len(ids), len(ids) > 2048)
        for i, ids in token_ids.items()
    ]


def test_sentence_piece_round_trip_matches_reference_tokenizer(
    spark, sample_dir, texts
):
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE))
    )
    result_df = queries.sentence_piece_round_trip(spark, sample_dir).select(
        "doc_id", "ids", "lossless"
    )
    assert sorted(rows(result_df)) == [
        (i, processor.encode(text), True) for i, text in texts.items()
    ]


def test_simhash_groups_match_brute_force(spark, sample_dir, texts):
    assert sorted(rows(queries.simhash_groups(spark, sample_dir))) == [
        (i, f"{simhash:016x}", group)
        for i, simhash, group in brute_force_groups(list(texts.items()))
    ]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.language_spans(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    results = rows(labelled_df.select("doc_id", col("lang") == col("lang_pred")))
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _ in results)
    assert np.mean([is_correct for _, is_correct in results]) > 0.97


def test_mined_rules_block_pages_not_covered_by_site_rules(spark, data_root):
    verdicts_df = queries.url_verdicts(spark, str(data_root / "sf0.1")).filter(
        "rule IS NULL"
    )
    verdict_counts = to_multiset(
        verdicts_df.select(col("host").contains("casino"), "verdict")
    )
    assert verdict_counts[True, "block"] > 0 == verdict_counts[True, "allow"]
    assert verdict_counts[False, "allow"] > 3 * verdict_counts[False, "block"]


def test_packing_overhead_is_at_most_one_percent(spark, sample_dir):
    packed_df = queries.packed_sequences(spark, sample_dir)
    [(num_sequences, num_tokens)] = rows(
        packed_df.agg(count_distinct("sequence_id"), F.sum("length"))
    )
    assert num_tokens / 1024 <= num_sequences <= 1.01 * num_tokens / 1024


def test_pipeline_deduplicates_and_packs_most_documents(spark, sample_dir, texts):
    packed_ids = {
        doc_id
        for (doc_id,) in rows(corpus_pipeline.run(spark, sample_dir).select("doc_id"))
    }
    assert 0.6 * len(texts) < len(packed_ids) < 0.85 * len(texts)
    assert max(Counter(texts[doc_id] for doc_id in packed_ids).values()) == 1


def test_each_stage_retains_expected_documents(spark):
    clean_text = prose(1, 9000)
    input_rows = [
        (1, f"Home | News | Contact\n{clean_text}", "ka"),
        (2, clean_text, "ka"),
        (3, prose(2, 80), None),
        (4, prose(3, 80, "αβ γδ εζ ηθ"), None),
        (5, "Too short.", "ka"),
    ]
    docs_df, ids_by_stage = (
        create_docs_df(spark, input_rows, "doc_id bigint, text string, lang string"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        ids_by_stage.append({row[0] for row in rows(docs_df)})
    assert ids_by_stage == [{1, 2, 3, 4}, {1, 2, 3}, {1, 3}, {1, 3}]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    input_rows = [
        (*row, None if i % 5 == 0 else "ka") for i, row in enumerate(edge_case_rows())
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df = add_conflicting_columns(create_docs_df(spark, input_rows, schema))
    result_df = stage(spark, docs_df, "")
    assert rows(result_df)
    assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
    assert rows(stage(spark, docs_df.limit(0), "")) == []
