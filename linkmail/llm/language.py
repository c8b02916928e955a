"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages. Each candidate is scored with naive Bayes over
the word's character n-grams, and Viterbi decoding with a language switch penalty turns the word
scores into spans. A document's language is the one whose spans contain the most letters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from linkmail.functions.binding import unique_column_name
from linkmail.llm.arrays import (
    byte_to_char_positions,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
)
from linkmail.llm.spelling import (
    FEATURE_BITS,
    MAX_NGRAM_ORDER,
    NUM_SCRIPTS,
    CharSequence,
)
from linkmail.llm.tables import text_or_empty
from linkmail.llm.tasks import MAX_BATCH_BYTES, map_partitions, apply_text_udf
from linkmail.llm.viterbi import decode_best_spans
from linkmail.llm.words import Words
from linkmail.workspace import materialize

UNDETERMINED = "und"
# Maximum number of cells in the n-gram table. With many languages, features share hash buckets.
MODEL_CELLS = 2**23
# A language uses a script if the script accounts for more than this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01
SMOOTHING = 0.1
# Costs in nats. A single word's script can outweigh the switch penalty, but its n-grams cannot.
LANGUAGE_SWITCH_PENALTY = 8.0
MAX_WORD_COST = 6.0
WRONG_SCRIPT_COST = 1000.0

SPAN_TYPE = "struct<start: int, end: int, lang: string>"
PREDICTION_SCHEMA = f"lang_pred string, score double, spans array<{SPAN_TYPE}>"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with one row per language, in descending order of training text size."""

    languages: list[str]
    uses_script: np.ndarray
    log_likelihood: np.ndarray

    @classmethod
    def fit(cls, docs_df: DataFrame) -> LanguageModel:
        """Train on the full ``text`` of every row whose ``lang`` is neither null nor ``und``.

        Counts are pre-aggregated in each task before the shuffle. The data that is collected and
        later broadcast is bounded by ``MODEL_CELLS``. If the training data has no letters, the
        model always predicts ``und``.
        """
        labelled_df = docs_df.select(
            col("lang").cast("string"), text_or_empty().alias("text")
        )
        labelled_df = labelled_df.filter(col("lang") != UNDETERMINED)
        partial_df = map_partitions(
            labelled_df, _count_features, "lang string, cell int, n bigint"
        )
        counts_df = materialize(
            partial_df.groupBy("lang", "cell").agg(F.sum("n").alias("n"))
        )

        script_counts = counts_df.filter(col("cell") < NUM_SCRIPTS).toArrow()
        lang_totals = script_counts.group_by("lang").aggregate([("n", "sum")])
        languages = lang_totals.sort_by(
            [("n_sum", "descending"), ("lang", "ascending")]
        )["lang"]
        languages = languages.to_pylist() or [UNDETERMINED]
        letter_counts = _to_dense_matrix(script_counts, languages, NUM_SCRIPTS)
        uses_script = letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(
            axis=1, keepdims=True
        )

        num_buckets = 2 ** min(
            FEATURE_BITS, max(MODEL_CELLS // len(languages), 2).bit_length() - 1
        )
        by_bucket = counts_df.filter(col("cell") >= NUM_SCRIPTS).groupBy(
            "lang", ((col("cell") - NUM_SCRIPTS) % num_buckets).alias("cell")
        )
        ngram_counts = _to_dense_matrix(
            by_bucket.agg(F.sum("n").alias("n")).toArrow(), languages, num_buckets
        )
        return cls(languages, uses_script, _log_likelihood(ngram_counts))

    def prediction(
        self, spark: SparkSession, switch_penalty: float = LANGUAGE_SWITCH_PENALTY
    ) -> Column:
        """Return a struct column of predictions for ``text``; see :func:`identify_languages`."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark,
            lambda texts: broadcast_model.value.predict(texts, switch_penalty),
            PREDICTION_SCHEMA,
            text_or_empty(),
            batch_bytes=2 * MAX_BATCH_BYTES // max(4, len(self.languages)),
        )

    def predict(
        self, texts: pa.Array, switch_penalty: float = LANGUAGE_SWITCH_PENALTY
    ) -> pa.StructArray:
        words = Words.of(texts)
        scores, letter_counts, in_script_counts = self.score_words(words.distinct)
        spans = decode_best_spans(
            scores.take(words.numbers, axis=1), words.text_offsets, switch_penalty
        )
        span_doc_indices = np.searchsorted(words.text_offsets, spans.first, "right") - 1

        word_labels = np.repeat(spans.label, spans.last - spans.first + 1)
        in_script_cumsum = counts_to_offsets(
            in_script_counts[word_labels, words.numbers]
        )
        lang_shares = np.zeros((len(texts), len(self.languages)))
        span_letter_counts = (
            in_script_cumsum[spans.last + 1] - in_script_cumsum[spans.first]
        )
        np.add.at(lang_shares, (span_doc_indices, spans.label), span_letter_counts)
        doc_letter_counts = np.diff(
            counts_to_offsets(letter_counts[words.numbers])[words.text_offsets]
        )
        lang_shares /= np.maximum(doc_letter_counts, 1)[:, None]

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        doc_labels = np.where(
            doc_letter_counts > 0, lang_shares.argmax(axis=1), len(self.languages)
        )
        data, offsets = flatten_bytes(texts)
        byte_bounds = [
            words.byte_offsets[spans.first],
            words.byte_offsets[spans.last + 1],
        ]
        start, end, doc_start = byte_to_char_positions(
            data, np.stack([*byte_bounds, offsets[span_doc_indices]])
        )
        span_structs = pa.StructArray.from_arrays(
            [
                np.int32(start - doc_start),
                np.int32(end - doc_start),
                lang_codes.take(spans.label),
            ],
            ["start", "end", "lang"],
        )
        has_letters = doc_letter_counts[span_doc_indices] > 0
        span_offsets = np.searchsorted(
            span_doc_indices[has_letters], np.arange(len(texts) + 1)
        )
        doc_spans = to_list_array(span_structs.filter(has_letters), span_offsets)
        return pa.StructArray.from_arrays(
            [lang_codes.take(doc_labels), lang_shares.max(axis=1), doc_spans],
            ["lang_pred", "score", "spans"],
        )

    def score_words(
        self, words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score each word against each language.

        Returns the scores by language and word, the letter count of each word, and, by language
        and word, the number of letters in a script that the language uses.
        """
        chars = CharSequence.of(words)
        script_counts = chars.letters_by_script()
        in_script_counts = (
            self.uses_script.astype(np.float32) @ script_counts.T
        ).astype(np.int32)
        is_candidate = in_script_counts == in_script_counts.max(axis=0)

        bucket_mask = self.log_likelihood.shape[1] - 1
        features = [(hashes & bucket_mask).astype(np.intp) for hashes in chars.ngrams()]
        word_log_likelihoods = [
            np.bincount(
                chars.word, sum(row.take(buckets) for buckets in features), len(words)
            )
            for row in self.log_likelihood
        ]
        # Average over the n-gram orders: they overlap, so summing would overcount the evidence.
        scores = np.array(word_log_likelihoods, np.float32) / MAX_NGRAM_ORDER
        scores -= np.where(is_candidate, scores, -np.inf).max(axis=0)
        # Zero the scores of words in unknown scripts, whichever buckets their n-grams hash to.
        scores = np.maximum(scores, -MAX_WORD_COST) * in_script_counts.any(axis=0)
        scores[~is_candidate] = -WRONG_SCRIPT_COST
        return scores, script_counts.sum(axis=1).astype(np.int32), in_script_counts


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    switch_penalty: float = LANGUAGE_SWITCH_PENALTY,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` per row, predicted from ``text``.

    Spans are ``[start, end)`` ranges in code points and cover the whole text. The score is the
    fraction of letters that are both in a span of the predicted language and in a script it uses,
    so text in a script unseen during training scores 0. Ties go to the language with more training
    text. Null text or text without letters is labelled ``und``, with score 0 and no spans.

    Rows are scored independently, so null or duplicate ids and duplicate rows do not affect the
    predictions. Other columns are ignored, and empty input returns no rows. Requires no shuffle.
    """
    prediction = model.prediction(docs_df.sparkSession, switch_penalty)
    return docs_df.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged; see :func:`identify_languages` for the prediction. ``languages``
    defaults to every language in the model. Texts without letters are always dropped. If the model
    has learned no languages and none are specified, all other rows are kept.
    """
    allowed_langs = [
        lang for lang in languages or model.languages if lang != UNDETERMINED
    ]
    pred_col = unique_column_name(docs_df, "prediction")
    is_allowed = col(pred_col)["lang_pred"].isin(allowed_langs) & (
        col(pred_col)["score"] >= min_score
    )
    if not languages and not allowed_langs:
        is_allowed = size(col(pred_col)["spans"]) > 0
    return (
        docs_df.withColumn(pred_col, model.prediction(docs_df.sparkSession))
        .filter(is_allowed)
        .drop(pred_col)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Count a partition's features by language. Script cells come first, then n-gram cells."""
    num_cells = NUM_SCRIPTS + 2**FEATURE_BITS
    counts_by_lang = defaultdict(lambda: np.zeros(num_cells))

    def flush() -> Iterator[list]:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            nonzero_cells = np.flatnonzero(counts)
            yield [
                pa.repeat(lang, len(nonzero_cells)),
                nonzero_cells,
                counts[nonzero_cells].astype(np.int64),
            ]

    for batch in batches:
        for lang in batch["lang"].unique():
            words = Words.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
            chars = CharSequence.of(words.distinct)
            word_counts = np.bincount(words.numbers).astype(np.float64)
            counts, weights = counts_by_lang[lang.as_py()], word_counts[chars.word]
            counts[:NUM_SCRIPTS] += word_counts @ chars.letters_by_script()
            for features in chars.ngrams():
                counts[NUM_SCRIPTS:] += np.bincount(features, weights, 2**FEATURE_BITS)
            if len(counts_by_lang) * num_cells > MODEL_CELLS:
                yield from flush()
    yield from flush()


def _to_dense_matrix(
    counts: pa.Table, languages: list[str], num_columns: int
) -> np.ndarray:
    matrix = np.zeros((len(languages), num_columns))
    row_indices = pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
    matrix[row_indices, counts["cell"].to_numpy()] = counts["n"].to_numpy()
    return matrix


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to smoothed log-likelihoods.

    Cell 0 (reserved for "no n-gram") and cells unobserved in every language are left at 0, so they
    favour no language.
    """
    is_observed = counts.any(axis=0)
    is_observed[0] = False
    smoothed = counts[:, is_observed] + SMOOTHING
    log_probs = np.zeros(counts.shape, np.float32)
    log_probs[:, is_observed] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return log_probs
