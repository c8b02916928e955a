"""Turn raw documents into packed training sequences: clean, detect language, deduplicate, pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage returns no rows for an empty input. The three filter stages preserve all input columns,
whatever their names; only ``doc_id``, ``text`` and ``lang`` are read.
"""

from pyspark.sql import DataFrame, SparkSession

from linkmail.llm.language import LanguageModel, filter_by_language
from linkmail.llm.quality import filter_by_quality
from linkmail.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_SIZE,
    compute_packing_layout,
)
from linkmail.llm.simhash import drop_near_duplicates
from linkmail.llm.tables import read_corpus_table
from linkmail.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop null, short, repetitive and mostly junk texts.

    Duplicate rows are treated identically and left for the deduplication stage.
    """
    return filter_by_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and keep texts in a known language.

    Unlabelled documents are classified like any other. Texts are dropped if they have no letters,
    use an unknown script or have no dominant language. If no document is labelled, there is no
    training data, so only texts without letters are dropped.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, SHINGLE_SIZE, MAX_HAMMING_DISTANCE)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row (null text counts as empty) and assign each chunk a sequence position."""
    return compute_packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("simhash_near_dedup", simhash_near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
