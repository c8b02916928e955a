"""Shared link features, top-N ranking and evaluation helpers for the models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat,
    desc,
    lit,
    regexp_extract,
    row_number,
    substring_index,
    transform,
)

from linkmail.functions.text import words
from linkmail.functions.urls import host


def prefix_terms(prefix: str, terms: Column) -> Column:
    """Prefix each term to distinguish it from the same word in another field."""
    return transform(terms, lambda term: concat(lit(prefix), term))


def extract_link_terms() -> Column:
    """Return a tab's distinct terms: title words, URL path ``/words`` and its ``@site``."""
    path = regexp_extract("url", r"\A(?:[^/?#]*+//[^/?#]*+)?([^?#]*)", 1)
    site = array_compact(array(substring_index(host("url"), ".", -2)))
    return array_distinct(
        concat(words("title"), prefix_terms("/", words(path)), prefix_terms("@", site))
    )


def top_n_per_key(scored: DataFrame, key: str, item: str, n: int) -> DataFrame:
    """Return ``(key, place, item)`` for each key's top ``n`` rows by ``score``.

    Ties go to the lower item. Spark limits each task to ``n`` rows per key before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(desc("score"), item))
    return scored.select(key, rank.alias("place"), item).filter(col("place") <= n)


def deterministic_sum(values: Column | str) -> Column:
    """Sum as decimals so the result is order-independent and equal scores tie in every run."""
    values = col(values) if isinstance(values, str) else values
    return F.sum(values.cast("decimal(18, 9)")).cast("double")


def compute_recall(ground_truth: DataFrame, predictions: DataFrame) -> float | None:
    """Return the fraction of ``ground_truth`` rows in ``predictions``, or ``None`` if it is empty."""
    joined = ground_truth.join(predictions, ground_truth.columns, "left")
    return joined.agg(avg(col("place").isNotNull().cast("int"))).first()[0]
