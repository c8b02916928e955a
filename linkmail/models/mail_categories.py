"""Classify email into the mail service's categories using naive Bayes over hashed words.

The model is a table of weights per feature and category, and scoring is a join against it, so the
number of categories is unbounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    struct,
    transform,
    when,
)

from linkmail.functions.text import words
from linkmail.models.features import prefix_terms
from linkmail.operators.skew import skew_join
from linkmail.sources.files import escape_glob
from linkmail.sources.tables import table_path, write_table
from linkmail.workspace import materialize

CATEGORY_PREFIX = "CATEGORY_"
NUM_FEATURES = 2**18
# Weights are fixed-point integers (millionths), so sums are order-independent and ties are stable.
WEIGHT_SCALE = 10**6

# Sentinel feature added to every training message, so the same aggregation also counts messages.
_ANY_MESSAGE = -1


def category() -> Column:
    """Return a message's alphabetically first category label, or null if it has none."""
    return array_min(
        F.filter("labels", lambda label: label.startswith(CATEGORY_PREFIX))
    )


def accuracy() -> Column:
    """Return an aggregate for the fraction of correct predictions among rows with a ``category``."""
    return avg((col("predicted_category") == col("category")).cast("int"))


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes email classifier.

    ``sizes`` holds the message and word counts per category. ``weights`` holds each feature's
    contribution to a category's score.
    """

    sizes: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, email: DataFrame, model_dir: str) -> CategoryModel:
        """Train on the messages that have a category and save the model to a new directory.

        Every category's counts are scaled to the same total. An unseen feature then has the same
        penalty in every category, so only observed feature-category pairs need a row.
        """
        labelled = email.withColumn("category", category()).filter(
            "category IS NOT NULL"
        )
        with_sentinel = array_append(_hash_features(), _ANY_MESSAGE)
        occurrences = labelled.select(
            "category", explode(with_sentinel).alias("feature")
        )
        counts = materialize(occurrences.groupBy("feature", "category").count())
        message_count = F.max(when(col("feature") == _ANY_MESSAGE, col("count"))).alias(
            "messages"
        )
        sizes = counts.groupBy("category").agg(
            message_count, F.sum("count").alias("words")
        )
        sizes = write_table(sizes, model_dir, "sizes")

        scaled_count = col("count") / col("words") * sizes.agg(avg("words")).scalar()
        weights = (
            skew_join(counts, sizes, ["category"], spread_by=["feature"])
            .filter(col("feature") != _ANY_MESSAGE)
            .select(
                "feature",
                "category",
                floor(log1p(scaled_count) * WEIGHT_SCALE).alias("weight"),
            )
        )
        return cls(sizes, write_table(weights, model_dir, "weights"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CategoryModel:
        paths = (table_path(model_dir, name) for name in ("sizes", "weights"))
        return cls(*(spark.read.parquet(escape_glob(path)) for path in paths))

    def predict(self, email: DataFrame) -> DataFrame:
        """Add a ``predicted_category`` per ``id``, using only the sender, subject and body.

        A message with no known words falls back to the most frequent category, or null if the
        model has no categories.
        """
        features = email.select("id", explode(_hash_features()).alias("feature"))
        predictions = (
            skew_join(features, self.weights, ["feature"], spread_by=["id"])
            .groupBy("id", "category")
            .agg(F.sum("weight").alias("score"))
            .groupBy("id")
            .agg(
                F.max(struct("score", "category"))["category"].alias(
                    "predicted_category"
                )
            )
        )
        default_category = self.sizes.agg(
            F.max(struct("messages", "category"))["category"]
        ).scalar()
        return email.join(predictions, "id", "left").withColumn(
            "predicted_category", coalesce("predicted_category", default_category)
        )


def _hash_features() -> Column:
    text = concat_ws(" ", "subject", "body")
    terms = concat(prefix_terms("from:", words("sender")), words(text))
    return array_distinct(
        transform(terms, lambda term: pmod(F.hash(term), lit(NUM_FEATURES)))
    )
