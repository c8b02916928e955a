"""Jobs that train a model, score a holdout set and report evaluation metrics.

Metrics are logged and written to ``quality.json`` in a new directory, next to any saved ``model``.
"""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from linkmail.models import mail_categories, recommendations, tab_drops, topics
from linkmail.models.features import compute_recall
from linkmail.models.tag_suggestions import TagModel, get_explicit_tags
from linkmail.sources.files import Location
from linkmail.sources.tables import read_links, read_table
from linkmail.workspace import materialize, materialize_with_metrics, new_scratch_path

log = logging.getLogger(__name__)

# Proposed topics are reviewed manually, so keep their number small.
MAX_TOPICS = 32


def _is_holdout(id_column: str, modulus: int) -> Column:
    return col(id_column) % modulus == 0


def _log_holdout_metrics(
    spark: SparkSession, output_dir: str, **metrics: float | None
) -> None:
    Location(spark, f"{output_dir}/quality.json").write_text(json.dumps(metrics))
    log.info("Held-out quality in %s: %s.", output_dir, metrics)


def mail_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for uncategorized messages and for a 20% holdout set."""
    output_dir = new_scratch_path(spark, "mail-categories")
    email = read_table(spark, data_dir, "email").withColumn(
        "category", mail_categories.category()
    )
    should_score = isnull("category") | _is_holdout("id", 5)
    model = mail_categories.CategoryModel.fit(
        email.filter(~should_score), f"{output_dir}/model"
    )
    scored = model.predict(email.filter(should_score))
    predictions, metrics = materialize_with_metrics(
        scored.select("id", "category", "predicted_category"),
        accuracy=mail_categories.accuracy(),
    )
    _log_holdout_metrics(spark, output_dir, **metrics)
    return predictions


def tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags per link for untagged links and for a 20% holdout set."""
    output_dir = new_scratch_path(spark, "tag-suggestions")
    links = read_links(spark, data_dir)
    tabs = links.tabs("title", "url")
    tags = materialize(get_explicit_tags(links))
    train_tags = tags.filter(~_is_holdout("tab_id", 5))
    model = TagModel.fit(tabs, train_tags, f"{output_dir}/model")
    tabs_to_score = tabs.join(
        train_tags.select("tab_id").distinct(), "tab_id", "left_anti"
    )
    suggestions = materialize(model.suggest(tabs_to_score))
    holdout_tags = tags.filter(_is_holdout("tab_id", 5)).join(
        tabs, "tab_id", "left_semi"
    )
    _log_holdout_metrics(
        spark, output_dir, share_suggested=compute_recall(holdout_tags, suggestions)
    )
    return suggestions


def group_url_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional links per group, holding out 10% of memberships from training."""
    output_dir = new_scratch_path(spark, "recommendations")
    memberships = materialize(read_links(spark, data_dir).memberships("id", "position"))
    train = memberships.filter(~_is_holdout("id", 10)).drop("id")
    recommended = materialize(recommendations.recommend_tabs(train))
    holdout = memberships.filter(_is_holdout("id", 10)).select("group_id", "tab_id")
    _log_holdout_metrics(
        spark, output_dir, share_recommended=compute_recall(holdout, recommended)
    )
    return recommended


def tab_drop_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each link's drop probability for the latest versions and a 20% holdout of groups."""
    output_dir = new_scratch_path(spark, "tab-drops")
    features = tab_drops.build_membership_features(read_links(spark, data_dir))
    should_score = isnull("dropped") | _is_holdout("group_id", 5)
    model = tab_drops.fit(features.filter(~should_score), f"{output_dir}/model")
    predictions = materialize(tab_drops.predict(model, features.filter(should_score)))
    _log_holdout_metrics(
        spark, output_dir, area_under_roc=tab_drops.compute_roc_auc(predictions)
    )
    return predictions


def tab_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ungrouped tab to a named topic cluster, as a proposed collection.

    All links are clustered into at most ``MAX_TOPICS`` topics; raise it for finer-grained topics.
    """
    return topics.propose_collections(read_links(spark, data_dir), MAX_TOPICS)
