"""Predict the probability that a link is dropped from the next version of its collection.

The model is a logistic regression over the link's terms and the stability of the link and its
collection so far. Later versions are used only for the label.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    log10,
    when,
)

from linkmail.links import Links
from linkmail.models.features import extract_link_terms
from linkmail.operators.versions import numbered_versions
from linkmail.workspace import materialize, materialize_with_count, prepare_for_join

NUM_TERM_FEATURES = 2**12
NUMERIC_FEATURES = (
    "was_kept",
    "kept_share",
    "is_first",
    "is_undated",
    "has_query",
    "age",
    "size",
    "place",
)


def build_membership_features(links: Links) -> DataFrame:
    """Return each membership's ``terms``, ``NUMERIC_FEATURES`` and ``dropped`` label.

    The label is null for the latest version of a collection.
    """
    history = numbered_versions(
        links.tab_group, previous=["group_id"], following=["group_id"]
    )
    previous_members = links.bridge(lit(True)).toDF(
        "tab_id", "previous_group_id", "in_previous"
    )
    next_members = links.bridge(lit(True)).toDF("tab_id", "next_group_id", "in_next")
    members = materialize(
        links.bridge("position")
        .join(links.tabs(), "tab_id", "left_semi")
        .join(history, "group_id")
        .join(previous_members, ["tab_id", "previous_group_id"], "left")
        .join(next_members, ["tab_id", "next_group_id"], "left")
        .select(
            "group_id",
            "tab_id",
            when(isnotnull("next_group_id"), isnull("in_next")).alias("dropped"),
            isnotnull("in_previous").alias("was_kept"),
            (col("number") == 1).alias("is_first"),
            isnull("saved_at").alias("is_undated"),
            log10("number").alias("age"),
            log10(greatest("position", lit(0)) + 1.0).alias("place"),
        )
    )
    version_stats = members.groupBy("group_id").agg(
        avg(col("was_kept").cast("int")).alias("kept_share"),
        log10(count("*")).alias("size"),
    )
    tab_features = links.tabs(
        extract_link_terms().alias("terms"), col("url").contains("?").alias("has_query")
    )
    member_features = members.join(
        prepare_for_join(version_stats, partner=members), "group_id"
    )
    return member_features.join(materialize(tab_features), "tab_id").select(
        "group_id", "tab_id", "dropped", "terms", *NUMERIC_FEATURES
    )


def fit(features: DataFrame, model_dir: str) -> PipelineModel:
    """Train on the labelled memberships and save the model to a new directory.

    If there are no labelled memberships, every predicted probability is 0.5.
    """
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="hashed",
            numFeatures=NUM_TERM_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "hashed"], outputCol="features"),
    ]
    encoded = PipelineModel(stages).transform(_select_labelled_rows(features))
    examples, num_examples = materialize_with_count(encoded.select("label", "features"))
    if num_examples:
        # Without standardisation, regularisation shrinks rare terms but barely affects common features.
        regression = LogisticRegression(
            regParam=0.002, standardization=False, maxIter=20
        )
        stages.append(regression.fit(examples))
    PipelineModel(stages).save(model_dir)
    # Reload because a freshly fitted model references the session, which isn't always serialisable.
    return PipelineModel.load(model_dir)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score memberships and return ``(group_id, tab_id, dropped, drop_probability)``."""
    scored = model.transform(features)
    is_trained = "probability" in scored.columns
    probability = vector_to_array(col("probability"))[1] if is_trained else lit(0.5)
    return scored.select(
        "group_id", "tab_id", "dropped", probability.alias("drop_probability")
    )


def compute_roc_auc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that a dropped link scores higher than a retained one."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="drop_probability")
    return evaluator.evaluate(_select_labelled_rows(predictions))


def _select_labelled_rows(df: DataFrame) -> DataFrame:
    return df.filter("dropped IS NOT NULL").withColumn(
        "label", col("dropped").cast("double")
    )
