"""Propose collections for ungrouped links by clustering them into topics.

A single link has too few words to reveal term co-occurrence, but a saved collection has enough.
Topics are therefore found by spherical k-means over the TF-IDF vectors of all collections and
ungrouped links, each weighted by its length, and every ungrouped link is assigned to the nearest
topic. Similar centroids are merged, so the number of topics adapts to the data, up to the caller's
maximum.
"""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from linkmail.functions.groups import name_key
from linkmail.links import Links
from linkmail.models.features import top_n_per_key, extract_link_terms
from linkmail.operators.skew import skew_join
from linkmail.workspace import materialize, materialize_with_count

# Terms are hashed into this many buckets, which bounds document size even for large collections.
NUM_TERM_HASHES = 2**20
NUM_FEATURES = 2**15
MIN_LINKS_PER_TERM = 3
# A term that exceeds both this fraction and this number of links is a large site's boilerplate.
BOILERPLATE_SHARE = 0.1
BOILERPLATE_MIN_LINKS = 30
# Added to every term's IDF so that no document is a zero vector.
BASE_IDF = 0.01
# Centroids with at least this cosine similarity are merged into one topic.
TOPIC_SIMILARITY_THRESHOLD = 0.3
WORDS_PER_NAME = 3

UNSORTED_ID = 0
UNSORTED_NAME = "unsorted"


def propose_collections(links: Links, max_topics: int, seed: int = 0) -> DataFrame:
    """Return ``(tab_id, url, title, cluster_id, cluster_name, cluster_size)`` per ungrouped tab.

    ``max_topics`` (at least 2) controls topic granularity and never excludes a link. Only links that
    share no informative term with other links are assigned to the ``unsorted`` cluster.
    """
    collection_tabs = (
        links.bridge().join(links.groups(name_key()), "group_id").drop("group_id")
    )
    grouped_ids = collection_tabs.select("tab_id").distinct()
    ungrouped_tabs = links.tabs("url", "title").join(grouped_ids, "tab_id", "left_anti")

    terms = materialize(_select_informative_terms(links))
    document_tabs = collection_tabs.distinct().unionByName(
        ungrouped_tabs.select("tab_id"), allowMissingColumns=True
    )
    documents = (
        skew_join(document_tabs, terms, ["tab_id"], spread_by=["name_key"])
        .groupBy("name_key", when(isnull("name_key"), col("tab_id")).alias("tab_id"))
        .agg(collect_set(pmod(F.hash("term"), lit(NUM_TERM_HASHES))).alias("codes"))
    )
    clustered = _assign_topics(documents, max_topics, seed).filter("name_key IS NULL")
    assignments = materialize(clustered.select("tab_id", "cluster_id"))

    assigned_tabs = ungrouped_tabs.join(assignments, "tab_id", "left").fillna(
        {"cluster_id": UNSORTED_ID}
    )
    clusters = (
        assigned_tabs.groupBy("cluster_id")
        .agg(count("*").alias("cluster_size"))
        .join(_name_clusters(assignments.join(terms, "tab_id")), "cluster_id", "left")
        .fillna({"cluster_name": UNSORTED_NAME})
    )
    # Safe to broadcast: there are at most max_topics + 1 clusters.
    return assigned_tabs.join(broadcast(clusters), "cluster_id").select(
        "tab_id", "url", "title", "cluster_id", "cluster_name", "cluster_size"
    )


def _select_informative_terms(links: Links) -> DataFrame:
    """Return ``(tab_id, term)`` pairs, excluding rare and boilerplate terms."""
    tabs, num_tabs = materialize_with_count(
        links.tabs(extract_link_terms().alias("terms"))
    )
    terms = tabs.select("tab_id", explode("terms").alias("term"))
    max_links_per_term = max(BOILERPLATE_SHARE * num_tabs, BOILERPLATE_MIN_LINKS)
    term_counts = terms.groupBy("term").count()
    vocabulary = term_counts.filter(
        col("count").between(MIN_LINKS_PER_TERM, max_links_per_term)
    ).select("term")
    return skew_join(terms, vocabulary, ["term"], spread_by=["tab_id"])


def _assign_topics(documents: DataFrame, num_centroids: int, seed: int) -> DataFrame:
    """Cluster the documents and add a 1-based ``cluster_id``."""
    documents, num_documents = materialize_with_count(
        documents.withColumn("weight", size("codes"))
    )
    if not num_documents:
        return documents.withColumn("cluster_id", lit(1))

    hashing_tf = HashingTF(
        inputCol="codes", outputCol="hashed", numFeatures=NUM_FEATURES, binary=True
    )
    hashed = hashing_tf.transform(documents)
    idf_weights = Vectors.dense(
        IDF(inputCol="hashed").fit(hashed).idf.toArray() + BASE_IDF
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="hashed", outputCol="features"
    )
    tfidf = idf_scaler.transform(hashed)
    # The default initialisation was observed to collapse several topics into one centroid.
    kmeans = KMeans(
        k=num_centroids,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=10,
        seed=seed,
    )
    model = kmeans.setWeightCol("weight").fit(tfidf)
    topic_ids = lit(_merge_centroids(np.array(model.clusterCenters())))
    return model.transform(tfidf).withColumn("cluster_id", get(topic_ids, "prediction"))


def _merge_centroids(centroids: np.ndarray) -> list[int]:
    """Return the topic id of each unit-length centroid, using average-linkage clustering.

    Merging stops when the highest similarity falls below ``TOPIC_SIMILARITY_THRESHOLD``.
    """
    similarities = centroids @ centroids.T
    topics = [[index] for index in range(len(centroids))]
    while len(topics) > 1:
        max_similarity, target, source = max(
            (similarities[np.ix_(a, b)].mean(), a, b)
            for a, b in combinations(topics, 2)
        )
        if max_similarity < TOPIC_SIMILARITY_THRESHOLD:
            break
        topics.remove(source)
        target.extend(source)
    topic_by_centroid = {
        index: topic_id
        for topic_id, topic in enumerate(topics, start=1)
        for index in topic
    }
    return [topic_by_centroid[index] for index in range(len(centroids))]


def _name_clusters(cluster_terms: DataFrame) -> DataFrame:
    """Name each cluster after the words that are frequent in it and rare in the others."""
    word = btrim("term", lit("/@")).alias("word")
    occurrences = cluster_terms.select("tab_id", "cluster_id", word).distinct()
    cluster_count = col("count")
    total_count = F.sum("count").over(Window.partitionBy("word"))
    counts = occurrences.groupBy("cluster_id", "word").count()
    scored = counts.withColumn("score", cluster_count / total_count * cluster_count)
    top_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        top_n_per_key(scored, "cluster_id", "word", WORDS_PER_NAME)
        .groupBy("cluster_id")
        .agg(array_join(top_words, " ").alias("cluster_name"))
    )
