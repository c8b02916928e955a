"""Suggest tags for a link from the terms in its title and URL.

This is a multi-label problem with an unbounded number of tags, so the model is two tables rather
than a matrix: each tag's prior probability, and how much each term increases it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    inline,
    lit,
    log1p,
    struct,
)

from linkmail.links import Links
from linkmail.models.features import (
    top_n_per_key,
    extract_link_terms,
    deterministic_sum,
)
from linkmail.operators.skew import skew_join
from linkmail.sources.files import escape_glob
from linkmail.sources.tables import table_path, write_table
from linkmail.workspace import materialize_with_count, prepare_for_join

# Smoothing pseudo-count: each term gets this many extra links whose tags follow the priors.
PRIOR_LINKS = 8
# A term that raises a tag's probability by less than this is ignored for that tag.
MIN_GAIN = 0.1


def get_explicit_tags(links: Links) -> DataFrame:
    """Return the distinct ``(tab_id, tag)`` pairs from explicit group tags, ignoring group names."""
    return (
        links.bridge()
        .join(links.groups("tags"), "group_id")
        .select("tab_id", explode(array_compact("tags")).alias("tag"))
        .distinct()
    )


@dataclass(frozen=True)
class TagModel:
    """Tag model with ``priors`` as ``(tag, prior)`` and ``evidence`` as ``(term, tag, prior, gain)``."""

    priors: DataFrame
    evidence: DataFrame

    @classmethod
    def fit(cls, tabs: DataFrame, tags: DataFrame, model_dir: str) -> TagModel:
        """Train on the ``tabs`` (tab_id, title, url) that have ``tags`` and save to a new directory."""
        tagged_tabs = tabs.join(tags.select("tab_id").distinct(), "tab_id", "left_semi")
        examples, num_examples = materialize_with_count(
            tagged_tabs.select("tab_id", extract_link_terms().alias("terms"))
        )
        labelled = tags.join(examples, "tab_id")
        priors = labelled.groupBy("tag").agg((count("*") / num_examples).alias("prior"))
        priors = write_table(priors, model_dir, "priors")

        term = explode("terms").alias("term")
        term_counts = (
            examples.select(term).groupBy("term").agg(count("*").alias("seen"))
        )
        excess_count = col("count") - col("prior") * col("seen")
        evidence = (
            labelled.select(term, "tag")
            .groupBy("term", "tag")
            .count()
            .join(
                prepare_for_join(term_counts.filter("seen > 1"), partner=examples),
                "term",
            )
            .join(priors, "tag")
            .select(
                "term",
                "tag",
                "prior",
                (excess_count / (col("seen") + PRIOR_LINKS)).alias("gain"),
            )
            .filter(col("gain") >= MIN_GAIN)
        )
        return cls(priors, write_table(evidence, model_dir, "evidence"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TagModel:
        paths = (table_path(model_dir, name) for name in ("priors", "evidence"))
        return cls(*(spark.read.parquet(escape_glob(path)) for path in paths))

    def suggest(self, tabs: DataFrame, n: int = 3) -> DataFrame:
        """Return ``(tab_id, place, tag)`` for each tab's top ``n`` tags, combining terms by noisy-OR."""
        # A tag without evidence scores its prior, so only the n most frequent are needed as fallbacks.
        top_priors = self.priors.orderBy(desc("prior"), "tag").limit(n)
        default_tags = top_priors.agg(collect_list(struct("tag", "prior"))).scalar()
        # Scaled so that a single term gives exactly prior + gain.
        log_miss = log1p(-col("gain") / (1 - col("prior"))).alias("log_miss")
        terms = tabs.select("tab_id", explode(extract_link_terms()).alias("term"))
        term_evidence = skew_join(
            terms, self.evidence, ["term"], spread_by=["tab_id"]
        ).select("tab_id", "tag", "prior", log_miss)
        fallbacks = tabs.select("tab_id", default_tags.alias("defaults")).select(
            "tab_id", inline("defaults"), lit(0.0)
        )
        scored = (
            term_evidence.union(fallbacks)
            .groupBy("tab_id", "tag", "prior")
            .agg(
                (1 - (1 - col("prior")) * exp(deterministic_sum("log_miss"))).alias(
                    "score"
                )
            )
        )
        return top_n_per_key(scored, "tab_id", "tag", n)
