"""Classify URLs using hand-written site rules, falling back to mined association rules.

FP-growth finds the combinations of URL tokens associated with blocked examples. A rule is kept if
it meets the support and confidence thresholds and no other rule is a subset of it. Rules are
matched through an inverted index keyed by each rule's rarest token.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from linkmail.llm.text import ascii_lower
from linkmail.operators.skew import skew_join
from linkmail.sources.tables import empty_table
from linkmail.workspace import materialize, materialize_with_count

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "tokens array<string>, anchor string, support double, confidence double"

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]++"
# Every token contains a colon, so this item can't collide with one.
_BLOCKED_ITEM = "blocked"


class SiteRule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Match each page against the site rules, choosing the longest match.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The host follows the
    first ``://`` and is ASCII-lowercased. Host and path are empty if the URL is null or has no
    ``://``. Ties go to the rule listed first. If no rule matches, rule and verdict are null.
    """
    url = col("url").cast("string")
    host = col("host")
    path = col("path")
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        ascii_lower(_extract_url_part(url, 1)).alias("host"),
        _extract_url_part(url, 2).alias("path"),
    )
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def tokenize_url(url: Column) -> Column:
    """Return the distinct non-numeric host, path and query tokens, such as ``path:news``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(_TOKEN_PATTERN), 0
        )
        non_numeric_words = F.filter(words, lambda word: word.rlike(r"\p{L}"))
        return transform(
            non_numeric_words, lambda word: concat(lit(f"{prefix}:"), word)
        )

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_block_rules(
    examples: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_examples: int = 5,
) -> DataFrame:
    """Mine ``(tokens, anchor, support, confidence)`` rules from all ``(url, blocked)`` examples.

    Support is the fraction of examples that contain a rule's tokens and are blocked; it must cover
    at least ``min_examples`` examples. Confidence is the fraction of examples containing the tokens
    that are blocked. Examples are deduplicated and those with nulls are dropped. Returns no rules
    if there are too few examples.
    """
    valid_examples = examples.select("url", "blocked").dropna().distinct()
    labelled, n_examples = materialize_with_count(
        valid_examples.select(
            unhex(sha2(concat_ws(" ", "blocked", "url"), 256)).alias("example"),
            "blocked",
            tokenize_url(col("url")).alias("tokens"),
        )
    )
    min_count = max(min_examples, min_support * n_examples, 1)
    if n_examples < min_count:
        return empty_table(examples.sparkSession, RULES_SCHEMA)

    example_tokens = labelled.select(
        "example", "blocked", explode("tokens").alias("token")
    )
    items = materialize(_select_representative_tokens(example_tokens, min_count))
    baskets = (
        skew_join(example_tokens, items, ["token"], spread_by=["example"])
        .unionByName(labelled.select("example", "blocked"), allowMissingColumns=True)
        .groupBy("example", "blocked")
        .agg(collect_list("item").alias("items"))
        .select(
            array_compact(array_append("items", when(col("blocked"), _BLOCKED_ITEM)))
        )
    )
    # Subtract 0.5 so rounding can't raise the minimum count that FP-growth derives from the fraction.
    support = (-(-min_count // 1) - 0.5) / n_examples
    fp_growth = FPGrowth(minSupport=support, minConfidence=min_confidence)
    association_rules = fp_growth.fit(
        materialize(baskets.toDF("items"))
    ).associationRules
    item_parts = transform(array_sort("antecedent"), lambda item: split(item, " "))
    tokens = flatten(
        transform(item_parts, lambda parts: F.slice(parts, 2, size(parts)))
    )
    rules = materialize(
        association_rules.filter(col("consequent")[0] == _BLOCKED_ITEM).select(
            array_sort(tokens).alias("tokens"),
            tokens[0].alias("anchor"),
            "support",
            "confidence",
        )
    )
    token_lists = rules.select(col("tokens").alias("held"))
    redundant_rules = (
        _match_rules(token_lists, rules)
        .filter("tokens != held")
        .selectExpr("held AS tokens")
    )
    return materialize(rules.join(redundant_rules, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and
    ``confidence``. Site rules take precedence; see :func:`apply_site_rules`. Otherwise a URL is
    blocked if it contains all the tokens of a mined rule. All remaining URLs are allowed, including
    null and malformed ones. The reported mined rule has the highest confidence, then the highest
    support, then the tokens that sort last. Every row is classified, including duplicate rows and
    those with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    is_unmatched = col("rule").isNull()
    empty_tokens = array().cast("array<string>")
    site_results = apply_site_rules(pages, site_rules).withColumn(
        "held", when(is_unmatched, tokenize_url(col("url"))).otherwise(empty_tokens)
    )
    site_results = materialize(site_results.drop("url"))
    best_matches = (
        _match_rules(site_results.select("held").distinct(), mined_rules)
        .groupBy("held")
        .agg(F.max(struct("confidence", "support", "tokens")).alias("best"))
    )
    mined_verdict = when(col("best").isNull(), ALLOW).otherwise(BLOCK)
    return skew_join(
        site_results, best_matches, ["held"], spread_by=["page_id"], how="left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", mined_verdict).alias("verdict"),
        array_join("best.tokens", " ").alias("mined_rule"),
        "best.confidence",
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _select_representative_tokens(
    example_tokens: DataFrame, min_count: float
) -> DataFrame:
    """Return one ``(token, item)`` per group of frequent tokens that occur in the same examples.

    A URL template with n fixed words would otherwise produce 2^n equivalent frequent itemsets. A
    group's size is bounded because all its tokens occur in a single URL. An item is formatted as
    its example count followed by its tokens, so the rarest item sorts first.
    """
    token_stats = example_tokens.groupBy("token").agg(
        count("*").alias("examples"),
        count_if("blocked").alias("blocked"),
        bit_xor(xxhash64("example")).alias("signature"),
    )
    token_groups = (
        token_stats.filter(col("blocked") >= min_count)
        .groupBy("examples", "blocked", "signature")
        .agg(array_sort(collect_list("token")).alias("tokens"))
    )
    item = concat_ws(" ", format_string("%019d", "examples"), "tokens")
    return token_groups.select(col("tokens")[0].alias("token"), item.alias("item"))


def _match_rules(token_lists: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct token list in ``held`` to every rule whose tokens it contains.

    Exploded tokens carry only a digest of their list, so a very long URL isn't copied per token.
    """
    keyed_lists = token_lists.withColumn(
        "holder", unhex(sha2(array_join("held", " "), 256))
    )
    postings = keyed_lists.select("holder", explode("held").alias("anchor"))
    candidates = skew_join(postings, rules, ["anchor"], spread_by=["holder"]).join(
        keyed_lists, "holder"
    )
    return candidates.filter(size(array_except("tokens", "held")) == 0).drop("holder")
