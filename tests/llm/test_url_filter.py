import random
from itertools import combinations

import pytest

from linkmail.llm.queries import SITE_RULES
from linkmail.llm.url_filter import classify_urls, mine_block_rules
from tests.llm.corpus import add_conflicting_columns
from tests.support import rows, table

PAGES_SCHEMA = "page_id bigint, url string"
EXAMPLES_SCHEMA = "url string, blocked boolean"


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/1?q=/#x": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/\ny://example.net/en/": (
            "net",
            "/\ny://example.net/en/",
            "net/",
            "block",
        ),
        "https://example.com/de/#top": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "https://É.org/fr/a": ("É.org", "/fr/a", "org/fr/", "allow"),
        "https://example.net?to=/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://planet/": ("planet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = add_conflicting_columns(table(spark, PAGES_SCHEMA, enumerate(cases)))
    empty_rules_df = mine_block_rules(table(spark, EXAMPLES_SCHEMA, []))
    actual = rows(
        classify_urls(pages_df, SITE_RULES, empty_rules_df).orderBy("page_id")
    )
    assert [row[1:5] for row in actual] == list(cases.values())
    assert rows(classify_urls(pages_df.limit(0), SITE_RULES, empty_rules_df)) == []


def test_mined_rules_and_verdicts_match_brute_force(spark, cluster_like):
    rng = random.Random(3)
    words = "free win prize news docs shop".split()
    baskets = [{word for word in words if rng.random() < 0.4} for _ in range(500)]
    labels = [
        ({"free", "win"} <= b or "prize" in b) != (rng.random() < 0.04) for b in baskets
    ]
    urls = [
        f"http://{n}/{'-'.join(sorted(basket))}" for n, basket in enumerate(baskets)
    ]

    expected = {}
    for tokens in (set(c) for size in range(1, 7) for c in combinations(words, size)):
        covered = [label for basket, label in zip(baskets, labels) if tokens <= basket]
        is_strong = sum(covered) >= 10 and sum(covered) >= 0.9 * len(covered)
        if is_strong and not any(rule < tokens for rule in expected):
            expected[frozenset(tokens)] = (
                sum(covered) / 500,
                sum(covered) / len(covered),
            )
    assert {frozenset({"prize"}), frozenset({"free", "win"})} <= expected.keys()

    ignored_rows = [(None, True), (urls[0], None), *[(urls[1], labels[1])] * 50]
    examples_df = table(spark, EXAMPLES_SCHEMA, [*zip(urls, labels), *ignored_rows])
    rules_df = mine_block_rules(examples_df, min_support=0.02)
    assert {
        frozenset(token.removeprefix("path:") for token in tokens): pytest.approx(
            tuple(metrics)
        )
        for tokens, _, *metrics in rows(rules_df)
    } == expected

    classified_df = classify_urls(
        table(spark, PAGES_SCHEMA, enumerate(urls)), (), rules_df
    ).orderBy("page_id")
    expected_blocked = [any(rule <= basket for rule in expected) for basket in baskets]
    assert [
        verdict == "block" for (verdict,) in rows(classified_df.select("verdict"))
    ] == expected_blocked


def test_long_url_template_yields_one_rule_and_site_rules_take_precedence(spark):
    template = "/".join(f"word{i}" for i in range(300))
    examples = [(f"http://1/{template}/{n}", True) for n in range(9)] + [
        ("http://1/", False)
    ]
    rules_df = mine_block_rules(table(spark, EXAMPLES_SCHEMA, examples))
    assert [len(tokens) for tokens, *_ in rows(rules_df)] == [300]

    blocked_url = f"http://b.example/{template}"
    allowlisted_url = f"http://b.org/fr/{template}"
    pages = [
        (1, blocked_url),
        (1, blocked_url),
        (1, "http://a/"),
        (None, blocked_url),
        (2, allowlisted_url),
    ]
    classified_df = classify_urls(
        table(spark, PAGES_SCHEMA, pages), SITE_RULES, rules_df
    ).select("page_id", "verdict")
    assert rows(classified_df.orderBy("page_id", "verdict")) == [
        (None, "block"),
        (1, "allow"),
        (1, "block"),
        (1, "block"),
        (2, "allow"),
    ]
