import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sort_array

from linkmail.functions import groups, text, times, urls
from tests.support import evaluate, fingerprint, utc


def check(spark, schema, expression, cases):
    assert dict(zip(cases, evaluate(spark, schema, cases, expression))) == cases


def test_strip_whitespace_handles_unicode_whitespace(spark):
    cases = {"\xa0 a\tb\u3000\n": "a\tb", "\u200ba": "\u200ba", " ": "", None: None}
    check(spark, "v string", text.strip_whitespace("v"), cases)


def test_pretty_size_changes_unit_at_10240(spark):
    cases = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        10_751: "10 kB",
        10_752: "11 kB",
        10_240 * 1024 - 513: "10239 kB",
        10_240 * 1024 - 512: "10 MB",
        100 * 1024**4: "100 TB",
        2**62: "4096 PB",
    }
    check(spark, "v bigint", text.pretty_size(col("v")), cases)


def _matches(haystack: str, term: str) -> bool:
    wildcards = {"%": ".*", "_": ".", "\\": ""}
    tokens = re.findall(r"(?s)\\.|.", term.lower())
    pattern = "".join(wildcards.get(token, re.escape(token[-1])) for token in tokens)
    return re.search(pattern, haystack, re.DOTALL) is not None


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab%_\\.$(\n🌱", max_size=7), min_size=20, max_size=20, unique=True
    ),
    st.lists(
        st.text("aB%%__\\.$(\n🌱", max_size=4), min_size=20, max_size=20, unique=True
    ),
)
def test_search_patterns_match_reference_regex(spark, texts, terms):
    cases = {
        (haystack, term): _matches(haystack, term)
        for haystack in texts
        for term in terms
    }
    is_match = text.contains_pattern(
        col("text"), text.build_search_pattern(col("term"))
    )
    check(spark, "text string, term string", is_match, cases)


def test_multiple_wildcards_avoid_catastrophic_backtracking(spark):
    is_match = text.contains_pattern(
        col("v"), text.build_search_pattern(lit("a%a%a%a%a%b"))
    )
    assert evaluate(
        spark, "v string", ["a" * 500_000, "a" * 500_000 + "b"], is_match
    ) == [False, True]


def test_host(spark):
    cases = {
        "https://WWW.A.example:8443/x": "www.a.example",
        "http://a.example?u=ftp://b": "a.example",
        "file:///home": None,
        "about:blank": None,
    }
    check(spark, "v string", urls.host("v"), cases)


def test_host_suffixes(spark):
    cases = {
        "https://d.A.example/": ["d.a.example", "a.example", "example"],
        "about:blank": None,
    }
    check(spark, "v string", urls.host_suffixes(urls.host("v")), cases)


def test_resume_url_updates_only_playback_offset(spark):
    cases = {
        ("/watch?v=1&t=274s#c", 12.9): "/watch?v=1&t=12#c",
        ("/watch?t&tt=1&t=2&a=t", 0.0): "/watch?t=0&tt=1&a=t",
        ("/watch?v=%7C|$1&", 1e14): "/watch?v=%7C|$1&&t=100000000000000",
        ("/watch?", 3.0): "/watch?t=3",
        ("/watch#a?t=1", 3.0): "/watch?t=3#a?t=1",
        ("/Watch?t=1", 3.0): "/Watch?t=1",
        ("/watch?t=1", None): "/watch?t=1",
        ("/watch?t=1", -0.1): "/watch?t=1",
        ("/watch?t=1", 1e15): "/watch?t=1",
        ("/watch?t=1", float("nan")): "/watch?t=1",
    }
    applied_once = urls.resume_url(col("url"), col("seconds"), "/watch")
    check(spark, "url string, seconds double", applied_once, cases)
    applied_twice = urls.resume_url(applied_once, col("seconds"), "/watch")
    check(spark, "url string, seconds double", applied_twice, cases)


def test_strip_playback_offset(spark):
    cases = {
        "/w?t=1": "/w",
        "/w?t=1&v=2&t#t=3": "/w?v=2#t=3",
        "/w?": "/w",
        "/w?&&t": "/w?&",
    }
    check(spark, "v string", urls.strip_playback_offset(col("v")), cases)


def test_url_hash_ignores_order_and_element_boundaries_but_not_duplicates(spark):
    url_lists = [
        ["b", "a"],
        ["ab"],
        ["a", None, "b"],
        ["a", "a"],
        [],
        ["🌱", "～"],
        None,
    ]
    assert evaluate(spark, "v array<string>", url_lists, groups.url_hash("v")) == [
        *[fingerprint(["ab"])] * 3,
        fingerprint(["aa"]),
        fingerprint([]),
        fingerprint(["～🌱"]),
        None,
    ]


def test_combine_tags(spark):
    inputs = [(" a  b", None), ("a\xa0b", ["A", None, "A", "c d"]), ("", [])]
    tags = sort_array(groups.combine_tags())
    assert evaluate(spark, "name string, tags array<string>", inputs, tags) == [
        ["", "a", "b"],
        ["A", "a\xa0b", "c d"],
        [""],
    ]


def test_parse_browser_time_ignores_timezone_suffix(spark):
    cases = {
        "2025-03-09T02:30:00.120Z": datetime(2025, 3, 9, 2, 30, 0, 120_000),
        "2025-03-09T02:30-08:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09": datetime(2025, 3, 9),
        "20250201T093000Z": datetime(2025, 2, 1, 9, 30),
        "2025-02-01T09:30:00,5Z": datetime(2025, 2, 1, 9, 30, 0, 500_000),
        "2025-02-01T09+0100": datetime(2025, 2, 1, 9),
        "2025-02-30T00:00:00Z": None,
        "2025": None,
        "last week": None,
    }
    check(spark, "v string", times.parse_browser_time(col("v")), cases)


def test_format_browser_time_truncates_to_milliseconds(spark):
    cases = {
        datetime(2025, 3, 9, 2, 30, 0, 120_999): "2025-03-09T02:30:00.120Z",
        datetime(1969, 1, 1): "1969-01-01T00:00:00.000Z",
        None: None,
    }
    check(spark, "v timestamp_ntz", times.format_browser_time(col("v")), cases)


def test_timestamp_ntz_conversions_use_utc(spark):
    fields = (2025, 3, 9, 2, 30, 0, 1)
    check(
        spark,
        "v timestamp_ntz",
        times.ntz_to_utc_timestamp("v"),
        {datetime(*fields): utc(*fields)},
    )
    check(
        spark,
        "v timestamp",
        times.utc_timestamp_to_ntz("v"),
        {utc(*fields): datetime(*fields)},
    )


def test_parse_epoch_millis_requires_integer(spark):
    cases = {
        "1730419200001": utc(2024, 11, 1, 0, 0, 0, 1000),
        "-1000": utc(1969, 12, 31, 23, 59, 59),
        "9" * 17: None,
        "9" * 30: None,
        "1e3": None,
        "12.0": None,
        "": None,
        None: None,
    }
    check(spark, "v string", times.parse_epoch_millis(col("v")), cases)
