import re
from collections import Counter

from linkmail.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_docs_df,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, rows

# Synthetic lines mapped to the rule each one fails, or None if it passes.
LINES = {
    "A whole sentence.": None,
    "“Is it quoted?” \r": None,
    "これは文です。": None,
    "It costs $5 & is 10% cheaper than the one we saw last week.": None,
    f"{prose(1, 20)} Write to someone@mail.example": None,
    f"Our privacy policy is only one of the topics of this paragraph. {prose(2, 40)}": None,
    "   ": None,
    "Home | Products | About us.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read more…": "navigation",
    "© 2031 Some Company. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "A heading without an end": "punctuation",
    "keyword " * 40 + "www.shop.example": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "Win### big$$$ today.": "punctuation",
}


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_base_metrics_match_reference_implementation(spark):
    extra_texts = [
        "a b c",
        "a b c",
        "a a a a",
        "a b\nc #\n\n\na b\na b \nc #",
        "a b c d a b c",
    ]
    docs = edge_case_rows() + list(enumerate([*extra_texts, *LINES]))
    assessed_df = assess_quality(add_conflicting_columns(create_docs_df(spark, docs)))
    metrics_df = assessed_df.select(assessed_df.columns[:7])
    assert to_multiset(metrics_df) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in docs
    )
    assert assessed_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_removed_lines_are_counted_under_the_failed_rule(spark):
    assessed_df = assess_quality(create_docs_df(spark, enumerate(LINES))).orderBy(
        "doc_id"
    )
    for (line, rule), (removed_counts, clean_text) in zip(
        LINES.items(),
        rows(assessed_df.select("removed_lines", "clean_text")),
        strict=True,
    ):
        assert [name for name, count in removed_counts.items() if count] == (
            [rule] if rule else []
        ), line
        assert clean_text == ("" if rule else line)


def test_filter_keeps_cleaned_documents_within_max_lost_share(spark):
    body = prose(3, 100)
    menu = "Home | News | Contact\n"
    junk = "\n".join(f"item {i} of the list" for i in range(30))
    texts = [
        f"{menu}{body}\n\nAll rights reserved.",
        f"{body}\n{junk}",
        prose(4, 49),
        None,
        body,
    ]
    schema = "doc_id int, text string, n_chars bigint"
    docs_df = create_docs_df(spark, [(*row, 0) for row in enumerate(texts)], schema)
    filtered_df = filter_by_quality(add_conflicting_columns(docs_df))
    expected = [(0, f"{body}\n", len(body) + 1), (4, body, len(body))]
    assert [row[:3] for row in rows(filtered_df)] == expected
    assert filtered_df.columns == [*docs_df.columns, *CONFLICTING_COLUMN_NAMES]
    assert filter_by_quality(docs_df, QualityRules(max_lost_share=0.6)).count() == 3
    assert rows(filter_by_quality(docs_df.limit(0))) == []


def test_filter_evaluates_each_text_once_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        filter_by_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert [
        plan.count(operator) for operator in ("ArrowEvalPython", "split(", "Exchange")
    ] == [1, 1, 0]
