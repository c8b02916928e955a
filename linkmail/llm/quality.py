"""Line-first cleaning: remove the lines that aren't prose, then judge what a document has lost.

The line rules are column expressions, so nothing is shuffled and a text stays where it was read.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from linkmail.functions.binding import let, unique_column_name, with_computed_columns
from linkmail.functions.text import UNICODE_SPACES
from linkmail.llm.arrays import (
    flatten_bytes,
    counts_to_offsets,
    offsets_to_parent_indices,
    is_char_start,
    to_string_array,
)
from linkmail.llm.tables import text_or_empty
from linkmail.llm.tasks import apply_text_udf
from linkmail.llm.text import has_word
from linkmail.llm.words import is_ascii_space

# Characters that prose has little use for.
SYMBOLS = "#*$%&|<>"
# What ends a sentence, in several scripts, and what may still follow it on a line.
SENTENCE_TERMINATORS = ".!?…。！？؟।"
CLOSING_PUNCTUATION = "\"'”’“»«)]」』"
# What stands between the entries of a menu or a breadcrumb trail.
MENU_SEPARATOR_PATTERN = r"\|| [>»›→•·] "
# Whole lines that only lead elsewhere.
MENU_ENTRIES = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "main menu",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases that mark a short line as a site's or a publisher's standing notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)

WORD_STATISTICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds; lengths are in characters. Override :meth:`line_rules` to add rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    max_symbol_share: float = 0.15
    min_paragraph_length: int = 80
    max_menu_entry_length: int = 30
    max_notice_length: int = 200

    def line_rules(self, line: Column) -> dict[str, Column]:
        """By name, whether a line fails a rule. A line is charged to the first that it fails."""
        return {
            "navigation": self._is_navigation(line),
            "boilerplate": self._is_boilerplate(line),
            "punctuation": self._is_unfinished(line) | self._is_cluttered(line),
        }

    def _is_navigation(self, line: Column) -> Column:
        """Three or more short entries between separators, or a known entry on its own."""
        length = F.length(line)
        longest = self.max_menu_entry_length
        entries = regexp_count(line, lit(MENU_SEPARATOR_PATTERN)) + 1
        bare = lower(btrim(line, lit(UNICODE_SPACES + SENTENCE_TERMINATORS)))
        is_list = entries >= greatest(lit(3), length / longest)
        return is_list | ((length <= longest) & bare.isin(*MENU_ENTRIES))

    def _is_boilerplate(self, line: Column) -> Column:
        return (F.length(line) <= self.max_notice_length) & lower(line).rlike(
            "|".join(BOILERPLATE_PHRASES)
        )

    def _is_unfinished(self, line: Column) -> Column:
        """No sentence ends the line. A paragraph that has whole sentences may trail off."""
        last = right(rtrim(line, lit(UNICODE_SPACES + CLOSING_PUNCTUATION)), lit(1))
        has_sentence = line.rlike(rf"[{SENTENCE_TERMINATORS}](?![!-~])")
        is_paragraph = (F.length(line) >= self.min_paragraph_length) & has_sentence
        return ~last.isin(*SENTENCE_TERMINATORS) & ~is_paragraph

    def _is_cluttered(self, line: Column) -> Column:
        plain = regexp_replace(line, f"[{SYMBOLS}]++|[!?]{{2,}}+", "")
        return F.length(plain) < (1 - self.max_symbol_share) * F.length(line)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``doc_id``, the measures of its whole text, its ``clean_text`` and the verdict, per row.

    Words are runs of anything but ASCII white space. ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words`` (words in a
    three-word window that occurs twice or more) describe the text as given. ``base_failed`` means
    too few words or too many repeated ones. ``removed_lines`` counts the lines that failed each
    rule, and ``lost_share`` is their share of the characters in lines with a word. A document is
    ``kept`` if it passes the base rules and loses at most ``max_lost_share``.

    Blank lines stay. A null text is treated as empty: all measures are 0 and it isn't kept. Each
    row is judged alone, so null or repeated ids and repeated rows change nothing. Other columns
    are ignored, and an empty table gives no rows.
    """
    assessed, name = _with_assessment(docs.select("doc_id", "text"), rules)
    return assessed.select("doc_id", f"{name}.*")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with their clean text and all their columns.

    ``n_chars``, if there is such a column, follows the new text.
    """
    assessed, name = _with_assessment(docs, rules)
    clean_text = col(name)["clean_text"]
    changed = {"text": clean_text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(clean_text).cast("bigint")
    return assessed.where(col(name)["kept"]).withColumns(changed).drop(name)


def _with_assessment(docs: DataFrame, rules: QualityRules) -> tuple[DataFrame, str]:
    text = text_or_empty()
    counted = unique_column_name(docs, "counted")
    name = unique_column_name(docs, "assessment")
    words = col(counted)
    base_failed = (words["n_words"] < rules.min_words) | (
        100 * words["n_repeat_words"] > rules.max_repeat_percent * words["n_words"]
    )

    def judge(line: Column) -> Column:
        failures = (when(fails, rule) for rule, fails in rules.line_rules(line).items())
        verdict = when(has_word(line), coalesce(*failures, lit("prose"))).otherwise(
            "blank"
        )
        return struct(line.alias("text"), verdict.alias("verdict"))

    def summarize(lines: Column) -> Column:
        def judged(*verdicts: str) -> Column:
            return F.filter(lines, lambda line: line["verdict"].isin(*verdicts))["text"]

        def characters(texts: Column) -> Column:
            return F.length(array_join(texts, ""))

        names = list(rules.line_rules(text))
        worded = judged("prose", *names)
        lost = coalesce(
            try_divide(characters(judged(*names)), characters(worded)), lit(0.0)
        )
        repeats = size(worded) - size(array_distinct(worded))
        removed = struct(*(size(judged(rule)).alias(rule) for rule in names))
        return let(
            lost,
            lambda lost_share: struct(
                *(
                    words[field].alias(field)
                    for field in ("n_words", "word_chars", "n_symbols")
                ),
                repeats.cast("bigint").alias("n_dup_lines"),
                words["n_repeat_words"].alias("n_repeat_words"),
                base_failed.alias("base_failed"),
                (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
                lost_share.alias("lost_share"),
                removed.alias("removed_lines"),
                array_join(judged("prose", "blank"), "\n").alias("clean_text"),
            ),
        )

    statistics = apply_text_udf(
        docs.sparkSession, compute_word_statistics, WORD_STATISTICS_SCHEMA, text
    )
    assessment = let(transform(split(text, "\n"), judge), summarize)
    assessed = with_computed_columns(
        docs.withColumn(counted, statistics), **{name: assessment}
    )
    return assessed.drop(counted), name


def compute_word_statistics(texts: pa.Array) -> pa.StructArray:
    """The word-level measures of a batch. Built-in functions would sort each text's windows."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_ascii_space(data)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[:-1] & in_word[1:]
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    word_bytes = counts_to_offsets(ends - starts)
    first_words = np.searchsorted(starts, offsets)

    def count(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(marked), bounds))

    words = (
        to_string_array(data[in_word], word_bytes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS.encode()])
    measures = {
        "n_words": np.diff(first_words),
        "word_chars": np.diff(word_bytes[first_words])
        - count(~is_char_start(data), offsets),
        "n_symbols": count(is_symbol, offsets),
        "n_repeat_words": count(
            _in_repeated_ngram(words, offsets_to_parent_indices(first_words)),
            first_words,
        ),
    }
    return pa.StructArray.from_arrays(list(measures.values()), list(measures))


def _in_repeated_ngram(
    words: np.ndarray, documents: np.ndarray, width: int = 3
) -> np.ndarray:
    """Windows are numbered one word at a time, so equal numbers mean equal windows of one text."""
    starts = np.flatnonzero(documents[: 1 - width] == documents[width - 1 :])
    windows = documents[starts].astype(np.int64)
    for shift in range(width):
        windows, _ = pd.factorize(windows * len(words) + words[starts + shift])
    repeated = starts[np.bincount(windows)[windows] > 1]
    covered = np.zeros(len(words), bool)
    for shift in range(width):
        covered[repeated + shift] = True
    return covered
