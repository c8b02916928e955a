"""String helpers for trimming, joining arrays, wildcard search and human-readable sizes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    shiftright,
    struct,
    when,
)

# The characters with Unicode's White_Space property.
UNICODE_SPACES = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Size units in powers of 1024, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
NEXT_UNIT_THRESHOLD = 10240


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(UNICODE_SPACES))


def join_with_pipe(values: Column | str) -> Column:
    """Join the non-null elements of an array with ``|``. A null array returns null."""
    return array_join(values, "|")


def build_search_pattern(term: Column) -> Column:
    """Build a lower-cased search pattern for :func:`contains_pattern`.

    In the term, ``%`` matches any sequence of characters and ``_`` any single character, including
    line breaks. A backslash escapes the next character; a trailing backslash is dropped.
    """
    pattern = regexp_replace(lower(term), r"(\\[%_\\])|\\", "$1")
    first_literal = regexp_extract(pattern, r"(?:\\.|[^\\%_])++", 0)
    return struct(
        regexp_replace(first_literal, r"\\(.)", "$1").alias("piece"),
        when(first_literal != pattern, _to_regex(pattern)).alias("regex"),
    )


def contains_pattern(lowercase_text: Column, pattern: Column) -> Column:
    """Check whether lower-cased text contains a pattern from :func:`build_search_pattern`.

    A substring check on the term's first literal segment short-circuits most rows. ``LIKE``
    would compile a pattern per row when the term is a column, and backtrack on long texts.
    """
    regex = pattern["regex"]
    return lowercase_text.contains(pattern["piece"]) & (
        regex.isNull() | rlike(lowercase_text, regex)
    )


def _to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regex.

    Each ``%``-delimited segment is an atomic group that takes its leftmost match and never
    backtracks.
    """
    escaped = regexp_replace(pattern, r"([.^$*+?()\[\]{}|])", r"\\$1")
    underscores_replaced = regexp_replace(escaped, r"\G((?:\\.|[^\\_])*+)_", "$1.")
    wildcards_replaced = regexp_replace(
        underscores_replaced, r"\G((?:\\.|[^\\%])*+)%", "$1)(?>.*?"
    )
    return concat(lit(r"(?s)\A(?>.*?"), wildcards_replaced, lit(")"))


def words(text: Column | str) -> Column:
    """Tokenise ``text`` into lower-cased alphanumeric words. Null text returns an empty array."""
    lowercase_text = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercase_text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def pretty_size(size_bytes: Column) -> Column:
    """Format a byte count as an integer and unit (``10239 bytes``, ``10 kB``), rounding half up."""
    candidates = []
    for exponent, unit in enumerate(SIZE_UNITS):
        amount = shiftright(
            size_bytes.cast("bigint") + 1024**exponent // 2, 10 * exponent
        )
        text = concat(amount.cast("string"), lit(f" {unit}"))
        candidates.append(
            text if unit == SIZE_UNITS[-1] else when(amount < NEXT_UNIT_THRESHOLD, text)
        )
    return coalesce(*candidates)
