"""Locale-independent text column expressions shared by the operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split ``text`` into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def has_word(text: Column) -> Column:
    return text.rlike(r"\S")
