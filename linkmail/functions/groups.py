"""Keys, fingerprints and search tags for tab groups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    lower,
    sha2,
    sort_array,
    split,
)


def name_key(name: Column | str = "name") -> Column:
    """Return the lower-cased, untrimmed name: the key shared by all versions of a collection."""
    return lower(name).alias("name_key")


def combine_tags(name: Column | str = "name", tags: Column | str = "tags") -> Column:
    """Return the distinct union of the explicit tags and the words in the name.

    The name is split on ASCII whitespace; leading or trailing whitespace yields an empty tag.
    """
    return array_union(array_compact(coalesce(tags, array())), split(name, r"\s+"))


def url_hash(urls: Column | str) -> Column:
    """Return a group's fingerprint: the SHA-256 of its byte-sorted, concatenated URLs.

    Duplicates are included and null elements are ignored. A null array returns null.
    """
    return sha2(array_join(sort_array(urls), ""), 256)
