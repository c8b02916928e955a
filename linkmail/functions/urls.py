"""Extract hosts from URLs and rewrite video playback offsets.

Saved URLs are often malformed and ``parse_url`` rejects those, so these helpers use string
operations instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from linkmail.functions.binding import let

# Default substring that identifies a video URL. Callers can override it for other sites.
VIDEO_MARKER = "youtube.com/watch"
MAX_PLAYBACK_SECONDS = 1e15

_OFFSET_PARAM_PATTERN = r"&t(?:=[^&]*)?(?=&|\z)"


def host(url: Column | str) -> Column:
    """Extract the lower-cased host after ``://``, up to any port, path, query or fragment.

    Returns null if the URL has no host.
    """
    return nullif(lower(regexp_extract(url, r"://([^/?#:]*)", 1)), lit(""))


def host_suffixes(host_name: Column | str) -> Column:
    """Return the host and all its parent domains, so subdomain rules can use an equi-join."""
    return let(
        split(host_name, r"\."),
        lambda labels: transform(
            labels,
            lambda _, index: array_join(F.slice(labels, index + 1, size(labels)), "."),
        ),
    )


def resume_url(url: Column, seconds: Column, marker: str = VIDEO_MARKER) -> Column:
    """Set a video URL's ``t`` query parameter to the playback offset in whole seconds.

    The first ``t`` is replaced in place and any others are removed; if there is none, it is
    appended. The rest of the URL is preserved byte for byte. Non-video URLs and URLs with a null
    or out-of-range offset are returned unchanged.
    """
    query_parts = split(_extract_query_params(url), _OFFSET_PARAM_PATTERN, 2)
    query_params = concat_ws(
        "",
        get(query_parts, 0),
        lit("&t="),
        floor(seconds).cast("string"),
        regexp_replace(get(query_parts, 1), _OFFSET_PARAM_PATTERN, ""),
    )
    is_resumable = (
        (seconds >= 0) & (seconds < MAX_PLAYBACK_SECONDS) & url.contains(marker)
    )
    return when(is_resumable, _replace_query_params(url, query_params)).otherwise(url)


def strip_playback_offset(url: Column) -> Column:
    """Remove all ``t`` query parameters, and the ``?`` if the query string becomes empty."""
    return _replace_query_params(
        url, regexp_replace(_extract_query_params(url), _OFFSET_PARAM_PATTERN, "")
    )


def _extract_query_params(url: Column) -> Column:
    """Return the query string with every parameter prefixed by ``&``; empty if there is none."""
    query = regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    return regexp_replace(query, r"\A(?!\z)", "&")


def _replace_query_params(url: Column, query_params: Column) -> Column:
    query = regexp_replace(regexp_replace(query_params, r"\A&\z", ""), r"\A&", "?")
    fragment = regexp_extract(url, r"(?s)#.*", 0)
    return concat(regexp_extract(url, r"\A[^?#]*", 0), query, fragment)
