"""Parse and build the snapshot documents in which a browser saves its tabs.

After trimming leading and trailing whitespace, a snapshot has one of these formats:

* ``envelope``: ``{timestamp, groups: [{name, tags}], tabs: [{id, title, url, favIconUrl, group}]}``
* ``tab_array``: a non-empty JSON array of tab objects, all ungrouped
* ``url_list``: a JSON array of strings, possibly empty
* ``text``: one URL per line, for anything that starts with neither ``{`` nor ``[``
* ``malformed``: anything else
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    forall,
    get,
    isnotnull,
    lit,
    map_from_entries,
    nullif,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from linkmail.functions.binding import let
from linkmail.functions.groups import url_hash
from linkmail.functions.json_text import parse_json
from linkmail.functions.text import strip_whitespace
from linkmail.functions.times import format_browser_time, parse_browser_time
from linkmail.schemas import (
    SNAPSHOT_ENVELOPE_SCHEMA,
    SNAPSHOT_GROUP_SCHEMA,
    SNAPSHOT_TAB_SCHEMA,
)

SNAPSHOT_GLOB = "tabs*.json"

_SNAPSHOT_PATH_PATTERN = r"\Atabs[^/]*\.json\z"
_STRING_ARRAY_PATTERN = r'\A\[(?:[\s,]++|"(?:[^"\\]++|\\.)*+")*+\]\z'


def is_snapshot_path(path: Column) -> Column:
    """Check whether a path relative to the landing folder is a top-level ``tabs*.json`` file."""
    return path.rlike(_SNAPSHOT_PATH_PATTERN)


def parse_snapshot(content: Column) -> Column:
    """Parse any snapshot into ``struct<format, saved_at, groups, tabs>``; null if malformed."""

    def parse_by_format(text: Column) -> Column:
        return (
            when(text.startswith("{"), _parse_envelope(text))
            .when(~text.startswith("["), _parse_url_list("text", _lines(text)))
            .when(
                text.rlike(_STRING_ARRAY_PATTERN),
                _parse_url_list("url_list", parse_json(text, "array<string>")),
            )
            .otherwise(_parse_tab_array(text))
        )

    return let(_trim_content(content), parse_by_format)


def _trim_content(content: Column) -> Column:
    """Trim whitespace, skipping the full-text scan for the common case of a trimmed JSON object."""
    is_trimmed_object = content.startswith("{") & content.endswith("}")
    return when(is_trimmed_object, content).otherwise(strip_whitespace(content))


def _parse_envelope(text: Column) -> Column:
    def to_snapshot(document: Column) -> Column:
        saved_at = parse_browser_time(document["timestamp"])
        snapshot = _build_snapshot(
            "envelope", document["tabs"], document["groups"], saved_at
        )
        return when(document["tabs"].isNotNull(), snapshot)

    return let(parse_json(text, SNAPSHOT_ENVELOPE_SCHEMA), to_snapshot)


def _parse_tab_array(text: Column) -> Column:
    def to_snapshot(tabs: Column) -> Column:
        ungrouped_tabs = transform(
            tabs, lambda tab: tab.withField("group", _null("string"))
        )
        return when(
            forall(tabs, isnotnull), _build_snapshot("tab_array", ungrouped_tabs)
        )

    return let(parse_json(text, f"array<{SNAPSHOT_TAB_SCHEMA}>"), to_snapshot)


def _lines(text: Column) -> Column:
    return F.filter(split(text, r"[\r\n]+"), lambda line: strip_whitespace(line) != "")


def _parse_url_list(format_name: str, urls: Column) -> Column:
    def to_tab(url: Column, index: Column) -> Column:
        return build_snapshot_tab(
            (index + 1).cast("bigint"), url, url, _null("string"), _null("string")
        )

    tabs = transform(urls, to_tab)
    return let(
        tabs,
        lambda tab_array: when(
            tab_array.isNotNull(), _build_snapshot(format_name, tab_array)
        ),
    )


def _build_snapshot(
    format_name: str,
    tabs: Column,
    groups: Column | None = None,
    saved_at: Column | None = None,
) -> Column:
    return struct(
        lit(format_name).alias("format"),
        lit(saved_at).cast("timestamp_ntz").alias("saved_at"),
        coalesce(lit(groups), array().cast(f"array<{SNAPSHOT_GROUP_SCHEMA}>")).alias(
            "groups"
        ),
        tabs.alias("tabs"),
    )


def _null(data_type: str) -> Column:
    return lit(None).cast(data_type)


def hash_groups(groups: Column, tabs: Column) -> Column:
    """Return ``array<struct<name, tags, member_count, url_hash>>`` for a file's declared groups.

    A group's members are the file's tabs with a non-null URL and an exactly matching group name.
    One array sort makes each group's members contiguous, which avoids both a shuffle and a scan of
    all tabs per group.
    """
    grouped_tabs = F.filter(
        tabs, lambda tab: tab["group"].isNotNull() & tab["url"].isNotNull()
    )
    members = transform(
        grouped_tabs,
        lambda tab: struct(tab["group"].alias("name"), tab["url"].alias("url")),
    )

    def summarize_group(group: Column, urls_by_name: Column) -> Column:
        urls = coalesce(try_element_at(urls_by_name, group["name"]), array())
        return struct(
            group["name"].alias("name"),
            array_compact(coalesce(group["tags"], array())).alias("tags"),
            size(urls).cast("bigint").alias("member_count"),
            url_hash(urls).alias("url_hash"),
        )

    return let(
        let(sort_array(members), _group_urls_by_name),
        lambda urls_by_name: transform(
            groups, lambda group: summarize_group(group, urls_by_name)
        ),
    )


def _group_urls_by_name(members: Column) -> Column:
    """Build a map from group name to URLs out of sorted ``(name, url)`` pairs."""

    def find_boundaries(offset: int) -> Column:
        def index_if_boundary(member: Column, index: Column) -> Column:
            return when(
                ~member["name"].eqNullSafe(get(members, index + offset)["name"]), index
            )

        return array_compact(transform(members, index_if_boundary))

    def build_entry(start: Column, end: Column) -> Column:
        urls = F.slice(members, start + 1, end - start + 1)["url"]
        return struct(get(members, start)["name"], urls)

    return map_from_entries(
        zip_with(find_boundaries(-1), find_boundaries(1), build_entry)
    )


def build_snapshot_tab(
    tab_id: Column, title: Column, url: Column, favicon_url: Column, group: Column
) -> Column:
    return struct(
        tab_id.alias("id"),
        title.alias("title"),
        url.alias("url"),
        favicon_url.alias("favIconUrl"),
        group.alias("group"),
    )


def normalize_export_name(name: Column | str) -> Column:
    """Trim the name a window is saved under, returning null if it is blank."""
    return nullif(strip_whitespace(name), lit(""))


def export_file_name(name: Column) -> Column:
    """Return ``tabs_<name>.json``, or ``tabs.json`` for a null name."""
    return concat(concat_ws("_", lit("tabs"), name), lit(".json"))


def build_export_envelope(name: Column, saved_at: Column, tabs: Column) -> Column:
    """Build the envelope for ordered ``tabs`` (id, title, url, favicon_url) saved under ``name``.

    If ``name`` is null, no group is declared and the tabs are ungrouped.
    """
    group = struct(name.alias("name"), array().cast("array<string>").alias("tags"))
    return struct(
        format_browser_time(saved_at).alias("timestamp"),
        array_compact(array(when(name.isNotNull(), group))).alias("groups"),
        transform(
            tabs,
            lambda t: build_snapshot_tab(
                t["id"], t["title"], t["url"], t["favicon_url"], name
            ),
        ).alias("tabs"),
    )
