"""Explicit schemas for the store and its inputs. Schema inference is never used."""

LINK_TABLES = ("tab", "tab_group", "tab_group_tab")

STORE_TABLES = {
    "tab": (
        "id bigint, title string, url string, favicon_url string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "tab_group": (
        "id bigint, name string, tags array<string>, url_hash string, saved_at timestamp_ntz, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "tab_group_tab": (
        "id bigint, tab_id bigint, group_id bigint, position int, added_at timestamp_ntz"
    ),
    "email": (
        "id bigint, message_id string, sender string, recipient array<string>, subject string, "
        "body string, date timestamp, labels array<string>"
    ),
}


def build_mail_payload_schema(type_field: str) -> str:
    """Build the MIME payload schema. The type field's name differs in tables and JSON exports."""
    part_fields = f"{type_field}: string, body: struct<data: string>"
    return (
        f"struct<headers: array<struct<name: string, value: string>>, {part_fields}, "
        f"parts: array<struct<{part_fields}, parts: array<struct<{part_fields}>>>>>"
    )


INPUT_TABLES = {
    "snapshot_file": "file_id bigint, path string, modified_at timestamp_ntz, content string",
    "tab_capture": (
        "capture_id bigint, position int, captured_at timestamp_ntz, received_at timestamp_ntz, "
        "group_name string, browser_tab_id bigint, title string, url string, "
        "favicon_url string, playback_seconds double"
    ),
    "mail_message": (
        "fetch_seq bigint, fetched_at timestamp, id string, internaldate string, "
        f"labelids array<string>, payload {build_mail_payload_schema('mimetype')}"
    ),
    "mail_export_line": "line_id bigint, file_name string, json_line string",
    "store_edit": (
        "edit_id bigint, edited_at timestamp_ntz, kind string, group_id bigint, tab_id bigint, "
        "position int, name string, tags array<string>, urls array<string>"
    ),
    "open_request": (
        "request_id bigint, group_name string, tags array<string>, merge_versions boolean"
    ),
    "search_request": "request_id bigint, term string, target_year int",
    "url_rule": "rule_id bigint, kind string, applies_to string, tag string",
}

TABLES = STORE_TABLES | INPUT_TABLES

SNAPSHOT_TAB_SCHEMA = (
    "struct<id: bigint, title: string, url: string, favIconUrl: string, group: string>"
)
SNAPSHOT_GROUP_SCHEMA = "struct<name: string, tags: array<string>>"
SNAPSHOT_ENVELOPE_SCHEMA = f"struct<timestamp: string, groups: array<{SNAPSHOT_GROUP_SCHEMA}>, tabs: array<{SNAPSHOT_TAB_SCHEMA}>>"

# Read the id as a variant: a line is only a valid message if its id is a JSON string.
EXPORTED_MESSAGE_SCHEMA = (
    "struct<id: variant, internalDate: string, labelIds: array<string>, "
    f"payload: {build_mail_payload_schema('mimeType')}>"
)
