"""Common table expressions and SQL fragments shared by the DuckDB reference queries."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
HOST = "nullif(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '')"
SENDER_DOMAIN = (
    "CASE WHEN contains(sender, '@') THEN substr(sender, strpos(sender, '@') + 1) END"
)
MAIL_TEXT = "lower(concat(subject, body))"
UTC_DATE = "(date AT TIME ZONE 'UTC')"
NEWEST_FIRST_ORDER = "saved_at DESC NULLS LAST, id DESC"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def array_join_sql(array_expr: str, separator: str = "|") -> str:
    joined = f"coalesce(list_aggregate({array_expr}, 'string_agg', '{separator}'), '')"
    return f"CASE WHEN {array_expr} IS NOT NULL THEN {joined} END"


def blocking_rule_sql(table_alias: str) -> str:
    """Return a subquery for the lowest block rule id that matches ``<table_alias>.url``."""
    host = HOST.replace("(url,", f"({table_alias}.url,")
    return f"""(SELECT min(rule_id) FROM url_rule
        WHERE kind = 'block_url' AND applies_to = {table_alias}.url
           OR kind = 'block_host' AND ends_with('.' || {host}, '.' || lower(applies_to)))"""


def in_year_sql(year: str) -> str:
    valid_year = f"CASE WHEN {year} BETWEEN 1 AND 9999 THEN {year} END"
    return f"{UTC_DATE} BETWEEN make_date({valid_year}, 1, 1) AND make_date({valid_year}, 12, 31)"


MEMBERS_CTE = """members AS (
    SELECT m.*, t.url, t.title, t.favicon_url, g.name, lower(g.name) AS name_key, g.saved_at
    FROM tab_group_tab m JOIN tab t ON t.id = m.tab_id JOIN tab_group g ON g.id = m.group_id
)"""

TAGGED_GROUPS_CTE = r"""tagged_groups AS (
    SELECT * FROM (
        SELECT id AS group_id, unnest(tags) AS tag FROM tab_group
        UNION
        SELECT id, unnest(string_split(regexp_replace(name, '[\t-\r ]+', ' ', 'g'), ' '))
        FROM tab_group
    ) WHERE tag IS NOT NULL
)"""

CAPTURED_CTE = (
    "captured AS (SELECT DISTINCT ON (capture_id, position) * FROM tab_capture)"
)

WINDOWS_CTES = f"""{CAPTURED_CTE}, windows AS (
    SELECT capture_id, nullif({strip_sql("arg_min(group_name, position)")}, '') AS name,
           arg_min(captured_at, position) AS captured_at,
           arg_min(received_at, position) AS received_at,
           count(*) AS tab_count, sha256(string_agg(url, '' ORDER BY url)) AS url_hash
    FROM captured GROUP BY capture_id
)"""

VIDEOS_CTE = """videos AS (
    SELECT *, string_split(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '&') AS parameters,
           array_to_string([p FOR p IN parameters IF split_part(p, '=', 1) <> 't'], '&') AS rest,
           concat(regexp_extract(url, '^[^?#]*'), '?' || nullif(rest, ''),
                  regexp_extract(url, '(?s)#.*')) AS canonical_url
    FROM tab WHERE contains(url, 'tube.example/watch')
)"""
