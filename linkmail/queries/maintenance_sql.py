"""DuckDB statements for :mod:`linkmail.queries.maintenance`."""

from linkmail.queries.common_sql import (
    MEMBERS_CTE,
    VIDEOS_CTE,
    blocking_rule_sql,
    array_join_sql,
)
from linkmail.schemas import STORE_TABLES

MEMBERSHIP_INSERT = """
SELECT tab_id, group_id, position, added_at, false AS is_new FROM tab_group_tab
UNION ALL
SELECT tab_id, group_id, position, edited_at, true
FROM store_edit ANTI JOIN tab_group_tab USING (tab_id, group_id)
WHERE kind = 'add_member'
  AND tab_id IN (SELECT id FROM tab) AND group_id IN (SELECT id FROM tab_group)
QUALIFY row_number() OVER (PARTITION BY tab_id, group_id ORDER BY edited_at, edit_id) = 1"""

GROUP_UPDATE = f"""WITH updates AS (
    SELECT DISTINCT ON (edit_id) *, sha256({array_join_sql("list_sort(urls)", "")}) AS url_hash
    FROM store_edit WHERE kind = 'update_group'
), screened AS (
    SELECT *, CASE
        WHEN NOT EXISTS (SELECT 1 FROM tab_group WHERE id = u.group_id) THEN 'unknown_group'
        WHEN row_number() OVER (PARTITION BY group_id ORDER BY edited_at DESC, edit_id DESC) > 1
        THEN 'superseded'
        WHEN name IS NULL OR urls IS NULL THEN 'missing_field'
        WHEN EXISTS (SELECT 1 FROM tab_group g WHERE g.url_hash = u.url_hash AND id <> u.group_id)
        THEN 'hash_taken' END AS refusal
    FROM updates u
)
SELECT edit_id, group_id, url_hash,
       coalesce(refusal, if(group_id = min(group_id) OVER (PARTITION BY url_hash, refusal),
                            'updated', 'hash_clash')) AS status
FROM screened"""

CASCADE_DELETE = """WITH tabs AS (
    SELECT id FROM tab EXCEPT SELECT tab_id FROM store_edit WHERE kind = 'delete_tab'
), kept_groups AS (
    SELECT id FROM tab_group EXCEPT SELECT group_id FROM store_edit WHERE kind = 'delete_group'
)
SELECT 'tab' AS table_name, id FROM tabs
UNION ALL
SELECT 'tab_group', id FROM kept_groups
UNION ALL
SELECT 'tab_group_tab', id FROM tab_group_tab
WHERE tab_id IN (SELECT id FROM tabs) AND group_id IN (SELECT id FROM kept_groups)"""

GROUP_HASH_AUDIT = f"""WITH {MEMBERS_CTE}, hashed AS (
    SELECT g.id AS group_id, g.url_hash, count(m.url) AS member_count,
           sha256(coalesce(string_agg(m.url, '' ORDER BY m.url), '')) AS current_hash
    FROM tab_group g LEFT JOIN members m ON m.group_id = g.id GROUP BY ALL
)
SELECT group_id, current_hash, member_count, current_hash <> url_hash AS is_stale,
       nullif(min(group_id) OVER (PARTITION BY current_hash), group_id) AS duplicate_of
FROM hashed QUALIFY is_stale OR duplicate_of IS NOT NULL"""

TABLE_ROUNDTRIP = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table}"""
    for table, schema in STORE_TABLES.items()
    for column, _ in map(str.split, schema.split(", "))
)

TABLE_SIZE = f"""WITH sizes(column_name, value_count, bytes) AS (
    SELECT 'id', count(id), 8 * count(id) FROM email
    UNION ALL SELECT 'message_id', count(message_id), sum(strlen(message_id)) FROM email
    UNION ALL SELECT 'sender', count(sender), sum(strlen(sender)) FROM email
    UNION ALL SELECT 'recipient', count(recipient), sum(strlen({array_join_sql("recipient", "")}))
              FROM email
    UNION ALL SELECT 'subject', count(subject), sum(strlen(subject)) FROM email
    UNION ALL SELECT 'body', count(body), sum(strlen(body)) FROM email
    UNION ALL SELECT 'date', count(date), 8 * count(date) FROM email
    UNION ALL SELECT 'labels', count(labels), sum(strlen({array_join_sql("labels", "")})) FROM email
), lines AS (
    SELECT column_name, value_count, coalesce(bytes, 0)::BIGINT AS logical_bytes FROM sizes
    UNION ALL
    SELECT 'total', (SELECT count(*) FROM email), sum(bytes)::BIGINT FROM sizes
), units(step, unit) AS (
    VALUES (0, 'bytes'), (1, 'kB'), (2, 'MB'), (3, 'GB'), (4, 'TB'), (5, 'PB')
)
SELECT *, (SELECT arg_min(floor(logical_bytes / 1024 ** step + 0.5)::BIGINT || ' ' || unit, step)
           FROM units WHERE floor(logical_bytes / 1024 ** step + 0.5) < 10240) AS pretty_size
FROM lines"""

BLOCKLIST_CLEANUP = f"""WITH {MEMBERS_CTE}
SELECT 'tab' AS table_name, id, {blocking_rule_sql("t")} AS blocked_by FROM tab t
UNION ALL SELECT 'tab_group', id, NULL FROM tab_group
UNION ALL SELECT 'tab_group_tab', id, {blocking_rule_sql("m")} FROM members m"""

VIDEO_TAB_CONSOLIDATION = f"""WITH {MEMBERS_CTE}, {VIDEOS_CTE}, moves AS (
    SELECT t.*, if(v.id IS NULL, t.id, min(v.id) OVER (PARTITION BY canonical_url)) AS kept_id
    FROM tab t LEFT JOIN videos v ON v.id = t.id
), tabs AS (
    SELECT kept_id AS tab_id, url, title, favicon_url,
           min(moves.created_at) OVER (PARTITION BY kept_id) AS created_at, updated_at
    FROM moves
    QUALIFY row_number() OVER (
        PARTITION BY kept_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
), moved AS (
    SELECT kept_id AS tab_id, group_id, m.id AS membership_id, position, added_at
    FROM members m JOIN moves ON moves.id = m.tab_id
    QUALIFY row_number() OVER (PARTITION BY kept_id, group_id ORDER BY m.id) = 1
)
SELECT * FROM moved RIGHT JOIN tabs USING (tab_id)"""


def _dump_value_sql(column: str, data_type: str) -> str:
    timestamp_format = "'%Y-%m-%d %H:%M:%S.%f'"
    quoted_element = (
        r"""coalesce('"' || replace(replace(e, '\', '\\'), '"', '\"') || '"', 'NULL')"""
    )
    value_sql = {
        "timestamp_ntz": f"strftime({column}, {timestamp_format})",
        "timestamp": f"strftime({column} AT TIME ZONE 'UTC', {timestamp_format}) || '+00'",
        "array<string>": f"'{{' || {array_join_sql(f'[{quoted_element} FOR e IN {column}]', ',')} || '}}'",
    }.get(data_type, f"{column}::VARCHAR")
    for char_code, escape_char in ((92, "\\"), (9, "t"), (10, "n"), (13, "r")):
        value_sql = rf"replace({value_sql}, chr({char_code}), '\{escape_char}')"
    return rf"coalesce({value_sql}, '\N')"


DATABASE_DUMP = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, id, concat_ws(chr(9),
        {", ".join(_dump_value_sql(*column.split()) for column in schema.split(", "))}) AS line
    FROM {name}""" for name, schema in STORE_TABLES.items()
)
