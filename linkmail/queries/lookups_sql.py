"""DuckDB reference queries for :mod:`linkmail.queries.lookups`."""

from linkmail.queries.common_sql import (
    MAIL_TEXT,
    MEMBERS_CTE,
    NEWEST_FIRST_ORDER,
    TAGGED_GROUPS_CTE,
    blocking_rule_sql,
    array_join_sql,
)

LATEST_GROUP_URLS = f"""WITH {MEMBERS_CTE}
SELECT url, group_id, position FROM members
WHERE group_id = (
    SELECT id FROM tab_group WHERE lower(name) = 'work' ORDER BY {NEWEST_FIRST_ORDER} LIMIT 1)"""

MERGED_GROUP_URLS = f"""WITH {MEMBERS_CTE}
SELECT group_id, url, position FROM members WHERE name_key = 'work'"""

URLS_WITH_ALL_TAGS = f"""WITH {MEMBERS_CTE}, {TAGGED_GROUPS_CTE}
SELECT url FROM members JOIN tagged_groups USING (group_id)
GROUP BY tab_id, url HAVING list_has_all(list(tag), ['work', 'todo'])"""

OPEN_REQUESTS = f"""WITH {MEMBERS_CTE}, {TAGGED_GROUPS_CTE}, pooled AS (
    SELECT url, list(DISTINCT tag) AS pool
    FROM members JOIN tagged_groups USING (group_id) GROUP BY url
), chosen AS (
    SELECT request_id, id AS group_id, if(merge_versions, 'merged', 'latest') AS mode
    FROM open_request r JOIN tab_group ON lower(name) = lower(group_name)
    WHERE coalesce(len(r.tags), 0) = 0
    QUALIFY mode = 'merged'
         OR row_number() OVER (PARTITION BY request_id ORDER BY {NEWEST_FIRST_ORDER}) = 1
)
SELECT request_id, group_id, url, mode, position FROM chosen JOIN members USING (group_id)
UNION ALL
SELECT request_id, NULL, url, 'tags', NULL
FROM open_request JOIN pooled ON list_has_all(pool, tags)
WHERE len(tags) > 0 AND list_count(tags) = len(tags)"""

OPEN_REQUEST_OUTCOMES = f"""WITH screened AS (
    SELECT request_id, {blocking_rule_sql("a")} AS blocked_by FROM ({OPEN_REQUESTS}) a
), counted AS (
    SELECT request_id, group_name,
           CASE WHEN len(tags) > 0 THEN 'tags' WHEN merge_versions THEN 'merged' ELSE 'latest' END
               AS mode,
           count(s.request_id) - count(blocked_by) AS opened, count(blocked_by) AS blocked
    FROM open_request LEFT JOIN screened s USING (request_id) GROUP BY ALL
)
SELECT request_id, mode,
       CASE WHEN opened > 0 THEN 'opened' WHEN blocked > 0 THEN 'all_blocked'
            WHEN mode = 'tags' THEN 'no_tag_match'
            WHEN lower(group_name) IN (SELECT lower(name) FROM tab_group) THEN 'empty_group'
            ELSE 'unknown_name' END AS outcome,
       opened, blocked
FROM counted"""

GROUP_NAMES = "SELECT DISTINCT name FROM tab_group"

GROUPS_BY_NAME = "SELECT id, name, saved_at FROM tab_group WHERE lower(name) = 'work'"

TABS_WITH_GROUPS = f"""
SELECT t.id AS tab_id, g.id AS group_id, title, url, favicon_url, name AS group_name,
       {array_join_sql("g.tags")} AS tags
FROM tab t LEFT JOIN (tab_group_tab m JOIN tab_group g ON g.id = m.group_id) ON m.tab_id = t.id"""

URLS_LIKE = "SELECT url, id, title FROM tab WHERE contains(url, 'tube.example/watch')"

RECENT_TABS = """
SELECT (row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, url))::INT AS place,
       url, updated_at
FROM tab QUALIFY place <= 10"""

SQL_QUERY = f"""WITH {MEMBERS_CTE}, {TAGGED_GROUPS_CTE}
SELECT url, title, count(DISTINCT tag) AS tag_count,
       count(*) FILTER (tag = 'it''s done') AS tagged_groups
FROM members JOIN tagged_groups USING (group_id)
WHERE tab_id IN (SELECT id FROM tab WHERE updated_at >= TIMESTAMP '2023-07-01')
GROUP BY tab_id, url, title"""

ARCHIVE_SEARCH = f"""
SELECT 'tab' AS source, id, title AS heading, updated_at AT TIME ZONE 'UTC' AS happened_at
FROM tab WHERE contains(lower(title), 'café') OR contains(lower(url), 'café')
UNION ALL
SELECT 'tab_group', id, name, saved_at AT TIME ZONE 'UTC' FROM tab_group
WHERE contains(lower(name), 'café') OR list_bool_or([contains(lower(t), 'café') FOR t IN tags])
UNION ALL
SELECT 'email', id, subject, date FROM email WHERE contains({MAIL_TEXT}, 'café')"""
