"""DuckDB statements for :mod:`linkmail.queries.tagging`."""

from linkmail.queries.common_sql import HOST, MEMBERS_CTE, TAGGED_GROUPS_CTE, VIDEOS_CTE

GROUP_TAGS = f"""WITH {TAGGED_GROUPS_CTE}
SELECT group_id AS id, string_agg(tag, '|' ORDER BY tag) AS tags, count(*) AS tag_count
FROM tagged_groups GROUP BY group_id"""

URL_TAGS = f"""WITH {MEMBERS_CTE}, {TAGGED_GROUPS_CTE}
SELECT tab_id AS id, url, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags,
       count(DISTINCT tag) AS tag_count
FROM members JOIN tagged_groups USING (group_id) GROUP BY tab_id, url"""

ALL_TAGS = (
    f"WITH {TAGGED_GROUPS_CTE} SELECT tag AS unique_tag FROM tagged_groups GROUP BY tag"
)

TAG_USAGE = f"""WITH {MEMBERS_CTE}, {TAGGED_GROUPS_CTE}, per_url AS (
    SELECT tag, url, count(*) AS uses FROM members JOIN tagged_groups USING (group_id) GROUP BY ALL
), urls AS (
    SELECT tag, count(*) AS url_count, first(url ORDER BY uses DESC, url) AS top_url,
           max(uses) AS top_uses
    FROM per_url GROUP BY tag
), saves AS (
    SELECT tag, count(*) AS group_count, max(saved_at) AS last_saved_at
    FROM tagged_groups JOIN tab_group ON id = group_id GROUP BY tag
)
SELECT tag, group_count, coalesce(url_count, 0) AS url_count, last_saved_at, top_url,
       coalesce(top_uses, 0) AS top_url_groups
FROM saves LEFT JOIN urls USING (tag)"""

TAG_COOCCURRENCE = f"""WITH {TAGGED_GROUPS_CTE}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS uses FROM tagged_groups
)
SELECT a.tag, b.tag AS other_tag, count(*) AS together, count(*) / a.uses AS confidence,
       count(*) / a.uses / (b.uses / (SELECT count(*) FROM tab_group)) AS lift
FROM counted a JOIN counted b ON a.group_id = b.group_id AND a.tag <> b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses HAVING count(*) >= 2"""

DOMAIN_AUTO_TAGS = f"""WITH hosted AS (SELECT *, {HOST} AS host FROM tab)
SELECT id AS tab_id, tag, url, min(rule_id) AS rule_id
FROM hosted JOIN url_rule ON ends_with('.' || host, '.' || lower(applies_to))
WHERE kind = 'tag_host' AND tag IS NOT NULL GROUP BY ALL"""

HOST_SUMMARY = f"""WITH {MEMBERS_CTE}, hosted AS (SELECT *, {HOST} AS host FROM tab)
SELECT host, count(DISTINCT t.id) AS tab_count, count(*) FILTER (m.id IS NULL) AS ungrouped_count,
       count(DISTINCT name_key) AS collection_count, min(created_at) AS first_created_at,
       max(updated_at) AS last_updated_at
FROM hosted t LEFT JOIN members m ON m.tab_id = t.id GROUP BY host"""

VIDEO_URL_MERGE = f"""WITH {MEMBERS_CTE}, {VIDEOS_CTE}
SELECT canonical_url, count(DISTINCT v.id) AS variant_count,
       first(v.url ORDER BY updated_at DESC NULLS LAST, v.id DESC) AS latest_url,
       first(v.title ORDER BY updated_at DESC NULLS LAST, v.id DESC) AS title,
       count(DISTINCT group_id) AS group_count
FROM videos v LEFT JOIN members m ON m.tab_id = v.id GROUP BY canonical_url"""
