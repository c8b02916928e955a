"""DuckDB reference queries for :mod:`linkmail.queries.history`."""

from linkmail.queries.common_sql import MEMBERS_CTE, NEWEST_FIRST_ORDER

_IS_NEWEST = (
    f"row_number() OVER (PARTITION BY lower(name) ORDER BY {NEWEST_FIRST_ORDER}) = 1"
)

_VERSIONS_CTE = """versions AS (
    SELECT id AS group_id, lower(name) AS name_key, row_number() OVER history AS version,
           lag(id) OVER history AS previous_group_id,
           count(*) OVER (PARTITION BY lower(name)) AS version_count
    FROM tab_group WINDOW history AS (PARTITION BY lower(name) ORDER BY saved_at NULLS FIRST, id)
)"""

LATEST_GROUPS = f"""
SELECT lower(name) AS name_key, id AS group_id, name, saved_at,
       count(*) OVER (PARTITION BY lower(name)) AS version_count
FROM tab_group QUALIFY {_IS_NEWEST}"""

GROUPS_AS_OF = f"""WITH {MEMBERS_CTE}
SELECT name_key, url, group_id, saved_at, position FROM members
WHERE group_id IN (
    SELECT id FROM tab_group WHERE saved_at <= TIMESTAMP '2024-07-01' QUALIFY {_IS_NEWEST})"""

GROUP_VERSION_DIFF = f"""WITH {MEMBERS_CTE}, {_VERSIONS_CTE}, counted AS (
    SELECT *, (SELECT count(*) FROM members WHERE group_id = v.group_id) AS size,
           (SELECT count(*) FROM members WHERE group_id = v.previous_group_id) AS previous_size,
           (SELECT count(*) FROM members a JOIN members b USING (tab_id)
            WHERE a.group_id = v.group_id AND b.group_id = v.previous_group_id) AS kept
    FROM versions v
)
SELECT group_id, name_key, version, previous_group_id, size - kept AS added,
       previous_size - kept AS removed, kept
FROM counted"""

TAB_RETENTION_WEIGHTS = f"""WITH {MEMBERS_CTE}, {_VERSIONS_CTE}
SELECT name_key, url, count(*) AS versions_present,
       version_count - max(version) AS versions_missed, 1 / (1 + versions_missed) AS weight
FROM members JOIN versions USING (group_id, name_key)
GROUP BY name_key, tab_id, url, version_count"""

STALE_TABS = f"""WITH {MEMBERS_CTE}, newest AS (SELECT id FROM tab_group QUALIFY {_IS_NEWEST})
SELECT t.id AS tab_id, t.url, if(count(m.id) = 0, 'ungrouped', 'dropped') AS reason,
       count(m.id) AS old_group_count, max(saved_at) AS last_saved_at
FROM tab t LEFT JOIN members m ON m.tab_id = t.id
WHERE t.id NOT IN (SELECT tab_id FROM members WHERE group_id IN (SELECT id FROM newest))
GROUP BY t.id, t.url"""

GROUP_FAMILIES = f"""WITH RECURSIVE {MEMBERS_CTE}, linking AS (
    SELECT tab_id, group_id FROM members QUALIFY count(*) OVER (PARTITION BY tab_id) <= 50
), edges AS MATERIALIZED (
    SELECT DISTINCT a.group_id, b.group_id AS neighbour FROM linking a JOIN linking b USING (tab_id)
), reached(group_id, origin) AS (
    SELECT id, id FROM tab_group
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (group_id) WHERE origin < neighbour
)
SELECT group_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY group_id"""

_PAGERANK_STEP_CTES = "".join(f""", groups_{step} AS MATERIALIZED (
    SELECT group_id, sum(score / degree) / count(*) AS share
    FROM members JOIN scores_{step} USING (tab_id) GROUP BY group_id
), scores_{step + 1} AS MATERIALIZED (
    SELECT tab_id, degree, 0.15 * base + 0.85 * sum(share) AS score
    FROM members JOIN groups_{step} USING (group_id) JOIN bases USING (tab_id)
    GROUP BY tab_id, degree, base
)""" for step in range(10))

RELATED_URLS = f"""WITH {MEMBERS_CTE}, bases AS (
    SELECT tab_id, count(*) AS degree,
           if(bool_or(name_key = 'work'),
              1 / (SELECT count(DISTINCT tab_id) FROM members WHERE name_key = 'work'), 0) AS base
    FROM members GROUP BY tab_id
), scores_0 AS (SELECT tab_id, degree, base AS score FROM bases){_PAGERANK_STEP_CTES}
SELECT tab_id, url, score FROM scores_10 JOIN tab ON id = tab_id"""

SIMILAR_GROUPS = f"""WITH {MEMBERS_CTE}, sized AS (
    SELECT group_id, tab_id, count(*) OVER (PARTITION BY group_id) AS size FROM members
)
SELECT a.group_id, b.group_id AS other_group_id, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.tab_id = b.tab_id AND a.group_id < b.group_id
GROUP BY a.group_id, b.group_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""
