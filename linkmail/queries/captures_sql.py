"""DuckDB reference queries for :mod:`linkmail.queries.captures`."""

from linkmail.queries.common_sql import CAPTURED_CTE, WINDOWS_CTES, blocking_rule_sql

_RESUME_URL_CTES = """split_urls AS (
    SELECT *, regexp_extract(url, '^[^?#]*') AS page, regexp_extract(url, '(?s)#.*') AS fragment,
           coalesce(string_split(nullif(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), ''), '&'), [])
               AS parameters,
           CASE WHEN contains(url, 'tube.example/watch')
                 AND playback_seconds >= 0 AND playback_seconds < 1e15
                THEN 't=' || floor(playback_seconds)::BIGINT END AS setting,
           list_position([split_part(p, '=', 1) FOR p IN parameters], 't') AS slot
    FROM captured
), resumed AS (
    SELECT *, CASE WHEN setting IS NULL THEN url ELSE page || '?' || array_to_string(
        CASE WHEN slot IS NULL THEN parameters || [setting]
             ELSE parameters[:slot - 1] || [setting]
                  || [p FOR p IN parameters[slot + 1:] IF split_part(p, '=', 1) <> 't'] END,
        '&') || fragment END AS resume_url
    FROM split_urls
)"""

_UPSERTED_TABS_CTES = """written AS (
    SELECT *, min(received_at) OVER (PARTITION BY url) AS first_at
    FROM tab_capture WHERE title IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY received_at DESC, capture_id DESC, position DESC) = 1
), touched AS (
    SELECT url, t.id, w.title, w.favicon_url,
           if(t.id IS NULL, first_at, t.created_at) AS created_at, received_at AS updated_at
    FROM written w LEFT JOIN tab t USING (url)
)"""

VIDEO_RESUME_URLS = f"""WITH {CAPTURED_CTE}, {_RESUME_URL_CTES}
SELECT capture_id, position, url, resume_url FROM resumed"""

CAPTURE_EXPORT = f"""WITH {WINDOWS_CTES}, {_RESUME_URL_CTES}
SELECT capture_id,
       (row_number() OVER (PARTITION BY capture_id ORDER BY position) - 1)::INT AS tab_index,
       coalesce('tabs_' || name || '.json', 'tabs.json') AS file_name,
       strftime(w.captured_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp_text,
       name AS group_name, browser_tab_id, title, resume_url AS url, favicon_url
FROM windows w JOIN resumed USING (capture_id)"""

# The ids assigned to new rows are unspecified, so they are null here.
TAB_UPSERT_WITHOUT_NEW_IDS = f"""WITH {_UPSERTED_TABS_CTES}
SELECT * FROM touched
UNION ALL
SELECT url, id, title, favicon_url, created_at, updated_at FROM tab ANTI JOIN touched USING (url)"""

AUDIT_TIMESTAMPS = f"""WITH {_UPSERTED_TABS_CTES}
SELECT url, if(id IS NULL, 'inserted', 'updated') AS operation, created_at, updated_at
FROM touched"""

ASSIGN_IDS = f"""WITH {CAPTURED_CTE}, first_rows AS (
    SELECT * FROM captured ANTI JOIN tab USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY received_at, capture_id, position) = 1
), ids AS (
    SELECT url, id AS tab_id, false AS is_new FROM tab
    UNION ALL
    SELECT url, (SELECT coalesce(max(id), 0) FROM tab)
                + row_number() OVER (ORDER BY received_at, capture_id, position), true
    FROM first_rows
)
SELECT capture_id, position, tab_id, is_new FROM captured JOIN ids USING (url)"""

GROUP_INSERT = f"""WITH {WINDOWS_CTES}
SELECT capture_id, name, url_hash, captured_at AS saved_at,
       CASE WHEN url_hash IN (SELECT url_hash FROM tab_group) THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY url_hash ORDER BY received_at, capture_id) = 1
            THEN 'inserted' ELSE 'repeat_in_batch' END AS status
FROM windows WHERE name IS NOT NULL"""

INGEST_CAPTURES = f"""WITH {WINDOWS_CTES}, {_RESUME_URL_CTES}, allowed AS (
    SELECT capture_id, position, resume_url AS url, title, favicon_url
    FROM resumed r WHERE {blocking_rule_sql("r")} IS NULL
), accepted AS (
    SELECT capture_id, name, captured_at, received_at, a.url_hash
    FROM windows JOIN (
        SELECT capture_id, sha256(string_agg(url, '' ORDER BY url)) AS url_hash
        FROM allowed GROUP BY capture_id HAVING count(title) = count(*)
    ) a USING (capture_id)
    WHERE name IS NULL OR a.url_hash NOT IN (SELECT url_hash FROM tab_group)
    QUALIFY name IS NULL OR row_number() OVER (
        PARTITION BY a.url_hash, name IS NULL ORDER BY received_at, capture_id) = 1
), written AS (
    SELECT *, min(received_at) OVER (PARTITION BY url) AS first_at
    FROM allowed JOIN accepted USING (capture_id)
    QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY received_at DESC, capture_id DESC, position DESC) = 1
), tabs AS (
    SELECT url, w.title, w.favicon_url, if(t.id IS NULL, first_at, t.created_at) AS created_at,
           received_at AS updated_at
    FROM written w LEFT JOIN tab t USING (url)
    UNION ALL
    SELECT url, title, favicon_url, created_at, updated_at FROM tab ANTI JOIN written USING (url)
), placed AS (
    SELECT url, url_hash, name AS group_name, saved_at, position
    FROM tab_group_tab m JOIN tab t ON t.id = m.tab_id JOIN tab_group g ON g.id = m.group_id
    UNION ALL
    SELECT url, url_hash, name, captured_at, min(position)
    FROM allowed JOIN accepted USING (capture_id) WHERE name IS NOT NULL GROUP BY ALL
)
SELECT url, url_hash, title, favicon_url, created_at, updated_at, group_name, saved_at, position
FROM tabs LEFT JOIN placed USING (url)"""

BLOCKLIST_FILTER = f"""WITH {CAPTURED_CTE}
SELECT capture_id, position, url, {blocking_rule_sql("c")} AS blocked_by FROM captured c"""

TAB_TITLE_HISTORY = f"""WITH {CAPTURED_CTE}, marked AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER (
        PARTITION BY url ORDER BY captured_at, capture_id, position) AS changed
    FROM captured WHERE title IS NOT NULL
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (
        PARTITION BY url ORDER BY captured_at, capture_id, position))::BIGINT AS period
    FROM marked
)
SELECT url, period, title, count(*) AS sightings, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY url ORDER BY period) AS valid_to
FROM numbered GROUP BY url, period, title"""
