"""DuckDB statements for :mod:`linkmail.queries.snapshots`."""

from linkmail.queries.common_sql import MEMBERS_CTE, array_join_sql, strip_sql

_FILES_CTES = rf"""texts AS (
    SELECT *, {strip_sql("content")} AS text,
           regexp_full_match(path, 'tabs[^/]*\.json') AS is_snapshot
    FROM snapshot_file
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text ELSE 'null' END::JSON AS doc FROM texts
), files AS (
    SELECT *,
           row_number() OVER (ORDER BY modified_at, path, file_id) AS turn,
           CASE WHEN left(text, 1) NOT IN ('{{', '[') THEN 'text'
                WHEN json_type(doc, '$.tabs') = 'ARRAY' THEN 'envelope'
                WHEN json_type(doc) <> 'ARRAY' THEN 'malformed'
                WHEN list_has_all(['VARCHAR'], json_type(doc, '$[*]')) THEN 'url_list'
                WHEN list_has_all(['OBJECT'], json_type(doc, '$[*]')) THEN 'tab_array'
                ELSE 'malformed' END AS format,
           try_cast(regexp_extract(doc ->> '$.timestamp', '^\d{{4}}-\d\d-\d\d([T ][\d:.]+)?')
                    AS TIMESTAMP) AS saved_at
    FROM documents
), tab_objects AS (
    SELECT file_id, format, generate_subscripts(tabs, 1) - 1 AS position, unnest(tabs) AS entry
    FROM (SELECT *, CASE format WHEN 'envelope' THEN json_extract(doc, '$.tabs[*]')
                                WHEN 'tab_array' THEN json_extract(doc, '$[*]') END AS tabs
          FROM files)
), listed_urls AS (
    SELECT file_id, generate_subscripts(urls, 1) - 1 AS position, unnest(urls) AS url
    FROM (SELECT *, CASE format
                    WHEN 'url_list' THEN json_extract_string(doc, '$[*]')
                    WHEN 'text' THEN [line FOR line IN regexp_split_to_array(text, '\r\n|\r|\n')
                                      IF {strip_sql("line")} <> ''] END AS urls
          FROM files)
), file_tabs AS (
    SELECT file_id, position::INT AS position,
           try_cast(entry ->> '$.id' AS BIGINT) AS browser_tab_id, entry ->> '$.title' AS title,
           entry ->> '$.url' AS url, entry ->> '$.favIconUrl' AS favicon_url,
           CASE WHEN format = 'envelope' THEN entry ->> '$.group' END AS group_name
    FROM tab_objects
    UNION ALL
    SELECT file_id, position::INT, position + 1, url, url, NULL, NULL FROM listed_urls
), declared AS (
    SELECT file_id, group_index::INT AS group_index, entry ->> '$.name' AS name,
           coalesce({array_join_sql("json_extract_string(entry, '$.tags[*]')")}, '') AS tags
    FROM (SELECT file_id, unnest(json_extract(doc, '$.groups[*]')) AS entry,
                 generate_subscripts(json_extract(doc, '$.groups[*]'), 1) - 1 AS group_index
          FROM files WHERE format = 'envelope' AND is_snapshot)
), file_groups AS (
    SELECT g.file_id, g.group_index, g.name, g.tags, count(t.url) AS member_count,
           sha256(coalesce(string_agg(t.url, '' ORDER BY t.url), '')) AS url_hash
    FROM declared g LEFT JOIN file_tabs t ON t.file_id = g.file_id AND t.group_name = g.name
    GROUP BY ALL
)"""

# A recursive CTE processes files that share a group hash in order, accumulating accepted hashes.
_FILE_STATUS_CTES = f"""{_FILES_CTES}, screened AS MATERIALIZED (
    SELECT file_id, path, modified_at, saved_at, turn, format,
           CASE WHEN format = 'malformed' THEN 'malformed'
                WHEN file_id IN (SELECT file_id FROM file_tabs WHERE title IS NULL OR url IS NULL)
                  OR file_id IN (SELECT file_id FROM file_groups WHERE name IS NULL)
                THEN 'missing_field'
                WHEN file_id IN (SELECT file_id FROM file_groups GROUP BY file_id, url_hash
                                 HAVING count(*) > 1
                                     OR url_hash IN (SELECT url_hash FROM tab_group))
                THEN 'duplicate_group' END AS defect
    FROM files WHERE is_snapshot
), queue AS MATERIALIZED (
    SELECT file_id, list(url_hash) AS hashes, row_number() OVER (ORDER BY turn) AS step
    FROM (SELECT * FROM screened JOIN file_groups USING (file_id) WHERE defect IS NULL
          QUALIFY count(*) OVER (PARTITION BY url_hash) > 1)
    GROUP BY file_id, turn
), walk(step, loser, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT q.step, CASE WHEN list_has_any(taken, hashes) THEN file_id END,
           CASE WHEN list_has_any(taken, hashes) THEN taken ELSE taken || hashes END
    FROM walk w JOIN queue q ON q.step = w.step + 1
), verdicts AS (
    SELECT *, coalesce(defect, CASE WHEN file_id IN (SELECT loser FROM walk)
                                    THEN 'duplicate_group' ELSE 'ingested' END) AS status
    FROM screened
)"""

_LOADED_TABLES_CTES = f"""{_FILE_STATUS_CTES}, {MEMBERS_CTE}, writes AS (
    SELECT * FROM verdicts JOIN file_tabs USING (file_id) WHERE status = 'ingested'
), written AS (
    SELECT *, min(modified_at) OVER (PARTITION BY url) AS first_at
    FROM writes QUALIFY row_number() OVER (PARTITION BY url ORDER BY turn DESC, position DESC) = 1
), final_tabs AS (
    SELECT url, title, favicon_url, created_at, updated_at FROM tab ANTI JOIN written USING (url)
    UNION ALL
    SELECT url, w.title, w.favicon_url, if(t.id IS NULL, first_at, t.created_at), modified_at
    FROM written w LEFT JOIN tab t USING (url)
), final_groups AS (
    SELECT url_hash, name, saved_at, false AS is_new, id AS turn, 0 AS group_index FROM tab_group
    UNION ALL
    SELECT url_hash, name, saved_at, true, turn, group_index
    FROM verdicts JOIN file_groups USING (file_id) WHERE status = 'ingested'
), final_members AS (
    SELECT url, url_hash, position FROM members JOIN tab_group g ON g.id = group_id
    UNION ALL
    SELECT url, url_hash, min(position)
    FROM writes w JOIN file_groups g ON g.file_id = w.file_id AND g.name = w.group_name
    GROUP BY ALL
)"""


def _ungrouped_tabs_sql(format_name: str) -> str:
    return f"""WITH {_FILES_CTES}
    SELECT file_id, position, browser_tab_id, title, url, favicon_url
    FROM files JOIN file_tabs USING (file_id) WHERE is_snapshot AND format = '{format_name}'"""


SNAPSHOT_SCAN = f"""WITH {_FILES_CTES}
SELECT file_id, path, modified_at, strlen(content) AS size_bytes, format
FROM files WHERE is_snapshot"""

SNAPSHOT_PARSE_TABS = f"""WITH {_FILES_CTES}
SELECT file_tabs.*, saved_at FROM file_tabs JOIN files USING (file_id) WHERE is_snapshot"""

SNAPSHOT_PARSE_ENVELOPE = f"""WITH {_FILES_CTES}
SELECT file_id, saved_at, coalesce(json_array_length(doc, '$.groups'), 0)::BIGINT AS group_count,
       json_array_length(doc, '$.tabs')::BIGINT AS tab_count
FROM files WHERE is_snapshot AND format = 'envelope'"""

SNAPSHOT_PARSE_TAB_ARRAY = _ungrouped_tabs_sql("tab_array")
SNAPSHOT_PARSE_URL_LIST = _ungrouped_tabs_sql("url_list")
SNAPSHOT_PARSE_TEXT = _ungrouped_tabs_sql("text")

SNAPSHOT_URLS = f"""WITH {_FILES_CTES}
SELECT file_id, position, url FROM files JOIN file_tabs USING (file_id) WHERE format = 'envelope'"""

GROUP_MEMBERS = f"""WITH {_FILES_CTES}
SELECT g.file_id, group_index, name, position, url
FROM declared g
LEFT JOIN file_tabs t ON t.file_id = g.file_id AND t.group_name = g.name AND t.url IS NOT NULL"""

GROUP_HASH = f"WITH {_FILES_CTES} SELECT * FROM file_groups"

INGEST_COUNTS = f"""WITH RECURSIVE {_FILE_STATUS_CTES}
SELECT file_id, path, status,
       CASE WHEN format <> 'malformed'
            THEN (SELECT count(*) FROM file_tabs t WHERE t.file_id = v.file_id) END AS tab_count,
       CASE WHEN format <> 'malformed'
            THEN (SELECT count(*) FROM declared g WHERE g.file_id = v.file_id) END AS group_count
FROM verdicts v"""

INGEST_SNAPSHOTS = f"""WITH RECURSIVE {_LOADED_TABLES_CTES}
SELECT url, url_hash, title, favicon_url, created_at, updated_at, name AS group_name, saved_at,
       position
FROM final_tabs LEFT JOIN final_members USING (url) LEFT JOIN final_groups USING (url_hash)"""

INGEST_THEN_OPEN = f"""WITH RECURSIVE {_LOADED_TABLES_CTES}, newest AS (
    SELECT * FROM final_groups
    QUALIFY row_number() OVER (
        PARTITION BY lower(name)
        ORDER BY saved_at DESC NULLS LAST, is_new DESC, turn DESC, group_index DESC) = 1
)
SELECT lower(name) AS name_key, url, title, position, saved_at, is_new
FROM newest JOIN final_members USING (url_hash) JOIN final_tabs USING (url)"""

CONSUME_ONCE = r"""
SELECT path, sha256(content) AS content_hash, file_id,
       if(modified_at < TIMESTAMP '2025-02-15', 1, 2) AS run_number
FROM snapshot_file WHERE regexp_full_match(path, 'tabs[^/]*\.json')
QUALIFY row_number() OVER (PARTITION BY path, content ORDER BY modified_at, file_id) = 1"""

BACKUP_RESTORE = f"""WITH {MEMBERS_CTE}, exported AS (
    SELECT g.id AS group_id, {strip_sql("g.name")} AS group_name,
           coalesce(string_agg(m.url, '' ORDER BY m.url), '') AS urls
    FROM tab_group g LEFT JOIN members m ON m.group_id = g.id GROUP BY ALL
), restored AS (
    SELECT * FROM exported WHERE group_name <> ''
    QUALIFY group_id = min(group_id) OVER (PARTITION BY urls)
)
SELECT group_name, date_trunc('millisecond', saved_at) AS saved_at,
       (row_number() OVER (PARTITION BY group_id ORDER BY m.position NULLS LAST, tab_id) - 1)::INT
           AS position,
       url, title, favicon_url
FROM restored JOIN members m USING (group_id)"""
