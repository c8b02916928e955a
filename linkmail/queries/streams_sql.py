"""DuckDB statements for :mod:`linkmail.queries.streams`, treating all input as a single batch."""

from linkmail.queries import mail_loading_sql, snapshots_sql
from linkmail.queries.common_sql import (
    CAPTURED_CTE,
    HOST,
    MAIL_TEXT,
    MEMBERS_CTE,
    SENDER_DOMAIN,
    TAGGED_GROUPS_CTE,
    UTC_DATE,
    WINDOWS_CTES,
    in_year_sql,
)

WATCH_SNAPSHOTS = snapshots_sql.INGEST_SNAPSHOTS

MAIL_INCREMENTAL_WITHOUT_NEW_IDS = mail_loading_sql.ALL_MESSAGES_LOADED_WITHOUT_NEW_IDS

STREAM_HOST_ACTIVITY = f"""WITH {CAPTURED_CTE}
SELECT captured_at::DATE AS day, {HOST} AS host, count(*) AS tab_count,
       count(playback_seconds) AS playing_count
FROM captured GROUP BY ALL"""

STREAM_LATEST_GROUPS = f"""WITH {WINDOWS_CTES}
SELECT lower(name) AS name_key, capture_id, captured_at, tab_count
FROM windows WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY captured_at DESC, capture_id DESC) = 1"""

STREAM_NEW_URLS = """
SELECT url, capture_id, received_at, title FROM tab_capture ANTI JOIN tab USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY received_at, capture_id, position) = 1"""

STREAM_URL_TAGS = f"""WITH {MEMBERS_CTE}, {TAGGED_GROUPS_CTE}
SELECT tag, url, count(*) AS group_count, min(added_at) AS first_added_at
FROM members JOIN tagged_groups USING (group_id) GROUP BY tag, url"""

STREAM_MAIL_SEARCH = f"""WITH matches AS (
    SELECT *, year({UTC_DATE})::INT AS target_year, {SENDER_DOMAIN} AS sender_domain
    FROM email WHERE contains({MAIL_TEXT}, 'black friday')
)
SELECT message_id, target_year, sender_domain, subject, date,
       count(*) OVER (PARTITION BY target_year, sender_domain) AS match_count
FROM matches WHERE {in_year_sql("target_year")}
QUALIFY row_number() OVER (
    PARTITION BY target_year, sender_domain ORDER BY date DESC, message_id DESC) = 1"""

WATCH_REUSED_NAMES = """
SELECT file_id, path, modified_at, row_number() OVER saves AS save_number,
       lag(file_id) OVER saves AS previous_file_id,
       CASE WHEN lag(file_id) OVER saves IS NULL THEN 'first'
            WHEN lag(content) OVER saves = content THEN 'same' ELSE 'changed' END AS change
FROM snapshot_file WHERE regexp_full_match(path, '(?s)tabs[^/]*[.]json')
WINDOW saves AS (PARTITION BY path ORDER BY modified_at, file_id)"""
