"""DuckDB statements for :mod:`linkmail.queries.mail_loading`.

The ids assigned to new rows are unspecified, so statements that return a full table leave them null.
"""

from linkmail.queries.common_sql import (
    MAIL_TEXT,
    SENDER_DOMAIN,
    in_year_sql,
    array_join_sql,
    strip_sql,
)

_DATE_PATTERN = (
    r"(?i)^\s*(?:[a-z]+\s*,\s*)?(\d\d?)\s+([a-z]{3})\s+(\d{4}|\d\d)\s+(\d\d?:\d\d?)(:\d\d?)?"
    r"(?:\s+([+-]\d{4}|[a-z]+))?\s*(?:\(.*\)\s*)?$"
)
_PART_JSON_SCHEMA = '"mimeType": "VARCHAR", "body": {"data": "VARCHAR"}'
_HEADERS_JSON_SCHEMA = '"headers": [{"name": "VARCHAR", "value": "VARCHAR"}]'
_CUTOFF_PREDICATE = (
    "coalesce(received_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00', true)"
)

_MESSAGE_FETCHES_CTE = "fetches AS (SELECT fetch_seq AS seq, * FROM mail_message)"

_LINE_FETCHES_CTE = f"""fetches AS (
    SELECT line_id AS seq, file_name,
           CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> '$.id' END AS id,
           doc ->> '$.internalDate' AS internaldate,
           from_json(doc -> '$.labelIds', '["VARCHAR"]') AS labelids,
           from_json(doc -> '$.payload',
                     '{{{_HEADERS_JSON_SCHEMA}, {_PART_JSON_SCHEMA}, "parts": [{{{_PART_JSON_SCHEMA}, "parts": [{{{_PART_JSON_SCHEMA}}}]}}]}}')
               AS payload
    FROM (SELECT *, CASE WHEN json_valid(json_line) THEN json_line ELSE 'null' END::JSON AS doc
          FROM mail_export_line WHERE {strip_sql("json_line")} <> '')
)"""


def _header_sql(name: str) -> str:
    return f"[h.value FOR h IN payload.headers IF h.name = '{name}'][1]"


def _plain_text_data_sql(parts: str) -> str:
    is_plain_text = "p.mimetype = 'text/plain' AND p.body.data IS NOT NULL"
    return f"[p.body.data FOR p IN {parts} IF {is_plain_text}]"


_PARSED_FETCHES_CTES = f"""picked AS (
    SELECT *, coalesce({_header_sql("From")}, 'Unknown Sender') AS sender,
           coalesce({_header_sql("Subject")}, 'No Subject') AS subject,
           {_header_sql("To")} AS to_header, {_header_sql("Date")} AS date_header,
           coalesce(string_split(nullif(to_header, ''), ', '), []) AS recipient,
           coalesce(labelids, []) AS labels,
           regexp_extract(date_header, '{_DATE_PATTERN}', ['d', 'm', 'y', 'hm', 's', 'zone']) AS f,
           CASE WHEN payload.parts IS NOT NULL THEN {_plain_text_data_sql("payload.parts")}
                WHEN payload.body.data IS NOT NULL THEN [payload.body.data]
                ELSE [] END AS candidates
    FROM fetches
), decoded AS (
    SELECT *,
           if(len(f.y) = 4, '', if(f.y > '68', '19', '20')) || f.y AS full_year,
           CASE WHEN left(f.zone, 1) IN ('+', '-')
                THEN try_cast(f.zone[1:3] AS INT) * 60 + try_cast(f.zone[1] || f.zone[4:5] AS INT)
                ELSE 60 * coalesce(MAP {{'AST': -4, 'ADT': -3, 'EST': -5, 'EDT': -4, 'CST': -6,
                                         'CDT': -5, 'MST': -7, 'MDT': -6, 'PST': -8, 'PDT': -7
                                       }}[upper(f.zone)], 0) END AS zone_minutes,
           (try_strptime(concat_ws(' ', f.d, f.m, full_year, f.hm || if(f.s = '', ':00', f.s)),
                         '%d %b %Y %H:%M:%S')
                         - to_minutes(zone_minutes)) AT TIME ZONE 'UTC' AS date,
           [CASE WHEN regexp_full_match(c, '([\\w-]{{4}})*([\\w-]{{2}}(==)?|[\\w-]{{3}}=?)?')
                 THEN try(decode(from_base64(
                     rpad(translate(c, '-_', '+/'), ((len(c) + 3) // 4 * 4)::INT, '=')))) END
            FOR c IN candidates] AS texts
    FROM picked
), read AS (
    SELECT *,
           CASE WHEN date IS NOT NULL THEN 'ok' WHEN date_header <> '' THEN 'unreadable'
                ELSE 'absent' END AS date_status,
           list_count(texts) < len(texts) AS damaged,
           CASE WHEN NOT damaged THEN coalesce(texts[-1], 'No body available') END AS body,
           CASE WHEN date_status = 'unreadable' THEN 'bad_date'
                WHEN damaged THEN 'bad_body' END AS reject_reason,
           CASE WHEN regexp_full_match(internaldate, '[+-]?\\d+')
                THEN epoch_ms(try_cast(internaldate AS BIGINT)) AT TIME ZONE 'UTC'
                ELSE date END AS received_at
    FROM decoded
)"""


def _build_upsert_ctes(source_cte: str, predicate: str = "true") -> str:
    return f"""{source_cte}, {_PARSED_FETCHES_CTES}, latest AS (
    SELECT id AS message_id, sender, recipient, subject, body, date, labels
    FROM read WHERE id IS NOT NULL AND reject_reason IS NULL AND {predicate}
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
), upserted AS (
    SELECT * FROM email ANTI JOIN latest USING (message_id)
    UNION ALL BY NAME
    SELECT email.id, latest.* FROM latest LEFT JOIN email USING (message_id)
)"""


_MAIL_LISTING_SELECT = f"""
SELECT message_id, id, sender, {array_join_sql("recipient")} AS recipient, subject, body, date,
       {array_join_sql("labels")} AS labels
FROM upserted"""

MAIL_SCAN_SINCE = f"""WITH {_LINE_FETCHES_CTE}, {_PARSED_FETCHES_CTES}
SELECT file_name, if(id IS NULL, 'corrupt', 'kept') AS status, id AS message_id,
       CASE WHEN id IS NOT NULL THEN received_at END AS received_at
FROM read WHERE id IS NULL OR {_CUTOFF_PREDICATE}"""

MAIL_HEADERS = f"""WITH {_MESSAGE_FETCHES_CTE}, {_PARSED_FETCHES_CTES}
SELECT fetch_seq, sender, subject, to_header, date_header FROM picked"""

MAIL_RECIPIENTS = f"""WITH {_MESSAGE_FETCHES_CTE}, {_PARSED_FETCHES_CTES}
SELECT fetch_seq, (generate_subscripts(recipient, 1) - 1)::INT AS position,
       unnest(recipient) AS recipient
FROM picked"""

MAIL_DATES = f"""WITH {_MESSAGE_FETCHES_CTE}, {_PARSED_FETCHES_CTES}
SELECT fetch_seq, date_status AS status, date FROM read"""

MAIL_BODIES = f"""WITH {_MESSAGE_FETCHES_CTE}, {_PARSED_FETCHES_CTES}
SELECT fetch_seq,
       CASE WHEN damaged THEN 'undecodable'
            WHEN len(texts) > 0 THEN if(payload.parts IS NULL, 'payload', 'part')
            WHEN len({_plain_text_data_sql("flatten([o.parts FOR o IN payload.parts])")}) > 0
            THEN 'nested_only' ELSE 'none' END AS body_source,
       body
FROM read"""

MAIL_NORMALIZE = f"""WITH {_MESSAGE_FETCHES_CTE}, {_PARSED_FETCHES_CTES}
SELECT fetch_seq, id AS message_id, sender, {array_join_sql("recipient")} AS recipient, subject, body, date,
       {array_join_sql("labels")} AS labels, reject_reason
FROM read WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT fetch_seq, id AS message_id, reject_reason FROM read WHERE reject_reason IS NOT NULL"""

INGEST_MAIL_WITHOUT_NEW_IDS = f"WITH {_build_upsert_ctes(_MESSAGE_FETCHES_CTE, _CUTOFF_PREDICATE)} {_MAIL_LISTING_SELECT}"

MAIL_UPSERT_WITHOUT_NEW_IDS = (
    f"WITH {_build_upsert_ctes(_LINE_FETCHES_CTE)} {_MAIL_LISTING_SELECT}"
)

ALL_MESSAGES_LOADED_WITHOUT_NEW_IDS = (
    f"WITH {_build_upsert_ctes(_MESSAGE_FETCHES_CTE)} {_MAIL_LISTING_SELECT}"
)

MAIL_UPSERT_COUNTS = f"""WITH {_MESSAGE_FETCHES_CTE}, {_PARSED_FETCHES_CTES}, outcomes AS (
    SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day,
           CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                WHEN id NOT IN (SELECT message_id FROM email)
                 AND seq = min(seq) OVER (PARTITION BY id, reject_reason) THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM read
)
SELECT fetch_day, count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'rejected') AS rejected
FROM outcomes GROUP BY fetch_day"""

MAIL_LABEL_CHANGES = """WITH compared AS (
    SELECT fetch_seq, m.id AS message_id, coalesce(labelids, []) AS now,
           coalesce(lag(coalesce(labelids, [])) OVER (PARTITION BY m.id ORDER BY fetch_seq),
                    CASE WHEN e.id IS NOT NULL THEN coalesce(e.labels, []) END) AS earlier
    FROM mail_message m LEFT JOIN email e ON e.message_id = m.id
), labelled AS (
    SELECT *, unnest(list_distinct(now || earlier)) AS label FROM compared WHERE earlier IS NOT NULL
)
SELECT fetch_seq, label, message_id, if(list_contains(now, label), 'added', 'removed') AS change
FROM labelled WHERE list_contains(now, label) <> list_contains(earlier, label)"""

INGEST_THEN_SEARCH = f"""WITH {_build_upsert_ctes(_LINE_FETCHES_CTE)}
SELECT message_id, {SENDER_DOMAIN} AS sender_domain, sender, subject, date, id IS NULL AS is_new
FROM upserted WHERE contains({MAIL_TEXT}, 'black friday') AND {in_year_sql("2024")}
QUALIFY row_number() OVER (PARTITION BY sender_domain ORDER BY date DESC, message_id DESC) = 1"""
