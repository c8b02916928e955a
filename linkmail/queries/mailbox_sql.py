"""DuckDB statements for :mod:`linkmail.queries.mailbox`."""

from linkmail.functions.mail import MESSAGE_LINK_PREFIX
from linkmail.queries.common_sql import (
    MAIL_TEXT,
    SENDER_DOMAIN,
    UTC_DATE,
    in_year_sql,
    array_join_sql,
)

_LINKED_CTE = f"""linked AS (
    SELECT *, '{MESSAGE_LINK_PREFIX}' || message_id AS gmail_link, {SENDER_DOMAIN} AS sender_domain
    FROM email
)"""
_ADDRESS_PATTERN = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+"

MAIL_SEARCH = f"""WITH {_LINKED_CTE}
SELECT message_id, gmail_link, id, sender, {array_join_sql("recipient")} AS recipient, subject, body, date,
       {array_join_sql("labels")} AS labels, sender_domain
FROM linked WHERE contains({MAIL_TEXT}, 'black friday') AND {in_year_sql("2024")}
QUALIFY row_number() OVER (PARTITION BY sender_domain ORDER BY date DESC, message_id DESC) = 1"""

MAIL_SEARCH_PARAMS = rf"""WITH {_LINKED_CTE}
SELECT request_id, message_id, target_year, sender_domain, sender, subject, date
FROM linked JOIN search_request ON {in_year_sql("target_year")}
WHERE {MAIL_TEXT}
      LIKE '%' || regexp_replace(lower(term), '(?s)(\\.)|\\$', '\1', 'g') || '%' ESCAPE '\'
QUALIFY row_number() OVER (
    PARTITION BY request_id, sender_domain ORDER BY date DESC, message_id DESC) = 1"""

MAIL_MATCH_TEXT = f"""WITH {_LINKED_CTE}
SELECT message_id, gmail_link, sender_domain, subject, date
FROM linked WHERE regexp_matches({MAIL_TEXT}, '(?s)black.friday')"""

MAIL_IN_YEAR = f"SELECT message_id, date FROM email WHERE {in_year_sql('2024')}"

MAIL_LINK_DOMAIN = (
    f"WITH {_LINKED_CTE} SELECT message_id, gmail_link, sender_domain FROM linked"
)

MAIL_DOMAIN_VOLUME = rf"""WITH sent AS (
    SELECT nullif(lower(regexp_extract(sender, '(?s).*@([^>\t-\r ]*)', 1)), '') AS domain,
           date_trunc('month', {UTC_DATE})::DATE AS month, labels
    FROM email
)
SELECT domain, month, count(*) AS messages,
       count(*) FILTER (list_contains(labels, 'UNREAD')) AS unread,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS month_share
FROM sent GROUP BY domain, month"""

MAIL_CORRESPONDENTS = f"""WITH pairs AS (
    SELECT DISTINCT id, date, lower(regexp_extract_all(sender, '{_ADDRESS_PATTERN}')[-1]) AS from_address,
           lower(unnest(flatten([regexp_extract_all(r, '{_ADDRESS_PATTERN}') FOR r IN recipient])))
               AS to_address
    FROM email
)
SELECT from_address, to_address, count(*) AS messages, min(date) AS first_date,
       max(date) AS last_date
FROM pairs WHERE from_address IS NOT NULL GROUP BY ALL"""

MAIL_SAVED_LINKS = r"""WITH mentions AS (
    SELECT id AS message, date,
           rtrim(unnest(regexp_extract_all(body, 'https?://[^\t-\r <>"]*')), '.,;:!?)') AS url
    FROM email
)
SELECT url, count(DISTINCT message) AS messages, max(date) AS last_date, tab.id AS tab_id
FROM mentions LEFT JOIN tab USING (url) GROUP BY url, tab.id"""

MAIL_THREADS = """WITH RECURSIVE latest AS (
    SELECT id, payload.headers AS headers FROM mail_message
    QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY id)
), held AS (
    SELECT id, trim(unnest([[h.value FOR h IN headers IF lower(h.name) = 'message-id'][1],
                            [h.value FOR h IN headers IF lower(h.name) = 'in-reply-to'][1]]), ' ')
               AS mark
    FROM latest
), edges AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS neighbour FROM held a JOIN held b USING (mark) WHERE mark <> ''
), reached(id, origin) AS (
    SELECT id, id FROM latest
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (id) WHERE origin < neighbour
)
SELECT id AS message_id, min(origin) AS thread_id,
       count(*) OVER (PARTITION BY min(origin)) AS thread_size
FROM reached GROUP BY id"""
