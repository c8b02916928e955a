"""Parse the headers, dates, bodies and addresses of mail messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    concat,
    concat_ws,
    create_map,
    exists,
    find_in_set,
    from_csv,
    get,
    isnull,
    length,
    lit,
    lower,
    make_date,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    timestamp_seconds,
    transform,
    try_element_at,
    try_make_timestamp_ltz,
    try_to_binary,
    try_validate_utf8,
    unix_seconds,
    upper,
    when,
)

from linkmail.functions.binding import let
from linkmail.functions.times import parse_epoch_millis, utc_date, utc_midnight

# Defaults for a missing sender, subject or body, and the URL prefix for message links.
DEFAULT_SENDER = "Unknown Sender"
DEFAULT_SUBJECT = "No Subject"
DEFAULT_BODY = "No body available"
MESSAGE_LINK_PREFIX = "https://mail.google.com/mail/u/0/#inbox/"

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Fixed UTC offsets for legacy zone names, applied year-round. Other names are treated as UTC.
ZONE_OFFSET_HOURS = {
    "AST": -4,
    "ADT": -3,
    "EST": -5,
    "EDT": -4,
    "CST": -6,
    "CDT": -5,
    "MST": -7,
    "MDT": -6,
    "PST": -8,
    "PDT": -7,
}

_DATE_HEADER_PATTERN = r"""(?isx) \A \s*+
    (?: [a-z]++ \s*+ , \s*+ )?                             # weekday
    (\d{1,2}) \s++ ([a-z]{3}) \s++ (\d{4}|\d{2}) \s++      # day, month, year
    (\d\d?) : (\d\d?) (?: : ([0-5]?\d) )?                  # hour, minute, second
    (?: \s++ (?: ([+-]\d{4}) | ([a-z]++) ) )? \s*+         # offset or zone name
    (?: \( .* \) \s*+ )? \z                                # comment
"""
_DATE_FIELDS_SCHEMA = "day int, month string, year string, hour int, minute int, second int, hhmm int, zone string"
_BASE64_URL_PATTERN = r"\A[A-Za-z0-9_-]*+={0,2}\z"
_LINK_PATTERN = r'https?://(?:[^\s<>"]*[^\s<>".,;:!?)])?'
# Anchored to the start of a run of address characters, which keeps matching linear-time.
_ADDRESS_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]++"


def get_header(payload: Column, name: str, any_case: bool = False) -> Column:
    """Return the value of the first header called ``name``, or null if there is none."""
    names = payload["headers"]["name"]
    if any_case:
        names = transform(names, lower)
        name = name.lower()
    return get(payload["headers"], array_position(names, name).cast("int") - 1)["value"]


def parse_recipients(to_header: Column) -> Column:
    """Split the header on ``", "``, even inside quotes. A null or empty header returns ``[]``."""
    return when(to_header != "", split(to_header, ", ")).otherwise(array())


def parse_date(text: Column) -> Column:
    """Parse an RFC 2822 date as a timestamp; null for other formats or invalid dates and times."""
    # Extract all fields in a single regex pass. Text in any other format matches the catch-all
    # alternative, which leaves every field empty.
    fields = regexp_replace(
        text, _DATE_HEADER_PATTERN + r"| \A .*", "$1,$2,$3,$4,$5,$6,$7,$8"
    )
    return let(from_csv(upper(fields), _DATE_FIELDS_SCHEMA), _to_timestamp)


def _to_timestamp(date: Column) -> Column:
    raw_year = date["year"].cast("int")
    century = (
        when(length(date["year"]) == 4, 0).when(raw_year > 68, 1900).otherwise(2000)
    )
    year = century + raw_year
    month = find_in_set(date["month"], lit(",".join(MONTHS)))
    time_fields = (date["hour"], date["minute"], coalesce(date["second"], lit(0)))
    local_time = try_make_timestamp_ltz(
        year, month, date["day"], *time_fields, lit("UTC")
    )

    zone_offsets = create_map(
        *(lit(item) for pair in ZONE_OFFSET_HOURS.items() for item in pair)
    )
    offset_minutes = coalesce(
        (date["hhmm"] / 100).cast("int") * 60 + date["hhmm"] % 100,
        try_element_at(zone_offsets, date["zone"]) * 60,
        lit(0),
    )
    is_valid = (year > 0) & (F.abs(offset_minutes) < 24 * 60)
    return when(
        is_valid, timestamp_seconds(unix_seconds(local_time) - offset_minutes * 60)
    )


def parse_sent_date(payload: Column) -> Column:
    """Parse the Date header into ``struct<status, date>``.

    The status is ``ok``, ``absent`` or ``unreadable``.
    """
    text = get_header(payload, "Date")

    def with_status(date: Column) -> Column:
        status = (
            when(date.isNotNull(), "ok")
            .when(text != "", "unreadable")
            .otherwise("absent")
        )
        return struct(status.alias("status"), date.alias("date"))

    return let(parse_date(text), with_status)


def received_at(internal_date: Column, payload: Column) -> Column:
    """Return the mail service's receipt time, falling back to the Date header, then null."""
    return coalesce(
        parse_epoch_millis(internal_date), parse_date(get_header(payload, "Date"))
    )


def decode_base64url(data: Column) -> Column:
    """Decode padded or unpadded base64url to a string; null for invalid base64url or UTF-8."""
    standard_base64 = replace(replace(data, lit("-"), lit("+")), lit("_"), lit("/"))
    decoded = try_to_binary(standard_base64, lit("base64"))
    return when(
        data.rlike(_BASE64_URL_PATTERN), try_validate_utf8(decoded.cast("string"))
    )


def extract_text_body(payload: Column) -> Column:
    """Extract the message body and its source as ``struct<source, text>``.

    The candidates are the top-level ``text/plain`` parts (source ``part``) or, if ``parts`` is
    null, the payload's own data (``payload``). The last candidate is used, but the source is
    ``undecodable`` if any of them fails to decode. With no candidates, the text is ``DEFAULT_BODY``
    and the source is ``none``, or ``nested_only`` if plain text is nested one level deeper.
    """
    parts = payload["parts"]

    def is_plain_text(part: Column) -> Column:
        return (part["mimetype"] == "text/plain") & part["body"]["data"].isNotNull()

    def select_body(texts: Column) -> Column:
        has_decode_error = exists(texts, isnull)
        source = (
            when(has_decode_error, "undecodable")
            .when(size(texts) > 0, when(parts.isNull(), "payload").otherwise("part"))
            .when(
                exists(parts, lambda part: exists(part["parts"], is_plain_text)),
                "nested_only",
            )
            .otherwise("none")
        )
        text = when(
            ~has_decode_error,
            coalesce(try_element_at(texts, lit(-1)), lit(DEFAULT_BODY)),
        )
        return struct(source.alias("source"), text.alias("text"))

    candidates = coalesce(
        transform(F.filter(parts, is_plain_text), lambda part: part["body"]["data"]),
        array_compact(array(payload["body"]["data"])),
    )
    return let(transform(candidates, decode_base64url), select_body)


def searchable_text() -> Column:
    """Concatenate and lower-case subject and body. With no separator, a match may span both."""
    return lower(concat_ws("", "subject", "body"))


def in_search_year(date: Column, year: Column) -> Column:
    """Check whether ``date`` is between 1 January 00:00 and 31 December 00:00 UTC, inclusive."""
    valid_year = when(year.between(1, 9999), year)
    start = make_date(valid_year, lit(1), lit(1))
    end = make_date(valid_year, lit(12), lit(31))
    return date.between(utc_midnight(start), utc_midnight(end))


def search_year(date: Column) -> Column:
    """Return the year whose search range contains ``date``, or null if there is none."""
    year = F.year(utc_date(date))
    return when(in_search_year(date, year), year)


def message_link(message_id: Column | str) -> Column:
    return concat(lit(MESSAGE_LINK_PREFIX), message_id)


def sender_domain(sender: Column) -> Column:
    """Return the raw text after the first ``@``, including any closing ``>``; null if no ``@``."""
    return get(split(sender, "@", 2), 1)


def extract_sender_domain(sender: Column) -> Column:
    """Extract the lower-cased domain of the sender's last address, or null if there is none."""
    domain = regexp_extract(substring_index(sender, "@", -1), r"\A[^>\s]*", 0)
    return when(sender.contains("@"), nullif(lower(domain), lit("")))


def extract_addresses(text: Column | str) -> Column:
    """Extract the lower-cased email addresses from ``text``, in order of appearance."""
    return transform(regexp_extract_all(text, lit(_ADDRESS_PATTERN), 0), lower)


def extract_links(body: Column | str) -> Column:
    """Extract the distinct HTTP(S) URLs from ``body``, excluding trailing punctuation."""
    return array_distinct(regexp_extract_all(body, lit(_LINK_PATTERN), 0))
