"""Conversions between instants, days and browser times, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    extract,
    floor,
    hour,
    lit,
    make_timestamp_ltz,
    minute,
    month,
    regexp_replace,
    rpad,
    rtrim,
    timestamp_millis,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# An instant is a 64-bit number of microseconds.
MAX_MILLISECONDS = (2**63 - 1) // 1000

# A calendar date and an optional time, in ISO 8601's extended or basic format.
ISO_TIME_PATTERN = r"""(?x) \A \s*+
    (\d{4}) -? (\d\d) -? (\d\d)
    (?: [Tt\ ] (\d\d) (?: :? (\d\d) (?: :? (\d\d) (?: [.,] (\d++) )? )? )? )?
    \s*+ (?: [Zz] | [+-] \d\d (?: :? \d\d )? )? \s*+ \z
"""


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def ntz_to_utc_timestamp(wall_time: Column | str) -> Column:
    """The instant at which a UTC clock shows a time that has no zone."""
    fields = (field(wall_time) for field in (year, month, dayofmonth, hour, minute))
    return make_timestamp_ltz(*fields, extract(lit("SECOND"), wall_time), lit("UTC"))


def utc_timestamp_to_ntz(instant: Column | str) -> Column:
    """What a UTC clock shows at an instant, as a time without zone."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return lit("1970-01-01").cast("timestamp_ntz") + unix_micros(instant) * microsecond


def parse_epoch_millis(text: Column) -> Column:
    """The instant; null unless ``text`` is a whole number that an instant can hold."""
    millis = when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))
    return when(
        millis.between(-MAX_MILLISECONDS, MAX_MILLISECONDS), timestamp_millis(millis)
    )


def parse_browser_time(text: Column) -> Column:
    """ISO 8601 text as a time without zone; a zone suffix is ignored. Null if unreadable."""
    spelled_out = regexp_replace(text, ISO_TIME_PATTERN, "$1-$2-$3 $4:$5:$6.$7")
    given_fields = rtrim(spelled_out, lit(" :."))
    return when(text.rlike(ISO_TIME_PATTERN), given_fields.try_cast("timestamp_ntz"))


def format_browser_time(wall_time: Column) -> Column:
    """A time without zone as browsers write it: ``2025-02-01T09:30:00.120Z``."""
    # date_format goes through the session zone, which moves times in a daylight-saving gap.
    text = wall_time.cast("string")
    day = text.substr(1, 10)
    clock = text.substr(12, 8)
    millis = text.substr(21, 3)
    return concat(day, lit("T"), clock, lit("."), rpad(millis, 3, "0"), lit("Z"))
