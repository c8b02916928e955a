"""Serialize and parse rows in the tab-separated text format used by database ``COPY`` loads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from linkmail.functions.binding import let
from linkmail.functions.times import utc_timestamp_to_ntz

NULL_VALUE = r"\N"
END_OF_DATA = r"\."
# Escape sequences emitted on write and accepted on read. The backslash is handled separately.
WRITE_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
READ_ESCAPES = WRITE_ESCAPES | {"\b": r"\b", "\f": r"\f", "\v": r"\v"}

_ARRAY_ELEMENT_PATTERN = r'(?s)\s*+("(?:[^"\\]++|\\.)*+"|(?:[^,\\]++|\\.)++)'


def format_line(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as one line, without a line terminator."""
    values = (
        _escape(_serialize_value(col(field.name), field.dataType)) for field in schema
    )
    return concat_ws("\t", *(coalesce(value, lit(NULL_VALUE)) for value in values))


def parse_line(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct matching ``schema``. A field count mismatch fails the job."""

    def parse_row(values: Column) -> Column:
        unescaped = transform(
            values, lambda value: when(value != NULL_VALUE, _unescape(value))
        )

        def cast_fields(texts: Column) -> Column:
            return struct(
                *(
                    _deserialize_value(texts[i], f.dataType).alias(f.name)
                    for i, f in enumerate(schema)
                )
            )

        error_message = concat(
            lit(f"Expected {len(schema)} values in: "), left(line, lit(200))
        )
        has_expected_count = size(values) == len(schema)
        return when(has_expected_count, let(unescaped, cast_fields)).otherwise(
            raise_error(error_message)
        )

    return let(split(line, "\t"), parse_row)


def _serialize_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):

        def quote(element: Column) -> Column:
            return concat(
                lit('"'), regexp_replace(element, r'["\\]', r"\\$0"), lit('"')
            )

        elements = array_join(transform(value, quote), ",", null_replacement="NULL")
        return concat(lit("{"), elements, lit("}"))
    if isinstance(data_type, TimestampType):
        return concat(
            _serialize_value(utc_timestamp_to_ntz(value), TimestampNTZType()),
            lit("+00"),
        )
    text = value.cast("string")
    if isinstance(data_type, TimestampNTZType):
        micros = rpad(regexp_extract(text, r"\.(\d+)", 1), 6, "0")
        return concat(substring_index(text, ".", 1), lit("."), micros)
    return text


def _deserialize_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        array_body = substring(text, 2, length(text) - 2)
        return transform(
            regexp_extract_all(array_body, lit(_ARRAY_ELEMENT_PATTERN), 1),
            _parse_array_element,
        )
    if isinstance(data_type, TimestampType):
        has_zone = text.rlike(r":\d\d(?:\.\d*)?\s*[-+Z]")
        text = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return text.cast(data_type)


def _parse_array_element(written: Column) -> Column:
    trimmed = rtrim(written)
    text = when(
        trimmed.startswith('"'), substring(trimmed, 2, length(trimmed) - 2)
    ).when(upper(trimmed) != "NULL", trimmed)
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape(text: Column) -> Column:
    return _replace_all(text, {"\\": "\\\\"} | WRITE_ESCAPES)


def _unescape(text: Column) -> Column:
    """Unescape text, splitting on escaped backslashes so the remaining escapes are unambiguous."""
    replacements = {escape: character for character, escape in READ_ESCAPES.items()}
    segments = transform(
        split(text, r"\\\\"), lambda segment: _replace_all(segment, replacements)
    )
    return when(text.contains("\\"), array_join(segments, "\\")).otherwise(text)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
