"""JSON parsing that is strict about syntax and lenient about types."""

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from linkmail.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Randomized so that input data cannot spoof the sentinel and pass as a complete document.
_END_SENTINEL = f"end{uuid.uuid4().hex}"
_STRING_MARKER = "~"


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``; return null unless it is exactly one complete JSON value.

    A type mismatch in a nested value nulls only that value, except that numbers and booleans are
    coerced to strings where a string is expected. For duplicate keys, the last value is used.

    Plain ``from_json`` returns partial results for a truncated document and ignores trailing
    content after a complete one. The text is therefore parsed as the first element of a two-element
    array and accepted only if the second is the end sentinel. This single pass handles all
    well-typed documents; the few others fall back to level-by-level parsing.
    """
    data_type = DataType.fromDDL(schema)
    suffix = f",{json.dumps(_build_sentinel_value(data_type))}]}}"
    wrapped = concat(lit(f'{{"{_END_SENTINEL}":['), text, lit(suffix))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "failure"}

    def unwrap_or_reparse(parsed: Column) -> Column:
        pair = parsed[_END_SENTINEL]
        is_complete = (size(pair) == 2) & get(pair, 1).cast("string").contains(
            _END_SENTINEL
        )
        is_well_typed = parsed["failure"].isNull() & ~text.rlike(
            _type_mismatch_pattern(data_type)
        )
        return when(is_well_typed & is_complete, get(pair, 0)).otherwise(
            _parse_by_level(text, data_type)
        )

    wrapper_schema = f"{_END_SENTINEL} array<{schema}>, failure string"
    return let(from_json(wrapped, wrapper_schema, options), unwrap_or_reparse)


def _parse_by_level(text: Column, data_type: DataType) -> Column:
    """Parse each nesting level as raw strings to avoid type errors, then cast compatible values.

    Every JSON string is first prefixed with a marker to distinguish ``"[]"`` from ``[]``.
    """
    marked = regexp_replace(
        text, f'"({_STRING_CONTENT_PATTERN}"?)', f'"{_STRING_MARKER}$1'
    )
    wrapped = concat(lit("["), marked, lit(f',"{_END_SENTINEL}"]'))

    def unwrap(pair: Column) -> Column:
        is_complete = (size(pair) == 2) & (get(pair, 1) == _END_SENTINEL)
        return when(is_complete, _cast_raw_value(get(pair, 0), data_type))

    return let(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), unwrap)


def _cast_raw_value(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        raw_fields = from_json(
            raw, ", ".join(f"`{_STRING_MARKER}{n}` string" for n in data_type.names)
        )

        def cast_fields(parsed: Column) -> Column:
            return struct(
                *(
                    _cast_raw_value(parsed[_STRING_MARKER + f.name], f.dataType).alias(
                        f.name
                    )
                    for f in data_type
                )
            )

        return when(raw.startswith("{"), let(raw_fields, cast_fields))
    if isinstance(data_type, ArrayType):
        items = from_json(raw, "array<string>")
        elements = transform(
            items, lambda item: _cast_raw_value(item, data_type.elementType)
        )
        return when(raw.startswith("["), elements)
    text = when(raw.startswith(_STRING_MARKER), substr(raw, lit(2)))
    if isinstance(data_type, StringType):
        return text.when(~raw.rlike(r"\A[{\[]"), raw)
    return (
        text.cast("variant")
        if isinstance(data_type, VariantType)
        else raw.try_cast(data_type)
    )


def _build_sentinel_value(data_type: DataType) -> object:
    """Build a value of ``data_type`` whose only string value is the end sentinel."""
    if isinstance(data_type, ArrayType):
        return [_build_sentinel_value(data_type.elementType)]
    if isinstance(data_type, StructType):
        return {
            next(
                f.name for f in data_type if isinstance(f.dataType, StringType)
            ): _END_SENTINEL
        }
    return _END_SENTINEL


def _type_mismatch_pattern(data_type: DataType) -> str:
    """Build a regex that matches an object or array where the schema expects a string.

    ``from_json`` would coerce such values to strings. The regex also matches keys containing a
    Unicode-escaped letter, which could be an alternative spelling of such a field's name.
    """
    fields = list(_iter_nested_fields(data_type))
    string_names = "|".join(
        sorted({f.name for f in fields if f.dataType == StringType()})
    )
    array_names = "|".join(
        sorted({f.name for f in fields if f.dataType == ArrayType(StringType())})
    )
    scalars = rf'(?:[^"\[\]{{]++|"{_STRING_CONTENT_PATTERN}")*+'
    # Field names are only checked before an object or array, which is rare, so the scan is cheap.
    field_mismatch = rf'(?<="(?:{string_names})")|(?<=\\u00[4-7]\w{{1,40}}")'
    element_mismatch = rf'(?<="(?:{array_names})")\s*+:\s*+\[{scalars}[{{\[]'
    return rf'"(?=\s*+:\s*+[{{\[])(?:{field_mismatch}|{element_mismatch})'


def _iter_nested_fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _iter_nested_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from _iter_nested_fields(field.dataType)
