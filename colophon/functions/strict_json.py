"""Strict JSON parsing on top of ``from_json``, rejecting partial results."""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from colophon.schemas import build_struct

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LENIENT_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedFieldNames": "true"}

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

_SENTINEL_KEY = "colophon:end-of-text"


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse exactly one standard JSON value of the given type, returning null on failure."""
    return parse_single_value(text, data_type, STRICT_OPTIONS)


def parse_single_value(
    text: Column, data_type: DataType, options: Mapping[str, str]
) -> Column:
    """Parse exactly one value of the given type using JSON reader ``options``, or return null.

    ``from_json`` stops reading after the first value, so two concatenated records would load as
    one, and it silently keeps partially converted arrays. To detect both cases, the text is
    wrapped in an envelope: the sentinel key comes second only if the text was exactly one value,
    and the corrupt record field reports a schema mismatch at any depth.
    """
    text = _quote_bare_numbers(text, data_type)
    envelope = concat(
        lit('{"content":{"value":'), text, lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    schema = build_struct(content=MapType(StringType(), data_type), error=StringType())
    parsed = from_json(
        envelope, schema, {**options, "columnNameOfCorruptRecord": "error"}
    )

    def unwrap(result: Column) -> Column:
        is_single_value = get(map_keys(result["content"]), 1) == _SENTINEL_KEY
        return when(
            result["error"].isNull() & is_single_value, result["content"]["value"]
        )

    # Bind the result to a lambda variable so the JSON is parsed once for all three uses.
    return transform(array(parsed), unwrap)[0]


def _string_field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _string_field_names(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            is_string = isinstance(field.dataType, StringType)
            yield from (
                [field.name] if is_string else _string_field_names(field.dataType)
            )


def _quote_bare_numbers(text: Column, data_type: DataType) -> Column:
    """Quote bare numbers in string fields so ``from_json`` does not turn volume 12.10 into 12.1."""
    key_pattern = "|".join(sorted(map(re.escape, set(_string_field_names(data_type)))))
    bare_number_pattern = rf'"((?:{key_pattern})"\s*:\s*)({JSON_NUMBER})(?=\s*[,}}])'
    return regexp_replace(text, bare_number_pattern, '"$1"$2"') if key_pattern else text


def variant_field(value: Column, name: str) -> Column:
    """Return a variant's field, or null if the variant is not an object or lacks the field."""
    return try_variant_get(value, f"$.{name}", "variant")


def variant_as_text(value: Column) -> Column:
    """Cast a variant to string if it holds a non-empty JSON string, otherwise return null."""
    is_string = schema_of_variant(value) == "STRING"
    return when(is_string & (value.try_cast("string") != ""), value.try_cast("string"))


def variant_as_id(value: Column) -> Column:
    """Cast a variant to bigint if it holds a 64-bit integer; ``"7"`` and ``7.0`` return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def variant_elements(value: Column) -> Column:
    """Return the elements of a variant array, or null for any other value."""
    return value.try_cast("array<variant>")
