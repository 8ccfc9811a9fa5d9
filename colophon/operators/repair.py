"""Diagnose and repair quarantined lines.

Loading is strict to avoid silent coercion. Many rejected lines are nevertheless unambiguous:
``"2001"`` or ``2001.0`` for a year, unquoted keys, or a space before the leading comma.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    forall,
    format_string,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from colophon.functions.strict_json import (
    JSON_NUMBER,
    JSON_STRING,
    LENIENT_OPTIONS,
    parse_strict,
    parse_single_value,
)
from colophon.functions.text import strip_leading_commas
from colophon.operators.evaluation import with_column_evaluated_once
from colophon.schemas import RECORD_SCHEMA, build_struct

_BARE_TOKEN = rf"\w++(?=\s*:)|{JSON_NUMBER}(?=\s*[,}}\]])"
_MAX_DIGITS = 19


def diagnose_and_repair_lines(
    bad_lines: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Classify the error in each ``line_text`` and recover its record if conversion is lossless.

    Adds ``problem`` (``not_a_record``, ``wrong_type``, ``loose_syntax`` or ``broken_syntax``) and
    ``record``, which is null unless the whole line could be converted.
    """
    payload = ltrim("line_text", lit(", \t"))
    is_strict_json = parse_strict(
        strip_leading_commas("line_text"), StructType()
    ).isNotNull()
    problem = (
        when(~payload.startswith("{"), "not_a_record")
        .when(is_strict_json, "wrong_type")
        .when(
            parse_single_value(payload, StructType(), LENIENT_OPTIONS).isNotNull(),
            "loose_syntax",
        )
        .otherwise("broken_syntax")
    )
    leniently_parsed = parse_single_value(
        payload, _with_string_leaves(schema), LENIENT_OPTIONS
    )
    parsed_lines = with_column_evaluated_once(bad_lines, "text", leniently_parsed)
    record = when(
        _is_convertible(col("text"), schema), _convert_from_text(col("text"), schema)
    )
    return parsed_lines.select(
        *bad_lines.columns, problem.alias("problem"), record.alias("record")
    )


def apply_safe_repairs(
    bad_lines: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Add a ``record`` for each dump line whose errors are all safe to repair without review.

    Safe repairs cover unquoted keys, and in-range integers that are quoted or written with a
    decimal point or an exponent. For any other line ``record`` is null.
    """
    # Tokenize the line and quote bare keys and numbers, leaving all other tokens unchanged.
    payload = strip_leading_commas("line_text")
    token_pattern = lit(rf"(?s)({_BARE_TOKEN})|({JSON_STRING}|\w+|.)")
    quoted_tokens = zip_with(
        regexp_extract_all(payload, token_pattern, 1),
        regexp_extract_all(payload, token_pattern, 2),
        lambda bare, other: when(bare == "", other).otherwise(
            format_string('"%s"', bare)
        ),
    )
    parsed = parse_strict(array_join(quoted_tokens, ""), _with_string_leaves(schema))
    record = when(
        _is_convertible(col("text"), schema), _convert_from_text(col("text"), schema)
    )
    parsed_lines = with_column_evaluated_once(bad_lines, "text", parsed)
    return with_column_evaluated_once(parsed_lines, "record", record).drop("text")


def _extract_integer_digits(text: Column) -> Column:
    """Return the digits of a JSON number if it is an exact integer, else null. Never rounds."""
    mantissa = regexp_extract(text, r"[\d.]+", 0)
    digits = replace(mantissa, lit("."))
    significant = rtrim(digits, lit("0"))
    exponent = regexp_replace(concat(text, lit("e0")), r"^[^eE]*[eE]([^e]*).*", "$1")
    n_zeros = exponent.try_cast("double") + length(substring_index(mantissa, ".", 1))
    n_zeros -= length(significant)
    sign = regexp_extract(text, "^-", 0)
    return (
        when(~text.rlike(rf"^{JSON_NUMBER}\z"), None)
        .when(significant == "", "0")
        .when(
            n_zeros.between(0, _MAX_DIGITS),
            concat(sign, significant, repeat(lit("0"), n_zeros.cast("int"))),
        )
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return build_struct(
            **{field.name: _with_string_leaves(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()


def _convert_from_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _convert_from_text(text[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(text.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            text, lambda element: _convert_from_text(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return text
    return _extract_integer_digits(text).try_cast(data_type)


def _is_convertible(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        can_convert = reduce(
            and_, (_is_convertible(text[f.name], f.dataType) for f in data_type)
        )
    elif isinstance(data_type, ArrayType):
        can_convert = forall(
            text, lambda element: _is_convertible(element, data_type.elementType)
        )
    else:
        can_convert = _convert_from_text(text, data_type).isNotNull()
    return text.isNull() | can_convert
