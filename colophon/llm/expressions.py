"""Column expression helpers for processing document text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using ``combine``.

    The stride doubles at each step. Appending to an accumulator instead would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: coalesce(combine(value, get(acc, i - stride)), value)
        )

    def scan(elements: Column) -> Column:
        last_step = log2(greatest(size(elements), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), elements, scan_step)

    return let(values, scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range of code points covered by ``spans`` with one ``replacement``.

    The spans are structs with ``start`` and ``end``, sorted by start, and may overlap. The text is
    sliced as fixed-width UTF-32, so seeking to an offset needs no scan from the beginning.
    """

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        byte_order_mark = lit(b"\x00\x00\xfe\xff")
        segment = substr(
            utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return decode(concat(byte_order_mark, segment), "UTF-32")

    def join_gaps(ranges: Column, max_ends: Column, utf32: Column) -> Column:
        def gap_before(span: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (start < span["start"]),
                slice_utf32(utf32, start, span["start"]),
            )

        suffix = slice_utf32(utf32, element_at(max_ends, -1), length(text))
        return array_join(
            array_append(transform(ranges, gap_before), suffix), replacement
        )

    def replace_ranges(ranges: Column) -> Column:
        max_ends = prefix_scan(ranges["end"], greatest)
        encoded = encode(text, "UTF-32")
        replaced = let(
            max_ends,
            lambda ends: let(encoded, lambda utf32: join_gaps(ranges, ends, utf32)),
        )
        return when(size(ranges) > 0, replaced).otherwise(text)

    return let(spans, replace_ranges)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct passes through a generator, which keeps the optimizer from inlining its expression
    into every field and into downstream filters.
    """
    nested = df.select(
        struct("*").alias("row"), explode(array(struct_col)).alias("added")
    )
    return flatten_row_structs(nested)


def flatten_row_structs(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs. ``added`` takes precedence on name collisions."""
    added_names = {name.lower() for name in df.schema["added"].dataType.names}
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in retained_names), "added.*"
    )
