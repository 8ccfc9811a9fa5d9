"""Parse raw text into typed article records and convert between article schemas.

Classification adds two columns to raw text: ``kind``, and the parsed ``record`` where the kind is
``record``. A valid record is one strict JSON object whose integers, lists and author entries match
their declared types or are null or missing; ``"7"``, ``7.0`` and out-of-range numbers are not
integers. Unknown keys are dropped, and a number in a string field is kept verbatim as a string.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    forall,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from colophon.functions.strict_json import parse_strict, variant_as_id, variant_elements
from colophon.functions.text import (
    fold_to_ascii,
    is_blank,
    is_array_bracket_line,
    strip_leading_commas,
)
from colophon.operators.evaluation import with_column_evaluated_once
from colophon.schemas import ALL_IDS_SCHEMA, TABLE_SCHEMA, build_struct
from colophon.workspace import write_scratch

FRAMING = "framing"
BLANK = "blank"
RECORD = "record"
BAD = "bad"


def drop_framing_lines(lines: DataFrame) -> DataFrame:
    """Drop the dump lines that are exactly ``[`` or ``]``."""
    return lines.filter(~is_array_bracket_line(col("line_text")))


def classify_dump_lines(
    lines: DataFrame, schema: StructType, ascii_only: bool = False
) -> DataFrame:
    """Classify the ``line_text`` of a dump, where records may have leading commas.

    With ``ascii_only``, lines are folded to ASCII before parsing, so JSON escapes are preserved.
    """
    line = fold_to_ascii("line_text") if ascii_only else col("line_text")
    payload = strip_leading_commas(line)
    kind = (
        when(col("record").isNotNull(), RECORD)
        .when(is_array_bracket_line(line), FRAMING)
        .when(is_blank(payload), BLANK)
        .otherwise(BAD)
    )
    parsed = with_column_evaluated_once(lines, "record", parse_strict(payload, schema))
    return parsed.withColumn("kind", kind)


def classify_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Classify JSON Lines ``line_text``, which has no framing brackets or leading commas."""
    line = col("line_text")
    kind = (
        when(col("record").isNotNull(), RECORD)
        .when(is_blank(line), BLANK)
        .otherwise(BAD)
    )
    return with_column_evaluated_once(
        lines, "record", parse_strict(line, schema)
    ).withColumn("kind", kind)


def classify_array_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Classify files whose ``body`` should be one JSON array of records, in any layout.

    A valid file yields one row per record. An invalid file yields a single bad row and no records;
    only that row keeps the ``body``.
    """
    parsed = with_column_evaluated_once(
        files, "records", parse_strict(col("body"), ArrayType(schema))
    )
    is_valid = coalesce(
        forall("records", lambda record: record.isNotNull()), lit(False)
    )
    validated = parsed.select(
        "file_name",
        when(~is_valid, col("body")).alias("body"),
        when(is_valid, col("records")).otherwise(array(lit(None))).alias("records"),
    )
    kind = when(col("record").isNotNull(), RECORD).otherwise(BAD)
    exploded = validated.select("file_name", "body", explode("records").alias("record"))
    return exploded.withColumn("kind", kind)


def fail_on_bad_records(classified: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job on a bad row and includes that row in the error."""
    row_json = to_json(struct(*bad_rows(classified).columns))
    message = concat(lit("Not a valid article record: "), row_json)
    # Embed the check in the kind column. The optimizer could reorder a separate filter after the
    # one that drops bad rows, in which case it would never raise.
    checked_kind = when(col("kind") == BAD, raise_error(message)).otherwise(col("kind"))
    return with_column_evaluated_once(classified, "kind", checked_kind)


def materialize_classified_rows(classified: DataFrame) -> DataFrame:
    """Write classified rows to shared storage for reuse, keeping raw text only for bad lines."""
    if "line_text" in classified.columns:
        bad_line_text = when(col("kind") == BAD, col("line_text"))
        classified = classified.withColumn("line_text", bad_line_text)
    return write_scratch(classified, "parsed")


def get_valid_records(classified: DataFrame) -> DataFrame:
    """Return the parsed records, with one column per field."""
    return classified.filter(col("kind") == RECORD).select("record.*")


def bad_rows(classified: DataFrame) -> DataFrame:
    """Return the rejected input, exactly as it was read."""
    return classified.filter(col("kind") == BAD).drop("kind", "record")


def get_records_with_corrupt_text(
    classified: DataFrame, text_col: str = "line_text"
) -> DataFrame:
    """Return records plus one row per bad line or file, with only ``corrupt_record`` populated."""
    corrupt_record = when(col("kind") == BAD, col(text_col)).alias("corrupt_record")
    return classified.filter(col("kind").isin(RECORD, BAD)).select(
        "record.*", corrupt_record
    )


def extract_valid_ids(lines: DataFrame) -> DataFrame:
    """Return one row (id, authors) per non-blank line, keeping only valid ids.

    An id of the wrong type becomes null without affecting the line's other ids. A line that is not
    a JSON object yields no ids. The variant parse runs only on lines that fail the typed parse.
    """
    line = col("line_text")
    non_blank_lines = lines.filter(~is_blank(line))
    typed = with_column_evaluated_once(
        non_blank_lines, "typed", parse_strict(line, ALL_IDS_SCHEMA)
    )
    untyped = parse_strict(line, build_struct(id=VariantType(), authors=VariantType()))
    parsed = typed.select(
        "typed", when(col("typed").isNull(), untyped).alias("untyped")
    )
    authors = transform(
        variant_elements(col("untyped.authors")),
        lambda author: struct(
            variant_as_id(try_variant_get(author, "$.id", "variant")).alias("id")
        ),
    )
    return parsed.select(
        coalesce("typed.id", variant_as_id(col("untyped.id"))).alias("id"),
        coalesce("typed.authors", authors).alias("authors"),
    )


def fill_missing_numbers(records: DataFrame) -> DataFrame:
    """Fill a missing id, year, citation count or author id with 0, as JSON Lines stores do.

    Other null fields, null list elements and rows with a ``corrupt_record`` are left unchanged.
    """
    authors = transform(
        "authors", lambda author: author.withField("id", coalesce(author["id"], lit(0)))
    )
    has_corrupt_column = "corrupt_record" in records.columns
    fill_value = when(isnull("corrupt_record"), 0) if has_corrupt_column else lit(0)
    numeric_columns = {
        name: coalesce(name, fill_value) for name in ("id", "year", "n_citation")
    }
    return records.withColumns({**numeric_columns, "authors": authors})


def nullify_placeholders(records: DataFrame) -> DataFrame:
    """Replace the 0 placeholder for a missing id, year or author id with null.

    A citation count of 0 may be real, so it is preserved.
    """

    def null_if_zero(value: Column) -> Column:
        return when(value != 0, value)

    authors = transform(
        "authors", lambda author: author.withField("id", null_if_zero(author["id"]))
    )
    numeric_columns = {name: null_if_zero(col(name)) for name in ("id", "year")}
    return records.withColumns({**numeric_columns, "authors": authors})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert ``df`` to ``schema``, matching fields by name at every nesting level.

    Extra fields are dropped and missing fields are filled with null. A cast would match by
    position and silently swap an author's name and affiliation.
    """
    return df.select(*_conform_fields(df, df.schema, schema))


def _conform_fields(
    parent: DataFrame | Column, source: StructType, target: StructType
) -> list[Column]:
    def conform_field(name: str, data_type: DataType) -> Column:
        if name not in source.names:
            return lit(None).cast(data_type)
        return _conform_value(parent[name], source[name].dataType, data_type)

    return [
        conform_field(field.name, field.dataType).alias(field.name) for field in target
    ]


def _conform_value(value: Column, source: DataType, target: DataType) -> Column:
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        return when(value.isNotNull(), struct(*_conform_fields(value, source, target)))
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return transform(
            value,
            lambda element: _conform_value(
                element, source.elementType, target.elementType
            ),
        )
    return value.cast(target)


def union_batches(*batches: DataFrame, schema: StructType = TABLE_SCHEMA) -> DataFrame:
    """Conform article batches to ``schema`` and union them, keeping duplicates."""
    return reduce(
        DataFrame.union, (conform_to_schema(batch, schema) for batch in batches)
    )
