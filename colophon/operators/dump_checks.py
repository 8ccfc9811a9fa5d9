"""Checks to run on a dump before loading it. All take rows (line_id, file_name, line_text)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    isnull,
    json_object_keys,
    lit,
    map_keys,
    max_by,
    min_by,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, VariantType

from colophon.functions.rows import fingerprint
from colophon.functions.strict_json import parse_strict, variant_elements
from colophon.functions.text import (
    CLOSING_LINE,
    OPENING_LINE,
    has_non_ascii,
    strip_leading_commas,
)
from colophon.operators.evaluation import with_column_evaluated_once
from colophon.operators.records import BAD, BLANK, FRAMING, RECORD, classify_dump_lines
from colophon.schemas import RECORD_SCHEMA, TABLE_SCHEMA, build_struct


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind and check that it opens and closes its JSON array."""
    kind, line = col("kind"), col("line_text")
    has_opening_line = min_by(line == OPENING_LINE, "line_id")
    has_closing_line = max_by(line == CLOSING_LINE, "line_id")
    return (
        classify_dump_lines(lines, TABLE_SCHEMA)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(kind == FRAMING).alias("n_framing"),
            count_if(kind == BLANK).alias("n_blank"),
            count_if(kind == RECORD).alias("n_records"),
            count_if(kind == BAD).alias("n_bad"),
            count_if(has_non_ascii(line)).alias("n_non_ascii"),
            (has_opening_line & has_closing_line).alias("is_complete"),
        )
    )


def _keys_of(maps: Column) -> Column:
    return flatten(transform(array_compact(maps), map_keys))


def _parse_objects_with_author_keys(lines: DataFrame, payload: Column) -> DataFrame:
    """Return the lines that are JSON objects, with all their authors' keys in ``author_keys``.

    The fallback variant parse only runs on lines whose authors are not a list of objects.
    """
    map_schema = build_struct(authors=ArrayType(MapType(StringType(), StringType())))
    untyped = when(
        isnull("typed"), parse_strict(payload, build_struct(authors=VariantType()))
    )
    parsed = with_column_evaluated_once(
        lines, "typed", parse_strict(payload, map_schema)
    )
    parsed = with_column_evaluated_once(parsed, "untyped", untyped)
    untyped_authors = transform(
        variant_elements(col("untyped.authors")),
        lambda author: author.try_cast("map<string,variant>"),
    )
    keys = coalesce(_keys_of(col("typed.authors")), _keys_of(untyped_authors), array())
    return parsed.dropna("all", subset=["typed", "untyped"]).withColumn(
        "author_keys", keys
    )


def count_unknown_keys(lines: DataFrame) -> DataFrame:
    """Count the lines containing each article or author key that is not in the table schema."""
    payload = strip_leading_commas("line_text")
    objects = _parse_objects_with_author_keys(lines, payload)
    author_fields = TABLE_SCHEMA["authors"].dataType.elementType.names
    unknown_keys = create_map(
        lit("article"),
        array_except(json_object_keys(payload), lit(TABLE_SCHEMA.names)),
        lit("author"),
        array_except("author_keys", lit(author_fields)),
    )
    in_record_schema = (col("level") == "article") & col("key_name").isin(
        RECORD_SCHEMA.names
    )
    return (
        objects.select(explode(unknown_keys).alias("level", "keys"))
        .select("level", explode("keys").alias("key_name"))
        .groupBy("level", "key_name")
        .agg(count("*").alias("n_lines"))
        .withColumn("kept_in_jsonl", in_record_schema)
    )


def diff_dump_against_catalog(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Compare the last dump record for each id against the catalog.

    ``status`` is ``new``, ``same`` (matches a catalog row), ``changed`` or ``absent`` (not in the
    dump). Rows are compared by fingerprint to avoid shuffling full articles.
    """
    content_hash = fingerprint(*TABLE_SCHEMA.names).alias("content")
    records = classify_dump_lines(lines, TABLE_SCHEMA).select("line_id", "record.*")
    versions = (
        records.select("id", content_hash, "line_id")
        .unionByName(articles.select("id", content_hash), allowMissingColumns=True)
        .filter(col("id").isNotNull())
        .groupBy("id", "content")
        .agg(
            F.max("line_id").alias("last_line"),
            bool_or(isnull("line_id")).alias("is_loaded"),
        )
    )
    status = (
        when(count("last_line") == 0, "absent")
        .when(~bool_or("is_loaded"), "new")
        .when(max_by("is_loaded", "last_line"), "same")
        .otherwise("changed")
    )
    return versions.groupBy("id").agg(status.alias("status"))
