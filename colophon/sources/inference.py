"""Schema inference and field profiling for JSON Lines stores with an unknown schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode_outer,
    forall,
    from_json,
    get,
    inline,
    isnull,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from colophon.functions.strict_json import JSON_STRING, STRICT_OPTIONS, parse_strict
from colophon.session import temporary_settings
from colophon.sources.dumps import read_lines
from colophon.sources.stores import read_store
from colophon.workspace import checkpoint, scratch_path, write_scratch

_CONTAINERS = ["object", "list"]
# Matches an empty JSON string that is a value rather than a key.
_EMPTY_TEXT = r'(?<!\\)""(?!\s*:)'
# JSON keys may differ only in case, which Spark otherwise rejects as duplicate columns.
_CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}


def _read_object_lines(spark: SparkSession, path: str) -> DataFrame:
    is_object = parse_strict(col("line_text"), StructType()).isNotNull()
    return read_lines(spark, path).filter(is_object).select("line_text")


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines that are JSON objects, using a schema inferred from all of them.

    A field that mixes objects, arrays and scalars is read as a string containing its JSON text.
    """
    objects_df = _read_object_lines(spark, path)
    # Schema inference treats "" as null and could otherwise pick a type that cannot represent it.
    inference_path = scratch_path(spark, "inference")
    objects_df.select(regexp_replace("line_text", _EMPTY_TEXT, '" "')).write.text(
        inference_path
    )
    with temporary_settings(spark, _CASE_SENSITIVE):
        schema = read_store(spark, inference_path, "json").schema
        return objects_df.select(
            inline(array(from_json("line_text", schema, STRICT_OPTIONS)))
        )


def register_inferred(spark: SparkSession, path: str, view_name: str) -> None:
    """Register the result of ``read_inferred`` as the temporary view ``view_name``."""
    with temporary_settings(spark, _CASE_SENSITIVE):
        read_inferred(spark, path).createOrReplaceTempView(view_name)


def profile_fields(spark: SparkSession, path: str) -> DataFrame:
    """Return (field_path, field_type, n_values) for each leaf field, such as ``authors[].id``.

    Types are inferred from the values. ``n_values`` counts non-null values, with each array element
    counted separately. Integers that overflow 64 bits are reported as strings, the only way a
    catalog could store them. Paths that mix objects, arrays and scalars are also reported as
    strings.
    """
    type_counts_df = checkpoint(_count_types_by_path(_read_object_lines(spark, path)))
    types = col("kinds")
    fields_df = type_counts_df.groupBy("path").agg(
        collect_set("kind").alias("kinds"),
        F.sum(when(isnull("kind"), 0).otherwise(col("n"))).alias("n_values"),
    )
    has_containers = arrays_overlap(types, lit(_CONTAINERS))
    mixed_paths_df = fields_df.filter(has_containers & (size(types) > 1)).select(
        col("path").alias("mixed")
    )
    no_mixed_ancestor_df = (
        type_counts_df.select(
            "path", "parents", explode_outer("parents").alias("parent")
        )
        .join(mixed_paths_df, col("parent") == col("mixed"), "left")
        .groupBy("path", "parents")
        .agg(count("mixed").alias("n_mixed"))
        .filter(col("n_mixed") == 0)
    )
    is_numeric = forall(
        types, lambda value_type: value_type.isin("bigint", "oversized", "double")
    )
    field_type = (
        when(is_numeric & array_contains(types, "double"), "double")
        .when(
            (size(types) == 1) & get(types, 0).isin("bigint", "boolean"), get(types, 0)
        )
        .otherwise("string")
    )
    leaves_df = fields_df.filter(~has_containers | (size(types) > 1)).join(
        no_mixed_ancestor_df, "path", "left_semi"
    )
    profile_df = leaves_df.select("path", field_type, "n_values")
    return profile_df.toDF("field_path", "field_type", "n_values")


def _count_types_by_path(objects_df: DataFrame) -> DataFrame:
    """Return type counts as (path, parents, kind, n), flattening one nesting level at a time.

    String values are emptied first, so each value's type can be detected from its unquoted text.
    """
    value, path = col("value"), col("path")
    masked_json = regexp_replace(
        "line_text", rf'({JSON_STRING}\s*:)|(?=(")){JSON_STRING}', "$1$2$2"
    )
    value_type = (
        when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "list")
        .when(value.isin("true", "false"), "boolean")
        .when(~value.rlike(r"^-?\d+$"), "double")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "oversized")
    )
    object_entries = transform(
        map_entries(from_json(value, "map<string,string>")),
        lambda entry: entry.withField("key", concat_ws(".", path, entry["key"])),
    )
    array_entries = transform(
        from_json(value, "array<string>"),
        lambda element: struct(
            concat(path, lit("[]")).alias("key"), element.alias("value")
        ),
    )
    children = inline(
        when(value.startswith("{"), object_entries).otherwise(array_entries)
    )
    ancestor_paths = array_compact(array_append("parents", path))
    containers_df = objects_df.select(
        lit(None).cast("string").alias("path"),
        array().cast("array<string>").alias("parents"),
        masked_json.alias("value"),
    )
    counts_by_level = []
    while not counts_by_level or not containers_df.isEmpty():
        exploded_df = containers_df.select(ancestor_paths, children).toDF(
            "parents", "path", "value"
        )
        counts_df = exploded_df.groupBy(
            "path", "parents", value_type.alias("kind")
        ).agg(count("*").alias("n"))
        counts_by_level.append(counts_df)
        containers_df = write_scratch(
            exploded_df.filter(value_type.isin(_CONTAINERS)), "nested-values"
        )
    return reduce(DataFrame.union, counts_by_level)
