"""Venues, subjects and abstracts: dump fields that are not in the two article schemas.

All functions take rows (line_id, line_text) and use the lines that a load would accept. The extra
keys have no declared type, so a value of the wrong type is treated as missing and does not
invalidate the record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    flatten,
    isnotnull,
    lit,
    map_entries,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType, VariantType

from colophon.functions.rows import most_frequent_value, or_zero
from colophon.functions.strict_json import (
    parse_strict,
    variant_as_id,
    variant_as_text,
    variant_elements,
    variant_field,
)
from colophon.functions.text import strip_leading_commas
from colophon.operators.evaluation import with_column_evaluated_once
from colophon.operators.relations import links
from colophon.operators.skew import Lookup
from colophon.schemas import ALL_IDS_SCHEMA, TABLE_SCHEMA
from colophon.workspace import checkpoint, write_scratch

# The fields whose types determine whether a line is a valid record.
_VALIDATED_FIELDS = [
    *ALL_IDS_SCHEMA,
    *(TABLE_SCHEMA[name] for name in ("year", "n_citation", "references")),
]


def _parse_records_with_variant(lines: DataFrame, key: str) -> DataFrame:
    """Return each record's line_id and validated fields, plus the value of ``key`` as a variant."""
    payload = strip_leading_commas("line_text")
    with_variant = parse_strict(
        payload, StructType([*_VALIDATED_FIELDS]).add(key, VariantType())
    )
    # An object with duplicate keys cannot be parsed as a variant, but the record is still valid.
    fallback = parse_strict(payload, StructType(_VALIDATED_FIELDS)).withField(
        key, lit(None).cast("variant")
    )
    parsed = with_column_evaluated_once(
        lines, "record", coalesce(with_variant, fallback)
    )
    return parsed.filter(isnotnull("record")).select("line_id", "record.*")


def compute_venue_stats(lines: DataFrame) -> DataFrame:
    """Return (venue_id, venue_name, n_records, n_articles, n_authors) for each venue.

    Every record is counted in exactly one row. A venue with an id gets its most frequent name.
    Records without a venue id are grouped by name, and those with neither share one row.
    """
    venue_id = variant_as_id(variant_field(col("venue"), "id"))
    name = variant_as_text(variant_field(col("venue"), "raw"))
    venue_key = struct(
        venue_id.alias("id"), when(venue_id.isNull(), name).alias("name")
    )
    records = write_scratch(
        _parse_records_with_variant(lines, "venue").select(
            venue_key.alias("venue"),
            name.alias("name"),
            "id",
            col("authors.id").alias("authors"),
        ),
        "venues",
    )
    name_counts_by_venue = records.groupBy("venue", "name").count().groupBy("venue")
    venue_names = name_counts_by_venue.agg(
        most_frequent_value("name", "count").alias("name"),
        F.sum("count").alias("n_records"),
    )
    mentions = records.select("venue", "id", explode_outer("authors").alias("author"))
    venue_counts = mentions.groupBy("venue").agg(
        count_distinct("id").alias("n_articles"),
        count_distinct("author").alias("n_authors"),
    )
    return venue_names.join(venue_counts, "venue").select(
        col("venue.id").alias("venue_id"),
        col("name").alias("venue_name"),
        "n_records",
        "n_articles",
        "n_authors",
    )


def venue_impact(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Return (venue_id, year, n_articles, n_cited, n_citations, citations_per_article).

    Records are deduplicated by id, keeping the last. Each article is counted in exactly one row,
    and a null venue id or year forms its own group. Citations are incoming links in the catalog
    ``articles``, and ``n_cited`` counts the articles with at least one. Both sides of the join have
    one row per id.
    """
    venue_id = variant_as_id(variant_field(col("venue"), "id")).alias("venue_id")
    latest_records = (
        _parse_records_with_variant(lines, "venue")
        .dropna(subset="id")
        .select("id", "line_id", struct(venue_id, "year").alias("place"))
        .groupBy("id")
        .agg(max_by("place", "line_id").alias("place"))
    )
    in_degrees = links(articles).groupBy(col("cited_id").alias("id")).count()
    return (
        latest_records.join(in_degrees, "id", "left")
        .groupBy("place.venue_id", "place.year")
        .agg(
            count("*").alias("n_articles"),
            count("count").alias("n_cited"),
            F.sum(or_zero("count")).alias("n_citations"),
        )
        .withColumn("citations_per_article", col("n_citations") / col("n_articles"))
    )


def subject_trends(lines: DataFrame) -> DataFrame:
    """Return (subject, year, n_articles, share, growth) for each subject and year.

    Uses the last record for each id, provided it has a year. ``share`` is relative to that year's
    articles with at least one subject. ``growth`` is its ratio to the previous year's share, and is
    null if the subject had no articles in the previous year.
    """
    entries = variant_elements(col("subjects"))
    names = transform(
        entries, lambda entry: variant_as_text(variant_field(entry, "name"))
    )
    year_and_subjects = struct(
        "year", array_distinct(array_compact(names)).alias("subjects")
    )
    counts = checkpoint(
        _parse_records_with_variant(lines, "subjects")
        .dropna(subset="id")
        .select("id", "line_id", year_and_subjects.alias("described"))
        .groupBy("id")
        .agg(max_by("described", "line_id").alias("last"))
        .select("last.year", posexplode("last.subjects").alias("position", "subject"))
        .dropna(subset="year")
        .groupBy("subject", "year")
        .agg(
            count("*").alias("n_articles"),
            count_if(col("position") == 0).alias("n_first"),
        )
    )
    yearly_totals = Lookup.of(
        counts.groupBy("year").agg(F.sum("n_first").alias("in_year"))
    )
    share = (col("n_articles") / col("in_year")).alias("share")
    shares = yearly_totals.join_onto(counts, "year").select(
        "subject", "year", "n_articles", share
    )
    previous_shares = shares.selectExpr(
        "subject", "try_add(year, 1) AS year", "share AS before"
    )
    return shares.join(previous_shares, ["subject", "year"], "left").select(
        *shares.columns, (col("share") / col("before")).alias("growth")
    )


def rebuild_abstracts(lines: DataFrame) -> DataFrame:
    """Rebuild each record's abstract from its inverted index.

    Returns (line_id, id, status, n_words, abstract). Words are joined in position order, with ties
    broken by code point order and gaps skipped. ``status`` is ``complete`` if every declared
    position occurs exactly once and there are no others, ``missing`` if there is no index, and
    ``damaged`` otherwise.
    """

    def to_word_positions(entry: Column) -> Column:
        raw_positions = transform(variant_elements(entry["value"]), variant_as_id)
        positions = array_distinct(
            F.filter(raw_positions, lambda position: position >= 0)
        )
        word = entry["key"].alias("word")
        return transform(positions, lambda position: struct(position.alias("at"), word))

    inverted_index = try_variant_get("abstract", "$.index", "map<string,variant>")
    word_positions = array_compact(
        transform(map_entries(inverted_index), to_word_positions)
    )
    sorted_words = sort_array(flatten(word_positions))
    n_words = array_size("placed").cast("bigint")
    is_contiguous = size(F.filter("placed", lambda word, i: word["at"] != i)) == 0
    declared_length = variant_as_id(variant_field(col("abstract"), "length"))
    is_complete = is_contiguous & (declared_length == n_words)
    status = (
        when(n_words.isNull(), "missing")
        .when(is_complete, "complete")
        .otherwise("damaged")
    )
    return with_column_evaluated_once(
        _parse_records_with_variant(lines, "abstract"), "placed", sorted_words
    ).select(
        "line_id",
        "id",
        status.alias("status"),
        n_words.alias("n_words"),
        array_join("placed.word", " ").alias("abstract"),
    )
