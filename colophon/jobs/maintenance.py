"""Catalog maintenance: validation, primary key enforcement, merging and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from colophon.functions.rows import list_length
from colophon.operators import quality, records
from colophon.operators.skew import Lookup
from colophon.schemas import RECORD_SCHEMA, TABLE_WITH_DOI_SCHEMA
from colophon.session import shuffle_partitions
from colophon.sources.snapshots import SnapshotTable, publish
from colophon.sources.stores import read_store
from colophon.workspace import checkpoint_measured, write_scratch

ROWS_PER_FILE = 1_000_000

# Hash partitioning is only roughly even, so aim below the row limit to avoid tiny overflow files.
_TARGET_FILL_RATIO = 0.95


def validate(
    articles: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Split rows into accepted and quarantine tables, and return the violation count per rule."""
    publish(quality.get_rejected_rows(articles), quarantine_path)
    publish(quality.get_valid_rows(articles), accepted_path)
    return quality.count_rule_violations(articles)


def enforce_primary_key(
    articles: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write the catalog deduplicated by id, and quarantine rows with a null id."""
    publish(articles.filter(isnull("id")), quarantine_path)
    return publish(quality.deduplicate_by_id(articles), table_path)


def merge_catalog_with_jsonl(
    articles: DataFrame, lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Merge the catalog with the (line_id, line_text) rows of a JSON Lines store, keeping ``doi``.

    The store is deduplicated by id, keeping the last record. Matching catalog rows take its ``doi``
    and are otherwise unchanged; unmatched records are inserted. Placeholder zeros are converted
    back to null. Corrupt lines and records without an id are quarantined.
    """
    kind = col("kind")
    is_missing_id = (kind == records.RECORD) & (coalesce("record.id", lit(0)) == 0)
    classified = records.materialize_classified_rows(
        records.classify_json_lines(lines, RECORD_SCHEMA).withColumns(
            {
                "kind": when(is_missing_id, records.BAD).otherwise(kind),
                "lacks_id": is_missing_id,
            }
        )
    )
    publish(records.bad_rows(classified), quarantine_path)
    latest = classified.filter(kind == records.RECORD).groupBy("record.id")
    latest = latest.agg(max_by("record", "line_id").alias("record")).select("record.*")
    deduplicated = write_scratch(records.nullify_placeholders(latest), "last-records")
    dois = Lookup.of(deduplicated.select("id", "doi").dropna())
    inserts = deduplicated.join(articles.select("id").distinct(), "id", "left_anti")
    enriched = dois.join_onto(articles, "id", "left")
    return publish(
        records.union_batches(enriched, inserts, schema=TABLE_WITH_DOI_SCHEMA),
        table_path,
    )


def compact_by_year(
    articles: DataFrame, table_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the catalog into large files partitioned by year, and return per-year statistics.

    Each year's file count scales with its row count, and the files are written by separate tasks so
    that skewed years do not cause stragglers. The new table is published only if its row count
    matches the input.
    """
    spark = articles.sparkSession
    # Wrap the join key in a struct to make it null-safe, so rows without a year still match.
    keyed = articles.withColumn("_year", struct("year"))
    year_counts, n_rows = checkpoint_measured(
        keyed.groupBy("_year").count(), F.sum("count")
    )
    n_files = ceil(col("count") / (rows_per_file * _TARGET_FILL_RATIO))
    # Salt the hash with the input partition id so that even duplicates of one id are spread out.
    file_number = pmod(xxhash64("id", spark_partition_id()), n_files)
    repartitioned = (
        Lookup.of(year_counts)
        .join_onto(keyed, "_year")
        .withColumn("_file", file_number)
        .repartition(shuffle_partitions(spark), "year", "_file")
        .select(*articles.columns)
    )
    with SnapshotTable(spark, table_path).drafting("compacted") as path:
        repartitioned.write.partitionBy("year").option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)
        compacted = read_store(spark, path, schema=articles.schema)
        if (n_written := compacted.count()) != n_rows:
            raise RuntimeError(
                f"Compaction wrote {n_written} of {n_rows} rows; not published."
            )
    return compacted.groupBy("year").agg(
        count("*").alias("n_rows"),
        F.sum(list_length("authors.id")).alias("n_mentions"),
        F.sum(list_length("references")).alias("n_references"),
        count_distinct("_metadata.file_path").alias("n_files"),
    )
