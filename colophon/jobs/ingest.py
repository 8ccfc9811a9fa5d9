"""Load raw deliveries into article stores.

Invalid records never reach a store. They are written verbatim to a Parquet quarantine directory;
with ``strict=True`` they fail the load instead, leaving the store unchanged. Loads append by
default and accept any Spark save ``mode``, such as ``overwrite``.
"""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators.records import (
    bad_rows,
    classify_array_files,
    classify_dump_lines,
    classify_json_lines,
    fail_on_bad_records,
    get_valid_records,
    materialize_classified_rows,
    get_records_with_corrupt_text,
    fill_missing_numbers,
)
from colophon.schemas import RECORD_SCHEMA, TABLE_SCHEMA
from colophon.sources.dumps import packing_small_files, read_lines, read_whole_files
from colophon.sources.snapshots import publish
from colophon.sources.stores import write_store


def _handle_bad_records(
    classified: DataFrame, quarantine_path: str, mode: str, strict: bool
) -> DataFrame:
    """Quarantine bad records, or fail on them if ``strict``, and return the valid records.

    Runs eagerly so that bad input is handled before any store is modified.
    """
    classified = materialize_classified_rows(classified)
    if strict:
        fail_on_bad_records(classified).count()
    else:
        write_store(bad_rows(classified), quarantine_path, mode=mode)
    return get_valid_records(classified)


def dump_to_jsonl(
    spark: SparkSession,
    dump_path: str,
    store_path: str,
    quarantine_path: str,
    mode: str = "append",
    strict: bool = False,
) -> DataFrame:
    """Convert a dump to JSON Lines using the record schema, filling missing numbers with 0."""
    classified = classify_dump_lines(read_lines(spark, dump_path), RECORD_SCHEMA)
    records = _handle_bad_records(classified, quarantine_path, mode, strict)
    return write_store(fill_missing_numbers(records), store_path, "json", mode)


def dump_to_parquet(
    spark: SparkSession,
    dump_path: str,
    store_path: str,
    quarantine_path: str,
    mode: str = "append",
    strict: bool = False,
) -> DataFrame:
    """Load a dump with one record per line into a Parquet store using the table schema."""
    classified = classify_dump_lines(read_lines(spark, dump_path), TABLE_SCHEMA)
    records = _handle_bad_records(classified, quarantine_path, mode, strict)
    return write_store(records, store_path, "parquet", mode)


def arrays_to_parquet(
    spark: SparkSession,
    files_path: str,
    store_path: str,
    quarantine_path: str,
    mode: str = "append",
    strict: bool = False,
) -> DataFrame:
    """Load JSON array files of any layout into a Parquet store, quarantining bad files in full."""
    classified = classify_array_files(read_whole_files(spark, files_path), TABLE_SCHEMA)
    with packing_small_files(spark):
        records = _handle_bad_records(classified, quarantine_path, mode, strict)
    return write_store(records, store_path, "parquet", mode)


def read_ascii_articles(
    spark: SparkSession, dump_path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Read a dump with ASCII folding applied to its raw lines, filling missing numbers with 0."""
    classified = classify_dump_lines(
        read_lines(spark, dump_path), RECORD_SCHEMA, ascii_only=True
    )
    if strict:
        classified = fail_on_bad_records(classified)
    else:
        write_store(bad_rows(classified), quarantine_path)
    return fill_missing_numbers(get_valid_records(classified))


def read_array_files(
    spark: SparkSession, files_path: str, strict: bool = False
) -> DataFrame:
    """Read JSON array files using the table schema, with entire bad files in ``corrupt_record``."""
    classified = classify_array_files(read_whole_files(spark, files_path), TABLE_SCHEMA)
    return get_records_with_corrupt_text(
        fail_on_bad_records(classified) if strict else classified, "body"
    )


def read_jsonl_with_corrupt_records(
    spark: SparkSession, store_path: str, strict: bool = False
) -> DataFrame:
    """Read a JSON Lines store using the table schema, with each bad line in ``corrupt_record``."""
    classified = classify_json_lines(read_lines(spark, store_path), TABLE_SCHEMA)
    return get_records_with_corrupt_text(
        fail_on_bad_records(classified) if strict else classified
    )


def read_jsonl_with_quarantine(
    spark: SparkSession, store_path: str, quarantine_path: str
) -> DataFrame:
    """Read a JSON Lines store's valid records; overwrite the quarantine with its corrupt lines."""
    classified = materialize_classified_rows(
        classify_json_lines(read_lines(spark, store_path), TABLE_SCHEMA)
    )
    publish(bad_rows(classified), quarantine_path)
    return get_valid_records(classified)
