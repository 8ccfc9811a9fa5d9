"""Ingestion queries for raw dumps: end-to-end loads and their individual steps."""

from pyspark.sql import DataFrame, SparkSession

from colophon.functions import text
from colophon.jobs import ingest, replay
from colophon.operators import records
from colophon.plans import shared_sql as sql
from colophon.schemas import RECORD_SCHEMA, TABLE_SCHEMA
from colophon.sources.archive import restore_array_files, restore_dump
from colophon.sources.filesystem import Location
from colophon.sources.tables import read_table
from colophon.streaming.batched_load import BATCH_BYTES, load_in_batches
from colophon.workspace import scratch_path

_MIN_BATCHES = 3


def ingest_dump_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw dump to splittable JSON Lines and read the result back.

    A dump has one JSON array per file, which JSON readers cannot split across tasks. Missing
    numeric values default to 0 and malformed lines are quarantined.
    """
    output_path = scratch_path(spark, "jsonl-load")
    dump_path = restore_dump(spark, data_dir)
    return ingest.dump_to_jsonl(
        spark, dump_path, f"{output_path}/articles", f"{output_path}/quarantine"
    )


NORMALIZED_DUMP_SQL = f"WITH {sql.DUMP} {sql.select_with_zero_defaults('records')}"


def ingest_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load whole JSON array files into a Parquet article table and read it back.

    Use this for pretty-printed or single-line files. A file with any error is rejected entirely,
    because a partial load could be mistaken for a complete one.
    """
    output_path = scratch_path(spark, "array-load")
    input_path = restore_array_files(spark, data_dir)
    return ingest.arrays_to_parquet(
        spark, input_path, f"{output_path}/articles", f"{output_path}/quarantine"
    )


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON array files without storing them, returning each corrupt file as a single row."""
    return ingest.read_array_files(spark, restore_array_files(spark, data_dir))


ARRAY_FILE_RECORDS_SQL = f"""
WITH elements AS (
    SELECT file_id, unnest(json_extract(try_cast(body AS JSON), '$[*]')) AS doc FROM dump_arrays),
records AS (
    SELECT {sql.PARSED} FROM elements
    WHERE file_id NOT IN (SELECT file_id FROM elements WHERE NOT ({sql.IS_RECORD})))
{sql.select_with_table_schema("records")}"""

CHECKED_ARRAY_FILES_SQL = f"""{ARRAY_FILE_RECORDS_SQL}
UNION ALL BY NAME
SELECT body || chr(10) AS corrupt_record FROM dump_arrays
WHERE json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'ARRAY'
   OR file_id IN (SELECT file_id FROM elements WHERE NOT ({sql.IS_RECORD}))"""


def ingest_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dump into Parquet in several bounded, restartable batches.

    Batching makes the progress of a long load visible and limits a retry to the failed batch.
    """
    dump_path = restore_dump(spark, data_dir)
    batch_bytes = min(
        BATCH_BYTES, Location(spark, dump_path).size() // _MIN_BATCHES + 1
    )
    return load_in_batches(
        spark, dump_path, scratch_path(spark, "batched-load"), batch_bytes
    )


DUMP_RECORDS_SQL = f"WITH {sql.DUMP} {sql.select_with_table_schema('records')}"


def load_repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump, replay the quarantine, and return the stored records and unrepaired lines.

    The quarantine is replayed twice to simulate a scheduler retry; the replay is idempotent.
    """
    output_path = scratch_path(spark, "repaired-load")
    store_path = f"{output_path}/articles"
    quarantine_path = f"{output_path}/quarantine"
    ingest.dump_to_jsonl(
        spark, restore_dump(spark, data_dir), store_path, quarantine_path
    )
    replay.replay_quarantine(spark, quarantine_path, store_path)
    stored_df = replay.replay_quarantine(spark, quarantine_path, store_path)
    unrepaired_df = (
        replay.read_unrepaired_lines(spark, quarantine_path)
        .select("line_text")
        .toDF("bad_line")
    )
    return stored_df.unionByName(unrepaired_df, allowMissingColumns=True)


def parse_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dump lines with the table schema, keeping malformed lines as corrupt records."""
    lines_df = read_table(spark, data_dir, "dump_lines")
    return records.get_records_with_corrupt_text(
        records.classify_dump_lines(lines_df, TABLE_SCHEMA)
    )


_UNION_BAD_LINES = """
UNION ALL BY NAME
SELECT line_text AS corrupt_record FROM lines
WHERE NOT is_record AND NOT is_blank AND line_text NOT IN ('[', ']')"""

CHECKED_DUMP_SQL = DUMP_RECORDS_SQL + _UNION_BAD_LINES


def normalize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump with the record schema, fill numeric nulls with 0 and keep corrupt records."""
    lines_df = read_table(spark, data_dir, "dump_lines")
    parsed_df = records.get_records_with_corrupt_text(
        records.classify_dump_lines(lines_df, RECORD_SCHEMA)
    )
    return records.fill_missing_numbers(parsed_df)


CHECKED_NORMALIZED_DUMP_SQL = NORMALIZED_DUMP_SQL + _UNION_BAD_LINES


def ingest_ascii_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw dump after replacing the non-ASCII characters in each line.

    Intended for consumers that cannot handle raw non-ASCII bytes. JSON escapes are decoded after
    the replacement, so escaped characters are preserved.
    """
    dump_path = restore_dump(spark, data_dir)
    return ingest.read_ascii_articles(
        spark, dump_path, scratch_path(spark, "quarantine")
    )


_ASCII_LINE_EXPR = r"regexp_replace(line_text, '[^\x00-\x7F]', '?', 'g')"

ASCII_DUMP_SQL = f"""
WITH {sql.parsed_lines("dump_lines", f"ltrim({_ASCII_LINE_EXPR}, ',')")} {sql.select_with_zero_defaults("records")}"""


def replace_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each non-ASCII code point in the dump lines with a question mark."""
    lines_df = read_table(spark, data_dir, "dump_lines")
    return lines_df.withColumn("line_text", text.fold_to_ascii("line_text"))


ASCII_LINES_SQL = (
    f"SELECT line_id, file_name, {_ASCII_LINE_EXPR} AS line_text FROM dump_lines"
)


def filter_framing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the array bracket lines that open and close each dump file."""
    return records.drop_framing_lines(read_table(spark, data_dir, "dump_lines"))


UNFRAMED_LINES_SQL = "SELECT * FROM dump_lines WHERE line_text NOT IN ('[', ']')"


def strip_leading_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading commas from each dump line."""
    lines_df = read_table(spark, data_dir, "dump_lines")
    return lines_df.withColumn("line_text", text.strip_leading_commas("line_text"))


STRIPPED_LINES_SQL = (
    "SELECT line_id, file_name, ltrim(line_text, ',') AS line_text FROM dump_lines"
)
