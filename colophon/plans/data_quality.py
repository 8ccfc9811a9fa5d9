"""Data quality checks for a new dump and the loaded catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from colophon.graph import duplicates
from colophon.jobs import maintenance
from colophon.operators import dump_checks, records, repair
from colophon.plans import shared_sql as sql
from colophon.schemas import RECORD_SCHEMA
from colophon.sources.tables import read_articles, read_table
from colophon.workspace import scratch_path


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dump file for completeness and count its valid lines.

    Run this before loading: a file without its closing bracket was truncated in transfer.
    """
    return dump_checks.audit_files(read_table(spark, data_dir, "dump_lines"))


FILE_AUDIT_SQL = rf"""
WITH {sql.DUMP}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (line_text IN ('[', ']')) AS n_framing,
       count(*) FILTER (is_blank) AS n_blank, count(*) FILTER (is_record) AS n_records,
       n_lines - n_framing - n_blank - n_records AS n_bad,
       count(*) FILTER (regexp_matches(line_text, '[^\x00-\x7F]')) AS n_non_ascii,
       arg_min(line_text, line_id) = '[' AND arg_max(line_text, line_id) = ']' AS is_complete
FROM lines GROUP BY file_name"""


def repair_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose dump lines rejected during loading, and repair those with an unambiguous fix."""
    lines = records.classify_dump_lines(
        read_table(spark, data_dir, "dump_lines"), RECORD_SCHEMA
    )
    return repair.diagnose_and_repair_lines(records.bad_rows(lines)).select(
        "line_id",
        "file_name",
        "problem",
        isnotnull("record").alias("is_repaired"),
        "record.*",
    )


def dump_dropped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by reporting the dump's JSON keys that the fixed schemas drop."""
    return dump_checks.count_unknown_keys(read_table(spark, data_dir, "dump_lines"))


DROPPED_KEYS_SQL = f"""
WITH {sql.DUMP}, found AS (
    SELECT line_id, 'article' AS level, unnest(json_keys(doc)) AS key_name FROM lines
    UNION SELECT line_id, 'author', unnest(flatten(json_keys(doc, '$.authors[*]'))) FROM lines),
declared AS (
    SELECT 'article' AS level, column_name AS key_name FROM (DESCRIBE articles)
    UNION SELECT 'author', unnest(['id', 'name', 'org']))
SELECT level, key_name, count(*) AS n_lines, level = 'article' AND key_name = 'doi' AS kept_in_jsonl
FROM found ANTI JOIN declared USING (level, key_name) GROUP BY level, key_name"""


def dump_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the new dump with the loaded catalog by article id.

    Appending a release as is would duplicate every article that is already in the catalog.
    """
    lines = read_table(spark, data_dir, "dump_lines")
    return dump_checks.diff_dump_against_catalog(lines, read_articles(spark, data_dir))


RELEASE_DIFF_SQL = f"""
WITH {sql.DUMP}, newest AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1),
unchanged AS ({sql.select_with_table_schema("newest")} INTERSECT SELECT * FROM articles)
SELECT id, CASE WHEN id IN (SELECT id FROM unchanged) THEN 'same'
                WHEN count(DISTINCT side) = 2 THEN 'changed' ELSE min(side) END AS status
FROM (SELECT id, 'new' AS side FROM newest UNION SELECT id, 'absent' FROM articles)
WHERE id IS NOT NULL GROUP BY id"""


def validate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per validation rule, and quarantine rows missing a required field."""
    output_dir = scratch_path(spark, "validated")
    articles = read_articles(spark, data_dir)
    return maintenance.validate(
        articles, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )


RULE_VIOLATIONS_SQL = """
WITH listed AS (
    SELECT *, [a.id FOR a IN authors] AS ids, count(id) OVER (PARTITION BY id) AS n FROM articles),
broken AS (
    SELECT count(*) FILTER (id IS NULL) AS null_id, count(*) FILTER (title IS NULL) AS null_title,
           count(*) FILTER (n > 1) AS repeated_id,
           count(*) FILTER (coalesce(len(ids), 0) = 0) AS no_authors,
           count(*) FILTER (list_count(ids) < len(ids)) AS unidentified_author,
           count(*) FILTER (list_unique(ids) < list_count(ids)) AS repeated_author,
           count(*) FILTER (list_count("references") < len("references")) AS null_reference
    FROM listed)
SELECT *, rule IN ('null_id', 'null_title') AS is_blocking
FROM (UNPIVOT broken ON COLUMNS(*) INTO NAME rule VALUE n_rows)"""


def articles_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated loads and conflicting versions, writing one row per article id."""
    output_dir = scratch_path(spark, "keyed")
    articles = read_articles(spark, data_dir)
    return maintenance.enforce_primary_key(
        articles, f"{output_dir}/articles", f"{output_dir}/quarantine"
    )


def same_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate works listed in the catalog under different ids.

    Rows match if they have the same normalized title (lowercase letters and digits) and the same
    author ids. These duplicates inflate every article count.
    """
    return duplicates.find_duplicate_works(read_articles(spark, data_dir))


DUPLICATE_WORKS_SQL = r"""
WITH signed AS (
    SELECT id, regexp_replace(lower(title), '[^\p{L}\p{Nd}]', '', 'g') AS title_key,
           list_sort(list_distinct([a.id FOR a IN authors])) AS team
    FROM articles WHERE title_key <> '' AND len(team) > 0)
SELECT x.id, least(x.id, min(y.id)) AS work_id, count(DISTINCT y.id) AS n_matches
FROM signed x JOIN signed y USING (title_key, team) WHERE x.id <> y.id GROUP BY x.id"""
