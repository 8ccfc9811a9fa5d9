"""Summary metrics: article count, distinct author count and top authors by article count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.jobs import reports
from colophon.operators import authors, questions
from colophon.plans import shared_sql as sql
from colophon.sources.archive import restore_dump, restore_record_store
from colophon.sources.stores import write_store
from colophon.sources.tables import read_articles, table_path
from colophon.workspace import scratch_path


def _run_report_query(
    spark: SparkSession, data_dir: str, query_name: str, mode: str
) -> DataFrame:
    return reports.ask(
        spark, table_path(data_dir, "articles"), query_name, "parquet", mode
    )


def count_articles_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog's rows."""
    return _run_report_query(spark, data_dir, "count_articles", "api")


ROW_COUNT_SQL = "SELECT count(*) AS n_articles FROM articles"


def count_articles_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog's rows with a non-null id."""
    return _run_report_query(spark, data_dir, "count_articles", "sql")


ID_COUNT_SQL = "SELECT count(id) AS n_articles FROM articles"


def distinct_authors_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct authors, including nulls."""
    return _run_report_query(spark, data_dir, "distinct_authors", "api")


AUTHOR_COUNT_SQL = f"""
WITH {sql.MENTIONS}
SELECT count(*) AS n_authors FROM (SELECT DISTINCT author_id, author IS NULL FROM mentions)"""


def distinct_authors_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct non-null author ids."""
    return _run_report_query(spark, data_dir, "distinct_authors", "sql")


AUTHOR_ID_COUNT_SQL = f"""
WITH {sql.MENTIONS} SELECT count(DISTINCT author_id) AS n_authors FROM mentions"""


def most_articles_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all authors tied for the most articles, each with an observed (name, org) pair.

    Articles are counted as mentions, so duplicate rows add to the count. Authors with a null id
    are excluded, regardless of their count.
    """
    return _run_report_query(spark, data_dir, "most_articles", "api")


TOP_AUTHORS_SQL = f"WITH {sql.MASTER} SELECT * FROM master SEMI JOIN leaders USING (id)"


def most_articles_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all authors tied for the most articles, with their minimum name and minimum org."""
    return _run_report_query(spark, data_dir, "most_articles", "sql")


TOP_AUTHORS_MIN_ATTRIBUTES_SQL = f"""
WITH {sql.COUNTS}
SELECT id, min(name) AS name, min(org) AS org, n_articles
FROM leaders JOIN mentions ON id = author_id GROUP BY ALL"""


def having_scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the author ids with the maximum mention count using a single SQL statement."""
    return questions.leaders_sql(read_articles(spark, data_dir))


TOP_AUTHOR_IDS_SQL = f"WITH {sql.COUNTS} SELECT * FROM leaders"


def max_articles_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum mention count of any author id, or null if there are no author ids."""
    counts = authors.mention_counts(read_articles(spark, data_dir))
    return counts.agg(F.max("n_articles").alias("max_articles"))


MAX_ARTICLE_COUNT_SQL = (
    f"WITH {sql.COUNTS} SELECT max(n_articles) AS max_articles FROM counts"
)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register articles, mentions and author ids as views, and count each view's rows and ids."""
    views = (
        questions.ARTICLES_VIEW,
        questions.MENTIONS_VIEW,
        questions.AUTHOR_IDS_VIEW,
    )
    statement = " UNION ALL ".join(
        f"SELECT '{view}' AS view_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM {view}"
        for view in views
    )
    return questions.run_sql(read_articles(spark, data_dir), statement)


VIEW_SIZES_SQL = f"""
WITH {sql.MENTIONS}
SELECT 'catalog_articles' AS view_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM articles
UNION ALL SELECT 'catalog_mentions', count(*), count(DISTINCT author_id) FROM mentions
UNION ALL SELECT 'catalog_author_ids', count(author_id), count(DISTINCT author_id) FROM mentions"""


def query_mode_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics in API and SQL modes, on the catalog and a JSON Lines copy.

    Results must match across formats. Differences between modes reflect missing ids.
    """
    json_path = scratch_path(spark, "json-copy")
    write_store(read_articles(spark, data_dir), json_path, "json")
    return reports.build_answer_matrix(
        spark, {"parquet": table_path(data_dir, "articles"), "json": json_path}
    )


ANSWER_MATRIX_SQL = f"""
SELECT question, unnest(['parquet', 'json']) AS format, mode, author_id, answer
FROM (SELECT 'count_articles', 'api', NULL::BIGINT, ({ROW_COUNT_SQL})
      UNION ALL SELECT 'count_articles', 'sql', NULL, ({ID_COUNT_SQL})
      UNION ALL SELECT 'distinct_authors', 'api', NULL, ({AUTHOR_COUNT_SQL})
      UNION ALL SELECT 'distinct_authors', 'sql', NULL, ({AUTHOR_ID_COUNT_SQL})
      UNION ALL SELECT 'most_articles', unnest(['api', 'sql']), * FROM ({TOP_AUTHOR_IDS_SQL})
     ) answers(question, mode, author_id, answer)"""


def _report_sql(table_name: str) -> str:
    return f"""
    WITH counts AS (SELECT id, count(*) AS n FROM (SELECT unnest(author_ids) AS id FROM {table_name})
                    WHERE id IS NOT NULL GROUP BY id)
    SELECT id AS top_author_id, n AS top_count, n_rows, n_ids,
           (SELECT count(*) FROM counts) AS n_authors
    FROM (SELECT count(*) AS n_rows, count(id) AS n_ids FROM {table_name})
    LEFT JOIN (SELECT * FROM counts WHERE n = (SELECT max(n) FROM counts)) ON true"""


def jsonl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics directly from the JSON Lines store, including corrupt lines."""
    return reports.report_on_corrupt_store(spark, restore_record_store(spark, data_dir))


RECORD_STORE_REPORT_SQL = f"""
WITH {sql.RECORD_STORE}, salvaged AS (
    SELECT {sql.as_integer("doc->'id'")} AS id,
           [{sql.as_integer("e")} FOR e IN json_extract(doc, '$.authors[*].id')] AS author_ids
    FROM lines WHERE NOT is_blank)
SELECT * FROM ({_report_sql("salvaged")})"""


def dump_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into Parquet and JSON Lines stores and compute the summary metrics for each.

    This runs the pipeline end to end. The JSON Lines store defaults missing ids to 0, so its
    results may differ.
    """
    dump_path = restore_dump(spark, data_dir)
    return reports.dump_to_report(spark, dump_path, scratch_path(spark, "stores"))


DUMP_REPORT_SQL = f"""
WITH {sql.DUMP},
parquet_store AS (SELECT id, [a.id FOR a IN authors] AS author_ids FROM records),
json_store AS (SELECT id, [a.id FOR a IN authors] AS author_ids FROM ({sql.select_with_zero_defaults("records")}))
SELECT 'parquet' AS store, * FROM ({_report_sql("parquet_store")})
UNION ALL SELECT 'json', * FROM ({_report_sql("json_store")})"""
