"""Queries that normalize nested author arrays into relational tables and look up authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from colophon.jobs import exports
from colophon.operators import authors, relations
from colophon.plans import shared_sql as sql
from colophon.sources.stores import read_store
from colophon.sources.tables import read_articles, table_path
from colophon.workspace import scratch_path

WATCHED_AUTHOR_IDS = (4400000003, 4400000004, 4400000007, 4400000012, 1)


def explode_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the author arrays into one row per element."""
    return relations.author_elements(read_articles(spark, data_dir))


AUTHOR_ELEMENTS_SQL = f"WITH {sql.MENTIONS} SELECT article_id, author FROM mentions"


def author_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, name and org of every author mention."""
    return relations.author_info(read_articles(spark, data_dir))


AUTHOR_INFO_SQL = f"WITH {sql.MENTIONS} SELECT author_id AS id, name, org FROM mentions"


def article_author_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article id and author id of every author mention."""
    return relations.article_author_bridge(read_articles(spark, data_dir))


BRIDGE_SQL = f"WITH {sql.MENTIONS} SELECT article_id, author_id FROM mentions"


def split_author_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table and the author info table, and return their union.

    Tools that cannot read nested arrays can join these instead. Both have one row per mention.
    """
    articles = read_store(spark, table_path(data_dir, "articles"))
    bridge, info = exports.split_authors(articles, scratch_path(spark, "author-tables"))
    return bridge.select(lit("article_authors").alias("table_name"), "*").unionByName(
        info.withColumn("table_name", lit("author_info")).withColumnRenamed(
            "id", "author_id"
        ),
        allowMissingColumns=True,
    )


STACKED_AUTHOR_TABLES_SQL = f"""
WITH {sql.MENTIONS}
SELECT 'article_authors' AS table_name, article_id, author_id FROM mentions
UNION ALL BY NAME SELECT 'author_info' AS table_name, author_id, name, org FROM mentions"""


def author_id_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's author ids as an array in byline order."""
    return relations.author_id_arrays(read_articles(spark, data_dir))


AUTHOR_ID_ARRAYS_SQL = """
SELECT id AS article_id, [a.id FOR a IN authors] AS author_ids FROM articles"""


def distinct_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct author ids, including null if any mention has no id."""
    bridge = relations.article_author_bridge(read_articles(spark, data_dir))
    return bridge.select(col("author_id").alias("id")).distinct()


DISTINCT_AUTHOR_IDS_SQL = (
    f"WITH {sql.MENTIONS} SELECT DISTINCT author_id AS id FROM mentions"
)


def articles_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and distinct articles per author.

    The difference shows how much duplicate loads have inflated an author's count.
    """
    return authors.article_counts(read_articles(spark, data_dir))


ARTICLES_PER_AUTHOR_SQL = f"""
WITH {sql.MENTIONS}
SELECT author_id AS id, count(*) AS n_articles, count(DISTINCT article_id) AS n_distinct_articles
FROM mentions WHERE author_id IS NOT NULL GROUP BY ALL"""


def filter_count_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors with exactly five mentions."""
    return authors.authors_with_count(read_articles(spark, data_dir), 5)


AUTHORS_WITH_FIVE_SQL = f"WITH {sql.MASTER} SELECT * FROM master WHERE n_articles = 5"


def filter_id_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publications of the authors in ``WATCHED_AUTHOR_IDS``."""
    return authors.publication_lists(read_articles(spark, data_dir), WATCHED_AUTHOR_IDS)


PUBLICATION_LISTS_SQL = f"""
WITH {sql.MENTIONS}
SELECT author_id, name, org, article_id, title, year
FROM mentions WHERE author_id IN {WATCHED_AUTHOR_IDS}"""


def semi_join_top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mentions of the most-mentioned authors, so their counts can be audited."""
    return authors.top_author_mentions(read_articles(spark, data_dir))


TOP_AUTHOR_MENTIONS_SQL = f"""
WITH {sql.COUNTS}
SELECT author_id, name, org, article_id, author_position
FROM mentions WHERE author_id IN (SELECT id FROM leaders)"""


def dedup_authors_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the author master table, keeping one observed (name, org) pair per id."""
    articles = read_articles(spark, data_dir)
    return exports.write_author_master(articles, scratch_path(spark, "authors"))


AUTHOR_MASTER_SQL = f"WITH {sql.MASTER} SELECT id, name, org FROM master"


def min_author_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum name and minimum org per author id.

    Unlike in the master table, a field is null only if it is null in all of the id's mentions.
    """
    return authors.smallest_attributes(read_articles(spark, data_dir))


MIN_AUTHOR_ATTRIBUTES_SQL = f"""
WITH {sql.MENTIONS}
SELECT author_id AS id, min(name) AS name, min(org) AS org
FROM mentions WHERE author_id IS NOT NULL GROUP BY ALL"""
