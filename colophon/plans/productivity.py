"""Publication metrics by year, document type, publisher, affiliation and author."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import productivity
from colophon.plans import shared_sql as sql
from colophon.sources.tables import read_articles


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and authors by year and document type, with subtotals and a grand total."""
    return productivity.catalog_rollup(read_articles(spark, data_dir))


CATALOG_ROLLUP_SQL = """
SELECT ['year_type', 'year', 'type', 'all'][grouping(year, doc_type) + 1] AS level, year, doc_type,
       count(is_row) AS n_rows, count(DISTINCT id) AS n_articles,
       count(DISTINCT author.id) AS n_authors
FROM (SELECT year, doc_type, id, true AS is_row FROM articles
      UNION ALL BY NAME SELECT year, doc_type, unnest(authors) AS author FROM articles)
GROUP BY CUBE (year, doc_type)"""


def most_articles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors with the most articles in each year, including ties."""
    return productivity.top_authors_per_year(read_articles(spark, data_dir))


TOP_AUTHORS_PER_YEAR_SQL = f"""
WITH {sql.MENTIONS}
SELECT year, author_id AS id, min(name) AS name, count(*) AS n_articles
FROM mentions WHERE author_id IS NOT NULL GROUP BY 1, 2
QUALIFY rank() OVER (PARTITION BY year ORDER BY n_articles DESC) = 1"""


def top_authors_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's top three authors by article count, including ties."""
    return productivity.top_authors_per_publisher(read_articles(spark, data_dir), k=3)


TOP_AUTHORS_PER_PUBLISHER_SQL = f"""
WITH {sql.MENTIONS}
SELECT publisher, author_id, count(DISTINCT article_id) AS n_articles,
       (rank() OVER (PARTITION BY publisher ORDER BY n_articles DESC))::INT AS author_rank
FROM mentions WHERE publisher <> '' AND article_id IS NOT NULL AND author_id IS NOT NULL
GROUP BY 1, 2 QUALIFY author_rank <= 3"""


def author_productivity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of article counts per author."""
    return productivity.productivity_distribution(read_articles(spark, data_dir))


PRODUCTIVITY_DISTRIBUTION_SQL = f"""
WITH {sql.COUNTS}
SELECT DISTINCT n_articles, count(*) OVER (PARTITION BY n_articles) AS n_authors,
       count(*) OVER at_least AS n_at_least,
       sum(n_articles) OVER at_least / sum(n_articles) OVER () AS mention_share
FROM counts WINDOW at_least AS (ORDER BY n_articles DESC)"""


def author_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's active years, single-author article count and fractional credit.

    Fractional credit splits each article evenly among its authors, so large teams do not dominate.
    """
    return productivity.author_career_stats(read_articles(spark, data_dir))


CAREERS_SQL = f"""
WITH {sql.AUTHORSHIP}, {sql.FACTS}
SELECT author_id AS id, count(*) AS n_articles, count(*) FILTER (team_size = 1) AS n_solo,
       sum(1 / team_size) AS credit, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_active_years
FROM (SELECT *, count(*) OVER (PARTITION BY article_id) AS team_size FROM authorship)
JOIN facts USING (article_id) GROUP BY ALL"""


def author_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for author cohorts defined by first publication year."""
    return productivity.author_cohort_retention(read_articles(spark, data_dir))


COHORTS_SQL = f"""
WITH {sql.MENTIONS}, starts AS (
    SELECT author_id, min(year) AS cohort_year,
           count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM mentions WHERE author_id IS NOT NULL GROUP BY author_id)
SELECT cohort_year, year AS active_year, count(DISTINCT author_id) AS n_authors, cohort_size,
       n_authors / cohort_size AS retention
FROM mentions JOIN starts USING (author_id) WHERE year IS NOT NULL GROUP BY 1, 2, 4"""


def org_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors, articles and multi-organization articles per normalized affiliation."""
    return productivity.org_publication_stats(read_articles(spark, data_dir))


_AFFILIATED = f"""{sql.MENTIONS}, affiliated AS (
    SELECT * FROM (SELECT article_id, author_id, year, {sql.trimmed("org")} AS org FROM mentions)
    WHERE org IS NOT NULL)"""

ORG_OUTPUT_SQL = f"""
WITH {_AFFILIATED}, joint AS (
    SELECT article_id AS joint_id FROM affiliated GROUP BY 1 HAVING count(DISTINCT org) > 1)
SELECT org, count(*) AS n_mentions, count(DISTINCT author_id) AS n_authors,
       count(DISTINCT article_id) AS n_articles, count(DISTINCT joint_id) AS n_joint_articles
FROM affiliated LEFT JOIN joint ON article_id = joint_id GROUP BY org"""


def author_affiliation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which each author's primary affiliation changes."""
    return productivity.find_affiliation_changes(read_articles(spark, data_dir))


AFFILIATION_CHANGES_SQL = f"""
WITH {_AFFILIATED}, main AS (
    SELECT author_id AS id, year, org FROM affiliated
    WHERE author_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY id, year ORDER BY count(*) DESC, org) = 1)
SELECT id, year, lag(year) OVER career AS from_year, lag(org) OVER career AS from_org, org AS to_org
FROM main WINDOW career AS (PARTITION BY id ORDER BY year) QUALIFY from_org <> to_org"""
