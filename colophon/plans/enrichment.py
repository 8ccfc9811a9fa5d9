"""Queries over dump fields that the article schemas drop: venues, subjects and abstracts."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import dump_extras
from colophon.plans import shared_sql as sql
from colophon.sources.tables import read_articles, read_table


def venue_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, articles and authors per journal or conference."""
    return dump_extras.compute_venue_stats(read_table(spark, data_dir, "dump_lines"))


VENUE_OUTPUT_SQL = f"""
WITH {sql.DUMP}, placed AS (
    SELECT id, authors, {sql.as_integer("doc->'$.venue.id'")} AS venue_id,
           {sql.as_text("doc->'$.venue.raw'")} AS name,
           CASE WHEN venue_id IS NULL THEN name END AS name_key
    FROM lines JOIN records USING (line_id)),
spelt AS (SELECT *, count(name) OVER (PARTITION BY venue_id, name) AS n_alike FROM placed)
SELECT venue_id, first(name ORDER BY n_alike DESC, name) AS venue_name, count(*) AS n_records,
       count(DISTINCT id) AS n_articles,
       list_unique(flatten(list([a.id FOR a IN authors])))::BIGINT AS n_authors
FROM spelt GROUP BY venue_id, name_key"""


def venue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the catalog's citations by the cited article's venue and publication year."""
    lines = read_table(spark, data_dir, "dump_lines")
    return dump_extras.venue_impact(lines, read_articles(spark, data_dir))


VENUE_IMPACT_SQL = f"""
WITH {sql.DUMP}, {sql.LINKS}, published AS (
    SELECT id, year, {sql.as_integer("doc->'$.venue.id'")} AS venue_id
    FROM lines JOIN records USING (line_id) WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id))
SELECT venue_id, year, count(DISTINCT id) AS n_articles, count(DISTINCT cited_id) AS n_cited,
       count(cited_id) AS n_citations, n_citations / n_articles AS citations_per_article
FROM published LEFT JOIN links ON cited_id = id GROUP BY venue_id, year"""


def subject_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each research subject's yearly share of articles and its year-over-year growth."""
    return dump_extras.subject_trends(read_table(spark, data_dir, "dump_lines"))


SUBJECT_TRENDS_SQL = f"""
WITH {sql.DUMP}, last_records AS (
    SELECT id, year, doc FROM lines JOIN records USING (line_id) WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)),
tagged AS (
    SELECT DISTINCT id, year, {sql.as_text("entry->'$.name'")} AS subject
    FROM (SELECT *, unnest(json_extract(doc, '$.subjects[*]')) AS entry FROM last_records)
    WHERE year IS NOT NULL AND subject IS NOT NULL),
shares AS (
    SELECT subject, year, count(*) AS n_articles,
           count(*) / (SELECT count(DISTINCT id) FROM tagged WHERE year = t.year) AS share
    FROM tagged t GROUP BY subject, year)
SELECT s.*, s.share / earlier.share AS growth
FROM shares s
LEFT JOIN shares earlier ON earlier.subject = s.subject AND earlier.year = s.year::BIGINT - 1"""


def rebuild_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct abstract text from the dump's inverted index of word positions."""
    return dump_extras.rebuild_abstracts(read_table(spark, data_dir, "dump_lines"))
