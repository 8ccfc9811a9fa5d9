"""Queries over the co-authorship graph."""

from pyspark.sql import DataFrame, SparkSession

from colophon.graph import coauthors
from colophon.graph.communities import communities
from colophon.plans import shared_sql as sql
from colophon.sources.tables import read_articles


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every co-author pair with its shared article count and year range."""
    return coauthors.coauthor_pairs(read_articles(spark, data_dir))


COAUTHOR_PAIRS_SQL = f"""
WITH {sql.AUTHORSHIP}, {sql.FACTS}
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS n_articles,
       min(year) AS first_year, max(year) AS last_year
FROM authorship a JOIN authorship b USING (article_id) JOIN facts USING (article_id)
WHERE author_a < author_b GROUP BY ALL"""


def coauthor_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's co-author count and local clustering coefficient."""
    return coauthors.clustering(read_articles(spark, data_dir))


CLUSTERING_SQL = f"""
WITH {sql.COAUTHORS},
degrees AS (SELECT a AS id, count(*) AS degree FROM coauthors GROUP BY a),
rising AS (SELECT * FROM coauthors WHERE a < b),
corners AS (
    SELECT unnest([x.a, x.b, y.b]) AS id
    FROM rising x JOIN rising y ON x.b = y.a JOIN rising z ON z.a = x.a AND z.b = y.b)
SELECT id, coalesce(degree, 0) AS n_coauthors, coalesce(n, 0) AS n_triangles,
       CASE WHEN degree > 1 THEN n_triangles / (degree * (degree - 1) / 2) ELSE 0 END AS clustering
FROM (SELECT DISTINCT author_id AS id FROM authorship) LEFT JOIN degrees USING (id)
LEFT JOIN (SELECT id, count(*) AS n FROM corners GROUP BY id) USING (id)"""


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return coauthors.components(read_articles(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's shortest-path distance from the authors with the most articles."""
    return coauthors.distance_from_top_authors(read_articles(spark, data_dir))


def coauthor_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core (k=5), the subgraph in which every author has at least five co-authors."""
    return coauthors.k_core(read_articles(spark, data_dir), k=5)


def coauthor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect author communities using ten iterations of label propagation."""
    return communities(read_articles(spark, data_dir), n_steps=10)
