"""Citation queries: counts, impact, related works and influence."""

from pyspark.sql import DataFrame, SparkSession

from colophon.graph import influence
from colophon.jobs import exports
from colophon.operators import citations, related
from colophon.plans import shared_sql as sql
from colophon.sources.tables import read_articles
from colophon.workspace import scratch_path


def split_citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the citation edge table with the resolution status of each reference."""
    articles = read_articles(spark, data_dir)
    return exports.write_citation_table(articles, scratch_path(spark, "citations"))


CITATION_EDGES_SQL = f"""
WITH {sql.FACTS}
SELECT citing_id, cited_id, count(*) AS n_listed,
       CASE WHEN citing_id = cited_id THEN 'self' WHEN cited.article_id IS NULL THEN 'dangling'
            WHEN cited.year > citing.year THEN 'forward' ELSE 'ok' END AS status
FROM (SELECT id AS citing_id, unnest("references") AS cited_id FROM articles)
JOIN facts citing ON citing.article_id = citing_id
LEFT JOIN facts cited ON cited.article_id = cited_id
WHERE cited_id IS NOT NULL GROUP BY ALL"""


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's citation count within the catalog to its declared count."""
    return citations.citation_counts(read_articles(spark, data_dir))


CITATION_COUNTS_SQL = f"""
WITH {sql.FACTS}, {sql.LINKS}
SELECT *, n_declared - n_cited_by AS gap FROM (
    SELECT article_id AS id,
           (SELECT count(*) FROM links WHERE cited_id = article_id) AS n_cited_by,
           (SELECT count(*) FROM links WHERE citing_id = article_id) AS n_cites,
           n_citation AS n_declared
    FROM facts)"""


def author_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's total declared citations and h-index.

    The h-index measures impact rather than volume: h articles have at least h citations each.
    """
    return citations.h_index(read_articles(spark, data_dir))


H_INDEX_SQL = f"""
WITH {sql.AUTHORSHIP}, {sql.FACTS}, ranked AS (
    SELECT author_id AS id, greatest(n_citation, 0) AS citations,
           row_number() OVER (PARTITION BY author_id ORDER BY citations DESC) AS place
    FROM authorship JOIN facts USING (article_id))
SELECT id, count(*) AS n_articles, sum(citations)::BIGINT AS n_citations,
       count(*) FILTER (citations >= place) AS h_index
FROM ranked GROUP BY id"""


def author_self_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's self-citations as a share of citations received."""
    return citations.self_citations(read_articles(spark, data_dir))


SELF_CITATIONS_SQL = f"""
WITH {sql.AUTHORSHIP}, {sql.LINKS}
SELECT cited.author_id AS id, count(*) AS n_citations, count(citing.author_id) AS n_self,
       n_self / n_citations AS self_share
FROM links JOIN authorship cited ON cited.article_id = cited_id
LEFT JOIN authorship citing ON citing.article_id = citing_id AND citing.author_id = cited.author_id
GROUP BY 1"""


def publisher_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-year impact factor per publisher and year.

    This is the mean number of citations that the publisher's articles from the previous two years
    receive from articles published in the given year.
    """
    return citations.publisher_impact(read_articles(spark, data_dir), window_years=2)


PUBLISHER_IMPACT_SQL = f"""
WITH {sql.FACTS}, {sql.LINKS},
dated AS (SELECT cited_id, year FROM links JOIN facts ON article_id = citing_id)
SELECT publisher, y.year, count(DISTINCT article_id) AS n_articles, count(cited_id) AS n_citations,
       n_citations / n_articles AS impact
FROM facts f JOIN (SELECT DISTINCT year FROM facts) y ON y.year::BIGINT - f.year IN (1, 2)
LEFT JOIN dated ON cited_id = article_id AND dated.year = y.year
WHERE publisher IS NOT NULL GROUP BY 1, 2"""


def top_cited_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten most cited articles, with citations relative to the yearly mean."""
    return citations.top_cited_per_year(read_articles(spark, data_dir), k=10)


TOP_CITED_PER_YEAR_SQL = f"""
WITH {sql.FACTS}
SELECT article_id AS id, year, n_citation,
       (rank() OVER (PARTITION BY year ORDER BY n_citation DESC))::INT AS year_rank,
       n_citation / nullif(avg(n_citation) OVER (PARTITION BY year), 0) AS times_mean
FROM facts WHERE year IS NOT NULL AND n_citation >= 0 QUALIFY year_rank <= 10"""


def cocitation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of works co-cited by at least three articles.

    Co-citation identifies related works even if they have no authors or words in common.
    """
    return related.cocitation_pairs(read_articles(spark, data_dir), min_citers=3)


COCITATION_PAIRS_SQL = f"""
WITH {sql.LINKS}, counted AS (SELECT *, count(*) OVER (PARTITION BY cited_id) AS n FROM links)
SELECT a.cited_id AS cited_a, b.cited_id AS cited_b, count(*) AS n_together,
       n_together / sqrt(max(a.n * b.n)) AS strength
FROM counted a JOIN counted b USING (citing_id)
WHERE cited_a < cited_b GROUP BY 1, 2 HAVING n_together >= 3"""


def related_by_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs with at least three shared references and Jaccard similarity >= 0.5.

    Bibliographic coupling also works for new articles that have not been cited yet.
    """
    articles = read_articles(spark, data_dir)
    return related.related_by_references(articles, min_shared=3, min_overlap=0.5)


RELATED_BY_REFERENCES_SQL = f"""
WITH {sql.LINKS}, counted AS (SELECT *, count(*) OVER (PARTITION BY citing_id) AS n FROM links)
SELECT a.citing_id AS id_a, b.citing_id AS id_b, count(*) AS n_shared,
       n_shared / (max(a.n + b.n) - n_shared) AS overlap
FROM counted a JOIN counted b USING (cited_id)
WHERE id_a < id_b GROUP BY 1, 2 HAVING n_shared >= 3 AND overlap >= 0.5"""


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank in the citation graph, with a tolerance of 0.1%.

    Unlike a raw count, PageRank weights each citation by the influence of the citing article.
    """
    return influence.pagerank(
        read_articles(spark, data_dir), damping=0.85, tolerance=1e-3
    )


def citation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all articles that cite the most cited article, directly or transitively."""
    return influence.hops_to_most_cited(read_articles(spark, data_dir))
