"""Write the tables that are derived from the catalog. Each is published atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from colophon.functions.rows import or_zero
from colophon.jobs.ingest import read_jsonl_with_quarantine
from colophon.operators import authors, citations, profiles, relations, sketches
from colophon.schemas import TABLE_SCHEMA
from colophon.sources.snapshots import SnapshotTable, resolve_current_path, publish
from colophon.sources.stores import read_store
from colophon.workspace import checkpoint


def split_authors(articles: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``article_authors`` and ``author_info``, each with one row per mention."""
    return (
        publish(
            relations.article_author_bridge(articles), f"{output_path}/article_authors"
        ),
        publish(relations.author_info(articles), f"{output_path}/author_info"),
    )


def split_store(
    spark: SparkSession, store_path: str, store_format: str, output_path: str
) -> DataFrame:
    """Run ``split_authors`` on a store in either format and return one row of counts per table.

    Corrupt lines in a JSON Lines store are written to a ``quarantine`` table under ``output_path``.
    """
    source_path = resolve_current_path(spark, store_path)
    if store_format == "json":
        articles = read_jsonl_with_quarantine(
            spark, source_path, f"{output_path}/quarantine"
        )
    else:
        articles = read_store(spark, source_path, store_format, TABLE_SCHEMA)
    article_authors, author_info = split_authors(articles, output_path)
    return _counts(article_authors, "article_authors", "author_id").union(
        _counts(author_info, "author_info", "id")
    )


def _counts(df: DataFrame, table_name: str, author_id_col: str) -> DataFrame:
    row_counts = df.groupBy(*df.columns).count()
    totals = row_counts.agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_distinct_rows"),
        count_distinct(author_id_col).alias("n_authors"),
        F.sum(when(isnull(author_id_col), col("count"))).alias("n_unidentified"),
    )
    return totals.select(
        lit(table_name).alias("table_name"), *map(or_zero, totals.columns)
    )


def write_author_master(articles: DataFrame, table_path: str) -> DataFrame:
    """Write the author table (id, name, org), keyed by id and sorted by it within each file."""
    master = authors.build_author_master(articles).select("id", "name", "org")
    return publish(master.sortWithinPartitions("id"), table_path)


def write_citation_table(articles: DataFrame, table_path: str) -> DataFrame:
    """Write the distinct references, each with its status."""
    return publish(citations.citation_edges(articles), table_path)


def write_profiles(articles: DataFrame, output_path: str) -> DataFrame:
    """Write every author's profile as one line of UTF-8 text; return (id, n_articles, profile)."""
    author_profiles = checkpoint(profiles.build_author_profiles(articles))
    with SnapshotTable(articles.sparkSession, output_path).drafting() as path:
        author_profiles.select("profile").write.text(path)
    return author_profiles


def write_yearly_sketches(articles: DataFrame, table_path: str) -> DataFrame:
    """Write one mergeable sketch of author ids per year, for estimates over any range of years."""
    return publish(
        sketches.build_author_sketches(articles.dropna(subset="year"), "year"),
        table_path,
    )
