"""Citation counts and the impact metrics derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from colophon.functions.rows import or_zero
from colophon.functions.text import blank_to_null
from colophon.operators.pairs import find_large_groups
from colophon.operators.ranking import top_k_per_group
from colophon.operators.relations import (
    article_facts,
    authorship,
    find_hot_ids,
    links,
    explode_references,
)
from colophon.operators.skew import Lookup
from colophon.workspace import checkpoint

LONG_BYLINE = 256


def citation_edges(articles: DataFrame) -> DataFrame:
    """Return the distinct references with their occurrence count and resolution status.

    ``status`` is ``self``, ``dangling`` (no such article), ``forward`` (to a later year) or ``ok``.
    """
    hot_keys = find_hot_ids(articles, "references")
    edges = (
        explode_references(articles)
        .groupBy("citing_id", "cited_id")
        .agg(count("*").alias("n_listed"))
    )
    article_years = article_facts(articles)
    targets = article_years.toDF("cited_id", "cited_year").withColumn(
        "is_known", lit(True)
    )
    edges_with_year = hot_keys.join(
        edges, article_years.toDF("citing_id", "citing_year"), "citing_id"
    )
    status = (
        when(col("citing_id") == col("cited_id"), "self")
        .when(isnull("is_known"), "dangling")
        .when(col("cited_year") > col("citing_year"), "forward")
        .otherwise("ok")
    )
    return hot_keys.join(edges_with_year, targets, "cited_id", "left").select(
        "citing_id", "cited_id", "n_listed", status.alias("status")
    )


def citation_counts(articles: DataFrame) -> DataFrame:
    """Return each article's in-degree, out-degree and declared citation count.

    ``gap`` is the declared count minus the in-degree.
    """
    endpoints = links(articles).unpivot([], ["citing_id", "cited_id"], "end", "id")
    declared_counts = articles.dropna(subset="id").select("id", "n_citation")
    return (
        declared_counts.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            count_if(col("end") == "cited_id").alias("n_cited_by"),
            count_if(col("end") == "citing_id").alias("n_cites"),
            F.max("n_citation").alias("n_declared"),
            bool_or(isnull("end")).alias("has_row"),
        )
        .filter("has_row")
        .drop("has_row")
        .withColumn("gap", col("n_declared") - col("n_cited_by"))
    )


def h_index(articles: DataFrame) -> DataFrame:
    """Compute each author's article count, total declared citations and h-index.

    The window runs over an author's distinct citation counts rather than their articles: a total
    of C citations yields fewer than sqrt(2C) + 1 distinct counts.
    """
    article_citations = article_facts(
        articles, citations=greatest(F.max("n_citation"), lit(0))
    )
    histogram = (
        find_hot_ids(articles, "authors.id")
        .join(authorship(articles), article_citations.drop("year"), "article_id")
        .groupBy(col("author_id").alias("id"), "citations")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(desc("citations"))
    )
    return (
        histogram.withColumn("h", least("citations", cumulative_count))
        .groupBy("id")
        .agg(
            F.sum("count").alias("n_articles"),
            F.sum(col("count") * col("citations")).alias("n_citations"),
            F.max("h").alias("h_index"),
        )
    )


def self_citations(articles: DataFrame) -> DataFrame:
    """Count each cited author's incoming citations and how many of them are self-citations."""
    hot_keys = find_hot_ids(articles, "authors.id", "references")
    authorships = checkpoint(authorship(articles))
    edges = checkpoint(links(articles))
    in_degrees = edges.groupBy(col("cited_id").alias("article_id")).agg(
        count("*").alias("n_citations")
    )
    # An edge is a self-citation for any author of both articles. Expand the authors of one
    # endpoint, then semi-join against the authors of the other.
    candidates = (
        hot_keys.join(
            _orient_by_author_count(edges, authorships), authorships, "article_id"
        )
        .groupBy(col("other_id").alias("article_id"), "author_id")
        .agg(count("*").alias("n_self"))
    )
    return (
        hot_keys.join(authorships, in_degrees, "article_id")
        .unionByName(
            candidates.join(authorships, authorships.columns, "left_semi"),
            allowMissingColumns=True,
        )
        .groupBy(col("author_id").alias("id"))
        .agg(
            F.sum("n_citations").alias("n_citations"),
            F.sum(or_zero("n_self")).alias("n_self"),
        )
        .withColumn("self_share", col("n_self") / col("n_citations"))
    )


def _orient_by_author_count(edges: DataFrame, authorships: DataFrame) -> DataFrame:
    """Return edges as (article_id, other_id), oriented so that an article with a very long author
    list is never ``article_id`` if the other endpoint has fewer authors."""
    large_groups = find_large_groups(authorships, "article_id", LONG_BYLINE)
    if large_groups.is_empty:
        return edges.toDF("article_id", "other_id")
    with_sizes = large_groups.renamed("citing_id", "citing_size").join_onto(
        edges, "citing_id", "left"
    )
    with_sizes = large_groups.renamed("cited_id", "cited_size").join_onto(
        with_sizes, "cited_id", "left"
    )
    keep_direction = or_zero("citing_size") <= or_zero("cited_size")
    return with_sizes.select(
        when(keep_direction, col("citing_id"))
        .otherwise(col("cited_id"))
        .alias("article_id"),
        when(keep_direction, col("cited_id"))
        .otherwise(col("citing_id"))
        .alias("other_id"),
    )


def publisher_impact(articles: DataFrame, window_years: int = 2) -> DataFrame:
    """Compute each publisher's yearly impact factor.

    Counts the citations made in a year to articles from the preceding ``window_years`` years.
    """
    hot_keys = find_hot_ids(articles, "references")
    dated_articles = checkpoint(
        article_facts(articles, publisher=F.min(blank_to_null("publisher"))).dropna(
            subset="year"
        )
    )
    # Emit one row per article and impact year it counts toward. Cast to bigint to avoid overflow.
    impact_year = col("year").cast("bigint") + col("age")
    eligible_articles = (
        dated_articles.dropna(subset="publisher")
        .withColumn("age", explode(sequence(lit(1), lit(window_years))))
        .select(
            col("article_id").alias("cited_id"), "publisher", impact_year.alias("year")
        )
    )
    yearly_citations = (
        hot_keys.join(
            links(articles),
            dated_articles.toDF("citing_id", "year", "_").drop("_"),
            "citing_id",
        )
        .groupBy("cited_id", col("year").cast("bigint").alias("year"))
        .agg(count("*").alias("n_citations"))
    )
    totals = (
        eligible_articles.join(yearly_citations, ["cited_id", "year"], "left")
        .groupBy("publisher", "year")
        .agg(
            count("*").alias("n_articles"),
            F.sum(or_zero("n_citations")).alias("n_citations"),
        )
    )
    return totals.join(
        dated_articles.select("year").distinct(), "year", "left_semi"
    ).select(
        "publisher",
        col("year").cast("int"),
        "n_articles",
        "n_citations",
        (col("n_citations") / col("n_articles")).alias("impact"),
    )


def top_cited_per_year(articles: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's ``k`` most cited articles, including ties.

    ``times_mean`` is the ratio of an article's citation count to the mean for its year.
    """
    article_citations = checkpoint(
        article_facts(articles, n_citation=F.max("n_citation")).filter(
            col("year").isNotNull() & (col("n_citation") >= 0)
        )
    )
    yearly_means = Lookup.of(
        article_citations.groupBy("year").agg(avg("n_citation").alias("mean"))
    )
    return yearly_means.join_onto(
        top_k_per_group(article_citations, ["year"], "n_citation", k, "year_rank"),
        "year",
    ).select(
        col("article_id").alias("id"),
        "year",
        "n_citation",
        "year_rank",
        try_divide("n_citation", "mean").alias("times_mean"),
    )
