"""The co-authorship network: two different authors are co-authors if they share an article."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from colophon.graph.edges import pinned
from colophon.graph.network import Network, n_pairs
from colophon.graph.traversal import connected_components, bfs_distances
from colophon.graph.triangles import count_triangles
from colophon.operators.authors import mention_counts
from colophon.operators.pairs import generate_group_pairs
from colophon.operators.ranking import filter_max_rows
from colophon.operators.relations import article_facts, authorship, find_hot_ids
from colophon.operators.skew import salted_join
from colophon.workspace import checkpoint, checkpoint_measured


def coauthor_pairs(articles: DataFrame) -> DataFrame:
    """Build the weighted edge list, with the shared article count and year range of each pair.

    The output is inherently quadratic in team size, so nothing else in this package depends
    on it.
    """
    authorships = find_hot_ids(articles, "authors.id").join(
        authorship(articles).toDF("article_id", "author"),
        article_facts(articles),
        "article_id",
    )
    return (
        generate_group_pairs(checkpoint(authorships), "article_id", "author")
        .groupBy("author_a", "author_b")
        .agg(
            count("*").alias("n_articles"),
            F.min("year_a").alias("first_year"),
            F.max("year_a").alias("last_year"),
        )
    )


def clustering(articles: DataFrame) -> DataFrame:
    """Compute each author's co-author count, triangle count and local clustering coefficient."""
    network = Network.of(authorship(articles))
    coefficient = coalesce(try_divide("n_triangles", n_pairs(col("degree"))), lit(0.0))
    author_stats = network.degrees().join(count_triangles(network), "id")
    return author_stats.select(
        "id",
        col("degree").alias("n_coauthors"),
        "n_triangles",
        coefficient.alias("clustering"),
    )


def components(articles: DataFrame) -> DataFrame:
    """Return the network's connected components as (id, component_id, component_size).

    Linking each author to the article's smallest author id gives the same components as all pairs.
    """
    authorships = checkpoint(authorship(articles))
    min_author_ids = authorships.groupBy("article_id").agg(
        F.min("author_id").alias("anchor")
    )
    return connected_components(
        salted_join(authorships, min_author_ids, "article_id").drop("article_id")
    )


def distance_from_top_authors(articles: DataFrame) -> DataFrame:
    """Return (id, distance): hops to the nearest most-mentioned author, or null if unreachable."""
    counts = checkpoint(mention_counts(articles))
    authorships = checkpoint(authorship(articles))
    with pinned(authorships, "author_id") as by_author, pinned(
        authorships, "article_id"
    ) as by_article:

        def get_coauthors(ids: DataFrame) -> DataFrame:
            article_ids = (
                by_author.join(ids.toDF("author_id")).select("article_id").distinct()
            )
            return by_article.join(article_ids).select("author_id")

        distances = bfs_distances(filter_max_rows(counts, "n_articles"), get_coauthors)
    return counts.join(distances, "id", "left").select(
        "id", col("hops").alias("distance")
    )


def k_core(articles: DataFrame, k: int = 5) -> DataFrame:
    """Return the k-core: the largest subgraph in which every author has at least ``k`` co-authors.

    Authors with degree below ``k`` are removed iteratively. Members of a team larger than ``k`` are
    always in the core, so the pairs of large teams are never needed.
    """
    network = Network.of(authorship(articles), spell_out=k, ranked=False)
    is_below_k = col("n_core_coauthors") < k
    remaining = network.degrees().select(
        "id",
        col("degree").alias("n_core_coauthors"),
        col("degree").alias("n_coauthors"),
    )
    with pinned(network.arcs(), "src") as edges:
        while True:
            remaining, n_below_k = checkpoint_measured(remaining, count_if(is_below_k))
            if n_below_k == 0:
                return remaining
            removed = remaining.filter(is_below_k).select(col("id").alias("src"))
            degree_deltas = (
                edges.join(removed).groupBy("dst").agg(-count("*"), lit(None))
            )
            # Deltas for already removed authors aggregate to a null n_coauthors and are dropped.
            remaining = (
                remaining.filter(~is_below_k)
                .union(degree_deltas)
                .groupBy("id")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("n_core_coauthors", "n_coauthors")
                    )
                )
                .dropna()
            )
