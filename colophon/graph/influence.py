"""Influence metrics for the citation graph."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from colophon.graph.edges import pinned
from colophon.graph.traversal import bfs_distances
from colophon.operators.ranking import filter_max_rows
from colophon.operators.relations import find_hot_ids, links
from colophon.workspace import checkpoint, checkpoint_counted, checkpoint_measured

# Merge per-iteration results once this many accumulate, so their checkpoints can be released.
_MAX_SEPARATE_STEPS = 8


def _article_ids(articles: DataFrame) -> DataFrame:
    return articles.select("id").dropna().distinct()


def _sum_contributions(contributions: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, contributions)
        .groupBy("id")
        .agg(F.sum("credit").alias("credit"))
    )


def pagerank(
    articles: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank as (id, score) per article, with relative error at most ``tolerance``.

    Links to unknown ids are dropped. Dangling nodes distribute their score uniformly, which only
    rescales the solution and is handled by the final normalization.

    Each article starts with a contribution of 1, and each iteration propagates the previous
    iteration's damped contributions along outgoing links. A score is the sum of the contributions
    received. An unpropagated residual c causes a relative error of at most c in any score, so the
    loop stops on a proven error bound instead of a fixed iteration count.
    """
    hot_keys = find_hot_ids(articles, "references")
    ids = _article_ids(articles)
    valid_links, n_links = checkpoint_counted(
        hot_keys.join(links(articles), ids.toDF("cited_id"), "cited_id", "left_semi")
    )
    weights = valid_links.groupBy("citing_id").agg(
        (damping / F.count("*")).alias("share")
    )
    with pinned(
        hot_keys.join(valid_links, weights, "citing_id"), "citing_id", n_links, hot_keys
    ) as out_links:
        contributions = [checkpoint(ids.withColumn("credit", lit(1.0)))]
        error_budget = tolerance / (1 + tolerance)
        for step in count(1):
            # Prune tiny contributions to shrink later iterations; thresholds sum to tolerance / 10.
            prune_threshold = tolerance / (10 * step * (step + 1))
            error_budget -= prune_threshold
            residuals = (
                out_links.join(contributions[-1].toDF("citing_id", "credit"))
                .groupBy(col("cited_id").alias("id"))
                .agg(F.sum(col("credit") * col("share")).alias("credit"))
                .filter(col("credit") > prune_threshold)
            )
            residuals, max_residual = checkpoint_measured(residuals, F.max("credit"))
            if len(contributions) == _MAX_SEPARATE_STEPS:
                contributions = [checkpoint(_sum_contributions(contributions))]
            contributions.append(residuals)
            if max_residual <= error_budget:
                break
        raw_scores, total = checkpoint_measured(
            _sum_contributions(contributions), F.sum("credit")
        )
    return raw_scores.select("id", try_divide("credit", lit(total)).alias("score"))


def hops_to_most_cited(articles: DataFrame) -> DataFrame:
    """Return (id, hops) for the most cited articles and all with a citation path to them."""
    all_links = checkpoint(links(articles))
    in_degrees = all_links.groupBy(col("cited_id").alias("id")).count()
    citation_counts = checkpoint(
        in_degrees.join(_article_ids(articles), "id", "left_semi")
    )
    with pinned(all_links, "cited_id") as in_links:

        def get_citing_ids(ids: DataFrame) -> DataFrame:
            return in_links.join(ids.toDF("cited_id")).select("citing_id")

        return bfs_distances(filter_max_rows(citation_counts, "count"), get_citing_ids)
