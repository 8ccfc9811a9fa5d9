"""Author productivity metrics by year, publisher, affiliation and career.

Windows here run over counts per distinct year or per distinct count, never over raw rows, so a
prolific author or a high-volume year does not inflate a window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    grouping_id,
    lag,
    lit,
    struct,
)

from colophon.functions.rows import most_frequent_value, or_zero
from colophon.functions.text import match_key
from colophon.operators.authors import mention_counts
from colophon.operators.evaluation import with_column_evaluated_once
from colophon.operators.ranking import top_k_per_group
from colophon.operators.relations import (
    find_hot_ids,
    identified_authors,
    explode_author_ids,
    mentions,
)
from colophon.operators.skew import Lookup
from colophon.workspace import checkpoint

# Aggregation level names for cube(year, doc_type), indexed by grouping id.
_ROLLUP_LEVELS = ["year_type", "year", "type", "all"]


def catalog_rollup(articles: DataFrame) -> DataFrame:
    """Count rows and distinct articles and authors by year and type, with subtotals and a total."""
    dimensions = ["year", "doc_type"]
    level = get(lit(_ROLLUP_LEVELS), grouping_id().cast("int")).alias("level")
    article_counts = articles.cube(*dimensions).agg(
        level, count("*").alias("n_rows"), count_distinct("id").alias("n_articles")
    )
    author_counts = (
        explode_author_ids(articles, *dimensions)
        .cube(*dimensions)
        .agg(level, count_distinct("id").alias("n_authors"))
    )
    default_total_row = articles.sparkSession.range(1).select(lit("all").alias("level"))
    return (
        article_counts.unionByName(author_counts, allowMissingColumns=True)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(
            *(
                F.sum(or_zero(name)).alias(name)
                for name in ("n_rows", "n_articles", "n_authors")
            )
        )
    )


def top_authors_per_year(articles: DataFrame) -> DataFrame:
    """Return the authors tied for the most mentions in each year, each with their minimum name.

    A null year forms its own group.
    """
    counts = explode_author_ids(articles, "year").groupBy("year", "id").count()
    top_authors = top_k_per_group(checkpoint(counts), ["year"], "count", 1, "rank")
    # Struct fields are compared null-safely, so a struct join key preserves rows with a null year.
    join_key = struct("year", "id").alias("key")
    top_author_mentions = Lookup.of(top_authors.select(join_key)).join_onto(
        identified_authors(articles, "year").select(join_key, "name"),
        "key",
        "left_semi",
    )
    return top_author_mentions.groupBy("key.year", "key.id").agg(
        F.min("name").alias("name"), count("*").alias("n_articles")
    )


def top_authors_per_publisher(articles: DataFrame, k: int = 3) -> DataFrame:
    """Return each publisher's top ``k`` authors by distinct article count, including ties."""
    counts = (
        articles.filter(col("publisher") != "")
        .select("publisher", "id", explode("authors.id").alias("author_id"))
        .dropna()
        .groupBy("publisher", "author_id")
        .agg(count_distinct("id").alias("n_articles"))
    )
    return top_k_per_group(
        checkpoint(counts), ["publisher"], "n_articles", k, "author_rank"
    )


def productivity_distribution(articles: DataFrame) -> DataFrame:
    """For each mention count, count the authors with exactly that many and at least that many.

    The windows only run over the histogram: N mentions yield fewer than sqrt(2N) distinct counts.
    """
    histogram = (
        mention_counts(articles)
        .groupBy("n_articles")
        .agg(count("*").alias("n_authors"))
    )
    cumulative_window = Window.orderBy(desc("n_articles"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_mentions = F.sum(col("n_articles") * col("n_authors"))
    return histogram.withColumns(
        {
            "n_at_least": F.sum("n_authors").over(cumulative_window),
            "mention_share": n_mentions.over(cumulative_window)
            / n_mentions.over(total_window),
        }
    )


def author_career_stats(articles: DataFrame) -> DataFrame:
    """Compute each author's total and solo article counts, fractional credit and active years."""
    # Keep rows without authors (null author id), since they still contribute to the article's year.
    article_authors = checkpoint(
        articles.dropna(subset="id")
        .select(
            col("id").alias("article_id"),
            "year",
            explode_outer("authors.id").alias("id"),
        )
        .groupBy("article_id", "id")
        .agg(F.min("year").alias("year"))
    )
    article_stats = article_authors.groupBy("article_id").agg(
        F.min("year").alias("year"), count("id").alias("team_size")
    )
    authorships = article_authors.select("article_id", "id").dropna()
    return (
        find_hot_ids(articles, "authors.id")
        .join(authorships, article_stats, "article_id")
        .groupBy("id")
        .agg(
            count("*").alias("n_articles"),
            count_if(col("team_size") == 1).alias("n_solo"),
            F.sum(1 / col("team_size")).alias("credit"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count_distinct("year").alias("n_active_years"),
        )
    )


def author_cohort_retention(articles: DataFrame) -> DataFrame:
    """Compute yearly retention for cohorts of authors grouped by first publication year."""
    author_years = explode_author_ids(articles, "year").dropna().distinct()
    cohort_year = F.min("year").over(Window.partitionBy("id"))
    # Every author in a cohort is active in its first year, so the maximum count is the cohort size.
    cohort_size = F.max("n_authors").over(Window.partitionBy("cohort_year"))
    return (
        author_years.select(
            cohort_year.alias("cohort_year"), col("year").alias("active_year")
        )
        .groupBy("cohort_year", "active_year")
        .agg(count("*").alias("n_authors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_authors") / col("cohort_size"))
    )


def org_publication_stats(articles: DataFrame) -> DataFrame:
    """Count mentions, authors, articles and multi-org articles per normalized affiliation."""
    org_mentions = checkpoint(
        with_column_evaluated_once(mentions(articles), "key", match_key("org"))
        .select(col("key").alias("org"), "article_id", "author_id")
        .dropna(subset="org")
    )
    author_counts = org_mentions.groupBy("org").agg(
        count("*").alias("n_mentions"), count_distinct("author_id").alias("n_authors")
    )
    org_articles = org_mentions.select("org", "article_id").dropna().distinct()
    # Count joint articles as the total minus single-org articles to avoid a skewed join on org.
    single_org_articles = (
        org_articles.groupBy("article_id")
        .agg(F.min("org").alias("org"), count("*").alias("n_alone"))
        .filter(col("n_alone") == 1)
    )
    totals = {
        name: F.sum(or_zero(name))
        for name in ("n_mentions", "n_authors", "n_articles", "n_alone")
    }
    return (
        author_counts.unionByName(
            org_articles.withColumn("n_articles", lit(1)), allowMissingColumns=True
        )
        .unionByName(single_org_articles, allowMissingColumns=True)
        .groupBy("org")
        .agg(
            totals["n_mentions"].alias("n_mentions"),
            totals["n_authors"].alias("n_authors"),
            totals["n_articles"].alias("n_articles"),
            (totals["n_articles"] - totals["n_alone"]).alias("n_joint_articles"),
        )
    )


def find_affiliation_changes(articles: DataFrame) -> DataFrame:
    """Find the years when an author's most frequent affiliation differs from the previous one."""
    dated_mentions = identified_authors(articles.dropna(subset="year"), "year")
    primary_orgs = (
        with_column_evaluated_once(dated_mentions, "key", match_key("org"))
        .dropna(subset="key")
        .groupBy("id", "year", "key")
        .count()
        .groupBy("id", "year")
        .agg(most_frequent_value("key", "count").alias("to_org"))
    )
    author_window = Window.partitionBy("id").orderBy("year")
    transitions = primary_orgs.select(
        "id",
        "year",
        lag("year").over(author_window).alias("from_year"),
        lag("to_org").over(author_window).alias("from_org"),
        "to_org",
    )
    return transitions.filter(col("from_org") != col("to_org"))
