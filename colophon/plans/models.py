"""Entity resolution, imputation, recommendation and topic modeling queries."""

from pyspark.sql import DataFrame, SparkSession

from colophon.graph import aliases
from colophon.learning import imputation, matching, persons, recommendation, topics
from colophon.sources.tables import read_articles, read_table


def merge_author_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge author ids labelled as the same person and recount articles per person."""
    labels_df = read_table(spark, data_dir, "author_pair_labels")
    return aliases.merge_aliases(read_articles(spark, data_dir), labels_df)


def learn_author_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a same-person classifier on labelled author id pairs and score every pair."""
    labels_df = read_table(spark, data_dir, "author_pair_labels")
    return matching.score_labelled_pairs(read_articles(spark, data_dir), labels_df)


def disambiguate_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every author mention, with or without an id, to a person.

    A person can have several ids and ids can be missing, so counting by id overstates the number
    of authors and understates their article counts.
    """
    labels_df = read_table(spark, data_dir, "author_pair_labels")
    return persons.resolve_mentions(read_articles(spark, data_dir), labels_df)


def most_articles_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top authors and the distinct author count by resolved person instead of id."""
    return persons.person_report(disambiguate_mentions(spark, data_dir))


def learn_doc_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's document type, for imputing missing values."""
    return imputation.predict_doc_types(read_articles(spark, data_dir))


def learn_citation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's citation count, for imputing missing values instead of using zero."""
    return imputation.predict_citation_counts(read_articles(spark, data_dir))


def recommend_coauthors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new coauthors for each author, using articles up to 2017.

    Later articles are held out for evaluating the recommendations.
    """
    return recommendation.recommend_coauthors(
        read_articles(spark, data_dir), last_year=2017, k=5
    )


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's dominant topic, inferred from the titles."""
    return topics.article_topics(read_articles(spark, data_dir))


def learn_title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on titles and report each topic's terms, article count and top authors."""
    return topics.topic_report(
        read_articles(spark, data_dir), article_topics(spark, data_dir)
    )
