"""Tests for model accuracy against simple baselines and for leakage from held-out data."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice
from statistics import fmean
from string import ascii_lowercase

from pyspark.sql.functions import col, when

from colophon.graph import network
from colophon.learning import imputation, matching, persons, recommendation, topics
from colophon.operators.records import conform_to_schema
from colophon.plans import models
from colophon.schemas import TABLE_SCHEMA
from colophon.sources.tables import SCHEMAS, read_articles, read_table
from tests import brute_force
from tests.support import article, author, to_multiset, catalog, load_rows


def replace_test_split_values(df, key: str, column: str, replacement):
    return df.withColumn(
        column, when(col(key) % 5 == 0, replacement).otherwise(col(column))
    )


def test_doc_type_model_beats_majority_baseline_without_leakage(spark, sample_dir):
    result_df = models.learn_doc_type(spark, sample_dir)
    train, test = (
        result_df.filter(col("role") == role).collect() for role in ("train", "test")
    )
    majority_class = Counter(row.known_type for row in train).most_common(1)[0][0]
    n_errors = sum(row.predicted_type != row.known_type for row in test)
    assert n_errors <= 0.5 * sum(row.known_type != majority_class for row in test)
    relabelled_df = replace_test_split_values(
        read_articles(spark, sample_dir), "id", "doc_type", "Poem"
    )
    rerun_df = imputation.predict_doc_types(relabelled_df)
    assert to_multiset(rerun_df.select("id", "predicted_type")) == to_multiset(
        result_df.select("id", "predicted_type")
    )


def test_doc_type_model_uses_all_publishers_at_high_cardinality(spark):
    articles_df = spark.range(600_000).selectExpr(
        "5 * (id DIV 2) + id % 2 AS id",
        "string(id DIV 2) AS publisher",
        "if(id DIV 2 % 3 = 0, 'Book', 'Journal') AS doc_type",
        *(
            f"NULL AS {name}"
            for name in ("year", "volume", "issue", "page_start", "page_end")
        ),
    )
    predictions_df = imputation.predict_doc_types(
        conform_to_schema(articles_df, TABLE_SCHEMA)
    )
    assert (
        predictions_df.filter("role = 'test' AND predicted_type = known_type").count()
        == 300_000
    )


def test_author_features_use_most_frequent_name_across_affiliations(spark):
    mentions = [author(1, "Al Bo", org) for org in "ABC"] + [
        author(1, "Cy Do", "A")
    ] * 2
    [row] = matching.build_author_features(
        catalog(spark, article(1, mentions))
    ).collect()
    assert "bo" in row.dossier.full_name and "bo" in row.dossier.short_name


def test_citation_model_beats_mean_baseline_without_leakage(spark, sample_dir):
    result_df = models.learn_citation_count(spark, sample_dir)
    train, test = (
        result_df.filter(col("role") == role).collect() for role in ("train", "test")
    )
    train_mean = fmean(math.log1p(row.known_count) for row in train)
    log_labels = [math.log1p(row.known_count) for row in test]
    error = math.dist(log_labels, [math.log1p(row.predicted_count) for row in test])
    assert error <= 0.93 * math.dist(log_labels, [train_mean] * len(test))
    relabelled_df = replace_test_split_values(
        read_articles(spark, sample_dir), "id", "n_citation", 999
    )
    rerun_df = imputation.predict_citation_counts(relabelled_df)
    assert to_multiset(rerun_df.select("id", "predicted_count")) == to_multiset(
        result_df.select("id", "predicted_count")
    )


def test_imputation_with_zero_or_one_training_article(spark):
    held_out = [
        article(5, doc_type="Book", n_citation=9),
        article(6, doc_type="", n_citation=-1),
    ]
    for train, expected_type, expected_count in (
        ([], None, None),
        ([article(1, doc_type="Journal", n_citation=3)], "Journal", 3.0),
        ([article(1, doc_type="Journal", n_citation=0)], "Journal", 0.0),
    ):
        articles_df = catalog(spark, *held_out, *train)
        assert to_multiset(
            imputation.predict_doc_types(articles_df).filter("id > 1")
        ) == to_multiset(
            [(5, "test", "Book", expected_type), (6, "unlabelled", None, expected_type)]
        )
        assert to_multiset(
            imputation.predict_citation_counts(articles_df).filter("id > 1")
        ) == to_multiset(
            [(5, "test", 9, expected_count), (6, "unlabelled", None, expected_count)]
        )


def test_imputation_covers_all_edge_case_articles(spark, odd_dir):
    n_ids = len(brute_force.get_authors_by_article(load_rows(odd_dir, "articles")))
    assert (
        models.learn_doc_type(spark, odd_dir).filter("predicted_type <> ''").count()
        == n_ids
    )
    predictions_df = models.learn_citation_count(spark, odd_dir)
    assert predictions_df.filter("predicted_count BETWEEN 0 AND 1e10").count() == n_ids


def test_author_matching_beats_exact_name_baseline_without_leakage(
    spark, large_sample_dir
):
    names_by_author = defaultdict(set)
    for row in load_rows(large_sample_dir, "articles"):
        for mention in filter(None, row["authors"] or []):
            names_by_author[mention["id"]] |= {mention["name"]} - {None}
    result_df = models.learn_author_matches(spark, large_sample_dir)
    scored_pairs = {row.pair_id: row for row in result_df.collect()}
    labels = load_rows(large_sample_dir, "author_pair_labels")
    test = [pair for pair in labels if scored_pairs[pair["pair_id"]].role == "test"]
    accuracy = fmean(
        scored_pairs[pair["pair_id"]].is_match == pair["same_person"] for pair in test
    )
    baseline_accuracy = fmean(
        bool(names_by_author[pair["author_a"]] & names_by_author[pair["author_b"]])
        == pair["same_person"]
        for pair in test
    )
    assert accuracy >= baseline_accuracy + 0.15
    labels_df = read_table(spark, large_sample_dir, "author_pair_labels")
    relabelled_df = replace_test_split_values(
        labels_df, "pair_id", "same_person", 1 - col("same_person")
    )
    rerun_df = matching.score_labelled_pairs(
        read_articles(spark, large_sample_dir), relabelled_df
    )
    assert to_multiset(rerun_df) == to_multiset(scored_pairs.values())


def test_author_matching_scores_all_edge_case_pairs(spark, odd_dir, any_size):
    scored_df = models.learn_author_matches(spark, odd_dir).filter(
        "score BETWEEN 0 AND 1"
    )
    assert scored_df.count() == len(load_rows(odd_dir, "author_pair_labels"))


def split_author_sets_by_year(data_dir: str):
    rows = load_rows(data_dir, "articles")
    author_sets = brute_force.get_authors_by_article(rows)
    years = brute_force.get_years_by_article(rows)
    train_author_sets = [
        author_sets[article_id] for article_id, year in years.items() if year <= 2017
    ]
    return train_author_sets, [
        author_sets[article_id] for article_id, year in years.items() if year > 2017
    ]


def get_validated_suggestions(result_df, train_author_sets) -> dict[int, list[int]]:
    train_graph = brute_force.coauthors(train_author_sets)
    suggestions = defaultdict(list)
    for author_id, rank, candidate in sorted(result_df.collect()):
        suggestions[author_id].append(candidate)
        assert rank == len(suggestions[author_id])
    assert suggestions.keys() <= train_graph.keys()
    for author_id, coauthors in train_graph.items():
        candidates = train_graph.keys() - coauthors.keys() - {author_id}
        suggested_ids = suggestions[author_id]
        assert (
            len(suggested_ids)
            == len(candidates & set(suggested_ids))
            == min(5, len(candidates))
        )
    return suggestions


def test_suggestions_beat_popularity_baseline(spark, sample_dir):
    train_author_sets, test_author_sets = split_author_sets_by_year(sample_dir)
    suggestions = get_validated_suggestions(
        models.recommend_coauthors(spark, sample_dir), train_author_sets
    )
    train_graph = brute_force.coauthors(train_author_sets)
    test_graph = brute_force.coauthors(test_author_sets)
    article_counts = Counter(
        author_id for author_set in train_author_sets for author_id in author_set
    )
    ranked_authors = sorted(
        article_counts, key=lambda author_id: (-article_counts[author_id], author_id)
    )
    hits = baseline_hits = 0
    for author_id in train_graph.keys() & test_graph.keys():
        candidates = (
            other
            for other in ranked_authors
            if other != author_id and other not in train_graph[author_id]
        )
        baseline_hits += len(test_graph[author_id].keys() & islice(candidates, 5))
        hits += len(test_graph[author_id].keys() & suggestions[author_id])
    assert hits >= 1.25 * baseline_hits > 0


def test_suggestions_ignore_articles_after_cutoff_year(spark, odd_dir, as_if_huge):
    result_df = models.recommend_coauthors(spark, odd_dir)
    get_validated_suggestions(result_df, split_author_sets_by_year(odd_dir)[0])
    years = brute_force.get_years_by_article(load_rows(odd_dir, "articles"))
    train_ids = [article_id for article_id, year in years.items() if year <= 2017]
    train_df = read_articles(spark, odd_dir).filter(col("id").isin(train_ids))
    assert to_multiset(
        recommendation.recommend_coauthors(train_df, 2017)
    ) == to_multiset(result_df)


def test_early_termination_matches_top_k_of_full_ranking(spark, odd_dir):
    full_ranking_df = recommendation.recommend_coauthors(
        read_articles(spark, odd_dir), 2017, k=500
    )
    top_k_df = models.recommend_coauthors(spark, odd_dir)
    assert to_multiset(top_k_df) == to_multiset(
        full_ranking_df.filter("suggestion_rank <= 5")
    )


def test_large_team_threshold_does_not_change_suggestions(spark, odd_dir, monkeypatch):
    articles_df = read_articles(spark, odd_dir)
    full_ranking_df = recommendation.recommend_coauthors(articles_df, 2017, k=500)
    monkeypatch.setattr(network, "LARGE_TEAM", 2)
    top_k_df = recommendation.recommend_coauthors(articles_df, 2017, k=1)
    assert to_multiset(top_k_df) == to_multiset(
        full_ranking_df.filter("suggestion_rank = 1")
    )


def test_suggestions_include_authors_outside_large_team(spark):
    train_author_sets = [set(range(40)), set(range(40)), {50, 51}]
    articles_df = catalog(
        spark,
        *(
            article(n, author_set, year=2010)
            for n, author_set in enumerate(train_author_sets)
        ),
    )
    get_validated_suggestions(
        recommendation.recommend_coauthors(articles_df, 2017), train_author_sets
    )


def test_topics_separate_fields_with_disjoint_vocabularies(spark):
    # Generate titles from three disjoint vocabularies; author n publishes only in field n.
    rng = random.Random(3)
    vocabularies = [
        [prefix + suffix for suffix in ascii_lowercase] for prefix in ("ga", "bo", "zu")
    ]
    rows = [
        article(
            n, [n % 3], title="Towards " + " ".join(rng.sample(vocabularies[n % 3], 4))
        )
        for n in range(900)
    ]
    edge_case_rows = [
        *rows[:9],
        article(1000, title="???"),
        article(1001),
        article(None),
    ]
    articles_df = catalog(spark, *rows, *edge_case_rows)
    assignments_df = topics.article_topics(articles_df, n_topics=3)
    report = topics.topic_report(articles_df, assignments_df, k=1).collect()
    assert sum(row.n_articles for row in report) == 902
    assert [row.n_articles for row in report if row.topic is None] == [2]
    topic_rows = [row for row in report if row.topic is not None]
    assert sorted(row.author_id for row in topic_rows) == [0, 1, 2]
    for row in topic_rows:
        assert set(row.top_words) <= set(vocabularies[row.author_id])
        assert row.author_articles >= 0.9 * row.n_articles


def test_topics_separate_fields_with_overlapping_vocabularies(spark):
    # Synthetic titles: adjacent fields share a third of their vocabulary, and all share a few words.
    rng = random.Random(4)

    def make_title(field: int) -> str:
        word_ids = rng.sample(range(20 * field, 20 * field + 30), 5)
        return " ".join(
            [
                *(f"w{word_id}" for word_id in word_ids),
                *rng.sample(["a", "of", "on", "new"], 2),
            ]
        )

    articles_df = catalog(
        spark, *(article(n, title=make_title(n % 6)) for n in range(1800))
    )
    field_topic_counts = to_multiset(
        topics.article_topics(articles_df, n_topics=6).selectExpr("id % 6", "topic")
    )
    top_counts = dict(field_topic_counts.most_common(6))
    assert (
        len({topic for _, topic in top_counts}) == 6 and min(top_counts.values()) >= 285
    )


def test_topics_keep_short_words_with_high_document_frequency(spark):
    titles = ["AI ML", "5G RF", "DB IO"]
    articles_df = catalog(spark, *(article(n, title=titles[n % 3]) for n in range(63)))
    actual = to_multiset(
        topics.article_topics(articles_df, n_topics=3).select("top_words")
    )
    assert actual == {(("ai", "ml"),): 21, (("5g", "rf"),): 21, (("db", "io"),): 21}


def test_topics_cover_all_titles_with_large_vocabulary(spark):
    articles_df = spark.range(160_000).selectExpr(
        "id", "concat('w', id DIV 2) AS title", "0 AS year"
    )
    assert topics.article_topics(articles_df, n_topics=4).dropna().count() == 160_000


def test_entity_resolution_recovers_masked_ids_and_held_out_labels(spark, sample_dir):
    rows = load_rows(sample_dir, "articles")
    masked_ids = {}
    for row in rows:
        for position, mention in enumerate(row["authors"] or [], 1):
            if (
                row["id"]
                and mention
                and mention["id"]
                and (row["id"] + position) % 20 == 0
            ):
                masked_ids[row["id"], position], mention["id"] = mention["id"], None
    labels_df = read_table(spark, sample_dir, "author_pair_labels").dropna()
    train_df = labels_df.filter("pair_id % 3 > 0")
    resolved = persons.resolve_mentions(catalog(spark, *rows), train_df).collect()
    assert len(resolved) == sum(
        mention is not None for row in rows for mention in row["authors"] or []
    )
    person_by_author = {
        row.author_id: row.person_id for row in resolved if row.author_id
    }
    outcomes = [
        (
            row.basis == "inferred",
            row.person_id == person_by_author[masked_ids[row[:2]]],
        )
        for row in resolved
        if row.author_id is None and masked_ids.get(row[:2]) in person_by_author
    ]
    assert fmean(is_correct for _, is_correct in outcomes) >= 0.85
    assert (
        fmean(is_correct for is_inferred, is_correct in outcomes if is_inferred) >= 0.93
    )
    assert 0.8 <= fmean(
        (person_by_author[pair.author_a] == person_by_author[pair.author_b])
        == pair.same_person
        for pair in labels_df.filter("pair_id % 3 = 0").collect()
        if {pair.author_a, pair.author_b} <= person_by_author.keys()
    )


def test_entity_resolution_without_labels(spark, any_size):
    articles_df = catalog(
        spark,
        article(1, [author(1, "Zoë Bo", "Lab"), None, author(3, "Zoë Bo", "Far Away")]),
        article(
            2, [author(2, "Bo, Zoe", "Dept. X, Lab"), author(None, "Z. Bo", "Lab#TAB#")]
        ),
        article(None, [author(None, "Al Cy"), author(None, "al  cy"), author(None)]),
    )
    empty_labels_df = spark.createDataFrame([], SCHEMAS["author_pair_labels"])
    resolved_df = persons.resolve_mentions(articles_df, empty_labels_df)
    actual = {row[:2]: (row.person_id, row.basis) for row in resolved_df.collect()}
    new_person_id = actual[None, 1][0]
    assert new_person_id < 0
    assert actual == {
        (1, 1): (1, "own_id"),
        (1, 3): (3, "own_id"),
        (2, 1): (1, "merged_id"),
        (2, 2): (1, "inferred"),
        (None, 1): (new_person_id, "new_person"),
        (None, 2): (new_person_id, "new_person"),
        (None, 3): (None, "unknown"),
    }
    assert to_multiset(persons.person_report(resolved_df)) == to_multiset(
        [(1, 3, 2, 3, 3)]
    )
