"""Tests comparing the iterative graph algorithms with brute-force implementations."""

from collections import Counter, defaultdict
from math import comb

import pytest

from colophon.graph import coauthors, influence
from colophon.graph.communities import communities
from colophon.graph.traversal import connected_components
from colophon.plans import citations, collaboration, models
from colophon.sources.tables import read_articles
from tests import brute_force
from tests.support import article, to_multiset, catalog, load_rows


@pytest.fixture(params=["sample", "odd", "odd_as_if_huge"])
def data_dir(request):
    if request.param == "odd_as_if_huge":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(
        "sample_dir" if request.param == "sample" else "odd_dir"
    )


@pytest.fixture
def rows(data_dir):
    return load_rows(data_dir, "articles")


@pytest.fixture
def network(rows):
    return brute_force.coauthors(brute_force.get_authors_by_article(rows).values())


def test_pagerank_is_within_tolerance(spark, data_dir, rows):
    scores = dict(citations.citation_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(
        brute_force.compute_pagerank(brute_force.get_references_by_article(rows)),
        rel=1e-3,
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_converges_with_a_cyclic_rank_sink(spark):
    cycle = [
        article(1, references=[2]),
        article(2, references=[3]),
        article(3, references=[1]),
    ]
    rows = (
        cycle
        + [article(n, references=[1, n, 999]) for n in range(4, 12)]
        + [article(12)]
    )
    scores = dict(influence.pagerank(catalog(spark, *rows)).collect())
    assert scores == pytest.approx(
        brute_force.compute_pagerank(brute_force.get_references_by_article(rows)),
        rel=1e-3,
    )


def test_citation_reach(spark, data_dir, rows):
    references = brute_force.get_references_by_article(rows)
    cited_by = defaultdict(set)
    for source, targets in references.items():
        for target in targets & references.keys():
            cited_by[target].add(source)
    seeds = brute_force.most_common(
        Counter({node: len(neighbors) for node, neighbors in cited_by.items()})
    )
    expected = brute_force.hops(cited_by, seeds)
    assert to_multiset(citations.citation_reach(spark, data_dir)) == to_multiset(
        expected.items()
    )


def test_citation_reach_has_no_depth_limit_and_excludes_unknown_seeds(spark):
    chain = [article(n, references=[n - 1, 999]) for n in range(1, 21)]
    rows = [article(0, references=[20]), article(50, references=[0]), *chain]
    expected = [(n, n) for n in range(21)] + [(50, 1)]
    assert to_multiset(
        influence.hops_to_most_cited(catalog(spark, *rows))
    ) == to_multiset(expected)


def test_connected_components(spark, data_dir, network):
    expected = [
        (node, *component)
        for node, component in brute_force.components(network).items()
    ]
    assert to_multiset(
        collaboration.coauthor_components(spark, data_dir)
    ) == to_multiset(expected)


def test_connected_components_of_a_long_sorted_chain(spark):
    chain = spark.range(3_000).selectExpr("id", "id + 1")
    assert to_multiset(connected_components(chain).drop("id")) == {(0, 3_001): 3_001}


def test_collaboration_distance(spark, data_dir, rows, network):
    counts = brute_force.count_author_mentions(rows)
    distances = brute_force.hops(network, brute_force.most_common(counts))
    expected = [(author, distances.get(author)) for author in counts]
    assert to_multiset(
        collaboration.collaboration_distance(spark, data_dir)
    ) == to_multiset(expected)


def test_null_id_articles_count_toward_top_authors_but_add_no_edges(spark):
    articles = catalog(spark, article(None, [1, 1, 1, 2]), article(7, [2, 3]))
    assert to_multiset(coauthors.distance_from_top_authors(articles)) == to_multiset(
        [(1, 0), (2, None), (3, None)]
    )


def test_clustering_ignores_nulls_and_duplicates_and_keeps_isolated_authors(
    spark, any_size
):
    rows = [
        *2 * [article(1, [9, 2, 2, None, {"id": None}])],
        article(1, [3]),
        article(2, [9, 4]),
        article(3, [4, 3]),
        article(4, [9, 4, 5, 6]),
        article(None, [2, 4, 8]),
        article(5, [7]),
        article(6, []),
        article(7),
    ]
    counts = [(2, 2, 1), (3, 3, 2), (4, 4, 4), (5, 3, 3), (6, 3, 3), (9, 5, 5)]
    expected = [(7, 0, 0, 0.0)] + [
        (author, degree, n, n / comb(degree, 2)) for author, degree, n in counts
    ]
    assert to_multiset(coauthors.clustering(catalog(spark, *rows))) == to_multiset(
        expected
    )


def test_k_core(spark, data_dir, network):
    assert to_multiset(collaboration.coauthor_core(spark, data_dir)) == to_multiset(
        brute_force.compute_k_core(network, 5)
    )


def test_k_core_prunes_a_chain_attached_to_a_triangle(spark):
    chain = [article(n, [n, n + 1]) for n in range(3, 12)]
    result = coauthors.k_core(catalog(spark, article(1, [1, 2, 3]), *chain), k=2)
    assert to_multiset(result) == to_multiset([(1, 2, 2), (2, 2, 2), (3, 2, 3)])


def expected_communities(network, n_steps: int):
    labels = brute_force.propagate_labels(network, n_steps)
    sizes = Counter(labels.values())
    return to_multiset((node, label, sizes[label]) for node, label in labels.items())


@pytest.mark.parametrize("tallied_team", [8, 500])
def test_communities(spark, sample_dir, monkeypatch, tallied_team):
    monkeypatch.setattr("colophon.graph.communities.TALLIED_TEAM", tallied_team)
    network = brute_force.coauthors(
        brute_force.get_authors_by_article(load_rows(sample_dir, "articles")).values()
    )
    result = collaboration.coauthor_communities(spark, sample_dir)
    assert to_multiset(result) == expected_communities(network, 10)


def test_communities_before_convergence(spark, odd_dir, any_size):
    network = brute_force.coauthors(
        brute_force.get_authors_by_article(load_rows(odd_dir, "articles")).values()
    )
    result = communities(read_articles(spark, odd_dir), n_steps=2)
    assert to_multiset(result) == expected_communities(network, 2)


def test_label_propagation_counts_each_coauthor_once_across_large_teams(
    spark, any_size
):
    rows = [article(n, [1, 2, 3, 4, 9]) for n in range(3)] + [article(5, [4, 5, 6, 7])]
    network = brute_force.coauthors(brute_force.get_authors_by_article(rows).values())
    assert to_multiset(
        communities(catalog(spark, *rows), n_steps=1)
    ) == expected_communities(network, 1)


def test_merge_author_aliases(spark, data_dir, rows):
    net_votes = Counter()
    alias_graph = defaultdict(set)
    for label in load_rows(data_dir, "author_pair_labels"):
        pair = tuple(sorted((label["author_a"], label["author_b"])))
        net_votes[pair] += {0: -1, 1: 1}.get(label["same_person"], 0)
    for author_a, author_b in +net_votes:
        alias_graph[author_a].add(author_b)
        alias_graph[author_b].add(author_a)
    counts = brute_force.count_author_mentions(rows)
    aliases_by_author = {
        author: brute_force.hops(alias_graph, {author}) for author in counts
    }
    expected = [
        (author, min(ids), len(ids), sum(counts[alias] for alias in ids))
        for author, ids in aliases_by_author.items()
    ]
    assert to_multiset(models.merge_author_aliases(spark, data_dir)) == to_multiset(
        expected
    )
