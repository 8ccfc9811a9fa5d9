"""Tests for skew handling and the physical plans that matter most on large inputs."""

from itertools import combinations
from math import comb
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit

from colophon import workspace
from colophon.graph import coauthors, duplicates, network, triangles
from colophon.graph.communities import communities
from colophon.learning.recommendation import recommend_coauthors
from colophon.operators import bloom, related, skew
from colophon.operators.pairs import generate_group_pairs
from colophon.operators.ranking import top_k_per_group
from colophon.operators.records import conform_to_schema
from colophon.operators.relations import find_hot_ids
from colophon.plans import author_tables, headlines, loading
from colophon.schemas import TABLE_SCHEMA
from colophon.session import temporary_settings
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    facts = spark.range(300).selectExpr(
        "array(1, 2, NULL, id)[id % 4] AS key", "id % 7 AS value"
    )
    lookup = spark.range(20).selectExpr(
        "array(1, NULL, id + 1)[id % 3] AS key", "id AS detail"
    )
    assert to_multiset(skew.salted_join(facts, lookup, "key", how)) == to_multiset(
        facts.join(lookup, "key", how)
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        skew.HotKeys().join(spark.range(1), spark.range(1), "id", "full")


def test_salting_distributes_identical_rows_of_hot_key(spark):
    n_rows = 24 * skew.ROWS_PER_SLICE
    facts = spark.range(0, n_rows, 1, 64).selectExpr("if(id % 3 = 0, 0, id) AS key")
    salt_counts = (
        skew.HotKeys.of(facts, "key")
        .scatter(facts, "key")
        .groupBy("key", skew.SLICE)
        .count()
    )
    assert salt_counts.agg(F.max("count")).first()[0] <= 2.5 * skew.ROWS_PER_SLICE


def test_find_hot_ids_detects_both_author_and_article_ids(spark):
    articles = spark.range(6 * skew.ROWS_PER_SLICE).selectExpr(
        "if(id % 3 = 0, -5, id) AS id",
        "array(struct(if(id % 3 = 1, -7, id) AS id)) AS authors",
    )
    replicated = find_hot_ids(articles, "authors.id").replicate(
        spark.range(-9, 9), "id"
    )
    assert {row.id for row in replicated.filter(col(skew.SLICE) > 0).collect()} == {
        -5,
        -7,
    }


def test_find_hot_ids_detects_skew_from_single_large_array(spark):
    references_expr = (
        f"sequence(1L, if(id = 0, {4 * skew.ROWS_PER_SLICE}, 1)) AS references"
    )
    replicated = find_hot_ids(
        spark.range(9).selectExpr("id", references_expr), "references"
    ).replicate(spark.range(9), "id")
    assert {row.id for row in replicated.filter(col(skew.SLICE) > 0).collect()} == {0}


def test_lookup_is_broadcast_only_when_small(spark, capsys, as_if_huge):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for n_rows, is_broadcast in ((2, True), (200, False)):
            joined = skew.Lookup.of(spark.range(n_rows)).join_onto(spark.range(9), "id")
            assert ("Broadcast" in get_physical_plan(joined, capsys)) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("n_words", [1, 8], ids=["full_filter", "leaky_filter"])
def test_bloom_filtered_join_matches_plain_join(
    spark, as_if_huge, monkeypatch, n_words, how
):
    monkeypatch.setattr(bloom, "N_WORDS", n_words)
    facts = spark.range(900).selectExpr(
        "id % 7 AS n", "int(array(1, 2, NULL, id)[id % 4]) AS key"
    )
    lookup = spark.range(300).selectExpr(
        "array(1, NULL, id + 1)[id % 3] AS key", "id AS detail"
    )
    joined = skew.Lookup.of(lookup).join_onto_wide(facts, "key", how)
    expected = facts.join(lookup, "key", how)
    assert joined.dtypes == expected.dtypes and to_multiset(joined) == to_multiset(
        expected
    )


def test_bloom_filter_has_no_false_negatives_and_estimates_error_rate(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(bloom, "N_WORDS", 1024)
    bloom_filter = bloom.BloomFilter.of(spark.range(10_000), ["id"])
    candidates, unmatched = bloom_filter.split(spark.range(110_000))
    assert (
        bloom_filter.words.count() <= 1024 and unmatched.filter("id < 10000").isEmpty()
    )
    assert (candidates.count() - 10_000) / 100_000 == pytest.approx(
        bloom_filter.error_rate, rel=0.1
    )
    assert (
        bloom_filter.error_rate < 0.07
        and "hashpartitioning" not in get_physical_plan(unmatched, capsys)
    )


def test_group_pairs_exclude_only_same_clique_pairs(spark, any_size):
    members = spark.range(60).selectExpr(
        "least(id DIV 7, 3) AS team",
        "id",
        "if(id < 7, 1, array(1, 1, 2, NULL)[id % 4]) AS side",
    )
    expected = [
        (a.team, a.id, a.side, b.id, b.side)
        for a, b in combinations(members.collect(), 2)
        if a.team == b.team and (a.side is None or a.side != b.side)
    ]
    assert to_multiset(
        generate_group_pairs(members, "team", "id", clique="side")
    ) == to_multiset(expected)


def test_top_k_per_group_keeps_ties_and_null_group(spark, any_size):
    df = spark.sql(
        "VALUES (NULL, 5), (NULL, 5), (NULL, 4), (1, 9), (1, 3), (1, 3), (1, 2) t(g, n)"
    )
    expected = [(None, 5, 1), (None, 5, 1), (1, 9, 1), (1, 3, 2), (1, 3, 2)]
    assert to_multiset(top_k_per_group(df, ["g"], "n", 2, "rank")) == to_multiset(
        expected
    )


class TestLargeGroupsAvoidQuadraticWork:
    """Each input has at least a billion pairs, so a quadratic step would never finish."""

    SIZE = 50_000

    @pytest.fixture
    def huge_team_entered_twice(self, spark):
        return spark.range(2 * self.SIZE).selectExpr(
            "id % 2 AS id", "array(struct(id DIV 2 AS id)) AS authors"
        )

    def test_communities_on_large_clique(self, huge_team_entered_twice):
        # Every other author adopts the highest id as its label; that id adopts the second highest.
        result = communities(huge_team_entered_twice, n_steps=1).drop("id")
        n_coauthors = self.SIZE - 1
        assert to_multiset(result) == {
            (n_coauthors, n_coauthors): n_coauthors,
            (n_coauthors - 1, 1): 1,
        }

    def test_triangle_counts_on_large_clique(self, huge_team_entered_twice):
        n_coauthors = self.SIZE - 1
        expected = (n_coauthors, n_coauthors * (n_coauthors - 1) // 2, 1.0)
        result = coauthors.clustering(huge_team_entered_twice).drop("id")
        assert to_multiset(result) == {expected: self.SIZE}

    @pytest.fixture
    def teams_sharing_half(self, spark):
        """Build two overlapping cliques: authors 0 to 19,999 and 10,000 to 29,999.

        Each author n below 10,000 also coauthors an article with n + 20,000.
        """
        cliques = spark.range(40_000).selectExpr(
            "id DIV 20000", "array(struct(id - id DIV 20000 * 10000 AS id))"
        )
        two_author_articles = spark.range(10_000).selectExpr(
            "id + 2", "array(struct(id), struct(id + 20000 AS id))"
        )
        articles = (
            cliques.union(two_author_articles)
            .toDF("id", "authors")
            .withColumn("year", lit(2000))
        )
        return conform_to_schema(articles, TABLE_SCHEMA)

    def test_triangle_counts_on_overlapping_cliques(self, teams_sharing_half):
        result = coauthors.clustering(teams_sharing_half)
        single_clique_counts = (20_000, comb(19_999, 2) + 10_000)
        overlap_counts = (29_999, comb(29_999, 2) - 10_000**2 + 10_000)
        expected = dict.fromkeys(
            [
                (0, *single_clique_counts),
                (1, *overlap_counts),
                (2, *single_clique_counts),
            ],
            10_000,
        )
        assert (
            to_multiset(result.selectExpr("id DIV 10000", "n_coauthors", "n_triangles"))
            == expected
        )

    def test_k_core_on_overlapping_cliques(self, teams_sharing_half):
        result = coauthors.k_core(teams_sharing_half).drop("id")
        assert to_multiset(result) == {
            (20_000, 20_000): 20_000,
            (29_999, 29_999): 10_000,
        }

    def test_coauthor_recommendations_on_overlapping_cliques(self, teams_sharing_half):
        result = recommend_coauthors(teams_sharing_half, 2017).selectExpr(
            "author_id DIV 10000",
            "suggested_id DIV 10000",
            "abs(author_id - suggested_id) = 20000",
        )
        assert to_multiset(result) == {(0, 2, False): 50_000, (2, 0, False): 50_000}

    def test_finds_duplicates_of_one_work_with_many_ids(self, spark):
        articles = spark.range(2 * self.SIZE).selectExpr(
            "id DIV 2 AS id",
            "string(id % 2) AS title",
            "array(struct(1L AS id)) AS authors",
        )
        result = duplicates.find_duplicate_works(articles).drop("id")
        assert to_multiset(result) == {(0, self.SIZE - 1): self.SIZE}

    def test_cocitation_pairs_with_large_reference_list(self, spark):
        articles = spark.range(3 * self.SIZE).selectExpr(
            "if(id % 3 = 0, -1, -2 - id) AS id",
            "array(id DIV 3, 1000000 + id DIV 3) AS references",
        )
        result = related.cocitation_pairs(articles).select("n_together", "strength")
        assert to_multiset(result) == {(3, 1.0): self.SIZE}

    def test_universally_cited_references_yield_no_related_articles(self, spark):
        articles = spark.range(self.SIZE).selectExpr(
            "id",
            "array(-1, -2, -3, -10 - 3 * id, -11 - 3 * id, -12 - 3 * id) AS references",
        )
        assert related.related_by_references(articles).isEmpty()


def test_counts_triangles_of_small_teams_across_blocks(spark, monkeypatch, any_size):
    monkeypatch.setattr(triangles, "ARCS_PER_BLOCK", 60)
    pairs = spark.range(40 * 40).filter("id DIV 40 < id % 40")
    two_author_articles = pairs.selectExpr(
        "id", "array(struct(id DIV 40 AS id), struct(id % 40 AS id))"
    )
    result = coauthors.clustering(two_author_articles.toDF("id", "authors")).drop("id")
    assert to_multiset(result) == {(39, comb(39, 2), 1.0): 40}


def test_edges_point_to_higher_degree_member_and_group_without_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(network, "MIN_PARTITION_EDGES", 20)
    # Member 0 shares two teams with each of the members 1 to 30.
    memberships = spark.range(120).selectExpr("id DIV 2", "id % 2 * (id DIV 4 + 1)")
    adjacency_lists = (
        network.Network.of(memberships).ties.groupBy("id_a").agg(collect_list("id_b"))
    )
    assert "Exchange" not in get_physical_plan(adjacency_lists, capsys)
    assert to_multiset(adjacency_lists) == to_multiset(
        (member, [0]) for member in range(1, 31)
    )


def test_adjacency_list_join_skips_highest_ranked_neighbor(spark, monkeypatch):
    monkeypatch.setattr(triangles, "ARCS_PER_BLOCK", 20)
    # Each source has an edge to a unique target and another to the higher-ranked hub, -1.
    oriented_edges = spark.range(400).selectExpr(
        "id DIV 2 AS src", "if(id % 2 = 0, 1000 + id, -1) AS dst", "id % 2 AS rank"
    )
    hub_out_edge = spark.sql("SELECT -1L, -2L, 2L")
    joined = triangles._join_adjacency_lists(
        oriented_edges.union(hub_out_edge), skew.HotKeys()
    )
    # Only lists whose other target is in the hub's block are still joined to the hub.
    assert joined.filter("dst = -1").count() < 50


def test_articles_per_author_prunes_schema_to_ids(spark, sample_dir, capsys):
    plan = get_physical_plan(
        author_tables.articles_per_author(spark, sample_dir), capsys
    )
    assert "ReadSchema: struct<id:bigint,authors:array<struct<id:bigint>>>" in plan


def test_most_articles_filters_to_top_authors_before_shuffle(spark, sample_dir, capsys):
    plan_tree = get_physical_plan(
        headlines.most_articles_api(spark, sample_dir), capsys
    ).split("\n\n")[0]
    assert plan_tree.count("- Exchange") == 1
    assert plan_tree.index("- Exchange") < plan_tree.index("BroadcastHashJoin LeftSemi")


def test_normalize_articles_parses_json_once_in_jvm_without_shuffle(
    spark, sample_dir, capsys
):
    plan = get_physical_plan(loading.normalize_articles(spark, sample_dir), capsys)
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def make_mock_cluster_session(settings: dict, checkpoint_dirs: list):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    session = make_mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}, checkpoint_dirs
    )
    assert workspace.scratch_path(session, "x").startswith("hdfs:///shared/x-")
    assert checkpoint_dirs == ["hdfs:///shared/"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_path(make_mock_cluster_session({}, checkpoint_dirs), "x")
