"""Community detection by synchronous, weighted label propagation (Raghavan et al., 2007)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    desc,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from colophon.functions.rows import or_zero
from colophon.graph.edges import symmetrize_edges, pinned
from colophon.operators.pairs import find_large_groups, generate_small_group_pairs
from colophon.operators.relations import authorship
from colophon.operators.skew import HotKeys, Lookup, salted_join
from colophon.workspace import checkpoint, write_scratch

# Above this team size, votes are aggregated per team instead of sent along pairwise edges.
TALLIED_TEAM = 500


def communities(articles: DataFrame, n_steps: int = 10) -> DataFrame:
    """Return (id, community_id, community_size) for each author.

    Labels are initialized to the author's id. In each iteration, every author adopts the label
    with the most votes, breaking ties by the largest label. A co-author contributes one vote per
    shared article, and the author contributes one self-vote.
    """
    memberships = checkpoint(authorship(articles).toDF("team", "id"))
    large_teams = find_large_groups(memberships, "team", TALLIED_TEAM)
    team_votes = (
        None
        if large_teams.is_empty
        else _LargeTeamVoteCounts(
            large_teams.join_onto(memberships, "team", "left_semi")
        )
    )
    labels = memberships.select("id").distinct().withColumn("label", col("id"))
    weighted_pairs = (
        generate_small_group_pairs(
            large_teams.join_onto(memberships, "team", "left_anti"), "team", "id"
        )
        .groupBy("id_a", "id_b")
        .agg(F.count("*").alias("votes"))
    )
    edges = symmetrize_edges(weighted_pairs, "id_a", "id_b", "votes").union(
        labels.withColumn("votes", lit(1))
    )
    if team_votes is not None:
        edges = team_votes.annotate(checkpoint(edges))
    with pinned(
        checkpoint(edges.withColumnRenamed("dst", "id")), "src"
    ) as pinned_edges:
        for _ in range(n_steps):
            edge_votes = pinned_edges.join(labels.toDF("src", "label")).drop("src")
            votes = (
                _sum_votes(edge_votes)
                if team_votes is None
                else team_votes.count(edge_votes, labels)
            )
            top_label = F.max(struct("votes", "label"))["label"]
            labels = checkpoint(votes.groupBy("id").agg(top_label.alias("label")))
    sizes = labels.groupBy("label").agg(F.count("*").alias("community_size"))
    return salted_join(labels, sizes, "label").select(
        "id", col("label").alias("community_id"), "community_size"
    )


def _sum_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy(*votes.drop("votes").columns).agg(
        F.sum("votes").alias("votes")
    )


class _LargeTeamVoteCounts:
    """Aggregates label votes within large teams.

    Authors on exactly the same large teams form a *cohort*. Apart from self-votes, they all
    receive the same votes from those teams, so the votes are aggregated once per cohort.
    """

    def __init__(self, memberships: DataFrame):
        self._seats = checkpoint(memberships)
        self._hot_authors = HotKeys.of(self._seats, "id")
        # Order-independent 128-bit hash of the author's set of teams.
        cohort_key = array(*(bit_xor(xxhash64(lit(seed), "team")) for seed in range(2)))
        self._members = checkpoint(
            self._seats.groupBy("id").agg(
                cohort_key.alias("cohort"), F.count("*").alias("n_teams")
            )
        )
        representatives = self._members.groupBy("cohort").agg(F.min("id").alias("id"))
        representative_teams = self._hot_authors.join(
            self._seats, representatives, "id"
        )
        self._cohort_teams = Lookup.of(representative_teams.drop("id"))

    def annotate(self, edges: DataFrame) -> DataFrame:
        """Add the destination's ``cohort`` and subtract the self-votes included in its totals."""
        with_cohort = salted_join(
            edges, self._members.withColumnRenamed("id", "dst"), "dst", "left"
        )
        self_votes = when(col("src") == col("dst"), or_zero("n_teams")).otherwise(0)
        return with_cohort.withColumn("votes", col("votes") - self_votes).drop(
            "n_teams"
        )

    def count(self, edge_votes: DataFrame, labels: DataFrame) -> DataFrame:
        """Combine edge and cohort votes into (id, label, votes) for every candidate label.

        A label with no edge votes can win only if it ranks first in the cohort's totals, or second
        behind the author's own label, which those totals overcount.
        """
        votes_by_team = (
            self._hot_authors.join(self._seats, labels, "id")
            .groupBy("team", "label")
            .count()
        )
        cohort_votes = write_scratch(
            self._cohort_teams.join_onto(votes_by_team, "team")
            .groupBy("cohort", "label")
            .agg(F.sum("count").alias("tallied")),
            "tally",
        )
        label_rank = row_number().over(
            Window.partitionBy("cohort").orderBy(desc("tallied"), desc("label"))
        )
        top_labels = cohort_votes.withColumn("place", label_rank).filter(
            col("place") <= 2
        )
        member_top_labels = Lookup.of(top_labels.select("cohort", "label")).join_onto(
            self._members, "cohort"
        )
        zero_votes = member_top_labels.select(
            "id", "cohort", "label", lit(0).alias("votes")
        )
        candidates = checkpoint(_sum_votes(edge_votes.unionByName(zero_votes)))
        return salted_join(
            candidates, cohort_votes, ["cohort", "label"], "left"
        ).select("id", "label", (col("votes") + or_zero("tallied")).alias("votes"))
