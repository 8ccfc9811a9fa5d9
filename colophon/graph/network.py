"""A compressed co-membership graph that avoids enumerating the pairs of large teams.

A team of n members has about n^2/2 pairs and n^3/6 triangles, so one consortium paper can dominate
a catalog. Members of exactly the same large teams are therefore collapsed into a *cohort*, a
supernode weighted by its size. A cohort's *home* is its largest team. Cohorts with the same home
form a clique, so a count can replace their edges. Only two edge types are materialized:
*bridges* between cohorts, and *ties* between members who share a small team but no large one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from colophon.graph.edges import MIN_PARTITION_EDGES, symmetrize_edges
from colophon.operators.pairs import (
    find_large_groups,
    generate_small_group_pairs,
    generate_group_pairs,
)
from colophon.operators.skew import HotKeys, Lookup
from colophon.session import fixed_partitioning, choose_partition_count
from colophon.workspace import checkpoint, checkpoint_measured

LARGE_TEAM = 32


def n_pairs(n: Column) -> Column:
    """Return the number of unordered pairs among ``n`` items."""
    return shiftright(n * (n - 1), 1)


@dataclass(frozen=True)
class Network:
    """A co-membership graph stored as nodes, cohort-level edges and member-level edges.

    ``members`` holds (id, cohort), ``bridges`` holds (src, dst) cohort edges in both directions,
    and ``ties`` holds edges between members a and b.

    A cohort is a struct of ``key``, ``size`` and ``home``, or null for members of no large team.
    In a *ranked* network, a member's ``rank`` is its team count. Each edge in ``ties`` is then
    oriented from the smaller (rank, id) to the larger, whose rank is stored as ``rank_b``.
    """

    members: DataFrame
    bridges: Lookup
    ties: DataFrame

    @classmethod
    def of(
        cls, memberships: DataFrame, spell_out: int = 0, ranked: bool = True
    ) -> "Network":
        """Build the network from distinct (team, member) rows, in that column order.

        Teams of up to ``spell_out`` members are treated as small, even above ``LARGE_TEAM``.
        Ranking shuffles the memberships and is only needed by ``count_triangles``.
        """
        hashed_memberships = checkpoint(
            memberships.toDF("team", "id").withColumn("team", xxhash64("team"))
        )
        large_teams = find_large_groups(
            hashed_memberships, "team", max(spell_out, LARGE_TEAM)
        )
        large_memberships = large_teams.join_onto(hashed_memberships, "team")
        cohorts = _assign_cohorts(large_memberships)
        team_cohorts = cohorts.join_onto(large_memberships, "id").select(
            "team", "cohort", "cohort.home"
        )
        cohort_pairs = generate_group_pairs(
            checkpoint(team_cohorts.distinct()), "team", "cohort", clique="home"
        )
        cohort_edges = Lookup.of(
            symmetrize_edges(cohort_pairs, "cohort_a", "cohort_b").distinct()
        )

        small_memberships = large_teams.join_onto(
            hashed_memberships, "team", "left_anti"
        )
        ranks = hashed_memberships.groupBy("id").agg(count("*").alias("rank"))
        members = ranks.join(cohorts.rows, "id", "left")
        if not ranked:
            pairs = _cross_home_pairs(
                cohorts.join_onto(small_memberships, "id", "left")
            )
            return cls(
                members.drop("rank"),
                cohort_edges,
                _materialize_unbridged_edges(pairs.distinct(), cohort_edges),
            )

        spark = hashed_memberships.sparkSession
        members, n_memberships = checkpoint_measured(members, F.sum("rank"))
        hot_keys = HotKeys.counted(members, "id", "rank")
        pairs = _cross_home_pairs(hot_keys.join(small_memberships, members, "id"))
        # Checkpointed edges keep their partitioning, so grouping them by id_a needs no shuffle.
        with fixed_partitioning(
            spark, choose_partition_count(spark, n_memberships, MIN_PARTITION_EDGES)
        ):
            return cls(
                members,
                cohort_edges,
                _materialize_unbridged_edges(
                    _orient_and_deduplicate(pairs), cohort_edges
                ),
            )

    def arcs(self) -> DataFrame:
        """Return ``ties`` as directed (src, dst) edges in both directions."""
        return symmetrize_edges(self.ties, "id_a", "id_b")

    def degrees(self) -> DataFrame:
        """Return (id, degree), counting each member's distinct neighbours."""
        members = self.members.select("id", "cohort", "cohort.home")
        clique_sizes = Lookup.of(members.dropna(subset="home").groupBy("home").count())
        edges_by_cohort = self.bridges.rows.groupBy(col("src").alias("cohort"))
        cohort_degrees = Lookup.of(edges_by_cohort.agg(F.sum("dst.size").alias("n")))
        with_counts = cohort_degrees.join_onto(
            clique_sizes.join_onto(members, "home", "left"), "cohort", "left"
        )
        large_team_degree = coalesce(col("count") - 1, lit(0)) + coalesce("n", lit(0))
        partial_degrees = with_counts.select("id", large_team_degree.alias("n"))
        partial_degrees = partial_degrees.union(self.arcs().select("src", lit(1)))
        return partial_degrees.groupBy("id").agg(F.sum("n").alias("degree"))


def _cross_home_pairs(small_memberships: DataFrame) -> DataFrame:
    """Return one row per member pair and shared small team, excluding pairs with the same home."""
    pairs = generate_small_group_pairs(small_memberships, "team", "id").drop("team")
    same_home = col("cohort_a.home") == col("cohort_b.home")
    return pairs.filter(~same_home.eqNullSafe(True))


def _orient_and_deduplicate(pairs: DataFrame) -> DataFrame:
    """Orient pairs from the smaller (rank, id) to the larger, deduplicate and partition by ``id_a``.

    Given S memberships, a member of c teams has fewer than c * LARGE_TEAM edges and at most S / c
    higher-ranked members. Its out-degree is therefore at most sqrt(S * LARGE_TEAM) for any c.
    """
    is_ascending = col("rank_a") <= col("rank_b")
    oriented_cols = {
        f"{name}_{side}": when(is_ascending, col(f"{name}_{side}")).otherwise(
            col(f"{name}_{other_side}")
        )
        for name in ("id", "cohort", "rank")
        for side, other_side in ("ab", "ba")
    }
    # Unlike a repartition, collect_set deduplicates pairs map-side before the shuffle.
    neighbours = collect_set(struct("cohort_a", "id_b", "cohort_b", "rank_b")).alias(
        "mates"
    )
    return (
        pairs.withColumns(oriented_cols)
        .groupBy("id_a")
        .agg(neighbours)
        .select("id_a", inline("mates"))
    )


def _materialize_unbridged_edges(pairs: DataFrame, cohort_edges: Lookup) -> DataFrame:
    """Checkpoint the pairs that are not already represented by a cohort edge."""
    join_keys = ["cohort_a", "cohort_b"]
    return checkpoint(
        cohort_edges.renamed(*join_keys).join_onto(pairs, join_keys, "left_anti")
    )


def _assign_cohorts(large_memberships: DataFrame) -> Lookup:
    """Return (id, cohort) for members of large teams. The cohort key hashes its set of teams."""
    assignments = checkpoint(
        large_memberships.groupBy("id").agg(
            xxhash64(bit_xor("team")).alias("key"),
            F.max(struct("group_size", "team"))["team"].alias("home"),
        )
    )
    sizes = Lookup.of(assignments.groupBy("key").agg(count("*").alias("size")))
    cohort = struct("key", "size", "home").alias("cohort")
    return Lookup.of(sizes.join_onto(assignments, "key").select("id", cohort))
