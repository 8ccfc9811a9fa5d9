"""Recommend collaborators an author has not worked with yet.

Candidates come from shared *groups* (the ``circle`` column): the teams of a senior co-author, an
institution, and the whole field. A candidate's score in a group is the author's share of recent
work in it times the candidate's share of the group. The final score is the maximum over groups.

The top k is exact but needs no self-join of group members. Only a fixed number of each group's most
active members become candidates. If an unscanned member could still change an author's top k, the
group is sharded and only the affected authors search the shards (based on the threshold algorithm
of Fagin, Lotem and Naor, 2001). Existing co-authors from large teams are filtered out once per
``graph.network`` cohort rather than once per author.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bitwise_not,
    col,
    create_map,
    desc,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from colophon.functions.names import institution
from colophon.graph.network import Network
from colophon.operators.relations import article_facts, find_hot_ids, mentions
from colophon.operators.skew import HotKeys, Lookup
from colophon.workspace import checkpoint, checkpoint_counted

HALF_LIFE_YEARS = 5
# Relative number of new co-authors per article from each group type.
AFFINITY_WEIGHTS = {"field": 3.0, "institution": 0.7, "senior": 0.7}

# Integer weights keep sums, and therefore ties, independent of row order.
_MAX_RECENCY_WEIGHT = 1024
_FAN_OUT = 8


def _historical_authorships(
    articles: DataFrame, last_year: int, hot_keys: HotKeys
) -> DataFrame:
    """Return (article_id, author_id, institution, weight) for articles up to ``last_year``."""
    age = last_year - col("year").cast("bigint")
    weight = 1 + floor(_MAX_RECENCY_WEIGHT * F.pow(lit(0.5), age / HALF_LIFE_YEARS))
    history = (
        article_facts(articles)
        .filter(age >= 0)
        .select("article_id", weight.alias("weight"))
    )
    org = col("place")
    authorships = (
        mentions(articles)
        .dropna(subset=["article_id", "author_id"])
        .withColumn("place", institution("org"))
        .groupBy("article_id", "author_id")
        .agg(F.min(when(org.isNotNull(), xxhash64(org))).alias("institution"))
    )
    return hot_keys.join(authorships, history, "article_id")


def _build_group_memberships(
    authorships: DataFrame, network: Network, hot_keys: HotKeys
) -> DataFrame:
    """Return (circle, author_id, cohort, weight, affinity) for each group of each author."""
    authors = checkpoint(
        authorships.groupBy("author_id")
        .agg(F.sum("weight").alias("activity"))
        .join(
            network.members.select(col("id").alias("author_id"), "cohort"), "author_id"
        )
    )
    enriched = checkpoint(hot_keys.join(authorships, authors, "author_id"))
    senior_authors = enriched.groupBy("article_id").agg(
        F.max(struct("activity", "author_id"))["author_id"].alias("senior")
    )
    affinity_weight = create_map(
        *(lit(item) for entry in AFFINITY_WEIGHTS.items() for item in entry)
    )[col("kind")]
    return (
        hot_keys.join(enriched, senior_authors, "article_id")
        .withColumn("field", lit(0))
        .unpivot(
            ["author_id", "cohort", "activity", "weight"],
            list(AFFINITY_WEIGHTS),
            "kind",
            "key",
        )
        .dropna(subset="key")
        .groupBy(xxhash64("kind", "key").alias("circle"), "author_id", "cohort")
        .agg(
            F.sum("weight").alias("weight"),
            (F.max(affinity_weight) * F.sum("weight") / F.max("activity")).alias(
                "affinity"
            ),
        )
    )


def _top_group_members(memberships: DataFrame, depth: int) -> DataFrame:
    """Return the most active members of each group, capped per cohort and per ``cohort.home``.

    Every limit is fixed and applied map-side before the shuffle. ``ends_home`` and ``ends_circle``
    flag the last member within a limit, which is an upper bound for the members it truncates.
    """

    def take_top_n(
        df: DataFrame, partition_cols: list[str], limit: int, flag: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("weight"), "author_id"
        )
        ranked = df.withColumn(flag, row_number().over(window)).filter(
            col(flag) <= limit
        )
        return ranked.withColumn(flag, col(flag) == limit)

    members = memberships.withColumn("home", col("cohort.home"))
    members = take_top_n(members, ["circle", "cohort"], depth, "ends_cohort")
    members = take_top_n(members, ["circle", "home"], 2 * depth, "ends_home")
    return take_top_n(members, ["circle"], 8 * depth, "ends_circle").select(
        "circle",
        col("author_id").alias("candidate"),
        col("cohort").alias("candidate_cohort"),
        col("weight").alias("candidate_weight"),
        "ends_home",
        "ends_circle",
    )


def _select_candidates(
    probes: DataFrame,
    top_members: DataFrame,
    network: Network,
    hot_keys: HotKeys,
    depth: int,
) -> DataFrame:
    """Select the top ``depth`` candidates per ``audience``, a (group, cohort) pair.

    Candidates who share a large team with the cohort are excluded. The exception is ``bounds_rest``
    rows, which are upper bounds for unscanned members: they stay, with ``is_stranger`` false.
    """
    join_keys = ["cohort", "candidate_cohort"]
    bridges = network.bridges.rows.toDF(*join_keys).withColumn("is_bridged", lit(True))
    bridge_lookup = Lookup(bridges, network.bridges.n_bytes)
    candidates = hot_keys.join(
        probes.select("audience", "circle", "cohort").distinct(), top_members, "circle"
    )
    same_home = (col("cohort.home") == col("candidate_cohort.home")).eqNullSafe(True)
    window = Window.partitionBy("audience").orderBy(
        desc("candidate_weight"), "candidate"
    )
    is_last = col("place") == depth
    return (
        bridge_lookup.join_onto(candidates, join_keys, "left")
        .withColumn("is_stranger", ~same_home & isnull("is_bridged"))
        .withColumn("bounds_rest", col("ends_circle") | (col("ends_home") & ~same_home))
        .filter(col("is_stranger") | col("bounds_rest"))
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= depth)
        .withColumn("bounds_rest", col("bounds_rest") | is_last)
        .select(
            "audience", "candidate", "candidate_weight", "is_stranger", "bounds_rest"
        )
    )


def _score() -> Column:
    return col("rate") * col("candidate_weight")


def recommend_coauthors(articles: DataFrame, last_year: int, k: int = 5) -> DataFrame:
    """Return up to ``k`` new co-authors per author as (author_id, suggestion_rank, suggested_id).

    Only articles up to ``last_year`` are used, and only their authors appear in either id column.
    """
    hot_authors = find_hot_ids(articles, "authors.id")
    authorships = checkpoint(_historical_authorships(articles, last_year, hot_authors))
    network = Network.of(authorships.select("article_id", "author_id"), ranked=False)
    existing_coauthors = network.arcs().toDF("author_id", "candidate")
    memberships, n_probes = checkpoint_counted(
        _build_group_memberships(authorships, network, hot_authors)
    )
    # Smooth the totals by one article's weight so that very small groups are not overrated.
    totals = memberships.groupBy("circle").agg(
        (F.sum("weight") + _MAX_RECENCY_WEIGHT).alias("total")
    )
    probes = checkpoint(
        HotKeys.of(memberships, "circle", n_probes)
        .join(memberships, totals, "circle")
        .select(
            "circle",
            "author_id",
            "cohort",
            (col("affinity") / col("total")).alias("rate"),
        )
    )
    rank_window = Window.partitionBy("author_id").orderBy(desc("score"), "candidate")
    top_k, depth = None, 3 * k
    while True:
        keyed_probes = probes.withColumn("audience", xxhash64("circle", "cohort"))
        # Each probe joins to `depth` candidates, so count it that many times when detecting skew.
        key_hashes = array(xxhash64("circle"), xxhash64("audience"))
        hot_keys = HotKeys.among(keyed_probes, flatten(array_repeat(key_hashes, depth)))
        top_members = _top_group_members(memberships, depth)
        candidates = checkpoint(
            _select_candidates(keyed_probes, top_members, network, hot_keys, depth)
        )
        scored = (
            hot_keys.join(keyed_probes, candidates.filter("is_stranger"), "audience")
            .filter(col("author_id") != col("candidate"))
            .select("author_id", "candidate", _score().alias("score"))
        )
        top_k = checkpoint(
            (scored if top_k is None else scored.union(top_k.drop("rank")))
            .groupBy("author_id", "candidate")
            .agg(F.max("score").alias("score"))
            .join(existing_coauthors, existing_coauthors.columns, "left_anti")
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
        )
        # Keep searching a group while its unscanned members could beat the author's k-th best.
        sort_key = struct("score", bitwise_not("candidate").alias("earliness"))
        thresholds = top_k.filter(col("rank") == k).select(
            "author_id", sort_key.alias("bar")
        )
        upper_bounds = hot_keys.join(
            keyed_probes, candidates.filter("bounds_rest"), "audience"
        )
        active_probes, n_probes = checkpoint_counted(
            hot_authors.join(upper_bounds, thresholds, "author_id", "left")
            .withColumn("score", _score())
            .filter(isnull("bar") | (sort_key > col("bar")))
            .select(*probes.columns)
            .distinct()
        )
        if n_probes == 0:
            return top_k.select("author_id", "rank", "candidate").toDF(
                "author_id", "suggestion_rank", "suggested_id"
            )
        probes, memberships = _shard_groups(active_probes, memberships)


def _shard_groups(
    probes: DataFrame, memberships: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Shard the groups still being searched: hash members to one shard, replicate probes to all."""
    active_groups = Lookup.of(probes.select("circle").distinct())
    shard = pmod(F.hash("circle", "author_id"), lit(_FAN_OUT))
    members = active_groups.join_onto(memberships, "circle", "left_semi").withColumn(
        "part", shard
    )
    replicated = probes.withColumn("part", explode(sequence(lit(0), lit(_FAN_OUT - 1))))

    def salt_group_key(df: DataFrame) -> DataFrame:
        return df.withColumn("circle", xxhash64("circle", "part")).drop("part")

    return salt_group_key(replicated), checkpoint(salt_group_key(members))
