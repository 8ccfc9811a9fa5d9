"""Find related works by co-citation and bibliographic coupling. Both results are exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from colophon.functions.rows import or_zero
from colophon.operators.pairs import (
    find_large_groups,
    generate_small_group_pairs,
    generate_group_pairs,
)
from colophon.operators.relations import links
from colophon.operators.skew import HotKeys, Lookup, salted_join
from colophon.workspace import checkpoint, checkpoint_counted

# Reference lists longer than this are probed with a join rather than fully expanded into pairs.
LONG_LIST = 500
# Reference sets larger than this are never collected into a single array.
LARGE_SET = 10_000

# Prevents floating-point error from tightening a bound that is computed from a fraction.
_EPSILON = 1e-9


def cocitation_pairs(articles: DataFrame, min_citers: int = 3) -> DataFrame:
    """Return the pairs of works co-cited by at least ``min_citers`` articles.

    ``strength`` is the cosine similarity of the two works' sets of citing articles. Works with
    too few citers are filtered out before pairs are generated.
    """
    all_links = checkpoint(links(articles))
    hot_keys = HotKeys.of(all_links, "cited_id")
    long_lists = find_large_groups(all_links, "citing_id", LONG_LIST)
    flagged_links = long_lists.join_onto(all_links, "citing_id", "left").select(
        "citing_id", "cited_id", isnotnull("group_size").alias("is_long")
    )
    citer_counts = flagged_links.groupBy("cited_id").agg(
        count("*").cast("double").alias("n_citers"), count_if("is_long").alias("n_long")
    )
    eligible = checkpoint(
        hot_keys.join(
            flagged_links,
            citer_counts.filter(col("n_citers") >= min_citers),
            "cited_id",
        )
    )
    short_list_pairs = generate_small_group_pairs(
        eligible.filter(~col("is_long")), "citing_id", "cited_id"
    )
    if long_lists.is_empty:
        pair_counts = _count_cocitations(short_list_pairs)
    else:
        pair_counts = _count_with_long_lists(
            short_list_pairs, eligible.filter("is_long"), min_citers, hot_keys
        )
    return pair_counts.filter(col("n_together") >= min_citers).select(
        "cited_a",
        "cited_b",
        "n_together",
        (col("n_together") / col("norm")).alias("strength"),
    )


def _count_cocitations(pairs: DataFrame) -> DataFrame:
    pair_keys = col("cited_id_a").alias("cited_a"), col("cited_id_b").alias("cited_b")
    return pairs.groupBy(*pair_keys).agg(
        count("*").alias("n_together"),
        sqrt(F.max(col("n_citers_a") * col("n_citers_b"))).alias("norm"),
        F.max(least("n_long_a", "n_long_b")).alias("max_long"),
    )


def _count_with_long_lists(
    short_list_pairs: DataFrame,
    long_list_links: DataFrame,
    min_citers: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Count co-citations without generating every pair from the long reference lists.

    A pair can qualify from long lists alone only if both works are *frequent*, each appearing in
    at least ``min_citers`` of them, so only frequent works are paired there. Any other pair must
    also co-occur in a short list; it is then looked up in its infrequent work's few long lists.
    """
    is_frequent = col("n_long") >= min_citers
    long_list_pairs = generate_group_pairs(
        long_list_links.filter(is_frequent), "citing_id", "cited_id"
    )
    candidates = checkpoint(
        _count_cocitations(short_list_pairs.unionByName(long_list_pairs)).filter(
            col("n_together") + col("max_long") >= min_citers
        )
    )
    pair_keys = ["cited_a", "cited_b"]
    pair_members = candidates.select(
        *pair_keys, explode(array(*pair_keys)).alias("cited_id")
    )
    other_id = when(col("cited_id") == col("cited_a"), col("cited_b"))
    probes = hot_keys.join(
        pair_members, long_list_links.filter(~is_frequent), "cited_id"
    ).select(
        *pair_keys, "citing_id", other_id.otherwise(col("cited_a")).alias("cited_id")
    )
    match_counts = (
        probes.join(long_list_links, ["citing_id", "cited_id"], "left_semi")
        .groupBy(*pair_keys)
        .agg(count_distinct("citing_id").alias("n_found"))
    )
    return candidates.join(match_counts, pair_keys, "left").withColumn(
        "n_together", col("n_together") + or_zero("n_found")
    )


def related_by_references(
    articles: DataFrame, min_shared: int = 3, min_overlap: float = 0.5
) -> DataFrame:
    """Return all article pairs that meet the shared-reference and Jaccard similarity thresholds."""
    all_links = checkpoint(links(articles))
    # Size filter: a set can match a large set only if it is at least min_overlap times its size.
    size_candidates = find_large_groups(
        all_links, "citing_id", int(LARGE_SET * min_overlap)
    )
    large_sets = Lookup(
        size_candidates.rows.filter(col("group_size") > LARGE_SET),
        size_candidates.n_bytes,
    )
    small_set_links = large_sets.join_onto(all_links, "citing_id", "left_anti")
    pair_counts = _compare_by_prefix(small_set_links, min_shared, min_overlap)
    if not size_candidates.is_empty:
        pair_counts = pair_counts.unionByName(
            _compare_large(size_candidates.join_onto(all_links, "citing_id"))
        )
    jaccard = col("n_shared") / (col("total_size") - col("n_shared"))
    return pair_counts.select(
        "id_a", "id_b", "n_shared", jaccard.alias("overlap")
    ).filter((col("n_shared") >= min_shared) & (col("overlap") >= min_overlap))


def _compare_by_prefix(
    citation_links: DataFrame, min_shared: int, min_overlap: float
) -> DataFrame:
    """Compare the sets that pass prefix and positional filtering (Xiao et al., WWW 2008).

    With references sorted by ascending frequency, two sets that share n references must share one
    that is followed by at least n - 1 more in both. Widely cited works sort last, so they generate
    almost no candidate pairs but still count in full during verification.
    """

    def required_shared(lower_bound: Column) -> Column:
        return greatest(lit(min_shared), ceil(lower_bound - _EPSILON))

    def required_shared_for_pair(total_size: Column) -> Column:
        return required_shared(total_size * min_overlap / (1 + min_overlap))

    frequencies = citation_links.groupBy("cited_id").count()
    reference_sets = checkpoint(
        salted_join(citation_links, frequencies, "cited_id")
        .groupBy(col("citing_id").alias("id"))
        .agg(
            sort_array(collect_list(struct("count", "cited_id")))["cited_id"].alias(
                "cited"
            ),
            count_if(col("count") == 1).alias("n_unique"),
        )
        .filter(F.size("cited") - col("n_unique") >= min_shared)
    )
    size, n_left = col("size"), col("n_left")
    # A late-position reference can be the first shared one only in the larger set, not in both.
    is_late = when(n_left < required_shared_for_pair(2 * size), True)
    prefixes = (
        reference_sets.select(
            "id", "n_unique", F.size("cited").alias("size"), posexplode("cited")
        )
        .withColumn("n_left", size - col("pos"))
        .filter(
            (col("pos") >= col("n_unique"))
            & (n_left >= required_shared(size * min_overlap))
        )
        .select(
            col("col").alias("cited_id"), "id", size, n_left, is_late.alias("is_late")
        )
    )
    n_required = required_shared_for_pair(col("size_a") + col("size_b"))
    candidates, n_candidates = checkpoint_counted(
        generate_group_pairs(prefixes, "cited_id", "id", clique="is_late")
        .filter(least("n_left_a", "n_left_b") >= n_required)
        .select("id_a", "id_b")
        .distinct()
    )
    candidate_ids = candidates.select(explode(array("id_a", "id_b")).alias("id"))
    hot_keys = HotKeys.of(candidate_ids, "id", n_candidates)
    references = reference_sets.select("id", "cited")
    with_cited_a = hot_keys.join(candidates, references.toDF("id_a", "cited_a"), "id_a")
    return hot_keys.join(
        with_cited_a, references.toDF("id_b", "cited_b"), "id_b"
    ).select(
        "id_a",
        "id_b",
        F.size(array_intersect("cited_a", "cited_b")).cast("bigint").alias("n_shared"),
        (F.size("cited_a") + F.size("cited_b")).alias("total_size"),
    )


def _compare_large(sized_links: DataFrame) -> DataFrame:
    """Count shared references row by row for pairs that include one of the few large sets."""
    return (
        generate_group_pairs(
            sized_links.withColumnRenamed("citing_id", "id"), "cited_id", "id"
        )
        .filter(greatest("group_size_a", "group_size_b") > LARGE_SET)
        .groupBy("id_a", "id_b")
        .agg(
            count("*").alias("n_shared"),
            F.max(col("group_size_a") + col("group_size_b")).alias("total_size"),
        )
    )
