"""Entity resolution of author mentions, with or without an id, into persons.

Each mention has *match keys* (the ``clues`` column): its name combined with its institution or an
adjacent co-author, or its name alone. Ids that share a key are compared only with the key's most
frequent id, so the comparisons for a common name grow linearly with its ids. A mention without an
id is assigned by its most specific key that has a dominant person. An id is never split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from colophon.functions.names import full_name, institution, tokenize_name, short_name
from colophon.functions.rows import most_frequent_value
from colophon.graph.aliases import compute_vote_margins
from colophon.graph.traversal import connected_components
from colophon.learning import matching
from colophon.operators.ranking import filter_max_rows
from colophon.operators.skew import HotKeys
from colophon.workspace import checkpoint, write_scratch

# Merges are transitive, so each needs better than even odds.
MIN_MERGE_ODDS = 3.0
# Factor by which one label shifts the model's odds: about one label in twenty is wrong.
LABEL_ODDS = 19.0
# Minimum share of a match key's identified mentions that a person needs to own the key.
MIN_OWNER_SHARE = 2 / 3

_MENTION_COLUMNS = ["article_id", "author_position", "author_id", "name"]


def _mentions_with_match_keys(articles: DataFrame) -> DataFrame:
    """Return non-null mentions with ``clues``: key hashes, most specific first, null if unknown."""
    exploded = articles.select(
        col("id").alias("article_id"),
        posexplode(
            transform(
                "authors",
                lambda author, index: struct(
                    author.alias("author"),
                    get("authors", index - 1)["id"].alias("before"),
                    get("authors", index + 1)["id"].alias("after"),
                ),
            )
        ).alias("index", "entry"),
    )
    mentions = exploded.filter(isnotnull("entry.author")).select(
        "article_id",
        (col("index") + 1).alias("author_position"),
        col("entry.author.id").alias("author_id"),
        "entry.author.name",
        "entry.before",
        "entry.after",
        tokenize_name("entry.author.name").alias("words"),
        institution("entry.author.org").alias("place"),
    )

    def build_match_key(kind: str, *parts: Column) -> Column:
        text = concat(
            lit(kind), *(concat(lit("|"), part.cast("string")) for part in parts)
        )
        return when(text.isNotNull(), xxhash64(text))

    full = full_name(col("words"))
    short = short_name(col("words"))
    org = col("place")
    match_keys = array(
        build_match_key("full name at", full, org),
        build_match_key("short name at", short, org),
        build_match_key("short name beside", short, col("before")),
        build_match_key("short name beside", short, col("after")),
        build_match_key("full name", full),
        build_match_key("short name", short),
    )
    return mentions.select(*_MENTION_COLUMNS, match_keys.alias("clues"))


def _merge_author_ids(
    articles: DataFrame, labels: DataFrame, key_counts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return (author_id, person_id) for each id that is merged with another."""
    anchors = (
        key_counts.groupBy("clue")
        .agg(
            most_frequent_value("author_id", "count").alias("anchor"),
            count("*").alias("n_ids"),
        )
        .filter(col("n_ids") > 1)
    )
    candidate_pairs = (
        hot_keys.join(key_counts, anchors, "clue")
        .filter(col("author_id") != col("anchor"))
        .select(least("author_id", "anchor"), greatest("author_id", "anchor"), lit(0))
    )
    pairs = checkpoint(
        compute_vote_margins(labels)
        .union(candidate_pairs)
        .groupBy("author_a", "author_b")
        .agg(F.sum("margin").alias("margin"))
    )
    featurized = checkpoint(
        matching.with_pair_features(
            pairs, checkpoint(matching.build_author_features(articles))
        )
    )
    train_pairs = featurized.filter(col("margin") != 0).withColumn(
        "same_person", (col("margin") > 0).cast("int")
    )
    weighted_score = col("score") * F.pow(lit(LABEL_ODDS), "margin")
    matches = matching.score(featurized, train_pairs).filter(
        weighted_score > MIN_MERGE_ODDS * (1 - col("score"))
    )
    components = connected_components(matches.select("author_a", "author_b"))
    return components.select("id", "component_id").toDF("author_id", "person_id")


def _resolve_by_match_keys(
    unidentified: DataFrame, key_counts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``person_id`` and ``basis`` to mentions without an id, using (clue, person_id, count)."""
    owners = (
        key_counts.groupBy("clue", "person_id")
        .agg(F.sum("count").alias("count"))
        .groupBy("clue")
        .agg(
            max_by("person_id", "count").alias("owner"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        .filter(col("share") >= MIN_OWNER_SHARE)
    )
    key_arrays = unidentified.select("clues").distinct()
    ranked_keys = key_arrays.select(
        "clues", posexplode("clues").alias("order", "clue")
    ).dropna()
    best_matches = (
        hot_keys.join(ranked_keys, owners, "clue")
        .groupBy("clues")
        .agg(min_by("owner", "order").alias("owner"))
    )
    surrogate_id = -1 - shiftrightunsigned(get(array_compact("clues"), 0), 1)
    basis = when(isnotnull("owner"), "inferred").when(
        surrogate_id.isNotNull(), "new_person"
    )
    return hot_keys.join(unidentified, best_matches, "clues", "left").withColumns(
        {
            "person_id": coalesce("owner", surrogate_id),
            "basis": basis.otherwise("unknown"),
        }
    )


def resolve_mentions(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (article_id, author_position, author_id, name, person_id, basis) for each mention.

    Null author entries are dropped. ``person_id`` is the person's smallest author id, and ``basis``
    records how it was assigned: ``own_id``, ``merged_id`` or ``inferred``. A named mention that
    matches no known person gets ``new_person`` and a negative surrogate id, shared by mentions with
    the same name and institution. A mention with neither id nor name gets ``unknown`` and null.
    """
    mentions = write_scratch(_mentions_with_match_keys(articles), "mentions")
    identified = mentions.dropna(subset="author_id")
    unidentified = mentions.filter(isnull("author_id"))
    key_hashes = transform(array_compact("clues"), lambda key: xxhash64(key))
    hot_keys = HotKeys.among(
        mentions, concat(array(xxhash64("author_id"), xxhash64("clues")), key_hashes)
    )
    key_counts = write_scratch(
        identified.select("author_id", explode("clues").alias("clue"))
        .dropna()
        .groupBy("clue", "author_id")
        .count(),
        "clue-usage",
    )
    id_map = write_scratch(
        _merge_author_ids(articles, labels, key_counts, hot_keys), "merged-ids"
    )

    def with_person_id(df: DataFrame) -> DataFrame:
        joined = hot_keys.join(df, id_map, "author_id", "left")
        return joined.withColumn("person_id", coalesce("person_id", "author_id"))

    unresolved_keys = unidentified.select(explode("clues").alias("clue")).distinct()
    person_counts = with_person_id(
        hot_keys.join(key_counts, unresolved_keys, "clue", "left_semi")
    )
    basis = when(col("person_id") == col("author_id"), "own_id").otherwise("merged_id")
    resolved_by_id = with_person_id(identified.drop("clues")).withColumn("basis", basis)
    resolved_by_key = _resolve_by_match_keys(unidentified, person_counts, hot_keys)
    columns = [*_MENTION_COLUMNS, "person_id", "basis"]
    return resolved_by_id.select(*columns).union(resolved_by_key.select(*columns))


def person_report(resolved: DataFrame) -> DataFrame:
    """Compute the main author statistics by resolved person instead of by author id.

    Returns one row (person_id, n_articles, n_ids, n_persons, n_author_ids) per person tied for the
    most mentions; the last two columns are totals for the whole catalog.
    """
    persons = checkpoint(
        resolved.dropna(subset="person_id")
        .groupBy("person_id")
        .agg(count("*").alias("n_articles"), count_distinct("author_id").alias("n_ids"))
    )
    return filter_max_rows(persons, "n_articles").withColumns(
        {
            "n_persons": persons.agg(count("*")).scalar(),
            "n_author_ids": persons.agg(F.sum("n_ids")).scalar(),
        }
    )
