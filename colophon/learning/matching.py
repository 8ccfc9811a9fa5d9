"""Learn from labelled pairs whether two author ids refer to the same person.

Each id is first aggregated into a fixed-size profile (the ``dossier`` column), however prolific
the author: most frequent names, active years, and MinHash signatures of institutions and
co-authors. Comparing two ids then takes two lookups and never enumerates co-author pairs.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from colophon.functions.names import full_name, institution, tokenize_name, short_name
from colophon.functions.rows import most_frequent_value, valid_year_or_null
from colophon.learning.splits import PREDICTION_DIGITS, is_train, role
from colophon.operators.relations import identified_authors, explode_author_ids
from colophon.operators.skew import HotKeys, Lookup
from colophon.workspace import checkpoint

N_INSTITUTION_HASHES = 12
N_COAUTHOR_HASHES = 16


def build_author_features(
    articles: DataFrame, id_filter: Lookup | None = None
) -> DataFrame:
    """Return (id, dossier) for every mentioned author id, or only for those in ``id_filter``."""

    def filter_ids(df: DataFrame) -> DataFrame:
        return df if id_filter is None else id_filter.join_onto(df, "id", "left_semi")

    def elementwise_min(col_name: str, n_hashes: int) -> Column:
        return array(*(F.min(col(col_name)[i]) for i in range(n_hashes))).alias(
            col_name
        )

    def hash_seeds(n_hashes: int) -> Column:
        return sequence(lit(1), lit(n_hashes))

    org = col("institution")
    null_string = lit(None).cast("string")
    # Count full and short names separately, each across all of its spellings and orgs.
    name_forms = array(
        struct("full_name", null_string.alias("short_name")),
        struct(null_string.alias("full_name"), "short_name"),
    )
    identity_features = (
        filter_ids(identified_authors(articles))
        .groupBy("id", "name", "org")
        .count()
        .withColumns(
            {"words": tokenize_name("name"), "institution": institution("org")}
        )
        .select(
            "id",
            "count",
            full_name(col("words")).alias("full_name"),
            short_name(col("words")).alias("short_name"),
            when(
                org.isNotNull(),
                transform(
                    hash_seeds(N_INSTITUTION_HASHES), lambda seed: xxhash64(seed, org)
                ),
            ).alias("institutions"),
        )
        .withColumn("name", explode(name_forms))
        .groupBy("id", "name.full_name", "name.short_name")
        .agg(
            F.sum("count").alias("count"),
            elementwise_min("institutions", N_INSTITUTION_HASHES),
        )
        .groupBy("id")
        .agg(
            most_frequent_value("full_name", "count").alias("full_name"),
            most_frequent_value("short_name", "count").alias("short_name"),
            elementwise_min("institutions", N_INSTITUTION_HASHES),
        )
    )
    byline_signature = transform(
        hash_seeds(N_COAUTHOR_HASHES),
        lambda seed: array_min(
            transform("team", lambda member: xxhash64(seed, member))
        ),
    )
    bylines = articles.withColumn("team", array_compact("authors.id")).select(
        "authors",
        byline_signature.alias("coauthors"),
        valid_year_or_null("year").alias("year"),
    )
    publication_features = (
        filter_ids(explode_author_ids(bylines, "coauthors", "year"))
        .groupBy("id")
        .agg(
            count("*").alias("n_mentions"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            elementwise_min("coauthors", N_COAUTHOR_HASHES),
        )
    )
    joined = identity_features.join(publication_features, "id")
    return joined.select("id", struct(*joined.columns[1:]).alias("dossier"))


def _pair_features(a: Column, b: Column) -> dict[str, Column]:
    """Build comparison features for two author profiles. Null means unknown."""

    def minhash_similarity(signature: str) -> Column:
        shared_hashes = array_compact(array_intersect(a[signature], b[signature]))
        return array_size(shared_hashes) / array_size(a[signature])

    org_sim = minhash_similarity("institutions")
    coauthor_sim = minhash_similarity("coauthors")
    both_have_org = a["institutions"][0].isNotNull() & b["institutions"][0].isNotNull()
    names_match = coalesce(
        a["full_name"] == b["full_name"], a["short_name"] == b["short_name"]
    )
    gap = greatest(
        a["first_year"] - b["last_year"], b["first_year"] - a["last_year"], lit(0)
    )
    return {
        "same_full_name": a["full_name"] == b["full_name"],
        "names_fit": names_match,
        "names_clash": ~names_match,
        "namesakes_together": names_match & (org_sim > 0),
        "apart": both_have_org & (org_sim == 0),
        "institutions": org_sim,
        "shared_coauthor": names_match & (coauthor_sim > 0),
        "coauthors": coauthor_sim,
        "years_between": log1p(gap),
        "fewer_mentions": log1p(least(a["n_mentions"], b["n_mentions"])),
    }


def with_pair_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a ``features`` vector to (author_a, author_b, ...) rows from the author ``profiles``.

    Both inputs are read more than once.
    """
    hot_keys = HotKeys.among(pairs, array(xxhash64("author_a"), xxhash64("author_b")))
    joined = hot_keys.join(pairs, profiles.toDF("author_a", "a"), "author_a", "left")
    joined = hot_keys.join(joined, profiles.toDF("author_b", "b"), "author_b", "left")
    feature_cols = {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in _pair_features(col("a"), col("b")).items()
    }
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    assembled = assembler.transform(joined.withColumns(feature_cols))
    return assembled.select(*pairs.columns, "features", "namesakes_together")


def score(pairs: DataFrame, train_pairs: DataFrame) -> DataFrame:
    """Add ``score``, the match probability from a logistic regression fitted on ``train_pairs``.

    Both inputs need pair features. Training requires both classes in ``same_person``; otherwise
    this falls back to a rule: ids with matching names and a shared institution are one person.
    """
    if train_pairs.select("same_person").distinct().count() < 2:
        return pairs.withColumn("score", col("namesakes_together"))
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol="same_person", regParam=0.001, tol=1e-4
    )
    scored = regression.fit(train_pairs).transform(pairs)
    return scored.withColumn("score", F.round("prediction", PREDICTION_DIGITS))


def score_labelled_pairs(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (pair_id, role, score, is_match) per label row, fitting on the train split only."""
    ids = labels.select(explode(array("author_a", "author_b")).alias("id")).distinct()
    pairs = labels.withColumn("role", role("pair_id", col("same_person").isin(0, 1)))
    featurized = checkpoint(
        with_pair_features(
            pairs, checkpoint(build_author_features(articles, Lookup.of(ids)))
        )
    )
    return score(featurized, featurized.filter(is_train())).select(
        "pair_id", "role", "score", (col("score") >= 0.5).alias("is_match")
    )
