"""Impute missing document types and citation counts for articles."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    log2,
    lower,
    trim,
    when,
)

from colophon.functions.rows import (
    most_frequent_value,
    list_length,
    or_zero,
    valid_year_or_null,
)
from colophon.functions.text import blank_to_null
from colophon.learning.splits import PREDICTION_DIGITS, is_train, role
from colophon.operators.relations import article_facts, links
from colophon.operators.skew import Lookup
from colophon.workspace import checkpoint, checkpoint_measured

# Just above the logarithm of the maximum count that the catalog can store.
_MAX_LOG_COUNT = 22.0
# Interpolation weight of a token's overall frequency when smoothing P(token | type).
_SMOOTHING = 0.01
# Bias token added to every article. It encodes the class prior and makes every type a candidate.
_ANY = "any"


def _classify_value_format(col_name: str) -> Column:
    """Classify a volume, issue or page value as missing, numeric or text."""
    is_number = col(col_name).rlike(r"^\d+$")
    return when(isnull(col_name), "none").when(is_number, "number").otherwise("text")


def _doc_type_features() -> Column:
    """Build feature tokens from an article's publication metadata.

    The volume, issue and page formats are correlated, so they are combined into one token.
    """
    n_pages = (
        col("page_end").try_cast("double") - col("page_start").try_cast("double") + 1
    )
    features = {
        "publisher": lower(trim("publisher")),
        "numbering": concat_ws(
            "/",
            _classify_value_format("volume"),
            _classify_value_format("issue"),
            _classify_value_format("page_start"),
        ),
        "length": F.round(2 * log2(n_pages)).cast("string"),
    }
    tokens = (concat_ws("=", lit(name), value) for name, value in features.items())
    return array(lit(_ANY), *tokens)


def _fit_type_weights(training: DataFrame, n_train: int) -> Lookup:
    """Return (token, type, weight), each token's contribution to a type's log-probability.

    Weights are relative to a type never seen with the token, so only co-occurring pairs need a row.
    They are scaled to integers so that their sums do not depend on row order.
    """
    tokens = training.select(
        explode("tokens").alias("token"), col("known_type").alias("type")
    )
    counts = checkpoint(tokens.groupBy("token", "type").count())
    is_prior = col("token") == _ANY
    type_counts = Lookup.of(
        counts.filter(is_prior).select("type", col("count").alias("of_type"))
    )
    token_frequency = F.sum("count").over(Window.partitionBy("token")) / n_train
    lift = col("count") / col("of_type") / token_frequency
    log_weight = when(is_prior, log("of_type")).otherwise(
        log1p(lift * (1 / _SMOOTHING - 1))
    )
    weight = F.round(log_weight * 10**PREDICTION_DIGITS).cast("bigint").alias("weight")
    return Lookup.of(
        type_counts.join_onto(counts, "type").select("token", "type", weight)
    )


def predict_doc_types(articles: DataFrame) -> DataFrame:
    """Return (id, role, known_type, predicted_type) per article.

    Uses naive Bayes on publication metadata. The model is a table of token counts with no limit on
    vocabulary size. A missing field is encoded as its own token, and ties resolve to the type that
    sorts first.
    """
    fields = ("doc_type", "publisher", "volume", "issue", "page_start", "page_end")
    article_features = article_facts(
        articles, **{f: F.min(blank_to_null(f)) for f in fields}
    ).select(
        col("article_id").alias("id"),
        role("article_id", isnotnull("doc_type")).alias("role"),
        col("doc_type").alias("known_type"),
        _doc_type_features().alias("tokens"),
    )
    article_features, n_train = checkpoint_measured(
        article_features, count_if(is_train())
    )
    weights = _fit_type_weights(article_features.filter(is_train()), n_train)
    return (
        weights.join_onto(
            article_features.withColumn("token", explode("tokens")), "token", "left"
        )
        .groupBy("id", "role", "known_type", "type")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("id", "role", "known_type")
        .agg(most_frequent_value("type", "weight").alias("predicted_type"))
    )


def predict_citation_counts(articles: DataFrame) -> DataFrame:
    """Return (id, role, known_count, predicted_count) per article.

    Fits a ridge regression of ln(1 + count) in a single pass. Features are derived from the
    article's citation in-degree within the catalog, its year, and its reference and author counts.
    """
    in_degrees = links(articles).groupBy(col("cited_id").alias("article_id")).count()
    facts = article_facts(
        articles,
        known_count=F.max(when(col("n_citation") >= 0, col("n_citation"))),
        n_references=F.max(list_length("references")),
        n_authors=F.max(list_length("authors.id")),
    )
    decades = (valid_year_or_null("year") - 2000) / 10
    log_in_degree = log1p(or_zero("count"))
    features = {
        "cited": log_in_degree,
        "cited_squared": log_in_degree * log_in_degree,
        "is_cited": isnotnull("count"),
        "is_dated": decades.isNotNull(),
        "decades": decades,
        "decades_squared": decades * decades,
        "cited_by_decades": log_in_degree * decades,
        "references": log1p("n_references"),
        "team": log1p("n_authors"),
    }
    article_features = facts.join(in_degrees, "article_id", "left").select(
        col("article_id").alias("id"),
        role("article_id", isnotnull("known_count")).alias("role"),
        "known_count",
        *(
            coalesce(value.cast("double"), lit(0.0)).alias(name)
            for name, value in features.items()
        ),
    )
    article_features, n_train = checkpoint_measured(
        article_features, count_if(is_train())
    )
    if n_train == 0:
        predictions = article_features.withColumn(
            "predicted_count", lit(None).cast("double")
        )
    else:
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(article_features)
        training = assembled.filter(is_train()).withColumn(
            "label", log1p("known_count")
        )
        model = LinearRegression(solver="normal", regParam=0.01).fit(training)
        clipped_log_count = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_COUNT))
        predictions = model.transform(assembled).withColumn(
            "predicted_count", F.round(expm1(clipped_log_count), PREDICTION_DIGITS)
        )
    return predictions.select("id", "role", "known_count", "predicted_count")
