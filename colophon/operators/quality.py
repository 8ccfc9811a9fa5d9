"""Data quality rules, primary key deduplication and previews for the catalog."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    count_if,
    exists,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from colophon.functions.rows import list_length, or_zero
from colophon.operators.skew import salted_join
from colophon.workspace import checkpoint

BLOCKING_RULES = ("null_id", "null_title")
DUPLICATE_ID_RULE = "repeated_id"


def _row_rules() -> dict[str, Column]:
    """Map each row-level rule to its violation condition."""
    author_ids = array_compact("authors.id")
    return {
        "null_id": isnull("id"),
        "null_title": isnull("title"),
        "no_authors": list_length("authors.id") == 0,
        "unidentified_author": exists("authors.id", isnull),
        "repeated_author": list_length(author_ids)
        > list_length(array_distinct(author_ids)),
        "null_reference": exists("references", isnull),
    }


def _violates_blocking_rule() -> Column:
    rules = _row_rules()
    return reduce(
        lambda acc, rule: acc | rule, (rules[name] for name in BLOCKING_RULES)
    )


def _find_duplicate_ids(articles: DataFrame) -> DataFrame:
    return articles.dropna(subset="id").groupBy("id").count().filter(col("count") > 1)


def count_rule_violations(articles: DataFrame) -> DataFrame:
    """Return (rule, n_rows, is_blocking) for every rule, including those with no violations."""
    rules = _row_rules()
    violation_counts = articles.agg(
        *(count_if(rule).alias(name) for name, rule in rules.items())
    )
    duplicate_count = _find_duplicate_ids(articles).agg(F.sum("count").alias("n_rows"))
    return (
        violation_counts.unpivot([], list(rules), "rule", "n_rows")
        .union(duplicate_count.select(lit(DUPLICATE_ID_RULE), or_zero("n_rows")))
        .withColumn("is_blocking", col("rule").isin(*BLOCKING_RULES))
    )


def get_valid_rows(articles: DataFrame) -> DataFrame:
    """Return the rows that have every required field."""
    return articles.filter(~_violates_blocking_rule())


def get_rejected_rows(articles: DataFrame) -> DataFrame:
    """Return the rows missing a required field, with all their violations in ``broken_rules``."""
    rules = {**_row_rules(), DUPLICATE_ID_RULE: col("count").isNotNull()}
    violations = array_compact(
        array(*(when(rule, name) for name, rule in rules.items()))
    )
    rejected = checkpoint(articles.filter(_violates_blocking_rule()))
    return salted_join(rejected, _find_duplicate_ids(articles), "id", "left").select(
        *articles.columns, violations.alias("broken_rules")
    )


def deduplicate_by_id(articles: DataFrame) -> DataFrame:
    """Keep the row with the highest ``n_citation`` for each non-null id.

    ``n_rows`` counts the id's input rows and ``n_versions`` its distinct rows. The remaining fields
    break ties, so the result does not depend on input order.
    """
    tiebreakers = [
        column for column in articles.columns if column not in ("id", "n_citation")
    ]
    versions = articles.dropna(subset="id").groupBy(*articles.columns).count()
    deduplicated = versions.groupBy("id").agg(
        F.max(struct("n_citation", *tiebreakers)).alias("best"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
    )
    return deduplicated.select("*", "best.*").select(
        *articles.columns, "n_rows", "n_versions"
    )


def preview(articles: DataFrame, n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` rows in a deterministic order, numbered from 1."""
    columns = ["id", "title", "year", "n_citation"]
    sort_order = [asc_nulls_last(column) for column in columns]
    first_rows = articles.select(*columns).orderBy(*sort_order).limit(n_rows)
    return first_rows.select(
        row_number().over(Window.orderBy(*sort_order)).alias("row_no"), *columns
    )
