"""Column helpers for null handling, validation, hashing and deterministic aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)


def list_length(elements: Column | str) -> Column:
    """Return the array length, including null elements, or 0 for a null array."""
    return coalesce(array_size(elements), lit(0))


def or_zero(count: str) -> Column:
    """Coalesce a null count from an outer join or empty sum to 0, keeping the column name."""
    return coalesce(count, lit(0)).alias(count)


def valid_year_or_null(year: str) -> Column:
    """Return the year, or null for an out-of-range typo (e.g. 0, 9999) that would skew a model."""
    return when(col(year).between(1800, 2100), col(year))


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256 to avoid shuffling wide values.

    The digest distinguishes null from empty values and is sensitive to array order.
    """
    return unhex(sha2(to_json(struct(*columns)), 256))


def first_name_and_org() -> Column:
    """Aggregate to the ``name`` and ``org`` of the mention that sorts first, nulls last.

    Both values come from one mention. Unlike ``dropDuplicates``, the result does not depend on
    row order.
    """
    name, org = col("name"), col("org")
    return F.min(
        struct(name.isNull().alias("no_name"), name, org.isNull().alias("no_org"), org)
    )


def most_frequent_value(value: str, count: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    sort_key = struct((-col(count)).alias("rarity"), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), sort_key))["value"]
