"""Control over how often Spark evaluates an expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating ``expr`` exactly once per row.

    The optimizer inlines a projected expression into every filter on it, which would parse each
    line several times. It does not inline through a generator, so the expression is wrapped in a
    single-element array and exploded.
    """
    return df.withColumn(name, explode(array(expr)))
