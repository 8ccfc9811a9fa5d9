"""The train/test split shared by all supervised models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Floating-point sums depend on task completion order. Rounding makes results reproducible.
PREDICTION_DIGITS = 6


def role(key_col: str, is_labelled: Column) -> Column:
    """Assign a split, holding out labelled keys divisible by 5. Stable as the table grows."""
    return when(
        is_labelled, when(col(key_col) % 5 == 0, TEST).otherwise(TRAIN)
    ).otherwise(UNLABELLED)


def is_train() -> Column:
    return col("role") == TRAIN
