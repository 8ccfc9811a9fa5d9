"""Shared classifier helpers for binary labels, held-out folds and probabilities."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32


def majority_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) row per id by majority vote, resolving ties to 1.

    Rows with a null id or a label other than 0 or 1 are ignored.
    """
    label = col("label").cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        (avg(label) >= 0.5).cast("int").alias("label")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
