"""Quality classifier: a regularised quadratic discriminant (Friedman, 1989) on text statistics.

Each class is a Gaussian over transformed statistics. Spark sums their moments over all labelled
rows, so only a few hundred numbers reach the client. Each covariance is shrunk and factorised once,
and the scoring tasks reuse the Cholesky factors for the Mahalanobis distance of every row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, expr, log, log1p, sqrt, struct

from colophon.llm.expressions import let, with_struct_fields
from colophon.llm.groups import look_up
from colophon.llm.labels import sigmoid, majority_labels
from colophon.llm.text_statistics import text_statistics

SHRINKAGE = 0.05

# (numerator, denominator) of each ratio feature, used alongside text length and word length.
_RATIOS = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_stop_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
N_FEATURES = 2 + len(_RATIOS)
# Added to each denominator, so that a very short text cannot reach an extreme ratio.
_DAMPING = 10
_MIN_VARIANCE = 1e-4


def with_features(documents: DataFrame) -> DataFrame:
    """Add a ``features`` column with each text's log lengths and square-rooted ratios.

    Both transforms stabilise the variance of counts. Null text is treated as empty.
    """

    def build_features(counts: Column) -> Column:
        word_length = (counts["word_chars"] + 5 * _DAMPING) / (
            counts["n_words"] + _DAMPING
        )
        ratios = (
            sqrt(counts[num] / (counts[denom] + _DAMPING)) for num, denom in _RATIOS
        )
        features = array(log1p(counts["n_words"]), log(word_length), *ratios)
        return struct(features.alias("features"))

    return with_struct_fields(documents, let(text_statistics("text"), build_features))


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian: mean, inverse Cholesky factor and log-density constant."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, points: np.ndarray) -> np.ndarray:
        squared_distance = np.square((points - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_distance / 2


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from the summed outer products of (1, features).

    ``moments[0, 0]`` is the row count.
    """
    scaled = moments / max(moments[0, 0], 1)
    mean = scaled[0, 1:]
    return mean, scaled[1:, 1:] - np.outer(mean, mean)


@dataclass(frozen=True)
class QualityModel:
    bad: _Gaussian
    good: _Gaussian

    @classmethod
    def fit(
        cls, df: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE
    ) -> "QualityModel":
        """Fit on all (doc_id, features) rows that have a label from ``labels.majority_labels``.

        ``shrinkage`` moves each class covariance towards the diagonal of the overall one, more so
        for a class with few rows. This keeps the fit stable with constant features or tiny classes.
        An empty class falls back to the overall distribution, so only the prior affects the score.
        """
        if not 0 < shrinkage <= 1:
            raise ValueError("shrinkage must be above 0 and at most 1.")
        lookup = look_up(majority_labels(labels))
        moments = _compute_class_moments(
            lookup.join_onto(df.select("doc_id", "features"), "doc_id")
        )
        overall = moments.sum(axis=0)
        target = np.diag(
            np.maximum(np.diag(_mean_and_covariance(overall)[1]), _MIN_VARIANCE)
        )

        def fit_gaussian(class_moments: np.ndarray) -> _Gaussian:
            source = class_moments if class_moments[0, 0] else overall
            mean, covariance = _mean_and_covariance(source)
            weight = max(shrinkage, N_FEATURES / (N_FEATURES + source[0, 0]))
            factor = np.linalg.cholesky((1 - weight) * covariance + weight * target)
            log_weight = np.log(class_moments[0, 0] + 1) - np.log(np.diag(factor)).sum()
            return _Gaussian(mean, np.linalg.inv(factor), log_weight)

        return cls(*map(fit_gaussian, moments))

    def score(self, df: DataFrame) -> DataFrame:
        """Set ``score`` to the probability of label 1, computed per row from ``features``.

        All rows and other columns are preserved. A model fitted without labels always scores 0.5.
        """
        bad, good = self.bad, self.good

        @arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for features in batches:
                points = features.flatten().to_numpy().reshape(-1, N_FEATURES)
                yield pa.array(
                    sigmoid(good.log_density(points) - bad.log_density(points))
                )

        return df.withColumn("score", predict_proba("features"))


def _compute_class_moments(labelled: DataFrame) -> np.ndarray:
    terms = ["1D", *(f"features[{i}]" for i in range(N_FEATURES))]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = expr(
        f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in pairs)})"
    )
    moments = np.zeros((2, len(terms), len(terms)))
    rows, columns = np.transpose(pairs)
    for label, totals in labelled.groupBy("label").agg(sums).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = totals
    return moments
