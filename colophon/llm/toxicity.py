"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

1. Estimate the toxic-versus-clean log-odds of each word and stem under a Dirichlet prior. A token
   is scored by its longest feature with enough support in the training data. Unless that feature
   is clearly toxic, the token gets the slightly negative log-odds of "not toxic".
2. Find every maximal-scoring segment of a text with a linear scan.
3. Give each segment a p-value. In clean text, the top segment score follows an extreme value
   distribution (Karlin and Altschul, 1990) that depends on text length, so long documents are not
   penalised for their length.
4. Sum the evidence from significant passages and map it to a probability with a logistic curve.

Steps 3 and 4 are fitted on out-of-fold scores of the training texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from colophon.llm.batches import TokenizedTexts, mixed, slice_batches, slice_texts
from colophon.llm.expressions import let, with_struct_fields
from colophon.llm.groups import bounded_sample, store
from colophon.llm.labels import sigmoid, majority_labels
from colophon.llm.segments import maximal_segments

MAX_TRAINING_ROWS = 20_000
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Feature hashing into this many slots bounds the lexicon size without dropping any word.
N_SLOTS = 2**24
# Dirichlet prior: the pseudocount per feature, split between the classes in proportion to size.
PRIOR_COUNT = 1.0
# A feature is toxic if its log-odds minus one standard error reach this threshold.
MIN_LOG_ODDS = math.log(10)
# A feature found in at least this many clean texts is kept in the lexicon even if it is not toxic.
MIN_CLEAN_TEXTS = 3
SIGNIFICANCE = 0.05

_N_FOLDS = 4
# A weak prior on the base, step and slope of the logistic curve, for tiny or single-class samples.
_PRIOR_CURVE = (-3.0, 0.0, 1.5)
_PRIOR_PRECISION = 0.05
_SCAN_TYPE = "struct<n_tokens: long, segments: array<struct<start: long, end: long, nats: double>>>"


@dataclass(frozen=True)
class Lexicon:
    """Sorted hash ``slots`` of known features, their ``log_odds``, and a default for the rest."""

    slots: np.ndarray
    log_odds: np.ndarray
    otherwise: float

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token count and its maximal segments as (start, end, nats)."""
        words = TokenizedTexts(texts, _normalize_character)
        scores = self._token_scores(words)
        segments_by_text = []
        for start, stop in pairwise(words.bounds.tolist()):
            text_scores = scores[start:stop]
            prefix_sums = np.cumsum(text_scores)
            hits = np.flatnonzero(text_scores > 0)
            candidates = zip(
                hits + start,
                prefix_sums[hits] - text_scores[hits],
                prefix_sums[hits],
                strict=True,
            )
            segments_by_text.append(
                [
                    (
                        words.start[segment.first],
                        words.end[segment.last],
                        segment.after - segment.before,
                    )
                    for segment in maximal_segments(candidates)
                ]
            )
        segment_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "nats": pa.float64()}
        )
        columns = [
            np.diff(words.bounds),
            pa.array(segments_by_text, pa.list_(segment_type)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "segments"])

    def _token_scores(self, words: TokenizedTexts) -> np.ndarray:
        scores = np.full(len(words.owner), self.otherwise)
        toxic_slots = self.slots[self.log_odds > 0]
        for tokens, slots in _extract_features(words):
            # Only a toxic feature, or a longer one that overrides it, can change a score.
            affects_score = (scores[tokens] > 0) | np.isin(
                slots, toxic_slots, kind="table"
            )
            tokens = tokens[affects_score]
            slots = slots[affects_score]
            indices = np.searchsorted(self.slots, slots, side="right") - 1
            in_lexicon = self.slots[indices] == slots
            scores[tokens[in_lexicon]] = self.log_odds[indices[in_lexicon]]
        return scores


def _normalize_character(character: str) -> str:
    return character.lower() if character.isalnum() else ""


def _extract_features(words: TokenizedTexts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (token indices, slots) for stems of increasing length, then for whole words.

    Stems cover inflections not seen in training.
    """
    levels = [
        *map(words.stems, STEM_LENGTHS),
        (np.arange(len(words.owner)), mixed(words.hashes())),
    ]
    return [
        (tokens, (hashes & (N_SLOTS - 1)).astype(np.int32)) for tokens, hashes in levels
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model for clean text: ``rate`` segments per token, score tail exp(-decay * excess)."""

    rate: float
    decay: float

    def passages(self, scan: Column) -> Column:
        """Return significant segments with ``surprise``: -ln P(clean text scores this or more)."""

        def add_surprisal(segment: Column) -> Column:
            excess = segment["nats"] - MIN_LOG_ODDS
            log_expected = log(scan["n_tokens"] * self.rate) - self.decay * excess
            gumbel_tail = -log(-expm1(-exp(log_expected)))
            return segment.withField("surprise", coalesce(gumbel_tail, -log_expected))

        scored_segments = transform(scan["segments"], add_surprisal)
        return F.filter(
            scored_segments, lambda segment: exp(-segment["surprise"]) <= SIGNIFICANCE
        )


def _aggregate_surprisal(passages: Column) -> Column:
    return log1p(aggregate(passages["surprise"], lit(0.0), lambda total, x: total + x))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with log-odds ``base``, plus ``step + slope * evidence`` given passages.

    The step term allows a steep curve between weak and strong passages, even if some toxic
    training texts have no significant passage.
    """

    lexicon: Lexicon
    law: ExtremeValueDistribution
    base: float
    step: float
    slope: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
    ) -> "ToxicityModel":
        """Train on the full texts of at most ``max_rows`` ids from ``labels.majority_labels``.

        Duplicate texts count once. Without examples of both classes the lexicon is empty, and
        every text gets the same score.
        """
        sampled_labels_df = broadcast(
            bounded_sample(majority_labels(labels), "doc_id", max_rows)
        )
        train_df = store(
            documents.select("doc_id", "text")
            .join(sampled_labels_df, "doc_id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumn("fold", pmod(xxhash64("text"), lit(_N_FOLDS))),
            "toxicity-sample",
        )
        *fold_lexicons, lexicon = _fit_lexicons(train_df)
        scans_df = store(_scan_out_of_fold(train_df, fold_lexicons), "toxicity-scans")
        distribution = _fit_extreme_value_distribution(
            scans_df.filter(col("label") == 0)
        )
        evidence = F.round(
            _aggregate_surprisal(distribution.passages(col("scan"))), 2
        ).alias("evidence")
        counts = (
            scans_df.select(evidence, "label")
            .groupBy("evidence", "label")
            .count()
            .collect()
        )
        return cls(
            lexicon,
            distribution,
            *_fit_calibration_curve(np.array(counts, float).reshape(-1, 3)),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and the significant ``passages``.

        A passage is (start, end, nats, surprise), with code point offsets and ``end`` exclusive.
        Tokens are case-insensitive alphanumeric sequences. Each row is scored independently on its
        full text; null and empty texts have no passages and get the baseline score. Existing
        ``score`` and ``passages`` columns are replaced, and all others are preserved.
        """
        lexicon = self.lexicon

        @arrow_udf(_SCAN_TYPE)
        def scan_texts(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(lexicon.scan, slice_texts(text_batches))

        def build_prediction(passages: Column) -> Column:
            gain = when(
                size(passages) > 0,
                self.step + self.slope * _aggregate_surprisal(passages),
            )
            score = 1 / (1 + exp(-self.base - greatest(gain, lit(0.0))))
            return struct(score.alias("score"), passages.alias("passages"))

        return with_struct_fields(
            documents, let(let(scan_texts("text"), self.law.passages), build_prediction)
        )


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies as (slot, cell, n), where cell = 2 * fold + label."""
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], _normalize_character)
        tokens, slots = map(np.concatenate, zip(*_extract_features(words), strict=True))
        text_slot_keys, _ = np.unique(
            words.owner[tokens] * N_SLOTS + slots, return_counts=True
        )
        text_indices, slots = np.divmod(text_slot_keys, N_SLOTS)
        cells = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        keys, counts = np.unique(
            cells[text_indices] * N_SLOTS + slots, return_counts=True
        )
        yield pa.record_batch(
            {"slot": keys % N_SLOTS, "cell": keys // N_SLOTS, "n": counts}
        )


def _fit_lexicons(train_df: DataFrame) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by one on all folds."""
    cells = range(2 * _N_FOLDS)
    partial_counts_df = train_df.mapInArrow(
        _feature_counts, "slot long, cell long, n long"
    )
    cell_sums = [
        F.sum(when(col("cell") == cell, col("n")).otherwise(0)) for cell in cells
    ]
    counts_df = store(
        partial_counts_df.groupBy("slot").agg(array(*cell_sums).alias("n")),
        "feature-counts",
    )
    totals = [
        n or 0
        for n in counts_df.agg(*(F.sum(col("n")[cell]) for cell in cells)).first()
    ]

    def sum_by_class(cell_counts, holdout: int) -> list:
        folds = [fold for fold in range(_N_FOLDS) if fold != holdout]
        return [
            sum(cell_counts[2 * fold + label] for fold in folds) for label in (0, 1)
        ]

    def compute_odds(cell_counts, holdout: int) -> tuple:
        """Return (odds, is_toxic) per feature, from a Column or a NumPy array of counts."""
        n_clean, n_toxic = sum_by_class(totals, holdout)
        clean, toxic = sum_by_class(cell_counts, holdout)
        if not n_clean or not n_toxic:
            return toxic, toxic < 0
        clean = clean + PRIOR_COUNT * n_clean / (n_clean + n_toxic)
        toxic = toxic + PRIOR_COUNT * n_toxic / (n_clean + n_toxic)
        ratio = (toxic / n_toxic) / (clean / n_clean)
        std_error = (1 / toxic + 1 / clean) ** 0.5
        return ratio, ratio >= math.e ** (MIN_LOG_ODDS + std_error)

    holdouts = range(_N_FOLDS + 1)
    toxic_flags = array(*(compute_odds(col("n"), holdout)[1] for holdout in holdouts))
    has_clean_support = sum_by_class(col("n"), _N_FOLDS)[0] >= MIN_CLEAN_TEXTS
    features = (
        counts_df.filter(array_max(toxic_flags) | has_clean_support)
        .toArrow()
        .sort_by("slot")
    )
    slots = features["slot"].to_numpy().astype(np.int32)
    counts = (
        features["n"].combine_chunks().flatten().to_numpy().reshape(-1, len(cells)).T
    )

    def build_lexicon(holdout: int) -> Lexicon:
        ratios, is_toxic = compute_odds(counts, holdout)
        class_sizes = np.array(sum_by_class(totals, holdout)) + PRIOR_COUNT
        clean, toxic = (
            1
            - np.array(sum_by_class(counts[:, is_toxic].sum(axis=1), holdout))
            / class_sizes
        )
        log_odds = np.log(np.where(is_toxic, ratios, toxic / clean)).astype(np.float32)
        in_lexicon = is_toxic | (sum_by_class(counts, holdout)[0] >= MIN_CLEAN_TEXTS)
        return Lexicon(
            slots[in_lexicon], log_odds[in_lexicon], float(np.log(toxic / clean))
        )

    return [build_lexicon(holdout) for holdout in holdouts]


def _scan_out_of_fold(train_df: DataFrame, fold_lexicons: list[Lexicon]) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for fold, lexicon in enumerate(fold_lexicons):
                rows = batch.filter(batch["fold"].to_numpy() == fold)
                yield pa.record_batch(
                    {"label": rows["label"], "scan": lexicon.scan(rows["text"])}
                )

    return train_df.mapInArrow(scan_batches, f"label int, scan {_SCAN_TYPE}")


def _fit_extreme_value_distribution(clean_df: DataFrame) -> ExtremeValueDistribution:
    """Fit with the peaks-over-threshold method. The prior decay of 1 matches true log-odds."""
    segments = col("scan.segments")
    excess = aggregate(
        segments["nats"], lit(0.0), lambda total, x: total + x - MIN_LOG_ODDS
    )
    sums = clean_df.agg(
        F.sum("scan.n_tokens"), F.sum(size(segments)), F.sum(excess)
    ).first()
    n_tokens, n_segments, total_excess = ((value or 0) + 1 for value in sums)
    return ExtremeValueDistribution(n_segments / n_tokens, n_segments / total_excess)


def _fit_calibration_curve(counts: np.ndarray) -> list[float]:
    """Fit a logistic regression on rows of (evidence, label, count).

    Updates use Böhning's bound on the Hessian, so every iteration improves the fit.
    """
    evidence, labels, weights = counts.T
    design = np.column_stack([np.ones(len(evidence)), evidence > 0, evidence])
    prior = coefs = np.array(_PRIOR_CURVE)
    inverse = np.linalg.inv(
        (design.T * weights) @ design / 4 + _PRIOR_PRECISION * np.eye(3)
    )
    while True:
        residuals = weights * (labels - sigmoid(design @ coefs))
        step = inverse @ (design.T @ residuals - _PRIOR_PRECISION * (coefs - prior))
        coefs = coefs + step
        if np.abs(step).max() < 1e-5:
            return coefs.tolist()
