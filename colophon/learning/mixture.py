"""NumPy implementation of a mixture of unigrams (Nigam et al., 2000), for use on executors."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoothing weight of the corpus-wide word distribution in every topic.
_BACKGROUND_WEIGHT = 0.1
_SAMPLE_STEPS = 15


@dataclass(frozen=True)
class Titles:
    """A sparse batch of titles: the ``title`` index, hash ``slot`` and ``weight`` of each word."""

    n_titles: int
    title: np.ndarray
    slot: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls, slots: pa.ListArray, word_weights: np.ndarray, title_weight: float
    ) -> "Titles":
        """Build a batch, normalising ``word_weights`` to sum to ``title_weight`` per title."""
        title_idx = pc.list_parent_indices(slots).to_numpy()
        slot = slots.flatten().to_numpy()
        weight = word_weights[slot]
        weight = title_weight * weight / np.bincount(title_idx, weight)[title_idx]
        return cls(len(slots), title_idx, slot, weight)

    def credited(self, posteriors: np.ndarray) -> "Mixture":
        """Run the M-step: sum word counts per topic, weighted by each title's ``posteriors``."""
        slots, word_idx = np.unique(self.slot, return_inverse=True)
        counts = [
            np.bincount(word_idx, row[self.title] * self.weight) for row in posteriors
        ]
        return Mixture(slots, np.array(counts, float))


@dataclass(frozen=True)
class Mixture:
    """Weighted word ``counts``, with a row per topic and a column for each of the sorted slots."""

    slots: np.ndarray
    counts: np.ndarray

    def chances(self, titles: Titles) -> tuple[np.ndarray, float]:
        """Run the E-step: return the posteriors (topics x titles) and the log-likelihood ratio.

        The ratio is relative to a single unigram model without topics.
        """
        is_known = np.isin(titles.slot, self.slots, kind="table")
        known_slots, word_idx = np.unique(titles.slot[is_known], return_inverse=True)
        counts = self.counts[:, np.searchsorted(self.slots, known_slots)]
        sizes = self.counts.sum(axis=1, keepdims=True) + 1e-9
        priors = sizes / sizes.sum()
        log_lifts = np.log(
            _BACKGROUND_WEIGHT
            + (1 - _BACKGROUND_WEIGHT) * counts / counts.sum(axis=0) / priors
        )
        title_idx = titles.title[is_known]
        weight = titles.weight[is_known]
        sums = [
            np.bincount(title_idx, row[word_idx] * weight, titles.n_titles)
            for row in log_lifts
        ]
        logits = np.log(priors) + sums
        odds = np.exp(logits - logits.max(axis=0))
        return (
            odds / odds.sum(axis=0),
            (logits.max(axis=0) + np.log(odds.sum(axis=0))).sum(),
        )

    def merged_down_to(self, n_topics: int) -> "Mixture":
        """Greedily merge down to ``n_topics``, by Ward's criterion on square-root frequencies."""
        counts = self.counts.copy()
        while len(counts) > n_topics:
            sizes = counts.sum(axis=1) + 1e-9
            roots = np.sqrt(counts / sizes[:, None])
            loss = (
                (1 - roots @ roots.T)
                * np.outer(sizes, sizes)
                / np.add.outer(sizes, sizes)
            )
            np.fill_diagonal(loss, np.inf)
            target, source = np.unravel_index(loss.argmin(), loss.shape)
            counts[target] += counts[source]
            counts = np.delete(counts, source, axis=0)
        return Mixture(self.slots, counts)


def initialize_mixture(sample: Titles, n_topics: int, seed: int) -> Mixture:
    """Fit ``3 * n_topics`` randomly initialised topics, then merge them down to ``n_topics``.

    Starting with exactly ``n_topics`` often splits one research field and conflates two others.
    """
    posteriors = (
        np.random.default_rng(seed).dirichlet(np.ones(3 * n_topics), sample.n_titles).T
    )
    for _ in range(_SAMPLE_STEPS):
        posteriors, _ = sample.credited(posteriors).chances(sample)
    return sample.credited(posteriors).merged_down_to(n_topics)
