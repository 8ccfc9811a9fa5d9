"""Find exact duplicate passages across documents, regardless of paragraph boundaries.

Shuffling a hash for every word would cost more than shuffling the corpus itself, so each word
n-gram is represented by an *anchor*, the minimum hash of its shorter n-grams (winnowing: Schleimer,
Wilkerson and Aiken, 2003). Equal n-grams have equal anchors, and consecutive n-grams usually share
one, forming a *stretch*. A stretch that also occurs in an earlier document is matched as a whole.
Individual n-grams are compared only where different stretches share an anchor, which misses none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from colophon.llm.batches import TokenizedTexts, slice_batches
from colophon.llm.groups import (
    DOCUMENT_KEY,
    filter_non_uniform_groups,
    look_up,
    store,
    with_group_aggregates,
)

_SPAN_SCHEMA = "precedence long, text_hash long, start long, end long, digest long"


def find_repeated_ngrams(texts: DataFrame, n_words: int) -> DataFrame:
    """Return possibly overlapping spans (precedence, text_hash, start, end, source) of keyed texts.

    The spans cover exactly the n-grams of ``n_words`` words that also occur in an earlier
    document, ``source``.
    """

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_anchors(batch, n_words) for batch in slice_batches(batches))

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_runs(batch, n_words) for batch in slice_batches(batches))

    stretches = texts.mapInArrow(
        emit_anchors, f"{_SPAN_SCHEMA}, anchor long, first long, n_runs long"
    )
    shared_anchors = filter_non_uniform_groups(
        store(stretches, "stretches"), "anchor", "precedence"
    )
    shared_anchors = store(shared_anchors.select(*stretches.columns), "shared-anchors")
    with_source = with_group_aggregates(
        shared_anchors, "digest", lit(True), source=F.min("precedence")
    )
    with_source = store(with_source, "sourced-stretches")
    is_duplicate = col("precedence") > col("source")
    candidates = look_up(
        filter_non_uniform_groups(
            with_source.filter(~is_duplicate).drop("group_size"), "anchor", "precedence"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("first", "n_runs")).alias("stretches"))
    )
    ngrams = store(
        candidates.join_onto_wide(texts, DOCUMENT_KEY).mapInArrow(
            emit_ngrams, _SPAN_SCHEMA
        ),
        "runs",
    )
    ngrams = with_group_aggregates(ngrams, "digest", source=F.min("precedence"))
    span_cols = [*DOCUMENT_KEY, "start", "end", "source"]
    return (
        with_source.select(*span_cols)
        .union(ngrams.select(*span_cols))
        .filter(is_duplicate)
    )


def _extract_anchors(batch: pa.RecordBatch, n_words: int) -> pa.RecordBatch:
    """Return one row per stretch: ``n_runs`` n-grams with one anchor, from word index ``first``."""
    words = TokenizedTexts(batch["text"])
    anchor_words = max(1, n_words // 3)
    ngram_starts, hashes = words.runs(anchor_words)
    anchors = _sliding_minima(hashes, n_words - anchor_words + 1)
    in_bounds = ngram_starts + n_words <= words.bounds[words.owner[ngram_starts] + 1]
    ngram_starts = ngram_starts[in_bounds]
    anchors = anchors[in_bounds]
    doc_idx = words.owner[ngram_starts]
    is_start = np.ones(len(anchors), bool)
    is_start[1:] = (anchors[1:] != anchors[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = ngram_starts[is_start]
    ngram_counts = np.diff(np.flatnonzero(is_start), append=len(anchors))
    return pa.record_batch(
        {
            **_build_span_columns(
                batch, words, starts, starts + ngram_counts + n_words - 1
            ),
            "anchor": anchors[is_start].view(np.int64),
            "first": starts - words.bounds[doc_idx[is_start]],
            "n_runs": ngram_counts,
        }
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum over the window of ``width`` values starting at each position."""
    minima, covered = values.copy(), 1
    while step := min(covered, width - covered):
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def _runs(batch: pa.RecordBatch, n_words: int) -> pa.RecordBatch:
    """Expand each text's ``stretches`` to one row per n-gram, with its hash and code point span."""
    words = TokenizedTexts(batch["text"])
    starts, ngram_counts = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    starts = (
        starts + words.bounds[pc.list_parent_indices(batch["stretches"]).to_numpy()]
    )
    coverage_deltas = np.zeros(len(words.owner) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + ngram_counts] -= 1
    ngram_starts = np.flatnonzero(np.cumsum(coverage_deltas))
    return pa.record_batch(
        _build_span_columns(batch, words, ngram_starts, ngram_starts + n_words)
    )


def _build_span_columns(
    batch: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Return the document key, code point offsets and hash of each word range ``[start, stop)``."""
    return {
        **{name: batch[name].take(words.owner[starts]) for name in DOCUMENT_KEY},
        "start": words.start[starts],
        "end": words.end[stops - 1],
        "digest": words.run_hasher(starts, stops).view(np.int64),
    }
