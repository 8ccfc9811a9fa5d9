"""Find near-duplicate paragraphs by MinHash LSH and exact Jaccard similarity of word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
)

from colophon.llm.batches import TokenizedTexts, mixed, slice_batches, slice_texts
from colophon.llm.components import bucket_components, merged, spanning_links
from colophon.llm.groups import DOCUMENT_KEY, look_up, store, with_group_aggregates
from colophon.operators.skew import HotKeys

TILE_SIDE = 512
# Longer paragraphs occupy multiple slots in a tile, which bounds the amount of text per task.
CHARS_PER_PLACE = 16_384

_COLUMNS_PER_STEP = 2048
_OCCURRENCES_SCHEMA = "precedence long, text_hash long, start long, end long, id long, bands array<long>, text string"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and the required recall for pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, hashes per band) that still achieves ``recall``."""
        for band_size in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // band_size + 1):
                if 1 - (1 - self.threshold**band_size) ** n_bands >= self.recall:
                    return n_bands, band_size
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, config: SimilarityConfig
) -> DataFrame:
    """Return (precedence, text_hash, start, end, source) for paragraphs to remove from keyed texts.

    A paragraph is a line with at least ``min_words`` words. Similar paragraphs form connected
    components, and each component is kept only in its earliest document, the ``source``. Exact
    copies are deduplicated before banding.
    """
    if min_words < config.shingle_words:
        raise ValueError("A paragraph must have at least the words of one shingle.")
    banding = config.banding()

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _extract_paragraphs(batch, min_words, config.shingle_words, banding)

    occurrences = store(
        texts.mapInArrow(compute_signatures, _OCCURRENCES_SCHEMA), "paragraphs"
    )
    n_slots = ceil((col("end") - col("start")) / CHARS_PER_PLACE)
    paragraph_stats = occurrences.groupBy("id").agg(
        count("*").alias("n_copies"),
        F.min("precedence").alias("first_copy"),
        first("bands").alias("bands"),
        F.max(least(n_slots, lit(TILE_SIDE))).alias("weight"),
    )
    distinct_paragraphs = store(paragraph_stats, "distinct-paragraphs")
    components = _cluster_similar_paragraphs(
        distinct_paragraphs, occurrences.select("id", "text"), config
    )
    duplicates = store(
        distinct_paragraphs.drop("bands", "weight")
        .join(components, "id", "left")
        .filter(col("component").isNotNull() | (col("n_copies") > 1))
        .withColumn("component", coalesce("component", "id")),
        "related-paragraphs",
    )
    sources = with_group_aggregates(
        duplicates, "component", lit(True), source=F.min("first_copy")
    )
    spans = occurrences.select(*DOCUMENT_KEY, "start", "end", "id")
    hot_keys = HotKeys.counted(duplicates, "id", "n_copies")
    with_source = hot_keys.join(spans, sources.select("id", "source"), "id").drop("id")
    return with_source.filter(col("precedence") > col("source"))


def _extract_paragraphs(
    batch: pa.RecordBatch, min_words: int, shingle_words: int, banding: tuple[int, int]
) -> pa.RecordBatch:
    doc_lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    lines = doc_lines.flatten()
    doc_idx = pc.list_parent_indices(doc_lines).to_numpy()
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    starts -= starts[doc_lines.offsets.to_numpy()[doc_idx]]

    words = TokenizedTexts(lines)
    is_paragraph = np.diff(words.bounds) >= min_words
    paragraph_idx = np.flatnonzero(is_paragraph)
    shingle_starts, shingles = words.runs(shingle_words)
    line_idx = words.owner[shingle_starts]
    in_paragraph = is_paragraph[line_idx]
    bands = _band_keys(
        shingles[in_paragraph],
        np.searchsorted(line_idx[in_paragraph], paragraph_idx),
        *banding,
    )
    paragraphs = lines.take(paragraph_idx)
    digests = map(
        xxhash.xxh3_64_intdigest, paragraphs.cast(pa.large_binary()).to_pylist()
    )
    band_offsets = np.arange(len(paragraph_idx) + 1, dtype=np.int32) * bands.shape[1]
    return pa.record_batch(
        {
            **{name: batch[name].take(doc_idx[paragraph_idx]) for name in DOCUMENT_KEY},
            "start": starts[paragraph_idx],
            "end": starts[paragraph_idx] + lengths[paragraph_idx],
            "id": np.fromiter(digests, np.uint64).view(np.int64),
            "bands": pa.ListArray.from_arrays(band_offsets, bands.ravel()),
            "text": paragraphs,
        }
    )


def _band_keys(
    shingles: np.ndarray, starts: np.ndarray, n_bands: int, size: int
) -> np.ndarray:
    """Return one row of LSH band keys per set of shingle hashes, with set offsets in ``starts``."""
    hashes32 = shingles.astype(np.uint32)
    multipliers = (
        mixed(np.arange(1, n_bands * size + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    keys = np.zeros((len(starts), n_bands), np.uint64) + np.arange(
        n_bands, dtype=np.uint64
    )
    for i, multiplier in enumerate(multipliers):
        minhashes = np.minimum.reduceat(hashes32 * multiplier, starts)
        keys[:, i // size] = mixed(keys[:, i // size]) + minhashes
    return keys.view(np.int64)


def _cluster_similar_paragraphs(
    paragraphs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (id, component) for paragraphs that collide in a band and pass the Jaccard check."""
    banded = paragraphs.select(
        explode("bands").alias("bucket"), "id", "n_copies", "weight"
    )
    # Near-duplicates collide in most bands, so deduplicate buckets with identical members.
    buckets = look_up(
        banded.groupBy("bucket")
        .agg(count("*").alias("size"), bit_xor("id").alias("roster"))
        .filter(col("size") > 1)
        .groupBy("size", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    members = store(buckets.join_onto(banded, "bucket"), "candidates")
    member_texts = look_up(members.select("id").distinct()).join_onto_wide(texts, "id")
    candidates = store(member_texts.dropDuplicates(["id"]), "candidate-texts")

    def find_edges(tiles: DataFrame) -> DataFrame:
        return spanning_links(
            tiles.join(candidates, "id"), lambda batch: _label_components(batch, config)
        )

    return bucket_components(members, find_edges, TILE_SIDE)


def _label_components(batch: pa.RecordBatch, config: SimilarityConfig) -> np.ndarray:
    """Label each row in a batch of tiles with the row index of its component's root."""
    shingle_sets = []
    for texts in slice_texts([batch["text"]]):
        words = TokenizedTexts(texts)
        shingle_starts, shingles = words.runs(config.shingle_words)
        shingle_sets += np.split(
            shingles, np.searchsorted(shingle_starts, words.bounds[1:-1])
        )
    tiles = batch["tile"].to_numpy()
    tile_offsets = [
        0,
        *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(),
        len(tiles),
    ]
    roots = []
    for start, stop in pairwise(tile_offsets):
        edges = np.nonzero(
            np.triu(jaccard_matrix(shingle_sets[start:stop]) >= config.threshold, 1)
        )
        roots.append(start + merged(np.arange(stop - start), *edges))
    return np.concatenate(roots)


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of non-empty arrays, treated as sets.

    Intersections are a matrix product over just the values that occur in multiple sets, so only
    off-diagonal entries are valid.
    """
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_new = np.append(
        True, (values[1:] != values[:-1]) | (set_idx[1:] != set_idx[:-1])
    )
    values, set_idx = values[is_new], set_idx[is_new]
    sizes = np.bincount(set_idx)

    equals_previous = np.append(False, values[1:] == values[:-1])
    is_shared = equals_previous | np.append(equals_previous[1:], False)
    set_idx = set_idx[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_STEP):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_STEP]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_idx[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)
