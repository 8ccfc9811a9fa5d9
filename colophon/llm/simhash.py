"""Near-duplicate detection with SimHash, using Golay-code fuzzy keys to generate candidates.

Fingerprints are deduplicated before key generation, so exact duplicates add no further cost. The
distinct fingerprints are bucketed by their ``golay`` keys, candidate pairs are verified by Hamming
distance, and matches are grouped into connected components. No pair within the distance is missed.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, count_if, lit, struct

from colophon.llm.batches import slice_texts
from colophon.llm.components import bucket_components, merged, spanning_links
from colophon.llm.golay import MAX_DISTANCE, fuzzy_keys
from colophon.llm.groups import (
    DOCUMENT_KEY,
    keyed,
    look_up,
    store,
    with_group_aggregates,
)
from colophon.operators.skew import HotKeys

SHINGLE_WORDS = 4
SEED = 42
TILE_SIDE = 32_768

_HASHES_PER_STEP = 65_536


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    ``shingle_words`` words (or the whole text, if shorter) is joined with spaces and hashed with
    XXH64. A fingerprint bit is set if it is set in more than half of the hashes. Null texts and
    texts with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_texts(text_batches):
            encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
            yield pa.array(
                [_fingerprint(utf8, shingle_words) for utf8 in encoded], pa.int64()
            )

    return fingerprints(text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, including duplicate rows.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in a document's connected component. Null and empty texts
    have fingerprint 0 and are matched as usual. Rows with a null id are matched too; a component
    containing only such rows has a null id. Other columns are ignored.
    """
    components_df = _assign_components(keyed(documents), shingle_words, max_distance)
    return components_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``simhash_components``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, then
    arbitrarily among rows with the same id and text.
    """
    keyed_df = keyed(documents)
    components_df = _assign_components(keyed_df, shingle_words, max_distance)
    is_first = struct(*DOCUMENT_KEY, "doc_id") == col("first")
    counts_df = components_df.groupBy(*DOCUMENT_KEY).agg(
        count_if(is_first).alias("n_first")
    )
    duplicate_keys_df = store(counts_df.filter(col("n_first") != 1), "near-duplicates")
    # Only rows tied for first in their component need a shuffle to deduplicate.
    unique_df = look_up(duplicate_keys_df).join_onto_wide(
        keyed_df, DOCUMENT_KEY, "left_anti"
    )
    tie_lookup = look_up(duplicate_keys_df.filter(col("n_first") > 1))
    tied_df = tie_lookup.join_onto_wide(keyed_df, DOCUMENT_KEY, "left_semi")
    return unique_df.union(tied_df.dropDuplicates(DOCUMENT_KEY)).select("row.*")


def _assign_components(
    keyed_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, plus its component's ``first`` key and id."""
    fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
    fingerprints_df = store(
        keyed_df.select(*DOCUMENT_KEY, "row.doc_id", fingerprint), "fingerprints"
    )
    row_key = struct(*DOCUMENT_KEY, "doc_id")
    counts_df = fingerprints_df.groupBy("fingerprint").agg(
        count("*").alias("n_copies"), F.min(row_key).alias("first_copy")
    )
    distinct_df = store(counts_df, "distinct-fingerprints")
    matched_df = store(
        distinct_df.join(
            fingerprint_components(distinct_df, max_distance), "fingerprint", "left"
        )
        .filter(col("component").isNotNull() | (col("n_copies") > 1))
        .withColumn("component", coalesce("component", "fingerprint")),
        "related-fingerprints",
    )
    canonical_df = with_group_aggregates(
        matched_df, "component", lit(True), first=F.min("first_copy")
    )
    hot_keys = HotKeys.counted(matched_df, "fingerprint", "n_copies")
    joined_df = hot_keys.join(
        fingerprints_df,
        canonical_df.select("fingerprint", "first"),
        "fingerprint",
        "left",
    )
    return joined_df.withColumn("first", coalesce("first", row_key))


def fingerprint_components(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (fingerprint, component) for each (fingerprint, n_copies) row with a near match."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys guarantee a match only up to {MAX_DISTANCE} differing bits."
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = fuzzy_keys(batch["id"].to_numpy())
            yield batch.take(row_indices).append_column("bucket", pa.array(keys))

    def build_edges(tiles_df: DataFrame) -> DataFrame:
        return spanning_links(
            tiles_df, lambda batch: _label_components(batch, max_distance)
        )

    ids_df = distinct_df.select(col("fingerprint").alias("id"), "n_copies")
    bucketed_df = ids_df.mapInArrow(
        assign_buckets, "id long, n_copies long, bucket long"
    )
    members_df = bucketed_df.withColumn("weight", lit(1))
    return bucket_components(members_df, build_edges, TILE_SIDE).toDF(
        "fingerprint", "component"
    )


def _label_components(batch: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Label each row in a batch of tiles with its connected component.

    Fingerprints within the distance agree on at least one of ``max_distance + 1`` interleaved bit
    bands. Sorting by each band in turn leaves few comparisons, even for full tiles in a huge corpus.
    """
    tiles = batch["tile"].to_numpy()
    fingerprints = batch["id"].to_numpy().view(np.uint64)
    roots = np.arange(len(tiles))
    same_tile = tiles[1:] == tiles[:-1]
    candidates = np.flatnonzero(
        np.append(same_tile, False) | np.append(False, same_tile)
    )
    for band in range(max_distance + 1):
        mask = np.uint64(sum(1 << bit for bit in range(band, 64, max_distance + 1)))
        order = candidates[
            np.lexsort((fingerprints[candidates] & mask, tiles[candidates]))
        ]
        tile, bits = tiles[order], fingerprints[order]
        matches_next = np.append(
            (tile[1:] == tile[:-1]) & ((bits[1:] ^ bits[:-1]) & mask == 0), False
        )
        left, offset = np.flatnonzero(matches_next), 1
        while len(left):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            roots = merged(roots, order[matches], order[matches + offset])
            left = left[matches_next[left + offset]]
            offset = offset + 1
    return roots
