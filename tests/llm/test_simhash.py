import random
from itertools import combinations

import numpy as np
import pytest

from colophon.llm import components, golay, queries
from colophon.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    simhash_components,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import to_multiset


def are_close(a: int, b: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= 4


def test_words_have_one_or_six_nearby_codewords_and_all_4096_occur():
    codewords = golay.nearby_codewords(
        np.random.default_rng(0).integers(0, 2**23, 100_000)
    )
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    assert set(codewords[:, 0]) == set(range(4096))


def test_fingerprints_within_hamming_distance_four_share_a_key():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(5)
        for bits in combinations(range(64), n)
    ]
    rng = np.random.default_rng(0)
    for batch in np.array_split(np.array(flip_masks, np.uint64).view(np.int64), 10):
        fingerprints = rng.integers(-(2**63), 2**63, len(batch))
        keys_by_side = map(golay.fuzzy_keys, (fingerprints, fingerprints ^ batch))
        packed_keys = [row << 32 | key for row, key in keys_by_side]
        matched_rows = np.intersect1d(*packed_keys, assume_unique=True) >> 32
        assert np.bincount(matched_rows, minlength=len(batch)).all()


def test_matches_brute_force_on_sample(spark, sample_dir):
    ids, texts = zip(*sorted(load_sample_texts(sample_dir).items()), strict=True)
    fingerprints = list(map(brute_force.simhash, texts))
    roots = brute_force.find_connected_components(fingerprints, are_close)
    assert any(fingerprints[root] != fingerprints[i] for i, root in enumerate(roots))
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[root]) for i, root in enumerate(roots)
    ]
    assert to_multiset(queries.simhash_dedup(spark, sample_dir)) == to_multiset(
        expected
    )


def assert_exact_components(spark):
    """Check components against brute force on dense and sparse clusters and a long chain."""
    rng = random.Random(0)

    def flip_bits(fingerprint: int, n_bits: int, bit_width: int = 63) -> int:
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), n_bits)
        )

    chain = [-rng.getrandbits(62)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], rng.choice([4] * 9 + [5])))
    dense_cluster = [flip_bits(5**20, rng.randint(1, 6)) for _ in range(60)]
    fingerprints = sorted(
        {*chain, *dense_cluster, *(flip_bits(0, 7, bit_width=20) for _ in range(60))}
    )
    roots = brute_force.find_connected_components(fingerprints, are_close)
    expected = [
        (fingerprints[i], fingerprints[root])
        for i, root in enumerate(roots)
        if roots.count(root) > 1
    ]
    df = spark.createDataFrame(
        [(v, 1) for v in fingerprints], "fingerprint long, n_copies long"
    )
    assert to_multiset(fingerprint_components(df)) == to_multiset(expected)


def test_components_are_exact_for_clusters_and_chains(spark, any_crowd):
    assert_exact_components(spark)


def test_components_are_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 200)
    assert_exact_components(spark)


def test_handles_edge_case_rows_and_extra_columns(spark):
    df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "fingerprint", "component"
    )
    component_by_text = {None: 1, "": 1, " \n\t\r\n": 1, generate_text(70, 7): 7}
    actual = simhash_components(df).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(
        (doc_id, brute_force.simhash(text), component_by_text.get(text, doc_id))
        for doc_id, text in make_edge_case_rows()
    )
    deduplicated = drop_near_duplicates(df).collect()
    expected = {
        row
        for row in make_edge_case_rows()
        if component_by_text.get(row[1], row[0]) == row[0]
    }
    assert to_multiset((row.doc_id, row.text) for row in deduplicated) == to_multiset(
        expected
    )
    assert are_conflicting_columns_preserved(deduplicated)


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="4 differing bits"):
        fingerprint_components(documents(spark, []), 5)
