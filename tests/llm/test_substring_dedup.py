import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from colophon.llm import paragraphs, queries
from colophon.llm.batches import rebatch_by_key
from colophon.llm.components import spanning_links
from colophon.llm.paragraphs import SimilarityConfig, jaccard_matrix
from colophon.llm.substring_dedup import dedup_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    write_data_folder,
    make_document_table,
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset


def assert_matches_brute_force(actual: list, rows: list[tuple]) -> None:
    expected = []
    for (doc_id, text), spans in zip(
        rows, brute_force.find_repeated_spans(rows, 50), strict=True
    ):
        remainder = text
        for start, end in reversed(spans):
            remainder = remainder[:start] + remainder[end:]
        expected.append((doc_id, remainder, spans))
    assert to_multiset(
        (r.doc_id, r.text, [span[:2] for span in r.removed]) for r in actual
    ) == to_multiset(expected)


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def test_removes_near_duplicate_paragraphs_and_repeated_passages(spark, tmp_path):
    paragraph = generate_text(80, 1)
    passage = generate_text(50, 2)
    short = generate_text(49, 3)
    rows = [
        (1, f"{paragraph}\n{generate_text(90, 4)} {passage} x {short}"),
        (2, f"é😀\n{replace_words(paragraph, 40)}\nend"),
        (3, f"before {passage.replace(' ', chr(10), 9)} after {generate_text(90, 5)}"),
        (4, f"y {short}"),
    ]
    result_df = queries.substring_dedup(
        spark, write_data_folder(tmp_path, documents=make_document_table(rows))
    )
    assert to_multiset(
        result_df.select("doc_id", "text", "removed.start", "removed.source")
    ) == to_multiset(
        [
            (*rows[0], [], []),
            (2, "é😀\n\nend", [3], [1]),
            (3, f"before  after {generate_text(90, 5)}", [7], [1]),
            (*rows[3], [], []),
        ]
    )


def test_matches_brute_force_on_many_near_duplicates(spark, any_crowd):
    rng = random.Random(0)
    originals = [generate_text(n_words, n_words) for n_words in (50, 60, 90, 140)]

    def generate_paragraph() -> str:
        near_duplicate = replace_words(
            rng.choice(originals), *rng.sample(range(90), rng.randint(0, 3))
        )
        unique_text = generate_text(rng.randint(1, 70), rng.getrandbits(30))
        return rng.choice(
            [
                near_duplicate,
                near_duplicate,
                unique_text,
                f"{unique_text} {near_duplicate}",
            ]
        )

    rows = [
        (doc_id, "\n".join(generate_paragraph() for _ in range(3)))
        for doc_id in range(50)
    ]
    assert_matches_brute_force(dedup_substrings(documents(spark, rows)).collect(), rows)


def test_tile_size_is_bounded_for_long_near_duplicates(spark, monkeypatch):
    max_tile_sizes = []

    def spanning_links_spy(tiles, label):
        max_tile_sizes.append(
            tiles.groupBy("tile").count().agg(F.max("count")).first()[0]
        )
        return spanning_links(tiles, label)

    original = generate_text(2000, 1)
    monkeypatch.setattr(paragraphs, "spanning_links", spanning_links_spy)
    monkeypatch.setattr(
        paragraphs, "CHARS_PER_PLACE", 4 * len(original) // paragraphs.TILE_SIDE
    )
    rows = [(doc_id, replace_words(original, 9 * doc_id)) for doc_id in range(200)]
    remaining_df = dedup_substrings(documents(spark, rows)).filter("text <> ''")
    assert to_multiset(remaining_df.select("doc_id", "text")) == to_multiset(rows[:1])
    assert max(max_tile_sizes) <= 20


def test_rebatch_by_key_merges_tiles_split_across_batches():
    tiles_per_batch = [[1, 2], [2], [], [2, 2], [2, 3, 4], [4], [4]]
    batches = (
        pa.record_batch({"tile": pa.array(tiles, pa.int64())})
        for tiles in tiles_per_batch
    )
    actual = [batch["tile"].to_pylist() for batch in rebatch_by_key(batches, "tile")]
    assert actual == [[1], [2, 2, 2, 2, 2, 3], [4, 4, 4]]


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (9, replace_words(dict(make_edge_case_rows())[8], *range(0, 40_000, 49))),
    ]
    actual = dedup_substrings(
        add_conflicting_columns(documents(spark, rows), "removed", "start")
    ).collect()
    assert_matches_brute_force(actual, rows)
    assert are_conflicting_columns_preserved(actual)
    assert [row.text for row in actual if row.doc_id == 9] == [""]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "few words")]])
def test_tables_without_a_paragraph_are_unchanged(spark, rows):
    assert to_multiset(
        dedup_substrings(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(rows)


def test_lsh_banding_meets_target_recall():
    n_bands, band_size = SimilarityConfig().banding()
    assert (
        (1 - 0.8**band_size) ** n_bands <= 0.001 < (1 - 0.8**band_size) ** (n_bands - 1)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(max_hashes=2).banding()


def test_jaccard_is_exact_across_column_chunks():
    rng = np.random.default_rng(0)
    arrays = [rng.integers(0, 6000, size) for size in (1, 50, 9000, 9000)]
    matrix = jaccard_matrix(arrays)
    for i, j in zip(*np.triu_indices(len(arrays), 1), strict=True):
        a, b = set(arrays[i]), set(arrays[j])
        assert matrix[i, j] == len(a & b) / len(a | b)
