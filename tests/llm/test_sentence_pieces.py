import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from colophon.llm import queries
from colophon.llm.sentence_pieces import Segmenter, decode_pieces, encode_pieces
from tests.llm.corpora import (
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def official(model_path):
    return SentencePieceProcessor(model_file=model_path)


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=10), st.integers(0, 100))
def test_unigram_segmentation_is_optimal(text, seed):
    rng = random.Random(seed)
    ngrams = [
        "".join(letters) for n in (2, 3, 4) for letters in product("abc", repeat=n)
    ]
    scores = {piece: -rng.randint(1, 9) for piece in [*"abc", *rng.sample(ngrams, 40)]}

    def get_best_score(suffix: str) -> int:
        prefixes = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (
                scores[piece] + get_best_score(suffix[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    pieces = Segmenter(scores, by_merges=False).split(text)
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == get_best_score(
        text
    )


def test_sample_matches_reference_bpe_ids_and_round_trips(spark, sample_dir, official):
    texts = load_sample_texts(sample_dir)
    rows = queries.sentencepiece_codec(spark, sample_dir).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == official.encode(texts[row["doc_id"]])
        assert row["round_trip"] and row["n_pieces"] == len(row["ids"])


def test_handles_edge_case_rows_repeated_spaces_and_unknown_characters(
    spark, model_path, official, any_crowd
):
    rng = random.Random(0)
    fragments = [
        *"aab=-.1é中🫠\n\r\t\x00",
        " ",
        " " * 5,
        " " * 17,
        "<s>",
        "the",
        "ing",
        "ción",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    encoded_df = encode_pieces(
        add_conflicting_columns(documents(spark, rows), "ids"), model_path
    )
    actual = encoded_df.collect()
    assert are_conflicting_columns_preserved(actual) and all(
        row.round_trip for row in actual
    )
    for row in actual:
        assert row.ids == (None if row.text is None else official.encode(row.text))
    decoded_df = decode_pieces(encoded_df.select("doc_id", "ids"), model_path)
    assert to_multiset(decoded_df.select("doc_id", "text")) == to_multiset(rows)


def test_reports_failed_round_trips_and_invalid_ids(spark, model_path):
    [row] = encode_pieces(documents(spark, [(1, "a▁b")]), model_path).collect()
    assert not row.round_trip
    id_rows = [([1, 272, 2],), ([272, None, -5, 10**6],), ([258],), ([],), (None,)]
    decoded_df = decode_pieces(
        spark.createDataFrame(id_rows, "ids array<int>"), model_path
    )
    assert [row.text for row in decoded_df.collect()] == [
        "the",
        "the" + " ⁇ " * 3,
        "�",
        "",
        None,
    ]


def test_empty_input_returns_no_rows(spark, model_path):
    assert encode_pieces(documents(spark, []), model_path).collect() == []
