import cProfile
import json
import pstats
import random
import string
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from colophon.llm import queries, word_cache
from colophon.llm.bin_slack import solve_subset_sum, plan_windows
from colophon.llm.packing import assemble_sequences, pack_documents
from colophon.llm.token_ids import build_cached_tokenizer
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)


def tokenize_texts(path: str, texts) -> list[list[int]]:
    non_null_texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(
        non_null_texts, add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def tokenize_texts_with_cache(cache, texts) -> list[list[int]]:
    ids, offsets = cache.encode(pa.array(texts, pa.string()))
    return [[*token_ids.tolist(), 0] for token_ids in np.split(ids, offsets[1:-1])]


def generate_rare_words(n_words: int, seed: int) -> str:
    """Generate synthetic words from random letters and punctuation so that few repeat."""
    rng = random.Random(seed)
    return "".join(
        rng.choice("   \n")
        + "".join(rng.choices(string.ascii_lowercase + "Zéßÿж", k=rng.randint(1, 12)))
        + rng.choice(["", "", "", ",", "?!", "'"])
        for _ in range(n_words)
    )


def get_validated_sequence_lengths(pieces) -> list[int]:
    """Assert that no sequence has gaps or overlaps, and return the sorted sequence lengths."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    return sorted(end_offsets.values())


def assert_every_token_is_placed_once(pieces, rows, path: str) -> None:
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    doc_ids, texts = zip(*rows, strict=True)
    tokenized = zip(doc_ids, tokenize_texts(path, texts), strict=True)
    expected = (
        (doc_id, len(tokens), *indexed_token)
        for doc_id, tokens in tokenized
        for indexed_token in enumerate(tokens)
    )
    assert actual == Counter(expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=12), st.integers(0, 30))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    sums = {0}
    for length in lengths:
        sums |= {total + length for total in sums if total + length <= capacity}
    subset = solve_subset_sum([lengths.count(n) for n in range(31)], capacity)
    assert sum(subset.elements()) == max(sums) and subset <= Counter(lengths)


def test_plan_for_trillions_of_pieces_has_bounded_size_and_padding():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**9) for length in range(1, 1024)} | {
        600: 10**12
    }
    plan = plan_windows(histogram, 1024, 8)
    n_tokens = sum(length * n for length, n in histogram.items())
    assert sum(entry.n_pieces * entry.n_tokens for entry in plan) == n_tokens
    assert (
        max(entry.first_window + entry.n_pieces for entry in plan)
        <= n_tokens / 1016 + 1
    )
    assert len(plan) < 50_000


def test_packs_all_sample_tokens_with_bounded_padding(
    spark, sample_dir, tokenizer_path
):
    texts = load_sample_texts(sample_dir)
    tokens_by_doc = dict(
        zip(texts, tokenize_texts(tokenizer_path, texts.values()), strict=True)
    )
    pieces = queries.packing(spark, sample_dir).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = get_validated_sequence_lengths(pieces)
    assert lengths[1] >= 1016 and lengths[-1] == 1024


def test_handles_edge_case_rows_whitespace_and_many_duplicates(
    spark, tokenizer_path, any_crowd
):
    rng = random.Random(0)
    fragments = [
        "a",
        "é",
        "中",
        "'s",
        "1",
        ".",
        " ",
        "  ",
        "\n",
        " ",
        " ",
        "<|endoftext|>",
    ]
    rows = make_edge_case_rows() + [(20, generate_text(9, 0))] * 60
    rows += [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(100)]
    df = add_conflicting_columns(documents(spark, rows), "length", "ids")
    pieces = pack_documents(df, tokenizer_path, capacity=32, max_slack=0).collect()
    assert_every_token_is_placed_once(pieces, rows, tokenizer_path)
    assert set(get_validated_sequence_lengths(pieces)[1:]) == {32}


def test_word_cache_preserves_token_ids(tokenizer_path):
    rng = random.Random(1)
    fragments = [
        *"aZé×中ª😀1.,!%|'\x00 \n\r\t\xa0\x85\xad\x1c\u2003\u0301",
        "'s",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(5000)]
    ids, offsets = build_cached_tokenizer(
        Path(tokenizer_path).read_text("utf-8")
    ).encode(pa.array(texts))
    actual = [[*token_ids.tolist(), 0] for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == tokenize_texts(tokenizer_path, texts)


def test_cache_misses_avoid_per_word_python_calls(tokenizer_path):
    texts = [generate_rare_words(2000, seed) for seed in range(11)]
    cache = build_cached_tokenizer(Path(tokenizer_path).read_text("utf-8"))
    # Warm up with one batch to keep lazy imports out of the profile.
    tokenize_texts_with_cache(cache, [texts.pop()])
    with cProfile.Profile() as profile:
        actual = tokenize_texts_with_cache(cache, texts)
    assert actual == tokenize_texts(tokenizer_path, texts)
    assert pstats.Stats(profile).total_calls < 2000


@pytest.mark.parametrize(
    "limit", [("_N_SLOTS", 1), ("_N_SLOTS", 64), ("MAX_CACHE_BYTES", 9000)]
)
def test_undersized_cache_preserves_token_ids(tokenizer_path, monkeypatch, limit):
    monkeypatch.setattr(word_cache, *limit)
    batches = [
        [generate_rare_words(100, seed % 3), None, generate_rare_words(100, seed)]
        for seed in range(8)
    ]
    batches += [[None, ""], ["12 34"], ["plain"], ["plain"], ["ab" * 5000]]
    cache = build_cached_tokenizer(Path(tokenizer_path).read_text("utf-8"))
    actual = [
        ids for texts in batches for ids in tokenize_texts_with_cache(cache, texts)
    ]
    assert actual == tokenize_texts(
        tokenizer_path, [text for texts in batches for text in texts]
    )


@pytest.mark.parametrize(
    ("tokens", "merges", "options"),
    [
        (["Ċa", "©,"], [["Ċ", "a"], ["©", ","]], {}),
        (["aÿ"], [["a", "ÿ"]], {}),
        (["Ġab"], [], {"ignore_merges": True}),
        (["a</w>"], [], {"end_of_word_suffix": "</w>"}),
        (["##a"], [], {"continuing_subword_prefix": "##"}),
    ],
)
def test_preserves_word_boundaries_across_bpe_configs(
    tokenizer_path, tmp_path, tokens, merges, options
):
    config = json.loads(Path(tokenizer_path).read_text("utf-8"))
    alphabet = [token for token in config["model"]["vocab"] if len(token) == 1]
    vocabulary = {token: i for i, token in enumerate(alphabet + tokens)}
    config["model"] |= {"vocab": vocabulary, "merges": merges, **options}
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config))
    texts = ["a ab\na é, ba aÿ", generate_rare_words(500, 0)]
    actual = tokenize_texts_with_cache(build_cached_tokenizer(path.read_text()), texts)
    assert actual == tokenize_texts(str(path), texts)


def test_full_slack_keeps_documents_unsplit_with_word_bpe_tokenizer(spark):
    path = queries.resolve_tokenizer_path("word_bpe_49k.json")
    rows = [(n, generate_text(n % 20, n)) for n in range(60)]
    packed_df = pack_documents(documents(spark, rows), path, capacity=64, max_slack=64)
    pieces = packed_df.collect()
    assert_every_token_is_placed_once(pieces, rows, path)
    assert (
        len(pieces) == len(rows) and max(get_validated_sequence_lengths(pieces)) == 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 7).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets and sequence.ids[
            4 * piece.offset :
        ].startswith(piece.ids)
        assert sequence.ids[4 * sequence.n_tokens :] == b"\7\0\0\0" * (
            64 - sequence.n_tokens
        )


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert to_multiset(
        pack_documents(documents(spark, []), tokenizer_path)
    ) == to_multiset([])
