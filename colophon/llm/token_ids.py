"""Fast encoding of large corpora that yields the same token ids as a ``tokenizers`` definition."""

import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from colophon.llm.word_cache import (
    WHITESPACE,
    ID_LIST_TYPE,
    PUNCTUATION,
    WordCache,
    build_byte_mask,
    flatten_bytes,
)

# A byte-level vocabulary maps bytes that are unprintable in Latin-1 to code points from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 256 + np.arange(len(_UNPRINTABLE_BYTES))
# Letter classification is stable across Unicode versions up to U+04FF.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_NEWLINE_OR_PUNCTUATION_MASK = build_byte_mask("\n" + PUNCTUATION)
# This byte never occurs in valid UTF-8, and a byte-level vocabulary maps it to itself.
_SEPARATOR = "\xff"
# Larger chunks need fewer tokenizer calls, but slow down the BPE merge queue.
_PARTS_PER_RUN = 64


def build_cached_tokenizer(tokenizer_json: str) -> WordCache:
    """Build a cached encoder from a JSON tokenizer definition. It adds no special tokens."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    reserved = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation = "".join(set(PUNCTUATION) - set(reserved))
    simple_word_pattern = (
        f"^[{WHITESPACE}]?[{_LETTERS}]+(?:{'|'.join(map(re.escape, punctuation))})*$"
    )

    def encode_texts(texts: pa.LargeStringArray) -> pa.LargeListArray:
        return _encode_texts(tokenizer, texts.to_pylist())

    def encode_words(words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode words, bypassing the pre-tokenizer for those simple enough to split directly."""
        is_simple = pc.match_substring_regex(words, simple_word_pattern).to_numpy(
            zero_copy_only=False
        )
        id_lists = [
            _apply_bpe_merges(tokenizer.model, words.filter(is_simple)),
            encode_texts(words.filter(~is_simple)),
        ]
        indices = (
            np.where(
                is_simple, is_simple.cumsum(), is_simple.sum() + (~is_simple).cumsum()
            )
            - 1
        )
        return pa.concat_arrays(id_lists).take(indices)

    if not _is_plain_byte_level(tokenizer):
        return WordCache(encode_texts)
    encoder = encode_words if _encodes_words_independently(tokenizer) else encode_texts
    return WordCache(encoder, WHITESPACE, punctuation)


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.LargeListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)


def _apply_bpe_merges(model: BPE, words: pa.LargeStringArray) -> pa.LargeListArray:
    """Apply BPE merges separately to each word's leading newline, letters and punctuation.

    These parts are passed to the model in chunks, delimited by a separator that never merges.
    """
    utf8, offsets = flatten_bytes(words)
    is_boundary = np.diff(
        _NEWLINE_OR_PUNCTUATION_MASK.take(utf8), prepend=False, append=False
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    delimited = np.insert(utf8, boundaries[1:], ord(_SEPARATOR))
    mapped_text = _BYTE_TO_UNICODE.take(delimited).tobytes().decode("utf-16-le")
    n_separators_before = np.arange(len(boundaries) - 1)
    starts = (boundaries[:-1] + n_separators_before)[::_PARTS_PER_RUN].tolist()
    chunks = [
        mapped_text[start:end] for start, end in pairwise([*starts, len(mapped_text)])
    ]
    ids = _encode_texts(Tokenizer(model), chunks).flatten().to_numpy()
    is_separator = ids == model.token_to_id(_SEPARATOR)
    id_offsets = np.append(0, np.flatnonzero(is_separator) - n_separators_before)
    return pa.LargeListArray.from_arrays(
        id_offsets[np.searchsorted(boundaries, offsets)], ids[~is_separator]
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check that a word gets the same token ids between separators as it does on its own."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return (
        isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and [token for token in vocabulary if _SEPARATOR in token] == [_SEPARATOR]
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits words, punctuation and whitespace without altering text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or token.content.isalpha() for token in added_tokens)
        and set(WHITESPACE).isdisjoint("".join(token.content for token in added_tokens))
    )
