"""Cache token ids per distinct word and use them to encode whole texts."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colophon.llm.batches import RangeHasher

# Enough for about 750,000 words and their token ids.
MAX_CACHE_BYTES = 32 * 1024 * 1024
# Characters worth splitting before, if the tokenizer allows it.
WHITESPACE = " \n"
PUNCTUATION = string.punctuation
ID_LIST_TYPE = pa.large_list(pa.int32())

_N_SLOTS = 2**22

Encoder = Callable[[pa.LargeStringArray], pa.LargeListArray]


class WordCache:
    """Speeds up a tokenizer by splitting texts at boundaries no token spans and caching the parts.

    ``encoder`` maps an array of strings to token ids of type ``ID_LIST_TYPE``. A text is split where
    an ASCII character in ``whitespace`` follows a word, or one in ``punctuation`` follows a letter.
    If both are empty, texts are not split, which is safe for any tokenizer. The cache is cleared
    whenever it is full.

    Most distinct words in a corpus are rare, and creating a Python object for each would cost more
    than tokenising it, so words and ids stay in Arrow arrays throughout.
    """

    def __init__(self, encoder: Encoder, whitespace: str = "", punctuation: str = ""):
        self._encode = encoder
        self._blanks, self._marks = (
            build_byte_mask(chars) for chars in (whitespace, punctuation)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets. Null texts have no ids."""
        data, text_offsets = flatten_bytes(texts.fill_null("").cast(pa.large_binary()))
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        id_bytes, word_offsets = flatten_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.int32),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _cuts(self, utf8: np.ndarray) -> np.ndarray:
        """Return a boolean mask of split positions.

        Only printable ASCII and U+00C0 to U+07FF can end a word; skipping a split is safe.
        """
        previous, following = utf8[:-1], utf8[1:]
        in_word = (previous > 0x20) & (previous < 0x7F)
        in_word[1:] |= (utf8[:-2] >= 0xC3) & (utf8[:-2] <= 0xDF)
        lowercase = previous | 0x20
        is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
        is_boundary = np.zeros(len(utf8) + 1, bool)
        is_boundary[1:-1] = in_word & self._blanks.take(following)
        is_boundary[1:-1] |= is_letter & self._marks.take(following)
        return is_boundary

    def _forget(self) -> None:
        """Reset the cache to a single empty-string entry that every slot points to."""
        self._words = pa.array([""], pa.large_string())
        self._packed = pa.array([b""], pa.large_binary())
        self._places = np.zeros(_N_SLOTS, np.int32)

    def _packed_ids(self, distinct_words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Look up packed ids by word hash. On a miss, encode the word and overwrite its slot."""
        if self._words.nbytes + self._packed.nbytes > MAX_CACHE_BYTES:
            self._forget()
        utf8, offsets = flatten_bytes(distinct_words)
        slots = RangeHasher(utf8)(offsets[:-1], offsets[1:]) % len(self._places)
        indices = self._places[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(indices), distinct_words)
        ).to_numpy()
        if len(misses):
            new_words = distinct_words.take(misses)
            self._packed = _concat_arrays(
                self._packed, _packed(self._encode(new_words))
            )
            indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = _concat_arrays(self._words, new_words)
            self._places[slots[misses]] = indices[misses]
        return self._packed.take(indices)


def _concat_arrays(values: pa.Array, new_values: pa.Array) -> pa.Array:
    """Concatenate in the system memory pool, as Arrow's default pool would retain freed memory."""
    return pa.concat_arrays([values, new_values], pa.system_memory_pool())


def _packed(id_lists: pa.LargeListArray) -> pa.LargeBinaryArray:
    """Pack each list of ids into a binary value, which Arrow gathers faster than a list."""
    offsets = id_lists.offsets.to_numpy()
    ids = id_lists.flatten().to_numpy()
    buffers = [None, pa.py_buffer(4 * (offsets - offsets[0])), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers)


def flatten_bytes(
    values: pa.LargeBinaryArray | pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and each value's offsets."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode("ascii")))
