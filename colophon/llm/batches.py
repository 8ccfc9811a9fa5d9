"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target slice size. Limits memory, as intermediate arrays are many times larger than the text.
SLICE_BYTES = 1024 * 1024

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def _cuts(texts: pa.Array) -> Iterator[slice]:
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if start < stop)


def slice_texts(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text arrays into slices of about ``SLICE_BYTES``, keeping each text intact."""
    return (texts[row_slice] for texts in columns for row_slice in _cuts(texts))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` in the ``text`` column."""
    return (batch[row_slice] for batch in batches for row_slice in _cuts(batch["text"]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by an integer ``key`` so that no group spans batches."""
    pending = []
    for batch in filter(len, batches):
        if pending and pending[0][key][0] == batch[key][-1]:
            pending.append(batch)
            continue
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    if pending:
        yield pa.concat_batches(pending)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RangeHasher:
    """Compute the polynomial hash of any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        terms = np.full(len(values) + 1, _BASE, np.uint64).cumprod()
        terms[1:] *= values + 1
        self._sums = terms.cumsum(out=terms)
        self._shifts = np.full(len(values) + 1, _INVERSE_BASE, np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def exact_letter(character: str) -> str:
    """Default ``TokenizedTexts`` normaliser: split on ASCII whitespace, leave the rest as is."""
    return "" if character in " \t\n\v\f\r" else character


class TokenizedTexts:
    """The words of a batch of texts, stored as parallel arrays. A null text has no words.

    ``normalize`` maps a character to its normalised form, or to "" for a delimiter. Word ``i`` is
    in text ``owner[i]`` from code point ``start[i]`` up to ``end[i]``, and text ``t`` has the words
    from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, normalize: Callable[[str], str] = exact_letter):
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer("\n".join(strings).encode("utf-32-le"), np.uint32)
        char_counts = np.bincount(code_points)
        translation_table = np.zeros(len(char_counts), np.uint32)
        for code_point in np.flatnonzero(char_counts).tolist():
            if normalized := normalize(chr(code_point)):
                translation_table[code_point] = ord(normalized[0]) + 1
        char_codes = translation_table[code_points]
        word_boundaries = np.flatnonzero(
            np.diff(char_codes > 0, prepend=False, append=False)
        )
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in strings)])
        self._from = word_boundaries[::2]
        self._to = word_boundaries[1::2]
        self._hasher = RangeHasher(char_codes)
        self.bounds = np.searchsorted(self._from, text_offsets)
        self.owner = np.repeat(np.arange(len(strings)), np.diff(self.bounds))
        self.start = self._from - text_offsets[self.owner]
        self.end = self._to - text_offsets[self.owner]

    def hashes(self) -> np.ndarray:
        return self._hasher(self._from, self._to)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and ``length``-character prefix hash of each word at least that long."""
        word_idx = np.flatnonzero(self._to - self._from >= length)
        return word_idx, self._hasher(
            self._from[word_idx], self._from[word_idx] + length
        )

    @cached_property
    def run_hasher(self) -> RangeHasher:
        """Hasher for ranges of consecutive words."""
        return RangeHasher(self.hashes())

    def runs(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``n_words`` words within one text."""
        starts = np.arange(len(self.owner))
        starts = starts[starts + n_words <= self.bounds[self.owner + 1]]
        return starts, self.run_hasher(starts, starts + n_words)
