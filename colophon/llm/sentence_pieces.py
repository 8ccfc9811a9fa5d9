"""SentencePiece encoding and decoding, using a Viterbi pass driven by an Aho-Corasick automaton.

The automaton scans a text once. At each position its output links list all pieces that end there,
and each of them relaxes the best score of that position. For a unigram model that is the whole
algorithm.

The scores of a BPE model are merge priorities, so the highest-scoring path is not what its merges
produce. However, a sequence of pieces is a valid BPE tokenization if and only if every adjacent
pair is (Berglund and van der Merwe, 2023). For BPE, a piece therefore relaxes a position only if it
can follow the previous piece, and the same single pass gives the ids that the model expects.

The ``sentencepiece`` package only reads the model file and applies its text normalisation.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from colophon.llm.batches import slice_texts
from colophon.llm.expressions import with_struct_fields
from colophon.llm.word_cache import WHITESPACE, ID_LIST_TYPE, PUNCTUATION, WordCache

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_MAX_CACHED_PAIRS = 2**18
_ROWS_PER_STEP = 256


class Segmenter:
    """Splits text into pieces. ``scores`` must contain every piece and each of its characters."""

    def __init__(self, scores: dict[str, float], by_merges: bool):
        self._scores = scores
        self._by_merges = by_merges
        self._may_follow = lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            # BPE merges allow only one path, so all pieces can have the same score.
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if by_merges else score)
            )
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Return the best segmentation of ``text``. Ties go to the longest final piece."""
        # Both lists are indexed by a piece's last character; index -1 is the start sentinel.
        best_score = [-math.inf] * len(text) + [0.0]
        last_piece = [""] * len(best_score)
        is_unigram = not self._by_merges
        may_follow = self._may_follow
        for end, (piece, length, score) in self._automaton.iter(text):
            total = best_score[end - length] + score
            if total > best_score[end] and (
                is_unigram or may_follow(last_piece[end - length], piece)
            ):
                best_score[end], last_piece[end] = total, piece
        path, end = [], len(text) - 1
        while piece := last_piece[end]:
            path.append(piece)
            end -= len(piece)
        return path[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to ``left + right`` yields exactly these pieces."""
        symbols = list(left + right)
        get_priority = self._scores.get
        boundary = len(left)
        priorities = [get_priority(a + b, -math.inf) for a, b in pairwise(symbols)]
        while priorities and (max_priority := max(priorities)) > -math.inf:
            i = priorities.index(max_priority)
            if i + 1 == boundary:
                return False
            boundary -= i < boundary
            symbols[i] += symbols.pop(i + 1)
            del priorities[i]
            if i:
                priorities[i - 1] = get_priority(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(priorities):
                priorities[i] = get_priority(symbols[i] + symbols[i + 1], -math.inf)
        return len(symbols) == 1 + bool(left)


class PieceCodec:
    """Encodes and decodes Arrow arrays with a serialised SentencePiece ``model``."""

    def __init__(self, model: bytes):
        self._reader = reader = SentencePieceProcessor(model_proto=model)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for i, raw_piece in enumerate(reader.id_to_piece(list(range(len(reader))))):
            if reader.is_byte(i):
                surfaces.append(bytes([int(raw_piece[1:-1], 16)]))
                self._byte_ids[surfaces[i][0]] = i
            elif reader.is_control(i) or reader.is_unknown(i):
                surfaces.append(_UNKNOWN_TEXT.encode() if reader.is_unknown(i) else b"")
            else:
                piece = raw_piece.replace(_SPACE_MARK, " ")
                surfaces.append(piece.encode())
                self._ids[piece] = i
        self._surfaces = pa.array(surfaces, pa.binary())
        self._alphabet = frozenset(piece for piece in self._ids if len(piece) == 1)
        self._prefix = " " if reader.normalize("a").startswith(_SPACE_MARK) else ""
        scores = {piece: reader.get_score(i) for piece, i in self._ids.items()}
        self._segmenter = Segmenter(scores, _is_bpe(reader))
        bigrams = {pair for piece in scores for pair in pairwise(piece)}
        whitespace = "".join(
            set(WHITESPACE) - {b for a, b in bigrams if not a.isspace()}
        )
        punctuation = "".join(set(PUNCTUATION) - {b for a, b in bigrams if a.isalpha()})
        self._cache = WordCache(self._encode_words, whitespace, punctuation)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [
            self._reader.normalize(text or "").replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._cache.encode(pa.array(normalised, pa.large_string()))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._reader.unk_id()
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0))).astype(
            np.int32
        )
        pieces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(valid_ids), mask=id_lists.is_null()
        )
        texts = [
            (
                None
                if utf8 is None
                else utf8.decode(errors="replace").removeprefix(self._prefix)
            )
            for utf8 in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        return pa.array(list(map(self._encode_word, words.to_pylist())), ID_LIST_TYPE)

    def _encode_word(self, word: str) -> list[int]:
        if self._alphabet.issuperset(word):
            return [self._ids[piece] for piece in self._segmenter.split(word)]
        ids = []
        for is_known, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            if is_known:
                ids += self._encode_word(run)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in run.encode()]
            else:
                ids.append(self._reader.unk_id())
        return ids


def _is_bpe(reader: SentencePieceProcessor) -> bool:
    """Return whether the model is a BPE model.

    The package does not expose the model type, but only unigram models support n-best encoding.
    """
    try:
        reader.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True
    return False


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add each full text's piece ``ids`` and a ``round_trip`` flag, true if they decode back to it.

    Out-of-vocabulary characters fall back to byte pieces, or to the unknown piece if the model has
    none. A text round-trips unless it needs the unknown piece, is changed by normalisation, or
    contains the space marker U+2581. User-defined symbols are treated as ordinary pieces.

    Each row is encoded independently. Empty text has no ids, and null text gives null ids, which
    decode to null. Other columns are preserved unless they share a name with an added one.
    """
    model = Path(model_path).read_bytes()

    @arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for texts in slice_texts(batches):
            ids = codec.encode(texts)
            round_trip = pc.equal(codec.decode(ids), texts).fill_null(True)
            yield pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    return with_struct_fields(documents, encode_batches("text"))


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into ``text``; null ids give null text.

    Control pieces decode to an empty string, out-of-range ids are treated as the unknown piece, and
    invalid UTF-8 bytes become U+FFFD. All rows and other columns are preserved.
    """
    model = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for id_lists in batches:
            for start in range(0, len(id_lists), _ROWS_PER_STEP):
                yield codec.decode(id_lists[start : start + _ROWS_PER_STEP])

    return df.withColumn("text", decode_batches("ids"))
