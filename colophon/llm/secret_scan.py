"""Detect and redact credentials using regex patterns and a token randomness score.

Two character-level, first-order Markov chains are trained from labelled samples, one on random
strings and one on ordinary identifiers. A long token is a secret if the log-likelihood ratio
favours the first. Training and scanning use only built-in functions, and scanning needs no shuffle.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    col,
    concat,
    concat_ws,
    crc32,
    elt,
    explode,
    from_json,
    get,
    initcap,
    inline,
    length,
    lit,
    md5,
    pmod,
    position,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from colophon.llm.expressions import (
    let,
    null_to_empty,
    replace_spans,
    prefix_scan,
    with_struct_fields,
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret.

    The secret is capture ``group``, which must end the match and be at least ``min_length`` long.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
LONG_TOKEN = SecretPattern("random", r"(?<![\w+/-])[\w+/-]{20,}")
MIN_NATS_PER_CHARACTER = 0.5

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
# Interpolation weight of the character-class estimate in each transition probability. It keeps
# bigrams that were not seen in training from looking random.
_CLASS_WEIGHT = 0.5
_SPAN_TYPE = "array<struct<match_start: int, start: int, end: int, value: string>>"


@dataclass(frozen=True)
class RandomnessModel:
    """ln P(next | previous, random) - ln P(next | previous, identifier), in row-major order."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Count the transitions in all rows of (sample, is_random); rows with a null are ignored.

        Only the counts are collected to the client, at most two per character bigram.
        """
        bigrams = regexp_extract_all("sample", lit(r"(?=([\w+/-]{2}))"), 1)
        counts = {True: Counter(), False: Counter()}
        pairs = samples.dropna(subset="is_random").select(
            col("is_random").cast("boolean"), explode(bigrams).alias("pair")
        )
        for is_random, pair, count in (
            pairs.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][pair] = count
        probs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
            strict=True,
        )
        return cls(
            tuple(math.log(p_random / p_identifier) for p_random, p_identifier in probs)
        )

    def nats_per_character(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio of the transitions in a ``LONG_TOKEN`` match."""
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")

        def average(states: Column) -> Column:
            def add_log_ratio(acc: Column, i: Column) -> Column:
                return acc + log_ratios[states[i - 1] * len(_ALPHABET) + states[i]]

            n_steps = size(states) - 1
            return (
                aggregate(sequence(lit(1), n_steps), lit(0.0), add_log_ratio) / n_steps
            )

        characters = split(token, "")
        return let(
            transform(characters, lambda c: position(c, lit(_ALPHABET)) - 1), average
        )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate P(next | previous) by interpolating add-one smoothed character and class models."""
    probabilities = []
    for source in _CHAR_CLASSES:
        class_counts = [
            sum(counts[a + b] + 1 for a in source for b in target)
            for target in _CHAR_CLASSES
        ]
        class_probs = [
            n / sum(class_counts) / len(target)
            for n, target in zip(class_counts, _CHAR_CLASSES, strict=True)
            for _ in target
        ]
        for prev_char in source:
            char_counts = [counts[prev_char + next_char] + 1 for next_char in _ALPHABET]
            total = sum(char_counts)
            probabilities += [
                _CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * n / total
                for class_prob, n in zip(class_probs, char_counts, strict=True)
            ]
    return probabilities


def generate_training_samples(documents: DataFrame) -> DataFrame:
    """Generate synthetic (sample, is_random) training rows from an unlabelled corpus.

    Each distinct word of eight or more letters yields two negative samples (the word and an
    identifier derived from it) and one positive sample (its digest in a common key encoding).
    """
    matches = regexp_extract_all("text", lit("(?<![a-z])[a-z]{8,}"), 0)
    words = documents.select(explode(matches).alias("word")).distinct()
    word = col("word")
    head = substring(word, 1, 4)
    tail = substr(word, lit(5))
    identifiers = [
        concat(head, initcap(tail)),
        concat(initcap(head), initcap(tail)),
        *(
            concat_ws(separator, head, tail)
            for separator in ("_", "-", "/", "__", "---")
        ),
        upper(concat_ws("_", head, tail)),
        concat_ws("_", word, pmod(crc32(word), lit(10_000)).cast("string")),
    ]
    digest = md5(word)
    encoded = base64(unhex(digest))
    keys = [
        digest,
        upper(digest),
        encoded,
        translate(encoded, "+/", "-_"),
        upper(encoded),
    ]

    def pick_by_hash(variants: list[Column]) -> Column:
        return elt(pmod(F.hash(word), lit(len(variants))) + 1, *variants)

    labelled = [
        (word, False),
        (pick_by_hash(identifiers), False),
        (pick_by_hash(keys), True),
    ]
    records = [
        struct(s.alias("sample"), lit(y).alias("is_random")) for s, y in labelled
    ]
    return words.select(inline(array(*records)))


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    threshold: float = MIN_NATS_PER_CHARACTER,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) in code points, with ``end`` exclusive.

    Each of ``PATTERNS`` yields its leftmost non-overlapping matches. Other long tokens that the
    model scores at or above ``threshold`` are added with the kind ``random``. Spans of different
    kinds may overlap. They are sorted by start, then by kind (``PATTERNS`` order, ``random`` last).

    An ``assign`` span covers the assigned value. With ``whole_matches`` it starts at the keyword,
    such as ``password``, instead; the same secrets are found either way.

    Each row is scanned independently over its full text; null and empty texts have no secrets.
    Other columns are preserved, but an existing ``secrets`` column is replaced.
    """
    spans = _detect_secrets(model, threshold, whole_matches)
    return with_struct_fields(documents, struct(spans.alias("secrets")))


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    threshold: float = MIN_NATS_PER_CHARACTER,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each region of ``text`` flagged by ``scan_secrets`` with a single ``placeholder``.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    spans = _detect_secrets(model, threshold)
    return documents.withColumn("text", replace_spans(col("text"), spans, placeholder))


def _detect_secrets(
    model: RandomnessModel, threshold: float, whole_matches: bool = False
) -> Column:
    kinds = array(*(lit(pattern.kind) for pattern in (*PATTERNS, LONG_TOKEN)))
    start_field = "match_start" if whole_matches else "start"

    def to_sort_keys(spans: Column, order: int) -> Column:
        return transform(
            spans, lambda s: array(s["start"], lit(order), s["end"], s[start_field])
        )

    def dedup_and_label(sorted_spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            previous = get(sorted_spans, i - 1)
            is_covered = previous[0].eqNullSafe(span[0]) & (previous[2] >= span[2])
            return (span[1] < len(PATTERNS)) | ~is_covered

        # Tokens are deduplicated on the value's start, so switch to the output start afterwards.
        deduped = transform(
            F.filter(sorted_spans, should_keep), lambda s: array(s[3], s[1], s[2])
        )
        return transform(
            sort_array(deduped),
            lambda s: struct(
                kinds[s[1]].alias("kind"), s[0].alias("start"), s[2].alias("end")
            ),
        )

    random_spans = F.filter(
        _find_matches(LONG_TOKEN),
        lambda span: model.nats_per_character(span["value"]) >= threshold,
    )
    spans_by_kind = [*map(_find_matches, PATTERNS), random_spans]
    all_spans = concat(
        *(to_sort_keys(spans, order) for order, spans in enumerate(spans_by_kind))
    )
    return let(sort_array(all_spans), dedup_and_label)


def _find_matches(pattern: SecretPattern) -> Column:
    """Return (match_start, start, end, value) for each match; ``start`` is the value's offset.

    Offsets are prefix sums of the lengths of the matches and the gaps between them.
    """
    text = null_to_empty("text")
    regex = lit(pattern.regex)

    def to_pair(match: Column, value: Column) -> Column:
        return struct(match.alias("match"), value.alias("value"))

    def to_span(end: Column, pair: Column) -> Column:
        return struct(
            (end - length(pair["match"])).alias("match_start"),
            (end - length(pair["value"])).alias("start"),
            end.alias("end"),
            pair["value"].alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        values = (
            regexp_extract_all(text, regex, pattern.group) if pattern.group else matches
        )
        ends = prefix_scan(strides, lambda a, b: a + b)
        spans = zip_with(ends, zip_with(matches, values, to_pair), to_span)
        valid_spans = F.filter(
            spans, lambda s: s["end"] - s["start"] >= pattern.min_length
        )
        return when(size(matches) > 0, valid_spans).otherwise(array().cast(_SPAN_TYPE))

    return let(regexp_extract_all(text, regex, 0), locate_matches)
