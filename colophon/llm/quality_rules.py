"""Rule-based quality filter: a table of thresholds, compiled into one projection.

It uses only built-in functions and needs no shuffle. The rule types follow Rae et al.,
"Scaling Language Models" (2021), appendix A.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from colophon.llm.expressions import let, with_struct_fields
from colophon.llm.text_statistics import STOP_WORDS, text_statistics


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a ``text_statistics`` count, or on its ratio to the count ``per``.

    A ratio is checked only if its denominator is at least ``evidence``, as it is noisy below that.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0.0
    high: float = math.inf
    evidence: int = 1

    def is_broken(self, statistics: Column) -> Column:
        denominator = statistics[self.per] if self.per else lit(1)
        value = try_divide(statistics[self.count], denominator)
        return (denominator >= self.evidence) & ~value.between(self.low, self.high)


BASE_RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_passages", "n_repeat_words", "n_words", high=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "word_chars", "n_words", low=3, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("shouting", "n_capitals", "word_chars", high=0.5),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.03, evidence=50),
    Rule("stutter", "n_echo_words", "n_words", high=0.3),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_list", "n_bullet_lines", "n_lines", high=0.9, evidence=5),
    Rule("teasers", "n_ellipsis_lines", "n_lines", high=0.3, evidence=5),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_statistics`` counts, the names of the ``failed_rules``, and a ``kept`` flag.

    Each row is evaluated independently on its full text, so ids, duplicate rows and table size do
    not affect the result. Null text is treated as empty and can fail only rules on plain counts.
    Bounds are inclusive. Other columns are preserved unless they share a name with an added one.
    Pass ``stop_words`` for a corpus in languages that ``STOP_WORDS`` does not cover.
    """

    def evaluate_rules(statistics: Column) -> Column:
        names = (when(rule.is_broken(statistics), rule.name) for rule in rules)
        failed = array_compact(array(*names).cast("array<string>"))
        return statistics.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(
        documents, let(text_statistics("text", stop_words), evaluate_rules)
    )


def drop_rejected(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``apply_rules``, with exactly their original columns."""
    wrapped = documents.select("text", struct("*").alias("document"))
    return apply_rules(wrapped, rules, stop_words).filter("kept").select("document.*")
