"""Counts that describe a text, as one expression of built-in functions."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from colophon.llm.expressions import WORD_PATTERN, let, null_to_empty

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

_BULLETS = ["-", "*", "•", "·"]


def text_statistics(
    text: Column | str, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of counts over the whole text; a null text counts as empty.

    Words are separated by ASCII white space and lines by line feeds. Only lines with a word count.

    - ``n_words``, ``word_chars``: words, and the code points in them
    - ``n_symbols``, ``n_capitals``: characters of ``SYMBOL``, and upper-case letters
    - ``n_stop_words``: words in ``stop_words``, as listed or capitalised
    - ``n_echo_words``: words equal to the word before them
    - ``n_repeat_words``: words inside a run of eight that occurs more than once
    - ``n_lines``, ``n_dup_lines``: lines, and those equal to an earlier line
    - ``n_bullet_lines``, ``n_ellipsis_lines``: lines that begin with a bullet or trail off
    """
    whole = null_to_empty(text)
    spellings = sorted({*stop_words, *(word.capitalize() for word in stop_words)})

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(whole, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_capitals": regexp_count(whole, lit(r"\p{Lu}")),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(F.filter(lines, _has_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    all_words = regexp_extract_all(whole, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )


def _has_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 1).isin(_BULLETS)


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _has_duplicate_window_hash(words: Column) -> Column:
    """Whether two windows have the same hash. Most texts are spared the exact count by this."""

    def widened(runs: Column, width: int) -> Column:
        def paired(narrow: Column) -> Column:
            return transform(
                narrow, lambda run, i: xxhash64(run, get(narrow, i + width))
            )

        return let(runs, paired)

    windows = widened(widened(widened(words, 1), 2), 4)
    return (size(words) > REPEAT_WINDOW) & (size(array_distinct(windows)) < size(words))


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, so that equal ones are neighbours, and measure what those cover."""

    def window(start: Column) -> Column:
        content = concat_ws(" ", *(get(words, start + i) for i in range(REPEAT_WINDOW)))
        return struct(content.alias("content"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(each: Column, i: Column) -> Column:
            before = get(ordered, i - 1)
            after = get(ordered, i + 1)
            return (each["content"] == before["content"]) | (
                each["content"] == after["content"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def own_words(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, own_words), lit(0), lambda total, n: total + n
        )

    windows = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), window)
    return let(let(sort_array(windows), repeated_starts), covered)
