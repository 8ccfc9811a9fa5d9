"""Fuzzy matching keys for author names and affiliations."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    translate,
    try_element_at,
    when,
)

from colophon.functions.text import MARKER_PATTERN, blank_to_null, clean, has_non_ascii

# Maps each accented lowercase Latin letter to its ASCII base letter under NFD decomposition.
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and strip both precomposed and combining accents."""
    lowercased = lower(text)
    folded = translate(
        lowercased, "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    return when(has_non_ascii(text), regexp_replace(folded, r"\p{M}", "")).otherwise(
        lowercased
    )


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase tokens, given name first.

    Markers, nicknames and accents are removed.
    """
    cleaned = regexp_replace(name, MARKER_PATTERN + r'|"[^"]*"|["\\]', "")
    given_name_first = regexp_replace(cleaned, r"^([^,]*),(.*)$", "$2 $1")
    return regexp_extract_all(_normalize_text(given_name_first), lit(r"\p{L}+"), 0)


def full_name(tokens: Column) -> Column:
    """Return the given name and surname, or null if the given name is missing or an initial."""
    given_name = get(tokens, 0)
    surname = try_element_at(tokens, lit(-1))
    has_full_given_name = (array_size(tokens) > 1) & (length(given_name) > 1)
    return when(has_full_given_name, concat_ws(" ", given_name, surname))


def short_name(tokens: Column) -> Column:
    """Return the first initial and surname, so that full and abbreviated names match."""
    initial = substring(get(tokens, 0), 1, 1)
    return concat(initial, lit(" "), try_element_at(tokens, lit(-1)))


def institution(org: Column | str) -> Column:
    """Normalize an affiliation to lowercase letters and digits, dropping the department prefix."""
    last_part = substring_index(substring_index(clean(org), ",", -1), "\t", -1)
    return blank_to_null(regexp_replace(lower(last_part), r"[^\p{L}\p{Nd}]+", ""))
