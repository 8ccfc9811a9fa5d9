"""Cleaning and comparison keys for raw lines, names, affiliations and titles.

Every function returns null for null input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

# Markers such as #TAB# that exporters leave in text. A marker never spans a line break.
MARKER_PATTERN = r"#[^#\n\r\x{85}\x{2028}\x{2029}]*#"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"

# The lines that open and close the JSON array of a dump file.
OPENING_LINE = "["
CLOSING_LINE = "]"


def is_array_bracket_line(line: Column) -> Column:
    """Check whether a dump line is exactly the opening or closing bracket."""
    return line.isin(OPENING_LINE, CLOSING_LINE)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return ltrim(text, lit(" \t\n\v\f\r")) == ""


def strip_leading_commas(line: Column | str) -> Column:
    """Strip leading comma separators from a dump line, preserving spaces."""
    return ltrim(line, lit(","))


def has_non_ascii(text: Column | str) -> Column:
    """Check for code points above U+007F, which take multiple bytes in UTF-8."""
    return octet_length(text) > length(text)


def fold_to_ascii(text: Column | str) -> Column:
    """Replace each code point above U+007F with one question mark."""
    return regexp_replace(text, NON_ASCII_PATTERN, "?")


def clean(text: Column | str) -> Column:
    """Remove ``#...#`` markers, then backslashes, and replace double quotes with question marks.

    The marker pattern can also remove valid text ("C# and F# lab" becomes "C lab"), so values are
    stored raw and only cleaned on output.
    """
    raw = col(text) if isinstance(text, str) else text
    cleaned = translate(regexp_replace(raw, MARKER_PATTERN, ""), '"\\', "?")
    # Most values are clean already, and three byte scans cost far less than decoding them.
    needs_cleaning = raw.contains("#") | raw.contains('"') | raw.contains("\\")
    return when(needs_cleaning, cleaned).otherwise(raw)


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def match_key(text: Column | str) -> Column:
    """Clean and trim the text, returning null if the result is empty."""
    return blank_to_null(trim(clean(text)))


def name_key(name: Column | str) -> Column:
    """Clean and lowercase a name and normalize its whitespace, returning null if empty."""
    return blank_to_null(
        trim(regexp_replace(lower(clean(name)), r"[ \t\n\r\xA0]+", " "))
    )


def title_key(title: Column | str) -> Column:
    """Normalize a title to lowercase letters and digits, returning null if it has none."""
    return blank_to_null(regexp_replace(lower(title), r"[^\p{L}\p{Nd}]+", ""))
