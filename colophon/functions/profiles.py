"""Author profiles: small JSON documents whose values are all strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, to_json, when

from colophon.functions.text import clean

_COUNT_PATTERN = r'"numArticles":"([0-9]{1,9})"'


def profile_json(
    name: Column | str,
    org: Column | str,
    n_articles: Column,
    author_id: Column | None = None,
) -> Column:
    """Serialize a profile as JSON with keys ``name``, ``org``, ``numArticles``, then ``id`` if given.

    Name and affiliation are cleaned. Consumers expect every key, so a missing value is written as
    the string ``"null"``.
    """
    fields = [
        coalesce(clean(name), lit("null")).alias("name"),
        coalesce(clean(org), lit("null")).alias("org"),
        n_articles.cast("string").alias("numArticles"),
    ]
    if author_id is not None:
        fields.append(author_id.cast("string").alias("id"))
    return to_json(struct(*fields))


def profile_count(profile: Column | str) -> Column:
    """Extract the article count from a stored profile, defaulting to 0.

    Stored profiles may be truncated or contain unescaped characters, so this uses a regex
    instead of a JSON parser.
    """
    digits = regexp_extract(profile, _COUNT_PATTERN, 1)
    return when(digits != "", digits.cast("bigint")).otherwise(0)
