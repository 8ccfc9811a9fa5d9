"""Remove long substrings that also occur in an earlier document.

``paragraphs`` finds exact and near-duplicate paragraphs with MinHash banding. It misses passages
embedded in otherwise dissimilar paragraphs, so ``passages`` follows with exact matching that is
independent of paragraph boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from colophon.llm.expressions import replace_spans, flatten_row_structs
from colophon.llm.groups import DOCUMENT_KEY, keyed, look_up
from colophon.llm.paragraphs import SimilarityConfig, find_duplicate_paragraphs
from colophon.llm.passages import find_repeated_ngrams

MIN_WORDS = 50
DEFAULT_SIMILARITY = SimilarityConfig()

_SPANS_TYPE = "array<struct<start: long, end: long, source: long>>"


def dedup_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
) -> DataFrame:
    """Remove duplicate spans from ``text`` and list them in ``removed`` as (start, end, source).

    Two kinds of span are removed: paragraphs of at least ``min_words`` words whose near-duplicate
    component has a member in an earlier document, and any ``min_words`` consecutive words that also
    occur in an earlier document. Words are split on ASCII whitespace and are not normalised. Spans
    are disjoint and use code point offsets into the original text, with ``end`` exclusive;
    ``source`` is an earlier document matching the span. Repeats within one document are kept.

    Documents are ordered by ``doc_id``, nulls last. Rows with the same id are not deduplicated
    against each other. Every row is returned, and null or empty texts are unchanged. Other columns
    are preserved, but an existing ``removed`` column is replaced.
    """
    keyed_df = keyed(documents)
    texts_df = keyed_df.select(*DOCUMENT_KEY, "row.text")
    spans_df = find_duplicate_paragraphs(texts_df, min_words, similarity).unionByName(
        find_repeated_ngrams(texts_df, min_words)
    )
    joined_df = look_up(_merge_spans(spans_df)).join_onto_wide(
        keyed_df, DOCUMENT_KEY, "left"
    )
    removed = coalesce("removed", array().cast(_SPANS_TYPE))
    deduped_text = replace_spans(col("row.text"), removed, "")
    new_fields = struct(deduped_text.alias("text"), removed.alias("removed")).alias(
        "added"
    )
    return flatten_row_structs(joined_df.select("row", new_fields))


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into the sorted array ``removed``."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = when(col("start") <= prev_max_end, None).otherwise(col("start"))
    return (
        spans_df.distinct()
        .withColumn("opens", group_start)
        .withColumn("opened", F.max("opens").over(window))
        .groupBy(*DOCUMENT_KEY, col("opened").alias("start"))
        .agg(F.max("end").alias("end"), F.min("source").alias("source"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(struct("start", "end", "source"))).alias("removed")
        )
    )
