"""Corpus-wide removal of repeated lines, by a join on their deletion neighbourhoods.

Two lines are one edit apart exactly if they leave the same *variant* when one character is deleted
at the same position, where the shorter line, if there is one, deletes nothing. A variant's hash is
the join key. All lines under one key are neighbours of each other, so each is compared with the
earliest only, and no group is ever paired up.

Variants are made from coarse to fine. Lines that agree once a character is deleted also agree once
any block around that character is deleted. So first a half is deleted, then a small block inside
it, then a character inside that, and each step goes on only where another line has the same key.
This loses no match, and a line without a near relative costs four keys, however long it is.

Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from colophon.llm.expressions import WORD_PATTERN, let, flatten_row_structs
from colophon.llm.groups import (
    DOCUMENT_KEY,
    filter_non_uniform_groups,
    keyed,
    look_up,
    store,
    with_group_aggregates,
)


def dedup_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within ``max_edits`` (0 or 1) character edits of an earlier line.

    Lines end at line feeds and are ordered by ``doc_id``, null last, and then by position. An
    earlier line counts even if it is removed itself. Lines without a word always stay.

    Every row is returned, with ``text`` rewritten and with ``n_lines`` and ``n_removed_lines``,
    which count lines with a word. Other columns stay unless they have those names. Null and empty
    texts are unchanged. Rows with the same id and text are one document, and all get its result;
    between different texts under one id, a hash breaks the tie.
    """
    if max_edits not in (0, 1):
        raise ValueError(
            "max_edits must be 0 or 1: variants grow as length ** max_edits."
        )
    rows = keyed(documents)
    occurrences = store(_line_occurrences(rows), "lines")
    copies = with_group_aggregates(
        occurrences, ["digest", "second_digest"], first=F.min("place")
    )
    removed = copies.filter(col("place") > col("first")).select("place")
    if max_edits:
        removed = removed.union(
            _find_near_duplicates(_find_candidate_halves(rows, occurrences))
        )
    by_document = removed.select("place.*").groupBy(*DOCUMENT_KEY)
    removals = look_up(by_document.agg(collect_set("line_no").alias("removed")))
    return _remove_duplicate_lines(removals.join_onto_wide(rows, DOCUMENT_KEY, "left"))


def _line_occurrences(rows: DataFrame) -> DataFrame:
    """(place, digest, second_digest, half_keys) for each line with a word."""
    line = col("line")
    lines = rows.select(
        *DOCUMENT_KEY, posexplode(_split_lines()).alias("line_no", "line")
    )
    return lines.filter(line.rlike(WORD_PATTERN)).select(
        struct("precedence", "line_no", "text_hash").alias("place"),
        xxhash64(line).alias("digest"),
        xxhash64(lit("second"), line).alias("second_digest"),
        _half_deletion_variants(line, keys_only=True).alias("half_keys"),
    )


def _split_lines() -> Column:
    return split("row.text", "\n")


def _half_deletion_variants(line: Column, keys_only: bool = False) -> Column:
    """Delete each half, taking the line as the longer of a pair and then as the shorter."""

    def halved(span: Column) -> Column:
        return _block_deletion_variants(
            lit(0), line, span, ceil(span / 2).cast("int"), keys_only
        )

    return flatten(transform(let(F.length(line), lambda n: array(n, n + 1)), halved))


def _block_deletion_variants(
    context: Column, text: Column, span: Column, width: Column, keys_only: bool = False
) -> Column:
    """(key, block, span) for each way to delete one of the aligned blocks of ``width`` positions.

    ``text`` stands for ``span`` positions and may be one character short of them, in which case so
    is the deleted ``block``. ``key`` hashes all that remains, with the ``context`` around the text.
    """

    def deletion(start: Column, length: Column) -> Column:
        positions = least(width, span - start)
        n_deleted = positions - (span - length)
        after = when(start + positions < span, substr(text, start + n_deleted + 1))
        key = xxhash64(context, span, start, left(text, start), after)
        if keys_only:
            return key
        block = substr(text, start + 1, n_deleted)
        return struct(key.alias("key"), block.alias("block"), positions.alias("span"))

    starts = sequence(lit(0), span - 1, width)
    return let(
        F.length(text), lambda n: transform(starts, lambda start: deletion(start, n))
    )


def _find_candidate_halves(rows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """(place, key, block, span): the halves in which a line may differ from another by one edit.

    Only the first occurrence of each line goes on, so copies add no work from here on.
    """
    halves = occurrences.select("place", "digest", explode("half_keys").alias("key"))
    wanted = look_up(
        filter_non_uniform_groups(halves, "key", "digest")
        .groupBy("digest", "key")
        .agg(F.min("place").alias("place"))
        .select("place.*", struct("place", "key").alias("half"))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("half").alias("halves"))
    )

    def fetched(lines: Column) -> Column:
        def with_text(half: Column) -> Column:
            deletions = _half_deletion_variants(lines[half["place"]["line_no"]])
            chosen = F.filter(
                deletions, lambda deletion: deletion["key"] == half["key"]
            )[0]
            return chosen.withField("place", half["place"])

        return transform("halves", with_text)

    return wanted.join_onto_wide(rows, DOCUMENT_KEY).select(
        inline(let(_split_lines(), fetched))
    )


def _find_near_duplicates(halves: DataFrame) -> DataFrame:
    """The ``place`` of each line that is one edit away from an earlier line."""
    key = col("key")
    block = col("block")
    span = col("span")
    in_blocks = _block_deletion_variants(key, block, span, ceil(sqrt(span)).cast("int"))
    blocks = store(halves.select("place", inline(in_blocks)), "line-blocks")
    variants = store(with_group_aggregates(blocks, "key"), "shared-blocks").select(
        struct("place", key.alias("context"), block).alias("line"),
        explode(
            _block_deletion_variants(key, block, span, lit(1), keys_only=True)
        ).alias("variant"),
    )
    # Equal contexts say that the lines agree outside their blocks, so the distance lies within.
    return (
        with_group_aggregates(variants, "variant", first=F.min("line"))
        .filter(col("line.place") > col("first.place"))
        .filter(col("line.context") == col("first.context"))
        .filter(levenshtein("line.block", "first.block", 1) >= 0)
        .select("line.place")
    )


def _remove_duplicate_lines(rows: DataFrame) -> DataFrame:
    removed = coalesce("removed", array().cast("array<int>"))

    def outcome(lines: Column) -> Column:
        staying = array_except(sequence(lit(0), array_size(lines) - 1), removed)
        n_lines = array_size(F.filter(lines, lambda line: line.rlike(WORD_PATTERN)))
        return struct(
            array_join(transform(staying, lambda i: lines[i]), "\n").alias("text"),
            coalesce(n_lines, lit(0)).cast("long").alias("n_lines"),
            size(removed).cast("long").alias("n_removed_lines"),
        )

    return flatten_row_structs(
        rows.select("row", explode(array(let(_split_lines(), outcome))).alias("added"))
    )
