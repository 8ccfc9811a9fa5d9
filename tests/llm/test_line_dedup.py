import operator
import random

import pytest

from colophon.llm import queries
from colophon.llm.line_dedup import dedup_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import to_multiset


def collect_texts_by_id(df) -> dict[int, str]:
    return {row.doc_id: row.text for row in df.collect()}


def generate_near_duplicate_texts() -> dict[int, str]:
    """Generate varied-length lines with 0-2 random edits; a small alphabet makes matches likely."""
    rng = random.Random(0)
    originals = [
        "".join(rng.choices("abé😀 ", k=n)) for n in (1, 2, 3, 4, 7, 8, 9, 16, 33, 100)
    ]

    def generate_edited_line() -> str:
        line = rng.choice(originals)
        for _ in range(rng.randint(0, 2)):
            i = rng.randint(0, len(line))
            line = line[:i] + rng.choice(["", *"xyé😀"]) + line[i + rng.randint(0, 1) :]
        return line

    return {
        doc_id: "\n".join(generate_edited_line() for _ in range(6))
        for doc_id in range(-20, 60)
    }


def test_matches_brute_force_on_edited_lines(spark, any_size):
    texts = generate_near_duplicate_texts()
    actual = collect_texts_by_id(dedup_lines(documents(spark, texts.items())))
    assert actual == brute_force.deduplicate_lines(texts)


def test_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force.deduplicate_lines(load_sample_texts(sample_dir))
    assert collect_texts_by_id(queries.line_dedup(spark, sample_dir)) == expected


def test_zero_edit_distance_removes_only_exact_duplicates(spark):
    texts = generate_near_duplicate_texts()
    df = documents(spark, texts.items())
    assert collect_texts_by_id(dedup_lines(df, 0)) == brute_force.deduplicate_lines(
        texts, operator.eq
    )
    with pytest.raises(ValueError, match="0 or 1"):
        dedup_lines(df, 2)


def test_handles_edge_case_rows_and_single_edit_in_long_line(spark):
    long_line = dict(make_edge_case_rows())[8]
    one_edit = long_line[:99_999] + long_line[100_000:]
    two_edits = f"{long_line}!?"
    rows = [*make_edge_case_rows(), (9, f"kept\n\n{one_edit}\nkept"), (10, two_edits)]
    actual = dedup_lines(
        add_conflicting_columns(documents(spark, rows), "removed", "n_lines")
    ).collect()
    expected_changes = {
        (9, rows[-2][1]): ("kept\n", 2),
        (None, generate_text(70, 7)): ("", 1),
    }
    expected = [(row[0], *expected_changes.get(row, (row[1], 0))) for row in rows]
    assert to_multiset(
        (row.doc_id, row.text, row.n_removed_lines) for row in actual
    ) == to_multiset(expected)
    assert {row.doc_id: row.n_lines for row in actual}.items() >= {
        1: 0,
        3: 0,
        5: 2,
        9: 3,
    }.items()
    assert are_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
