import random

from colophon.llm import queries
from colophon.llm.quality_rules import Rule, apply_rules, drop_rejected
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import load_rows, get_physical_plan

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def get_quality_counts(row) -> tuple:
    return tuple(row[name] for name in COUNTS)


def test_sample_counts_are_exact_and_rejections_match_labels(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    results = {
        row.doc_id: row for row in queries.quality_rules(spark, sample_dir).collect()
    }
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        assert get_quality_counts(row) == brute_force.compute_quality_counts(
            texts[doc_id]
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.kept and row.base_failed)
    labelled = [
        (results[row["doc_id"]], row["quality"])
        for row in load_rows(sample_dir, "labels")
    ]
    misclassified = [
        row for row, quality in labelled if not row.base_failed and row.kept != quality
    ]
    assert len(misclassified) <= 0.01 * len(labelled)


def test_repetition_counts_are_exact_for_overlapping_windows(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n"], [6, 1, 1], k=n)))
        for n in range(80)
    ]
    for row in apply_rules(documents(spark, rows)).collect():
        assert get_quality_counts(row) == brute_force.compute_quality_counts(row.text)


def test_each_rule_rejects_only_its_target_text(spark):
    words = generate_text(100, 1).split()
    lines = [generate_text(10, seed) for seed in range(10)]
    # Synthetic texts, each deliberately corrupted to violate one rule.
    texts = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:30]),
        "odd_word_length": " ".join([*words, "x" * 900]),
        "symbols": " ".join(words) + "#" * 11,
        "shouting": " ".join(word.upper() if len(word) > 4 else word for word in words),
        "few_stop_words": " ".join(word + "s" * 2 for word in words),
        "stutter": " ".join(word for word in words for _ in range(2)),
        "duplicate_lines": "\n".join([" ".join(words), *["go back"] * 4]),
        "bullet_list": "\n".join(f" • {line}" for line in lines),
        "teasers": "\n".join(f"{line}..." for line in lines),
    }
    results = (
        apply_rules(documents(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in results] == [[name] for name in texts]


def test_thresholds_are_inclusive_and_rules_are_configurable(spark):
    df = documents(spark, [(1, "a b c #"), (2, "a b # #"), (3, "# #")])
    rules = [Rule("symbols", "n_symbols", "n_words", high=0.25, evidence=3)]
    assert {row.doc_id for row in drop_rejected(df, rules).collect()} == {1, 3}
    assert drop_rejected(df, []).count() == 3


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "KEPT", "n_words", "document"
    )
    results = apply_rules(df).collect()
    assert len(results) == len(
        make_edge_case_rows()
    ) and are_conflicting_columns_preserved(results)
    for row in results:
        assert get_quality_counts(row) == brute_force.compute_quality_counts(row.text)
        assert row.kept is (row.n_words >= 20)
    filtered_df = drop_rejected(df)
    assert filtered_df.columns == df.columns
    assert [row.n_words for row in filtered_df.collect()] == ["n_words"] * sum(
        r.kept for r in results
    )
    assert apply_rules(documents(spark, [])).count() == 0


def test_filtering_is_single_pass_without_python_udf_or_shuffle(
    spark, sample_dir, capsys
):
    plan = get_physical_plan(
        drop_rejected(queries.read(spark, sample_dir, "documents")), capsys
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count(r"\p{Lu}") == 1


def test_custom_stop_words_support_other_languages(spark):
    # Synthetic language with "zo" as its only stop word.
    df = documents(spark, [(1, " ".join(f"zo word{n}" for n in range(40)))])
    assert drop_rejected(df).isEmpty()
    assert drop_rejected(df, stop_words={"zo"}).count() == 1
