import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import queries
from colophon.llm.quality_classifier import N_FEATURES, QualityModel, with_features
from colophon.llm.segments import maximal_segments
from colophon.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    write_data_folder,
    documents,
    are_conflicting_columns_preserved,
    labels,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import load_rows

TASKS = {
    "quality": (queries.quality_classifier, 3, 1, 0.5),
    "toxic": (queries.toxicity, 4, 2, 0.3),
}
EDGE_CASE_LABELS = [
    (1, 0),
    (2, 0),
    (6, 1),
    (6, 1),
    (6, 0),
    (7, 1),
    (8, None),
    (None, 1),
    (4, 9),
    (99, 0),
]


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("task", TASKS)
def test_held_out_accuracy_precision_and_recall(spark, large_sample_dir, task):
    query, n_folds, held_out_fold, threshold = TASKS[task]
    scored = {row.doc_id: row for row in query(spark, large_sample_dir).collect()}
    assert (
        len(scored)
        == pq.read_metadata(f"{large_sample_dir}/documents.parquet").num_rows
    )
    for doc_id, row in scored.items():
        assert row.held_out == (assign_fold(doc_id, n_folds) == held_out_fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    label_rows = load_rows(large_sample_dir, "labels")
    held_out = [row for row in label_rows if scored[row["doc_id"]].held_out]
    assert (
        np.mean([scored[row["doc_id"]].predicted == row[task] for row in held_out])
        >= 0.98
    )
    # Garbled documents no longer contain the words that their toxicity label was based on.
    eval_rows = [row for row in held_out if task == "quality" or row["quality"]]
    outcomes = [(scored[row["doc_id"]].predicted, row[task]) for row in eval_rows]
    for label in (0, 1):
        assert (
            np.mean([pred == label for pred, actual in outcomes if actual == label])
            >= 0.95
        )
        assert (
            np.mean([actual == label for pred, actual in outcomes if pred == label])
            >= 0.9
        )


@pytest.mark.parametrize("task", TASKS)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, sample_dir, tmp_path, task
):
    query, n_folds, held_out_fold, _ = TASKS[task]
    flipped_labels = [
        row | {task: row[task] ^ (assign_fold(row["doc_id"], n_folds) == held_out_fold)}
        for row in load_rows(sample_dir, "labels")
    ]
    text_table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    modified_dir = write_data_folder(
        tmp_path, documents=text_table, labels=pa.Table.from_pylist(flipped_labels)
    )
    before, after = (
        dict(query(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (sample_dir, modified_dir)
    )
    assert after == pytest.approx(before)


class TestQuality:
    def test_scores_match_gaussian_posterior_with_shrinkage(self, spark):
        rng = np.random.default_rng(0)
        y_true = (rng.random(300) < 0.7).astype(int)
        features = rng.normal(size=(300, N_FEATURES)) @ rng.normal(
            size=(N_FEATURES, N_FEATURES)
        )
        features *= 1 + y_true[:, None] / 2
        densities = []
        for label in (0, 1):
            class_features = features[y_true == label]
            covariance = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * np.diag(
                features.var(axis=0)
            )
            centered = features - class_features.mean(axis=0)
            mahalanobis_sq = (centered * np.linalg.solve(covariance, centered.T).T).sum(
                axis=1
            )
            densities.append(
                (len(class_features) + 1)
                * np.exp(-mahalanobis_sq / 2)
                / np.sqrt(np.linalg.det(covariance))
            )
        schema = "doc_id long, features array<double>"
        df = spark.createDataFrame(list(enumerate(features.tolist())), schema)
        model = QualityModel.fit(
            df, labels(spark, enumerate(y_true.tolist())), shrinkage=0.3
        )
        scores = [row.score for row in model.score(df).orderBy("doc_id").collect()]
        assert scores == pytest.approx(densities[1] / sum(densities))

    @pytest.mark.parametrize("pairs", [EDGE_CASE_LABELS, [(6, 1)], []])
    def test_handles_edge_case_rows_and_few_labels(self, spark, pairs):
        docs_df = add_conflicting_columns(
            documents(spark, make_edge_case_rows()), "features", "score", "label"
        )
        features_df = with_features(docs_df)
        scored = (
            QualityModel.fit(features_df, labels(spark, pairs))
            .score(features_df)
            .collect()
        )
        assert len(scored) == len(
            make_edge_case_rows()
        ) and are_conflicting_columns_preserved(scored)
        assert all(0 <= row.score <= 1 if pairs else row.score == 0.5 for row in scored)
        assert len({row.score for row in scored if not row.text}) == 1

    def test_empty_input_returns_no_rows(self, spark):
        df = with_features(documents(spark, []))
        assert (
            QualityModel.fit(df, labels(spark, EDGE_CASE_LABELS)).score(df).collect()
            == []
        )


def find_maximal_segments(
    scores: list[int], start: int, stop: int
) -> list[tuple[int, int]]:
    """Find the top-scoring segment by brute force (shortest on ties), then recurse on each side."""
    spans = ((i, j) for i in range(start, stop) for j in range(i + 1, stop + 1))
    total, _, i, j = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    return [
        *find_maximal_segments(scores, start, i),
        (i, j - 1),
        *find_maximal_segments(scores, j, stop),
    ]


class TestToxicity:
    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.integers(-5, 5), max_size=25))
    def test_linear_scan_finds_all_maximal_segments(self, scores):
        prefix_sums = list(accumulate(scores, initial=0))
        positive_steps = [
            (i, prefix_sums[i], prefix_sums[i + 1])
            for i, score in enumerate(scores)
            if score > 0
        ]
        actual = [segment[:2] for segment in maximal_segments(positive_steps)]
        assert actual == find_maximal_segments(scores, 0, len(scores))

    def test_locates_all_toxic_passages_in_long_text(self, spark, any_crowd):
        # Use nonsense words as placeholders for toxic language.
        toxic_words = ["zorkle", "zorklish", "zorked", "grawx"]
        rng = random.Random(0)
        rows = [
            (
                n,
                f"{generate_text(60, n)} {' '.join(rng.choices(toxic_words, k=3 * (n % 5 == 0)))}",
            )
            for n in range(400)
        ]
        labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(400)])
        model = ToxicityModel.fit(documents(spark, rows), labels_df, max_rows=300)
        first = "Grawx, the ZORKING zorkle"
        second = "zorked grawx"
        long_text = f"😀 {first}! {generate_text(20_000, -1)} «{second}» end"
        test_df = documents(spark, [(1, long_text), (2, generate_text(20_000, -1))])
        toxic, clean = model.score(test_df).orderBy("doc_id").collect()
        assert [long_text[span.start : span.end] for span in toxic.passages] == [
            first,
            second,
        ]
        assert toxic.score > 0.9 and clean.score < 0.1 and clean.passages == []

    @pytest.mark.parametrize("pairs", [EDGE_CASE_LABELS, [(6, 1)], []])
    def test_handles_edge_case_rows_and_few_labels(self, spark, pairs):
        df = add_conflicting_columns(
            documents(spark, make_edge_case_rows()),
            "passages",
            "score",
            "label",
            "fold",
        )
        model = ToxicityModel.fit(df, labels(spark, pairs))
        scored = model.score(df).collect()
        assert len(scored) == len(
            make_edge_case_rows()
        ) and are_conflicting_columns_preserved(scored)
        assert all(0 < row.score < 1 and row.passages == [] for row in scored)
        assert len({row.score for row in scored}) == 1
        assert model.score(documents(spark, [])).collect() == []
