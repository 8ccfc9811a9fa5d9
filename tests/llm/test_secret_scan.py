"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import base64
import hashlib
import random

import pytest

from colophon.llm import queries
from colophon.llm.secret_scan import (
    RandomnessModel,
    generate_training_samples,
    redact_secrets,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    write_data_folder,
    make_document_table,
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return RandomnessModel.fit(
        generate_training_samples(queries.read(spark, sample_dir, "documents"))
    )


def get_pattern_matches(row) -> list[tuple]:
    return [tuple(span) for span in row.secrets if span.kind != "random"]


def test_matches_brute_force_on_sample(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    rows = queries.secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force.find_secrets_by_pattern(
            texts[row.doc_id], whole_matches=True
        )
        expected = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(
            expected.count(kind) for kind in ("assign", "access", "hex")
        )


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    spans_by_text = {
        f'😀 Token = "{HEX}"': "assign:2:43,hex:11:43",
        "secret=AKIA" + "X" * 12: "assign:0:23,access:7:23",
        "{'my_api_key': 'abcd.123', 'PASSWD':12345678}": "assign:5:24,assign:28:44",
        "password=1234567": "",
        "token=secret: 12345678": "",
        None: "",
    }
    data_dir = write_data_folder(
        tmp_path, documents=make_document_table(enumerate(spans_by_text))
    )
    rows = queries.secret_scan(spark, data_dir).orderBy("doc_id").collect()
    for row, expected in zip(rows, spans_by_text.values(), strict=True):
        assert (row.spans, row.base_sha256) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(
            expected.count(kind) for kind in ("assign", "access", "hex")
        )


def test_model_does_not_duplicate_assignment_matches(spark, model):
    key = "Zq8Xk2Lm9Pv4Rt7Wb1Nc5Yd3"
    df = documents(spark, [(1, f"token={key} {key}")])
    [value_only_row] = scan_secrets(df, model).collect()
    [whole_match_row] = scan_secrets(df, model, whole_matches=True).collect()
    assert value_only_row.secrets == [("assign", 6, 30), ("random", 31, 55)]
    assert whole_match_row.secrets == [("assign", 0, 30), ("random", 31, 55)]


def test_patterns_match_brute_force_on_fuzzed_input(spark, model):
    rng = random.Random(0)
    fragments = [
        *[
            "token",
            "SeCret",
            "api_key",
            "APIKEY",
            "paſſword",
            "=",
            " : ",
            '"',
            "'",
            " ",
            "\n",
        ],
        *[
            "token=",
            "😀",
            "é",
            "abc",
            "abcdefg",
            "AKIA",
            "ABCDEF12345",
            "Z",
            HEX[:31],
            HEX,
        ],
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(600)]
    actual = scan_secrets(documents(spark, rows), model).collect()
    assert {span.kind for row in actual for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for row in actual:
        assert get_pattern_matches(row) == brute_force.find_secrets_by_pattern(row.text)


def test_model_flags_random_keys_but_not_identifiers(spark, model):
    rng = random.Random(1)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(25)
    ]
    identifiers = [
        "getUserNameFromDatabase",
        "AbstractSingletonProxyFactory",
        "maximum_number_of_retries",
        "DEFAULT_CONNECTION_TIMEOUT",
        "internationalization-support",
        "usr/local/share/applications",
        "quarterly_report_2024_final",
        "-" * 40,
    ]
    df = documents(spark, [(0, f"see {token} here") for token in keys + identifiers])
    flagged = {
        row.text[span.start : span.end]
        for row in scan_secrets(df, model).collect()
        for span in row.secrets
    }
    assert len(flagged & set(keys)) >= 95
    assert flagged <= set(keys)


def test_model_learns_from_training_labels(spark):
    samples = [
        ("abab" * 50, True),
        ("cdcd" * 50, False),
        (None, True),
        ("abab" * 900, None),
    ]
    fitted_model = RandomnessModel.fit(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    [row] = scan_secrets(
        documents(spark, [(1, "cd" * 10 + " " + "ab" * 10)]), fitted_model
    ).collect()
    assert row.secrets == [("random", 21, 41)]


def test_overlapping_secrets_are_redacted_once(spark, model):
    expected_by_text = {
        f'😀 token = "{HEX}" and {HEX}': '😀 token = "[SECRET]" and [SECRET]',
        f"password:x.{HEX}.y.{HEX}.z﻿!": "password:[SECRET]﻿!",
        "AKIA" + "X" * 12: "[SECRET]",
        "token=short": "token=short",
    }
    redacted_df = redact_secrets(
        documents(spark, enumerate(expected_by_text)), model
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(
        expected_by_text.values()
    )


def test_handles_edge_case_rows_extra_columns_and_many_secrets(spark, model):
    df = add_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (9, f"é {HEX}\n" * 5000)]), "secrets"
    )
    actual = scan_secrets(df, model).collect()
    assert are_conflicting_columns_preserved(actual)
    assert all(
        row.secrets == brute_force.find_secrets_by_pattern(row.text) for row in actual
    )
    redacted_df = redact_secrets(df, model).select("doc_id", "text")
    assert to_multiset(redacted_df) == to_multiset(
        [*make_edge_case_rows(), (9, "é [SECRET]\n" * 5000)]
    )


def test_model_fitted_on_empty_input_has_zero_log_ratios(spark):
    empty_df = documents(spark, [])
    untrained_model = RandomnessModel.fit(generate_training_samples(empty_df))
    assert set(untrained_model.log_ratios) == {0.0}
    assert scan_secrets(empty_df, untrained_model).count() == 0


def test_scan_uses_no_python_udf_or_shuffle(spark, sample_dir, model, capsys):
    plan = get_physical_plan(
        scan_secrets(queries.read(spark, sample_dir, "documents"), model), capsys
    )
    assert "Exchange" not in plan and "Python" not in plan
