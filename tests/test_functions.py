"""Tests for column functions. The malformed strings and JSON inputs are synthetic."""

import pytest
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import DataType

from colophon.functions import names, text
from colophon.functions.profiles import profile_count, profile_json
from colophon.functions.rows import fingerprint
from colophon.functions.strict_json import parse_strict
from tests.support import plain


def assert_function_outputs(spark, function, cases: dict):
    inputs = spark.range(1).select(explode(lit(list(cases))).alias("value"))
    results = inputs.select("value", function(col("value"))).collect()
    assert {value: plain(result) for value, result in results} == cases


def test_clean(spark):
    line_break_cases = {f"a#{brk}#b#c": f"a#{brk}c" for brk in "\n\r\x85\u2028\u2029"}
    cases = {
        "A#TAB#B": "AB",
        "C# and F# lab": "C lab",
        "a#b": "a#b",
        "###": "#",
        'x\\"y"': "x?y?",
        " 𠀊\\ É\t": " 𠀊 É\t",
        "#N#": "",
        None: None,
    }
    assert_function_outputs(spark, text.clean, cases | line_break_cases)


def test_strip_leading_commas(spark):
    cases = {
        ',,{"a":1,"b":2}': '{"a":1,"b":2}',
        "x,": "x,",
        " ,x": " ,x",
        ", x": " x",
        None: None,
    }
    assert_function_outputs(spark, text.strip_leading_commas, cases)


def test_ascii_folding_works_on_code_points(spark):
    cases = {"café": "caf?", "a😀b": "a?b", "\x7f\x80": "\x7f?", None: None}
    assert_function_outputs(spark, text.fold_to_ascii, cases)
    assert_function_outputs(
        spark, text.has_non_ascii, {"café": True, "😀": True, "\x7f": False, "": False}
    )


def test_comparison_keys(spark):
    assert_function_outputs(
        spark, text.name_key, {" ZOË\xa0\t Bo#N# ": "zoë bo", "#N# ": None, None: None}
    )
    assert_function_outputs(
        spark, text.title_key, {"On: Café, 2²!": "oncafé2", "???": None}
    )
    assert_function_outputs(
        spark, text.match_key, {" Lab#TAB# ": "Lab", "\tLab": "\tLab", "  ": None}
    )


def test_name_variants_normalize_to_the_same_key(spark):
    spellings = ["Zoë Bo", "Bo, Zoe\u0308", 'ZOË "Z" BO#TAB#', ' zoë\xa0b\\"o']
    cases = dict.fromkeys(spellings, "zoe bo") | {"Z. Bo": None, "": None}
    assert_function_outputs(
        spark, lambda name: names.full_name(names.tokenize_name(name)), cases
    )
    cases = dict.fromkeys([*spellings, "Z. Bo"], "z bo") | {"": None, None: None}
    assert_function_outputs(
        spark, lambda name: names.short_name(names.tokenize_name(name)), cases
    )


def test_institution_drops_the_department(spark):
    cases = {"Dept. of X, Uni Ä#TAB#": "uniä", "X\tuni ä": "uniä", "": None}
    assert_function_outputs(spark, names.institution, cases)


def test_profiles(spark):
    def build_profile_with_id(name):
        return profile_json(name, lit(None).cast("string"), lit(3), lit(7))

    assert_function_outputs(
        spark,
        build_profile_with_id,
        {"A#N#l": '{"name":"Al","org":"null","numArticles":"3","id":"7"}'},
    )
    cases = {"é/😀\t\n": '{"name":"é/😀\\t\\n","org":"é/😀\\t\\n","numArticles":"1"}'}
    assert_function_outputs(
        spark, lambda value: profile_json(value, value, lit(1)), cases
    )


def test_profile_count_handles_malformed_json(spark):
    cases = {
        '{"name":"\t","numArticles":"012","id":"': 12,
        '"numArticles":"1234567890" "numArticles":"4"': 4,
        '{"numArticles": "3"}': 0,
        "": 0,
        None: 0,
    }
    assert_function_outputs(spark, profile_count, cases)


def test_parse_strict_accepts_exactly_one_well_typed_value(spark):
    data_type = DataType.fromDDL("id int, text string, list array<struct<id: bigint>>")
    accepted = {
        ' {"id":1,"other":[{}]}\t': (1, None, None),
        '{"text":12,"list":[null,{}]}': (None, "12", (None, (None,))),
        '{"text":"caf\\u00e9","ID":5,"error":"x"}': (None, "café", None),
    }
    rejected = [
        *[
            '{"id":1} x',
            '{"id":1}{"id":2}',
            '{"id":1},',
            '{"id":1}]',
            '{"id":1},"more":{}',
        ],
        *[
            '{"id":1}}}',
            '{"id":1},"more":null}}',
            '{"id":1',
            '{"id":1,}',
            "{id:1}",
            "{'id':1}",
        ],
        *[
            '{"id":"1"}',
            '{"id":1.0}',
            '{"id":""}',
            '{"id":2147483648}',
            '{"x":NaN}',
            '{"x":"\t"}',
        ],
        *[
            '{"list":[1]}',
            '{"list":{}}',
            '{"list":[{"id":"1"}]}',
            '[{"id":1}]',
            "null",
            "",
            None,
        ],
    ]
    assert_function_outputs(
        spark,
        lambda value: parse_strict(value, data_type),
        accepted | dict.fromkeys(rejected),
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("'a' AS x, NULL AS y", "NULL AS x, 'a' AS y"),
        ("'' AS x", "NULL AS x"),
        ("array(1, NULL) AS x", "array(NULL, 1) AS x"),
    ],
)
def test_similar_rows_have_distinct_fingerprints(spark, one, other):
    digests = [
        spark.sql(f"SELECT {row}").select(fingerprint("*")).first()
        for row in (one, other)
    ]
    assert digests[0][0] != digests[1][0]
