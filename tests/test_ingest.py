"""Tests for file ingestion. All dumps and malformed records are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, isnull, lit

from colophon import cli
from colophon.jobs import exports, ingest, maintenance, replay, reports
from colophon.operators.records import classify_dump_lines
from colophon.operators.repair import apply_safe_repairs, diagnose_and_repair_lines
from colophon.plans import loading
from colophon.schemas import RECORD_SCHEMA
from colophon.session import temporary_settings
from colophon.sources import inference
from colophon.sources.filesystem import Location
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.tables import read_table
from colophon.streaming.batched_load import load_in_batches
from tests.support import article, to_multiset, catalog, load_rows, write_files

DUMP = """[
{"id":1,"title":"a","year":2000,"doi":"10.0/1","extra":1,"references":[2,null],"authors":[\
{"id":7,"name":"Zed","org":"A"},{"id":8,"name":"Bo"}]}
,{"id":2,"title":"café \\u00e9","volume":12,"authors":[\
{"id":7,"name":"Al","org":"Z"},{"id":9,"name":"Cy"},{"id":9,"name":"Cy"}]}

,,{"title":"c","authors":[{"name":"n1"},{"name":"n2"},null]}
,{"id":4,"title":"","authors":[]}
,{"id":5,"title":"e"}
]
"""
# Without the doubled comma, the dump is also a valid JSON array.
VALID_ARRAY = DUMP.replace(",,", ",").replace("\n", "\r\n")
MALFORMED_LINES = [',{"id":6,"title":"cüt', ',{"id":"7"}', ' ,{"id":8}', ",]", ",null"]


@pytest.fixture
def clean_dump(tmp_path):
    return write_files(tmp_path / "clean", release=VALID_ARRAY)


@pytest.fixture
def dirty_dump(tmp_path):
    return write_files(
        tmp_path / "dirty", release=DUMP, damaged="\n".join(MALFORMED_LINES)
    )


@pytest.fixture
def outputs(tmp_path):
    return str(tmp_path / "store"), str(tmp_path / "quarantine")


def quarantined(spark, path: str, column: str = "line_text") -> list[str]:
    return sorted(row[column] for row in spark.read.parquet(path).collect())


def test_jsonl_defaults_to_zero_keeps_doi_and_omits_null_fields(
    spark, dirty_dump, outputs
):
    ingest.dump_to_jsonl(spark, dirty_dump, *outputs)
    text = "".join(part.read_text("utf-8") for part in Path(outputs[0]).glob("part-*"))
    written = {record["id"]: record for record in map(json.loads, text.splitlines())}
    zero_id_authors = [{"id": 0, "name": "n1"}, {"id": 0, "name": "n2"}, None]
    assert sorted(written) == [0, 1, 2, 4, 5]
    assert written[0] == {
        "id": 0,
        "authors": zero_id_authors,
        "title": "c",
        "year": 0,
        "n_citation": 0,
    }
    assert (written[1]["doi"], written[1]["references"]) == ("10.0/1", [2, None])
    assert (written[2]["title"], written[2]["volume"]) == ("café é", "12")
    assert quarantined(spark, outputs[1]) == sorted(MALFORMED_LINES)


@pytest.mark.parametrize(
    "load", [ingest.dump_to_jsonl, ingest.dump_to_parquet, ingest.arrays_to_parquet]
)
class TestEveryLoader:
    @pytest.fixture
    def dirty_dump(self, tmp_path):
        """Write a dump with exactly one malformed file, whether parsed per file or per line."""
        return write_files(
            tmp_path / "dirty", release=VALID_ARRAY, damaged="\n".join(MALFORMED_LINES)
        )

    def test_appends_unless_mode_is_overwrite(self, spark, load, clean_dump, outputs):
        assert load(spark, clean_dump, *outputs, strict=True).count() == 5
        assert load(spark, clean_dump, *outputs).count() == 10
        assert load(spark, clean_dump, *outputs, mode="overwrite").count() == 5

    def test_strict_mode_fails_and_commits_nothing(
        self, spark, load, dirty_dump, outputs
    ):
        with pytest.raises(Exception, match="Not a valid article record.*damaged.json"):
            load(spark, dirty_dump, *outputs, strict=True)
        assert not list(Path(outputs[0]).glob("part-*"))

    def test_failed_overwrite_preserves_store(
        self, spark, load, clean_dump, dirty_dump, outputs
    ):
        stored_df = load(spark, clean_dump, *outputs)
        with pytest.raises(Exception, match="Not a valid article record"):
            load(spark, dirty_dump, *outputs, mode="overwrite", strict=True)
        assert stored_df.count() == 5


def test_array_loader_ignores_formatting_and_quarantines_invalid_files(
    spark, tmp_path, outputs
):
    records = [
        {"id": 1, "authors": [{"name": "Al", "org": "Lab"}, None]},
        {"title": "x"},
    ]
    valid_files = {
        "flat": json.dumps(records),
        "indented": json.dumps(records, indent=2),
        "none": "[]",
    }
    invalid_files = {
        "cut": '[{"id":1},{"id"',
        "empty file": "",
        "quoted": '[{"id":1},{"year":"2001"}]',
        "hole": '[{"id":1},null]',
        "object": '{"id":1}',
        "twice": "[][]",
    }
    loaded_df = ingest.arrays_to_parquet(
        spark, write_files(tmp_path / "a b", **valid_files, **invalid_files), *outputs
    )
    expected = [(1, None, [(None, "Lab", "Al"), None]), (None, "x", None)]
    assert to_multiset(loaded_df.select("id", "title", "authors")) == to_multiset(
        2 * expected
    )
    assert quarantined(spark, outputs[1], "body") == sorted(invalid_files.values())


def test_small_array_files_are_packed_up_to_max_partition_bytes(spark, tmp_path):
    valid_files = {f"good{n}": json.dumps([{"id": n // 2}, {}]) for n in range(200)}
    invalid_files = {"empty": "", "cut": '[{"id":1},', "hole": "[null]"}
    input_dir = write_files(
        tmp_path / "files", none="[]", **valid_files, **invalid_files
    )
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")

    def load_and_count_files(partition_size: str) -> int:
        store, quarantine = (
            f"{tmp_path}/{partition_size}/{name}" for name in ("store", "bad")
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": partition_size,
            "spark.sql.files.minPartitionNum": "1",
        }
        with temporary_settings(spark, settings):
            loaded_df = ingest.arrays_to_parquet(spark, input_dir, store, quarantine)
        assert to_multiset(loaded_df.select("id")) == {(None,): 200} | {
            (n,): 2 for n in range(100)
        }
        assert quarantined(spark, quarantine, "body") == sorted(invalid_files.values())
        return len(loaded_df.inputFiles())

    assert load_and_count_files("4m") < load_and_count_files("1m") < 20
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


def test_ascii_conversion_preserves_escapes_and_quarantined_lines(
    spark, dirty_dump, outputs
):
    articles_df = ingest.read_ascii_articles(spark, dirty_dump, outputs[1])
    assert articles_df.filter("id = 2").first().title == "caf? é"
    assert quarantined(spark, outputs[1]) == sorted(MALFORMED_LINES)


def test_strict_readers_fail_even_when_only_counting(spark, dirty_dump, outputs):
    for df in (
        ingest.read_ascii_articles(spark, dirty_dump, outputs[1], strict=True),
        ingest.read_jsonl_with_corrupt_records(spark, dirty_dump, strict=True),
        ingest.read_array_files(spark, dirty_dump, strict=True),
    ):
        with pytest.raises(Exception, match="Not a valid article record"):
            df.count()


def test_repair_recovers_only_unambiguous_records(spark):
    cases = {
        ',{"id":"7","year":2001.0,"references":["2",null]}': (
            "wrong_type",
            7,
            2001,
            [2, None],
        ),
        " ,{id:7,'title':'x'}": ("loose_syntax", 7, None, None),
        ',{"id":7,"year":2001.5}': ("wrong_type", None, None, None),
        ',{"id":7,"n_citation":3000000000}': ("wrong_type", None, None, None),
        ',{"id":7,"authors":[null,{"id":"n/a"}]}': ("wrong_type", None, None, None),
        ',{"id":7,"authors":"Al"}': ("wrong_type", None, None, None),
        ',{"id":7,"title":"cut': ("broken_syntax", None, None, None),
        ",]": ("not_a_record", None, None, None),
    }
    lines_df = spark.range(1).select(explode(lit(list(cases))).alias("line_text"))
    repaired_df = diagnose_and_repair_lines(lines_df).select(
        "*", "record.id", "record.year", "record.references"
    )
    assert to_multiset(repaired_df.drop("record")) == to_multiset(
        (line, *expected) for line, expected in cases.items()
    )


def test_repair_matches_loader_on_valid_lines(spark, sample_dir):
    lines_df = classify_dump_lines(
        read_table(spark, sample_dir, "dump_lines"), RECORD_SCHEMA
    )
    valid_df = lines_df.dropna(subset="record")
    repaired_df = diagnose_and_repair_lines(valid_df.select("line_text"))
    assert to_multiset(repaired_df.select("record")) == to_multiset(
        valid_df.select("record")
    )


def test_bare_carriage_return_is_not_a_line_separator(spark, tmp_path):
    store = write_files(tmp_path, lines='{"id":\r1}\r\n{"title":"a\rb"}\n')
    result_df = ingest.read_jsonl_with_corrupt_records(spark, store).select(
        "id", "corrupt_record"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, None), (None, '{"title":"a\rb"}')]
    )


def test_resumed_batched_load_matches_single_load(spark, tmp_path, outputs):
    files = {f"part{n}": DUMP for n in range(6)}
    dump = write_files(tmp_path / "dump", **files, damaged="\n".join(MALFORMED_LINES))
    output_dir = str(tmp_path / "batched")
    batches = []

    def interrupt(batch):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        load_in_batches(spark, dump, output_dir, batch_bytes=1, on_batch=interrupt)
    assert not spark.streams.active
    write_files(tmp_path / "dump", late=DUMP, later=DUMP)
    resumed_rows = to_multiset(
        load_in_batches(spark, dump, output_dir, batch_bytes=1, on_batch=batches.append)
    )
    assert resumed_rows == to_multiset(ingest.dump_to_parquet(spark, dump, *outputs))
    assert [(batch.number, batch.n_lines) for batch in batches[-2:]] == [(7, 8), (8, 8)]
    assert batches[-2].finished_at < batches[-1].finished_at
    assert (
        to_multiset(load_in_batches(spark, dump, output_dir, on_batch=interrupt))
        == resumed_rows
    )
    assert quarantined(spark, f"{output_dir}/quarantine") == sorted(MALFORMED_LINES)


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that simulates a job crash by failing the nth move of a committed file."""

    def inject_failure(fail_on_attempt: int) -> None:
        original_move, attempts = Location.move_to, []

        def failing_move(source, target):
            attempts.append(source)
            if len(attempts) == fail_on_attempt:
                raise OSError("stopped")
            original_move(source, target)

        monkeypatch.setattr(Location, "move_to", failing_move)

    return inject_failure


def test_large_file_loads_in_batches_and_resumes_mid_file(spark, tmp_path, fail_once):
    lines = [f',{{"id":{n}}}' if n % 100 else ",cut off 1" for n in range(1000, 5000)]
    dump = write_files(tmp_path / "dump", release="\n".join(lines))
    output_dir = str(tmp_path / "batched")
    batches = []
    fail_once(4)
    with pytest.raises(Exception, match="stopped"):
        load_in_batches(spark, dump, output_dir, batch_bytes=10_000)
    assert 0 < spark.read.parquet(f"{output_dir}/articles").count() < 2000
    loaded_df = load_in_batches(
        spark, dump, output_dir, batch_bytes=10_000, on_batch=batches.append
    )
    assert to_multiset(loaded_df.select("id")) == to_multiset(
        (n,) for n in range(1000, 5000) if n % 100
    )
    assert quarantined(spark, f"{output_dir}/quarantine") == [",cut off 1"] * 40
    assert [batch.number for batch in batches] == [1, 2, 3, 4, 5]
    assert all(0 < batch.n_lines <= 10_000 / 12 for batch in batches[1:])


def test_numbers_in_string_fields_keep_original_formatting(spark, tmp_path, outputs):
    record = (
        '{"volume":12.10,"issue" : 1e3,"page_end":12345678.5,"page_start":-0,'
        '"title":"\\"volume\\":1.10,","authors":[{"name":1.50}]}'
    )
    dump = write_files(tmp_path / "dump", release=f"[\n{record}\n]")
    fields = ["volume", "issue", "page_end", "page_start", "title", "authors.name"]
    expected = to_multiset(
        [("12.10", "1e3", "12345678.5", "-0", '"volume":1.10,', ["1.50"])]
    )
    assert (
        to_multiset(ingest.dump_to_jsonl(spark, dump, *outputs).select(*fields))
        == expected
    )
    assert to_multiset(ingest.read_array_files(spark, dump).select(*fields)) == expected


def test_read_array_files_reports_corrupt_files(spark, tmp_path):
    input_dir = write_files(tmp_path, good='[{"id":1}]', cut='[{"id":2},', empty="")
    result_df = ingest.read_array_files(spark, input_dir).select("id", "corrupt_record")
    assert to_multiset(result_df) == to_multiset(
        [(1, None), (None, '[{"id":2},'), (None, "")]
    )


def test_safe_repairs_fix_only_unquoted_keys_and_exact_integers(spark):
    cases = {
        ',{id:"7",volume:12.10,x_1:{2:3},authors:[{id:1.2e1}]}': (7, "12.10", [12]),
        '{"id":9223372036854775807.0,"volume":"{a:1, b:2.50}"}': (
            2**63 - 1,
            "{a:1, b:2.50}",
            None,
        ),
        '{"id":"-1500E-2","authors":[{"id":0.0e99},{"id":"0.07e+2"}]}': (
            -15,
            None,
            [0, 7],
        ),
    }
    invalid_ids = [
        "7.5",
        "1e19",
        "7." + "0" * 40 + "1",
        '"07"',
        '" 7"',
        '"+7"',
        '""',
        "true",
        "07",
    ]
    unrepairable_lines = [
        *(f'{{"id":{value}}}' for value in invalid_ids),
        '{"year":3e9}',
        "{'id':7}",
    ]
    unrepairable_lines += [
        ' ,{"id":7}',
        "{a-b:1}",
        "{é:1}",
        "{$id:1}",
        "{id:7,}",
        "{title:x}",
        "[{id:7}]",
    ]
    cases |= dict.fromkeys(unrepairable_lines, (None, None, None))
    repaired_df = apply_safe_repairs(
        spark.range(1).select(explode(lit(list(cases))).alias("line_text"))
    )
    result_df = repaired_df.select(
        "line_text", "record.id", "record.volume", "record.authors.id"
    )
    assert to_multiset(result_df) == to_multiset(
        (line, *expected) for line, expected in cases.items()
    )
    assert repaired_df.filter(isnull("record")).count() == len(unrepairable_lines)


def test_quarantine_replay_is_resumable_and_idempotent(
    spark, dirty_dump, outputs, fail_once
):
    store, quarantine = outputs
    ingest.dump_to_jsonl(spark, dirty_dump, store, quarantine)
    original_parts = {part: part.read_bytes() for part in Path(store).glob("part-*")}
    fail_once(2)
    with pytest.raises(Exception, match="stopped"):
        replay.replay_quarantine(spark, quarantine, store)
    cli.main(["replay", quarantine, store])
    repaired_df = replay.replay_quarantine(spark, quarantine, store).filter("id = 7")
    assert to_multiset(repaired_df.select("year", "title")) == to_multiset([(0, None)])
    assert all(part.read_bytes() == content for part, content in original_parts.items())
    ingest.dump_to_jsonl(spark, dirty_dump, store, quarantine)
    assert replay.replay_quarantine(spark, quarantine, store).count() == 12
    unrepaired_df = replay.read_unrepaired_lines(spark, quarantine).select("line_text")
    assert to_multiset(unrepaired_df) == to_multiset(
        (line,) for line in 2 * MALFORMED_LINES if line != ',{"id":"7"}'
    )
    assert quarantined(spark, quarantine) == sorted(2 * MALFORMED_LINES)


def test_load_with_repair_accounts_for_every_line(spark, odd_dir):
    lines = [row["line_text"] for row in load_rows(odd_dir, "dump_lines")]
    result = loading.load_repaired_lines(spark, odd_dir).collect()
    assert len(result) == sum(
        line not in "[]" and line.strip(", ") != "" for line in lines
    )
    n_rejected = (
        loading.parse_json_records(spark, odd_dir)
        .dropna(subset="corrupt_record")
        .count()
    )
    assert sum(row.bad_line is not None for row in result) == n_rejected - 3


def test_split_json_store_quarantines_corrupt_lines(spark, tmp_path):
    lines = ['{"id":0,"authors":[{"id":0,"name":""},{"id":0},null]}', '{"id":"1"}', ""]
    store = write_files(tmp_path / "store", lines="\n".join(lines))
    output_dir = tmp_path / "tables"
    cli.main(["split", store, str(output_dir), "--format", "json"])
    counts_df = exports.split_store(spark, store, "json", str(output_dir))
    assert to_multiset(counts_df) == to_multiset(
        [("article_authors", 3, 2, 1, 1), ("author_info", 3, 3, 1, 1)]
    )
    written = {
        table.name: SnapshotTable(spark, str(table)).read()
        for table in output_dir.iterdir()
    }
    assert to_multiset(written["article_authors"]) == to_multiset(
        [(0, 0), (0, 0), (0, None)]
    )
    assert to_multiset(written["quarantine"].select("line_text")) == to_multiset(
        [(lines[1],)]
    )


def test_merge_preserves_catalog_and_converts_placeholders_to_null(spark, outputs):
    lines = [
        '{"id":1,"doi":"old"}',
        '{"id":1,"doi":"new","year":1999}',
        '{"id":3,"year":0,"n_citation":0,"authors":[{"id":0,"name":"Al","org":"Lab"},null]}',
        *['{"id":0,"doi":"x"}', "{}", "cut", " "],
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line_text string"
    )
    articles_df = catalog(
        spark, article(1, year=0), article(1), article(2), article(None)
    )
    merged_df = maintenance.merge_catalog_with_jsonl(articles_df, lines_df, *outputs)
    assert to_multiset(
        merged_df.select("id", "year", "n_citation", "authors", "doi")
    ) == to_multiset(
        [
            (1, 0, None, None, "new"),
            (1, None, None, None, "new"),
            (2, None, None, None, None),
            (None, None, None, None, None),
            (3, None, 0, [(None, "Lab", "Al"), None], None),
        ]
    )
    rejected_df = SnapshotTable(spark, outputs[1]).read().select("line_text")
    assert to_multiset(rejected_df) == to_multiset((line,) for line in lines[3:6])


def test_dump_to_report_detects_changed_dump(spark, clean_dump, tmp_path):
    def get_row_counts() -> set[int]:
        report_df = reports.dump_to_report(spark, clean_dump, str(tmp_path / "stores"))
        return {row.n_rows for row in report_df.collect()}

    assert get_row_counts() == {5}
    write_files(Path(clean_dump), second=DUMP)
    assert get_row_counts() == {10}


def test_dump_to_report_reruns_only_incomplete_loads(spark, dirty_dump, tmp_path):
    output_dir = tmp_path / "stores"
    expected = to_multiset(
        [("parquet", top_author_id, 2, 5, 4, 3) for top_author_id in (7, 9)]
        + [("json", top_author_id, 2, 5, 5, 4) for top_author_id in (0, 7, 9)]
    )
    assert (
        to_multiset(reports.dump_to_report(spark, dirty_dump, str(output_dir)))
        == expected
    )
    next(output_dir.glob("json/*/_PUBLISHED")).unlink()
    assert (
        to_multiset(reports.dump_to_report(spark, dirty_dump, str(output_dir)))
        == expected
    )
    attempts = {
        table.name: len(list(table.iterdir())) for table in output_dir.iterdir()
    }
    assert attempts == {"quarantine": 1, "parquet": 1, "json": 2}


def collect_field_report(spark, tmp_path, lines):
    store = write_files(tmp_path / "store", lines="\n".join(lines))
    return to_multiset(inference.profile_fields(spark, store))


def test_inferred_types_and_counts(spark, tmp_path):
    lines = [
        '{"n":1,"N":"x","x":1,"gap":"","mix":{"a":1},"a.b":{"c`d":[[1,null],[2]]},"none":null}',
        '{"n":2,"x":1e3,"gap":5,"mix":[1],"big":99999999999999999999,"list":[{"ok":true},null,{}]}',
        *['{"n":"cut', '[{"n":"listed"}]', '{"n":"trailing"} x', "null", ""],
    ]
    assert collect_field_report(spark, tmp_path, lines) == to_multiset(
        [
            ("n", "bigint", 2),
            ("N", "string", 1),
            ("x", "double", 2),
            ("gap", "string", 2),
            ("mix", "string", 2),
            ("a.b.c`d[][]", "bigint", 2),
            ("none", "string", 0),
            ("big", "string", 1),
            ("list[].ok", "boolean", 1),
        ]
    )


def test_field_report_infers_types_from_values_with_one_row_per_path(spark, tmp_path):
    lines = [
        '{"a":{"b":1},"a.b":"x","":true,"text":"{\\"k\\":1}","deep":{"mix":{"gone":1}}}',
        f'{{"huge":{10**40},"real":[{10**40},2.0,1e999],"text":"7","deep":{{"mix":2}}}}',
    ]
    assert collect_field_report(spark, tmp_path, lines) == to_multiset(
        [
            ("a.b", "string", 2),
            ("", "boolean", 1),
            ("text", "string", 2),
            ("deep.mix", "string", 2),
            ("huge", "string", 1),
            ("real[]", "double", 3),
        ]
    )


def test_registered_view_uses_inferred_schema(spark, tmp_path):
    store = write_files(tmp_path, lines='{"n":1,"s":""}\n{"n":2.5,"s":3}\ncut')
    inference.register_inferred(spark, store, "offered")
    assert to_multiset(spark.table("offered")) == to_multiset([(1.0, ""), (2.5, "3")])


@pytest.mark.parametrize("lines", [[], ["null"], ["{}"]])
def test_field_report_is_empty_for_store_without_fields(spark, tmp_path, lines):
    assert not collect_field_report(spark, tmp_path, lines)


def test_field_counts_match_reference_on_sample_data(spark, tmp_path, sample_dir):
    def get_leaf_paths(value, path):
        if isinstance(value, dict):
            return [
                leaf
                for key in value
                for leaf in get_leaf_paths(value[key], f"{path}.{key}")
            ]
        if isinstance(value, list):
            return [
                leaf for item in value for leaf in get_leaf_paths(item, f"{path}[]")
            ]
        return [] if value is None else [path[1:]]

    def try_parse_json(line):
        try:
            return json.loads(line)
        except ValueError:
            return None

    lines = [row["line_text"] for row in load_rows(sample_dir, "record_lines")]
    counts = {path: n for path, _, n in collect_field_report(spark, tmp_path, lines)}
    assert counts == to_multiset(
        path for line in lines for path in get_leaf_paths(try_parse_json(line), "")
    )
