"""The headline questions, and the command line in front of them."""

import re
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, udf

from colophon import cli
from colophon.jobs import reports
from colophon.operators import authors, questions
from colophon.sources.stores import FORMATS, read_store, write_store
from tests.support import (
    article,
    author,
    to_multiset,
    catalog,
    feed,
    get_physical_plan,
    update,
    write_files,
)


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    articles = catalog(
        spark,
        article(1, [author(7, "Zed", "A"), author(8, "Bo")]),
        article(2, [author(7, "Al", "Z"), author(9, None, "B"), author(9, "Cy")]),
        article(None, [author(None, "n1"), author(None, "n2"), author(None), None]),
        article(4, []),
        article(5),
    )
    paths = {name: str(tmp_path_factory.mktemp(name)) for name in FORMATS}
    for store_format, path in paths.items():
        write_store(articles, path, store_format)
    return paths


@pytest.mark.parametrize("store_format", FORMATS)
@pytest.mark.parametrize(
    ("question", "mode", "expected"),
    [
        ("count_articles", "api", [(5,)]),
        ("count_articles", "sql", [(4,)]),
        ("distinct_authors", "api", [(5,)]),
        ("distinct_authors", "sql", [(3,)]),
        ("most_articles", "api", [(7, "Al", "Z", 2), (9, "Cy", None, 2)]),
        ("most_articles", "sql", [(7, "Al", "A", 2), (9, "Cy", "B", 2)]),
    ],
)
def test_answers(spark, stores, store_format, question, mode, expected):
    answer = reports.ask(spark, stores[store_format], question, store_format, mode)
    assert to_multiset(answer) == to_multiset(expected)


@pytest.mark.parametrize("argument", ["question", "store_format", "mode"])
def test_unknown_choices_are_rejected(spark, stores, argument):
    with pytest.raises(ValueError, match="Unknown .* 'other'; choose from"):
        reports.ask(spark, stores["parquet"], **{argument: "other"})


def run_questions_individually(spark, paths):
    return to_multiset(
        (*choice, row.asDict().get("id"), row[-1])
        for choice in product(reports.QUESTIONS, paths, reports.MODES)
        for row in reports.ask(spark, paths[choice[1]], *choice).collect()
    )


def test_the_matrix_reads_each_row_of_a_store_once(spark, stores, monkeypatch):
    expected = run_questions_individually(spark, stores)
    n_read = spark.sparkContext.accumulator(0)
    counted = udf(lambda _: n_read.add(1) or True, "boolean")
    monkeypatch.setattr(
        reports, "read_store", lambda *a: read_store(*a).filter(counted(lit(0)))
    )
    assert to_multiset(reports.build_answer_matrix(spark, stores)) == expected
    assert n_read.value == 5 * len(stores)


def test_both_modes_of_the_matrix_share_the_mention_counts(
    spark, stores, monkeypatch, capsys
):
    plans = []
    for find in (authors.leaders, questions.leaders_sql):

        def explained(articles, find=find):
            plans.append(get_physical_plan(find(articles), capsys))
            return find(articles)

        monkeypatch.setattr(questions, find.__name__, explained)
    reports.build_answer_matrix(spark, stores)
    first_steps = [
        re.search("InMemoryRelation|HashAggregate", plan)[0] for plan in plans
    ]
    assert first_steps == 4 * ["InMemoryRelation"]


def test_the_matrix_follows_a_store_from_empty_to_damaged(spark, tmp_path):
    # These lines, and the damage in them, are made up for the test.
    lines = [
        *2 * ['{"id":1,"authors":[{"id":7},{"id":7},{},null]}'],
        '{"id":"2","authors":[{"id":8}]}',
        '{"authors":"nobody","id":3}',
        '{"authors":[{"id":"9"},{"id":10,"name":{}}],"id":4}',
        '{"id":5,"authors":[{"id":11,"name":"cu',
        '{"id":6,"authors":[{"id":12,"name":"Al","org"',
        "null",
        "",
    ]
    for text in ("", "\n".join(lines[:2]), "\n".join(lines)):
        paths = {"json": write_files(tmp_path, part=text)}
        expected = run_questions_individually(spark, paths)
        assert to_multiset(reports.build_answer_matrix(spark, paths)) == expected
    assert ("most_articles", "json", "sql", 7, 4) in expected


def test_a_later_sql_call_does_not_change_an_earlier_answer(spark):
    earlier = questions.count_articles_sql(catalog(spark, article(1)))
    later = questions.count_articles_sql(catalog(spark, article(1), article(2)))
    assert (earlier.first()[0], later.first()[0]) == (1, 2)


def test_the_default_command_finds_the_top_authors(spark, stores, capsys):
    cli.main([stores["parquet"]])
    assert "|  7|  Al|   Z|         2|" in capsys.readouterr().out


def test_load_then_query_from_the_command_line(spark, tmp_path):
    dump = write_files(
        tmp_path / "dump", one='[\n{"id":1,"authors":[{"id":7},{"id":8}]}\n]\n'
    )
    store = str(tmp_path / "store")
    result = str(tmp_path / "result")
    cli.main(["load", "dump-to-parquet", dump, store, str(tmp_path / "quarantine")])
    cli.main(
        ["sql", store, "SELECT max(id) AS id FROM catalog_mentions", "--output", result]
    )
    assert to_multiset(spark.read.parquet(result)) == to_multiset([(8,)])


def test_maintenance_commands_read_each_others_tables(spark, stores, tmp_path):
    def run(*words: str):
        output = str(tmp_path / f"{words[0]}-result")
        cli.main([*(word.format(tmp_path) for word in words), "--output", output])
        return spark.read.parquet(output)

    feed(spark, update(1, 2, [8], year=2020), update(2, 6, [8, 3])).write.save(
        f"{tmp_path}/feed"
    )
    assert run("validate", stores["parquet"], "{}/accepted", "{}/rejected").count() == 7
    run("primary-key", stores["parquet"], "{}/keyed", "{}/unkeyed")
    run("upsert", "{}/feed", "{}/keyed", "{}/unmerged")
    run("compact", "{}/keyed", "{}/by_year")
    assert to_multiset(run("ask", "{}/by_year")) == to_multiset([(8, "Bo", None, 3)])
    newcomers = run(
        "stream", "new-authors", "{}/feed", "{}/job", "--catalog", stores["parquet"]
    )
    assert to_multiset(newcomers.select("id")) == to_multiset([(3,)])


def test_a_single_file_serves_as_a_store(spark, odd_dir, capsys):
    cli.main([f"{odd_dir}/articles.parquet", "--question", "count_articles"])
    assert "250|" in capsys.readouterr().out


def test_named_queries_are_listed_and_run(spark, odd_dir, capsys):
    cli.main(["list"])
    assert (
        "count_articles_api                Count the catalog's rows."
        in capsys.readouterr().out
    )
    cli.main(["run", "count_articles_api", odd_dir])
    assert "250|" in capsys.readouterr().out
