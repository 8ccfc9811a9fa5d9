"""Synthetic test tables. All text is fictional, and much of it is deliberately malformed."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from colophon.schemas import FEED_SCHEMA, TABLE_SCHEMA
from tests.support import article, author, update

_ID, _TEXT = pa.int64(), pa.string()
_SCHEMAS = {
    "articles": to_arrow_schema(TABLE_SCHEMA),
    "article_feed": to_arrow_schema(FEED_SCHEMA),
    "author_responses": pa.schema({"author_id": _ID, "response": _TEXT}),
    "author_pair_labels": pa.schema(
        {"pair_id": _ID, "author_a": _ID, "author_b": _ID, "same_person": pa.int32()}
    ),
    "dump_lines": pa.schema({"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT}),
    "dump_arrays": pa.schema({"file_id": _ID, "body": _TEXT}),
    "record_lines": pa.schema({"line_id": _ID, "line_text": _TEXT}),
}

EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]
NAMES = [
    None,
    "",
    " ",
    "Al Bo",
    "al  BO",
    "Al#N# Bo",
    'A\\"l',
    "Ｌ. Bo",
    "𠀊 Bo",
    "A#\n#",
    "Zoë",
]
ORGS = [
    None,
    "",
    "#TAB#",
    "Lab",
    " Lab#TAB# ",
    "lab",
    "Q# and Z# lab",
    "Uni\tÄ",
    "Dept, Uni",
]
TITLES = [
    None,
    "",
    "???",
    "On Graphs",
    "on  graphs.",
    "Café ²",
    "Line\nbreak   🙂",
    'a"b\\',
]
YEARS = [None, 0, 2015, 2016, 2016, 2017, 2017, 2018, 2019, 9999, 2**31 - 1, -(2**31)]
MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "stray text",
    '{"id":7,"authors":[{"id":3}],"title":"cut',
    '{"id":"7","authors":[{"id":3},{"id":"4"},{"id":5.0},6,null]}',
    '{"id":8,"year":2001.0,"authors":[{"id":3,"mail":null}]}',
    '{"id":8,"n_citation":3000000000}',
    '{"id":99999999999999999999}',
    '{"id":9,"authors":"Al","Title":"x"}',
    '{"id":9,"authors":{"id":3,"nested":1}}',
    '{"id":9,"references":[1,"2"]}',
    "{id:9}",
    "{'id':9}",
    '{"id":9}{"id":10}',
    '{"id":9}]',
    '[{"id":9}]',
]


def _generate_article(rng: random.Random) -> dict:
    def sample_list(pool, max_length):
        return rng.choice(
            [None, [], *([rng.choices(pool, k=rng.randint(1, max_length))] * 8)]
        )

    first_id = rng.randrange(1, 90)
    id_pool = [
        None,
        1,
        rng.choice(EXTREME_IDS),
        *(3 * list(range(first_id, first_id + 5))),
    ]
    author_ids = sample_list(id_pool if rng.random() < 0.7 else [2, 3], 5)
    authors = author_ids and [
        (
            author(author_id, rng.choice(NAMES), rng.choice(ORGS))
            if rng.random() < 0.95
            else None
        )
        for author_id in author_ids
    ]
    return article(
        rng.choice([None] * 8 + EXTREME_IDS + [5] * 8 + list(range(1, 130))),
        authors,
        title=rng.choice(TITLES),
        year=rng.choice(YEARS),
        n_citation=rng.choice([None, -1, 0, 0, 1, 2, 3, 5, 40, 2**31 - 1]),
        doc_type=rng.choice([None, "", "Journal", "journal", "Book"]),
        page_start=rng.choice([None, "", "xii", "3", "9" * 20]),
        page_end=rng.choice([None, "", "12"]),
        publisher=rng.choice([None, "", "Press", "Press ", "press"]),
        issue=rng.choice([None, "", "1"]),
        volume=rng.choice([None, "", "12:1"]),
        references=sample_list(
            [None, 999, *EXTREME_IDS, *(12 * list(range(1, 7))), *range(7, 70)], 8
        ),
    )


def _to_json_record(rng: random.Random, row: dict) -> dict:
    undeclared_fields = {
        "venue": {"rank": None, "id": row["n_citation"], "raw": row["publisher"]},
        "subjects": [
            {"name": row["doc_type"]},
            {"name": row["year"]},
            {"name": "Journal"},
            None,
        ],
    }
    extra_fields = rng.choice(
        [{}, {"doi": "10.0/x"}, {"volume": 12}, undeclared_fields]
    )
    return {
        key: value for key, value in row.items() if value or rng.random() < 0.5
    } | extra_fields


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    articles = [_generate_article(rng) for _ in range(220)]
    articles += rng.choices(articles, k=30)

    def make_records(n: int) -> list[dict]:
        rows = (
            rng.choice([rng.choice(articles), _generate_article(rng)]) for _ in range(n)
        )
        return [_to_json_record(rng, row) for row in rows]

    def make_lines(n: int) -> list[str]:
        return [
            json.dumps(record, ensure_ascii=rng.random() < 0.5)
            for record in make_records(n)
        ]

    files = {
        "whole.json": [
            "[",
            *make_lines(1),
            *("," + line for line in make_lines(40)),
            "]",
        ],
        "dirty one=1.json": [
            "[",
            *(",," + line for line in MALFORMED_LINES),
            " ,{}",
            "{}",
            ",]",
        ],
        "unframed.json": make_lines(10),
    }
    bodies = [
        json.dumps(make_records(5)),
        json.dumps(make_records(5), indent=2, ensure_ascii=False).replace("\n", "\r\n"),
        json.dumps(make_records(3))[:-9],
        json.dumps([*make_records(2), {"year": "2001"}]),
        *["", "[]", "[null]", "[1]", '{"id":1}', '[{"id":1}] [{"id":2}]'],
    ]
    updates = [
        update(
            n,
            None,
            minute=rng.randrange(0, 300, 30),
            delay=rng.choice([-5, 0, 60, 61, 4000]),
        )
        | _generate_article(rng)
        for n in range(120)
    ]
    updates += [
        update(200 + n, 500 + n % 3, [900 + n % 4, 900], minute=-n) for n in range(8)
    ]
    updates += rng.choices(updates, k=25)
    rng.shuffle(updates)
    responses = [
        None,
        "",
        '{"numArticles":"007"',
        '{"numArticles":"1234567890"}',
        '{"name":"\t"}',
    ]
    dump_lines = [(name, line) for name, lines in files.items() for line in lines]
    return {
        "articles": articles,
        "article_feed": updates,
        "author_responses": [
            {"author_id": n, "response": rng.choice(responses)}
            for n in range(0, 1000, 3)
        ],
        "author_pair_labels": [
            {
                "pair_id": n - 20,
                "author_a": (author_a := rng.randrange(110)),
                "author_b": author_a + rng.randint(-2, 2),
                "same_person": rng.choice([None, 0, 1, 1, 2]),
            }
            for n in range(150)
        ],
        "dump_lines": [
            {"line_id": n, "file_name": name, "line_text": line}
            for n, (name, line) in enumerate(dump_lines)
        ],
        "dump_arrays": [{"file_id": n, "body": body} for n, body in enumerate(bodies)],
        "record_lines": [
            {"line_id": n, "line_text": line}
            for n, line in enumerate([*make_lines(30), *MALFORMED_LINES, ",{}", "["])
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
