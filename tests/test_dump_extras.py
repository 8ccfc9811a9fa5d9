"""Tests for venues, subjects and abstracts. All dump lines, including malformed ones, are synthetic."""

import json

from colophon.operators import dump_extras
from colophon.plans import enrichment
from tests.support import article, to_multiset, catalog, load_rows


def dump(spark, *records):
    lines = [
        "[",
        *(
            "," + record if isinstance(record, str) else json.dumps(record)
            for record in records
        ),
    ]
    return spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line_text string"
    )


def test_venues_are_grouped_by_id_with_name_as_fallback(spark):
    lines = dump(
        spark,
        {
            "id": 1,
            "venue": {"id": 5, "raw": "B"},
            "authors": [{"id": 7}, {"id": 8}, None],
        },
        {"id": 1, "venue": {"id": 5, "raw": "A"}, "authors": [{"id": 7}]},
        {"venue": {"id": 5, "raw": ""}},
        {"id": 2, "venue": {"id": "5", "raw": "A"}},
        {"id": 3, "venue": {"id": 6, "raw": 12}},
        {"id": 4, "venue": "A"},
        '{"id":5,"venue":{"x":1,"x":2}}',
        {"id": "bad", "venue": {"id": 9}},
    )
    assert to_multiset(dump_extras.compute_venue_stats(lines)) == to_multiset(
        [
            (5, "A", 3, 1, 2),
            (None, "A", 1, 1, 0),
            (6, None, 1, 1, 0),
            (None, None, 2, 2, 0),
        ]
    )


def test_venue_impact_counts_each_citation_once(spark):
    def make_record(article_id, venue_id, year=2000):
        return {"id": article_id, "year": year, "venue": {"id": venue_id}}

    lines = dump(
        spark,
        make_record(1, 9),
        make_record(1, 5),
        make_record(2, 5),
        make_record(None, 5),
        {"id": 3},
    )
    citations = [(1, [1]), (7, [1, 1, 3, 99]), (7, [1]), (8, [1, None]), (None, [2])]
    articles = catalog(
        spark,
        *(
            article(article_id, references=cited_ids)
            for article_id, cited_ids in citations
        ),
    )
    assert to_multiset(dump_extras.venue_impact(lines, articles)) == to_multiset(
        [(5, 2000, 2, 1, 2, 1.0), (None, None, 1, 1, 1, 1.0)]
    )


def test_subject_shares_use_the_last_record_of_each_article(spark):
    def make_record(article_id, year, *names):
        return {
            "id": article_id,
            "year": year,
            "subjects": [*({"name": n} for n in names), "x"],
        }

    lines = dump(
        spark,
        *[
            make_record(1, 2000, "old"),
            make_record(1, 2000, "a", "a", "b"),
            make_record(2, 2000, "b"),
        ],
        *[
            make_record(3, 2001, "a"),
            make_record(4, 2001, "", 12),
            make_record(None, 2001, "a"),
        ],
        *[
            make_record(5, 2002, "b"),
            make_record(6, 2002, "a"),
            make_record(6, None, "a"),
        ],
    )
    assert to_multiset(dump_extras.subject_trends(lines)) == to_multiset(
        [
            ("a", 2000, 1, 0.5, None),
            ("b", 2000, 2, 1.0, None),
            ("a", 2001, 1, 1.0, 2.0),
            ("b", 2002, 1, 1.0, None),
        ]
    )


def test_malformed_abstracts_are_partially_rebuilt(spark):
    cases = [
        ({"length": 3, "index": {"é": [2, 0, 0], "b": [1]}}, "complete", 3, "é b é"),
        ({"length": 2, "index": {"b": [0], "B": [0]}}, "damaged", 2, "B b"),
        (
            {"length": 2, "index": {"a": [9, -1, "1", 1.0], "b": 0, "c": [0]}},
            "damaged",
            2,
            "c a",
        ),
        ({"length": "1", "index": {"a": [0]}}, "damaged", 1, "a"),
        ({"length": 0, "index": {}}, "complete", 0, ""),
        ({"length": 0, "index": []}, "missing", None, None),
        ("text", "missing", None, None),
        (None, "missing", None, None),
    ]
    rebuilt = dump_extras.rebuild_abstracts(
        dump(spark, *({"abstract": case[0]} for case in cases))
    )
    assert to_multiset(rebuilt) == to_multiset(
        (n, None, *case[1:]) for n, case in enumerate(cases, 1)
    )


def test_sample_abstracts_match_brute_force(spark, sample_dir):
    lines = {
        row["line_id"]: row["line_text"] for row in load_rows(sample_dir, "dump_lines")
    }
    rebuilt = enrichment.rebuild_abstracts(spark, sample_dir).collect()
    assert {"complete", "missing"} <= {row.status for row in rebuilt}
    for row in rebuilt:
        index = (json.loads(lines[row.line_id].lstrip(",")).get("abstract") or {}).get(
            "index"
        )
        ordered_words = sorted(
            {(position, word) for word in index or {} for position in index[word]}
        )
        assert row.abstract == (
            None if index is None else " ".join(word for _, word in ordered_words)
        )
