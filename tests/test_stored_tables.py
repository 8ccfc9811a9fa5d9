"""Tests for jobs that publish tables: atomicity, quarantining and idempotency."""

import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from colophon.jobs import deliveries, exports, maintenance
from colophon.plans import data_quality
from colophon.sources.snapshots import SnapshotTable, publish
from colophon.sources.tables import read_articles
from tests.support import (
    article,
    author,
    to_multiset,
    catalog,
    feed,
    load_rows,
    plain,
    update,
)


def test_failed_write_keeps_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(InterruptedError), table.drafting() as path:
        spark.range(5).write.parquet(path)
        raise InterruptedError
    assert table.read().count() == 3
    table.publish(spark.range(7))
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 7


def test_validate_quarantines_invalid_rows_with_failed_rules(spark, tmp_path, any_size):
    articles = catalog(
        spark,
        article(1, [7], title=""),
        article(1, [7, 7]),
        article(None, [None], title="x", references=[None]),
        article(2, title="y"),
    )
    paths = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    maintenance.validate(articles, *paths)
    accepted, rejected = (SnapshotTable(spark, path).read() for path in paths)
    assert to_multiset(accepted) + to_multiset(
        rejected.drop("broken_rules")
    ) == to_multiset(articles)
    assert {row.id: set(row.broken_rules) for row in rejected.collect()} == {
        1: {"null_title", "repeated_author", "repeated_id"},
        None: {"null_id", "unidentified_author", "null_reference"},
    }


def test_primary_key_keeps_most_cited_row_per_id_intact(spark, odd_dir):
    rows_by_id = defaultdict(list)
    for row in load_rows(odd_dir, "articles"):
        rows_by_id[row["id"]].append(row)
    deduplicated = data_quality.articles_primary_key(spark, odd_dir).collect()
    assert sorted(row.id for row in deduplicated) == sorted(rows_by_id.keys() - {None})
    for row in deduplicated:
        source_rows = rows_by_id[row.id]
        assert plain(row[:-2]) in to_multiset(source_rows)
        assert row.n_citation == max(
            {source_row["n_citation"] for source_row in source_rows} - {None},
            default=None,
        )
        assert (row.n_rows, row.n_versions) == (
            len(source_rows),
            len(to_multiset(source_rows)),
        )


def test_primary_key_ignores_row_order_and_quarantines_null_ids(
    spark, odd_dir, tmp_path
):
    articles = read_articles(spark, odd_dir)
    paths = (f"{tmp_path}/keyed", f"{tmp_path}/rejected")
    expected = to_multiset(maintenance.enforce_primary_key(articles, *paths))
    assert (
        to_multiset(maintenance.enforce_primary_key(articles.repartition(5), *paths))
        == expected
    )
    assert to_multiset(SnapshotTable(spark, paths[1]).read()) == to_multiset(
        articles.filter("id IS NULL")
    )


def test_compaction_preserves_rows_and_respects_target_file_size(spark, tmp_path):
    rows = [article(n, [n, None], year=2020, references=[1]) for n in range(250)]
    articles = catalog(spark, *rows, article(None), article(None), article(1, year=-5))
    for _ in range(2):
        report = maintenance.compact_by_year(
            articles.repartition(9), str(tmp_path), 100
        )
    assert to_multiset(report) == to_multiset(
        [(2020, 250, 500, 250, 3), (None, 2, 0, 0, 1), (-5, 1, 0, 0, 1)]
    )
    stored = SnapshotTable(spark, str(tmp_path)).read()
    assert to_multiset(stored.select(*articles.columns)) == to_multiset(articles)


def test_compaction_is_not_published_if_rows_are_missing(spark, tmp_path, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_and_delete_one_file(writer, path):
        original_write(writer, path)
        next(Path(path).glob("year=1/*.parquet")).unlink()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_delete_one_file)
    articles = catalog(spark, article(1, year=1), article(2, year=2))
    with pytest.raises(RuntimeError, match="1 of 2 rows"):
        maintenance.compact_by_year(articles, str(tmp_path))
    assert SnapshotTable(spark, str(tmp_path)).current() is None


def test_profiles_are_exported_one_per_line(spark, tmp_path):
    articles = catalog(spark, article(1, [author(7, "Zoë\nBo"), 8]))
    rendered = [
        row.profile for row in exports.write_profiles(articles, str(tmp_path)).collect()
    ]
    text = "".join(part.read_text("utf-8") for part in tmp_path.glob("*/part-*"))
    assert sorted(text.splitlines()) == sorted(rendered)


@pytest.fixture
def articles(spark):
    return catalog(
        spark, article(1, [7, 8]), article(1, [7]), article(2, [7]), article(None, [9])
    )


@pytest.fixture
def updates():
    return [
        update(1, 1, [author(7, "Al", "Lab")], minute=9, volume="v", issue="i"),
        update(2, 1, [5], minute=3),
        update(3, 3, [author(6, 'N"ew#N#'), author(7, "Al", "Lab")]),
        update(4, None, [4]),
    ]


def test_upsert_articles_is_idempotent(spark, tmp_path, articles, updates):
    paths = f"{tmp_path}/catalog", f"{tmp_path}/quarantine"
    publish(articles, paths[0])
    merged = deliveries.upsert_articles(feed(spark, *updates), *paths)
    expected_actions = [(1, "updated"), (2, "kept"), (3, "inserted"), (None, "kept")]
    assert to_multiset(merged.select("id", "action")) == to_multiset(expected_actions)
    updated_row = merged.filter("id = 1").first()
    assert (updated_row.volume, updated_row.issue, updated_row.authors[0].org) == (
        "v",
        "i",
        "Lab",
    )
    replayed = deliveries.upsert_articles(feed(spark, *updates, *updates), *paths)
    assert to_multiset(replayed.drop("action")) == to_multiset(merged.drop("action"))
    assert to_multiset(
        SnapshotTable(spark, paths[1]).read().select("update_id")
    ) == to_multiset([(4,)])


def test_later_batches_append_to_quarantine(spark, tmp_path, articles, updates):
    paths = f"{tmp_path}/catalog", f"{tmp_path}/quarantine"
    publish(articles, paths[0])
    for batch in (updates, [update(8, None)], [update(9, 1)]):
        deliveries.upsert_articles(feed(spark, *batch), *paths)
    assert to_multiset(
        SnapshotTable(spark, paths[1]).read().select("update_id")
    ) == to_multiset([(4,), (8,)])
    assert SnapshotTable(spark, paths[0]).read().columns == articles.columns


def test_refresh_author_counts_applies_each_batch_once(
    spark, tmp_path, articles, updates
):
    counts_path = f"{tmp_path}/counts"
    catalog_path = f"{tmp_path}/catalog"
    deliveries.write_author_counts(articles, counts_path)
    expected = to_multiset(
        [(6, 0, 0, 1, 1), (7, 3, 2, 2, 3), (8, 1, 1, 0, 0), (9, 1, 0, 0, 1)]
    )
    for batch in (updates, updates[::-1] + updates):
        deliveries.refresh_author_counts(feed(spark, *batch), articles, counts_path)
        assert to_multiset(SnapshotTable(spark, counts_path).read()) == expected
    publish(articles, catalog_path)
    merged = deliveries.upsert_articles(
        feed(spark, *updates), catalog_path, f"{tmp_path}/bad"
    )
    refreshed_counts = deliveries.refresh_author_counts(
        feed(spark, update(5, 3, [8])), merged, counts_path
    )
    assert dict(refreshed_counts.select("id", "new_count").collect()) == {
        6: 0,
        7: 2,
        8: 1,
        9: 1,
    }


def test_upsert_profiles_is_idempotent(spark, tmp_path, articles, updates):
    # The truncated responses are synthetic test data.
    existing_rows = [(7, '{"numArticles":"3","i'), (8, '{"name":"cut')]
    publish(
        spark.createDataFrame(existing_rows, "author_id bigint, response string"),
        str(tmp_path),
    )
    for _ in range(2):
        deliveries.upsert_profiles(feed(spark, *updates), articles, str(tmp_path))
    profiles = SnapshotTable(spark, str(tmp_path)).read()
    responses = dict(profiles.select("author_id", "response").collect())
    assert responses.pop(8) == '{"name":"cut'
    assert {
        author_id: json.loads(response) for author_id, response in responses.items()
    } == {
        6: {"name": "N?ew", "org": "null", "numArticles": "1", "id": "6"},
        7: {"name": "Al", "org": "Lab", "numArticles": "4", "id": "7"},
    }
