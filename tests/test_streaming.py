"""Batch boundaries, arrival order, redeliveries and restarts must not change a job's output."""

import pyarrow.parquet as pq
import pytest

from colophon.session import temporary_settings
from colophon.sources.tables import read_articles, table_path
from colophon.streaming.articles import LatestArticles, UpdateArchive
from colophon.streaming.authors import CitationAlerts, Leaderboard, NewAuthors
from colophon.streaming.feed import read_feed
from colophon.streaming.tables import MergedTable, sum_by_keys
from colophon.streaming.totals import CatalogTotals, HourlyProgress
from tests.support import to_multiset, make_feed_table, load_rows, update

JOBS = [UpdateArchive, LatestArticles, CatalogTotals, HourlyProgress, Leaderboard]
JOBS_WITH_CATALOG = [NewAuthors, CitationAlerts]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes updates to a new feed file and returns the feed stream.

    The stream reads one file per micro-batch.
    """
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def add_file(updates):
        pq.write_table(
            make_feed_table(updates),
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
        )
        return read_feed(spark, str(feed_dir), batch_bytes=1)

    return add_file


@pytest.mark.parametrize("job_class", JOBS + JOBS_WITH_CATALOG)
def test_restarted_run_matches_single_batch(
    spark, tmp_path, odd_dir, deliver, job_class
):
    def make_job(name: str):
        extra_args = (
            [read_articles(spark, odd_dir)] if job_class in JOBS_WITH_CATALOG else []
        )
        return job_class(spark, str(tmp_path / name), *extra_args)

    expected = to_multiset(
        make_job("whole").catch_up(
            read_feed(spark, table_path(odd_dir, "article_feed"))
        )
    )
    updates = load_rows(odd_dir, "article_feed")[::-1]
    deliver(updates[:40])
    make_job("parts").catch_up(deliver(updates[40:100]))
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for commit_file in (tmp_path / "parts/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    assert (
        to_multiset(make_job("parts").catch_up(deliver(updates[100:] + updates[:10])))
        == expected
    )


def test_leaderboard_applies_corrections_and_ignores_stale_updates(
    spark, tmp_path, deliver
):
    leaderboard = Leaderboard(spark, str(tmp_path / "board"), k=2)
    assert not to_multiset(leaderboard.result())
    first_batch = [
        update(1, 1, [7, 7, 8], minute=5),
        update(2, 2, [7, 9, 9]),
        update(3, None, [8] * 9),
    ]
    assert to_multiset(leaderboard.catch_up(deliver(first_batch))) == to_multiset(
        [(7, 3, 1), (9, 2, 2)]
    )
    correction = update(4, 2, [8], minute=6)
    stale_update = update(5, 1, [9], minute=4)
    assert to_multiset(
        leaderboard.catch_up(deliver([correction, stale_update]))
    ) == to_multiset([(7, 2, 1), (8, 2, 1)])


def test_leaderboard_scans_all_counts_only_when_top_candidates_drop_out(
    spark, tmp_path, deliver, monkeypatch
):
    leaderboard = Leaderboard(spark, str(tmp_path / "board"), k=1)
    leaderboard.catch_up(deliver([update(n, n, [n] * n) for n in range(1, 10)]))
    full_scans = []
    original_read = leaderboard._counts.read
    monkeypatch.setattr(
        leaderboard._counts, "read", lambda: full_scans.append(1) or original_read()
    )
    assert to_multiset(
        leaderboard.catch_up(deliver([update(20, 20, [2] * 8)]))
    ) == to_multiset([(2, 10, 1)])
    assert not full_scans
    author_removals = [update(30 + n, n, [], minute=1) for n in (6, 7, 8, 9, 20)]
    assert to_multiset(leaderboard.catch_up(deliver(author_removals))) == to_multiset(
        [(5, 5, 1)]
    )
    assert full_scans


def test_key_lookup_avoids_full_scan(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id bigint, n bigint", key="id")
    table.replace(spark.range(0, 400_000, 1, 1).selectExpr("id", "id * 2 AS n"), 0)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = table.look_up(spark.range(77, 78))
        assert to_multiset(result) == to_multiset([(77, 154)])
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 10_000


def test_updates_without_id_are_quarantined_once(spark, tmp_path, deliver):
    job = LatestArticles(spark, str(tmp_path / "latest"))
    deliver([update(1, None), update(2, 5)])
    assert job.catch_up(deliver([update(1, None)])).count() == 1
    assert to_multiset(job.quarantined().select("update_id")) == to_multiset([(1,)])


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id bigint, n bigint", sum_by_keys("id"))
    for batch_id, n_rows in enumerate([20_000, 1, 1, 40_000, 1]):
        table.upsert(spark.range(n_rows).selectExpr("id", "1L AS n"), batch_id)
    version_types = [
        version_dir.name.split("-")[1] for version_dir in sorted(tmp_path.iterdir())
    ]
    assert version_types == ["full", "changes", "changes", "changes", "full"]
    assert dict(table.read().groupBy("n").count().collect()) == {
        5: 1,
        2: 19_999,
        1: 20_000,
    }
