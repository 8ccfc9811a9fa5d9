from datetime import timedelta

from colophon import cli
from colophon.jobs import history
from tests.support import FEED_START, to_multiset, feed, load_rows, update

MINUTES_PER_DAY = 24 * 60


def at(minute: int):
    return FEED_START + timedelta(minutes=minute)


def test_late_update_turns_a_noop_update_into_a_new_version(spark, tmp_path):
    table_path = str(tmp_path / "history")
    initial_updates = [
        update(1, 7, title="a"),
        update(2, 7, minute=3 * MINUTES_PER_DAY, title="a"),
        update(3, 8, [1, 2]),
    ]
    assert (
        history.record_delivery(
            feed(spark, *initial_updates, update(4, None)), table_path
        ).count()
        == 2
    )
    late_updates = [
        update(5, 7, minute=MINUTES_PER_DAY, title="lost"),
        update(6, 7, minute=MINUTES_PER_DAY, title="b", doi=""),
    ]
    history_df = history.record_delivery(
        feed(spark, *late_updates, *late_updates), table_path
    )
    columns = [
        "id",
        "version_no",
        "update_id",
        "valid_from",
        "valid_to",
        "changed_fields",
    ]
    assert to_multiset(history_df.select(*columns)) == to_multiset(
        [
            (7, 1, 1, at(0), at(MINUTES_PER_DAY), []),
            (7, 2, 6, at(MINUTES_PER_DAY), at(3 * MINUTES_PER_DAY), ["doi", "title"]),
            (7, 3, 2, at(3 * MINUTES_PER_DAY), None, ["doi", "title"]),
            (8, 1, 3, at(0), None, []),
        ]
    )
    for minute, titles in (
        (-1, []),
        (MINUTES_PER_DAY - 1, ["a"]),
        (MINUTES_PER_DAY, ["b"]),
        (9 * MINUTES_PER_DAY, ["a"]),
    ):
        snapshot_df = history.articles_as_of(spark, table_path, at(minute)).filter(
            "id = 7"
        )
        assert [row.title for row in snapshot_df.collect()] == titles


def test_incremental_load_matches_full_load(spark, tmp_path, odd_dir, any_size):
    updates = load_rows(odd_dir, "article_feed")
    full_df = history.record_delivery(feed(spark, *updates), f"{tmp_path}/whole")
    history.record_delivery(feed(spark, *updates[60:]), f"{tmp_path}/parts")
    incremental_df = history.record_delivery(
        feed(spark, *updates[:70]), f"{tmp_path}/parts"
    )
    assert to_multiset(incremental_df) == to_multiset(full_df)


def test_as_of_metrics_ignore_later_corrections(spark, tmp_path):
    table_path = str(tmp_path / "history")
    updates = [
        update(1, 7, [1, 2]),
        update(2, 8, [1], minute=5),
        update(3, 7, [3], minute=9),
    ]
    history.record_delivery(feed(spark, *updates), table_path)
    expected = {
        -1: [(None, None, 0, 0)],
        8: [(1, 2, 2, 2)],
        9: [(1, 1, 2, 2), (3, 1, 2, 2)],
    }
    for minute, rows in expected.items():
        assert to_multiset(
            history.summary_metrics_as_of(spark, table_path, at(minute))
        ) == to_multiset(rows)


def test_cli_writes_point_in_time_snapshot(spark, tmp_path):
    updates_df = feed(spark, update(1, 7, year=1), update(2, 7, minute=90, year=2))
    updates_df.write.save(f"{tmp_path}/feed")
    cli.main(["history", f"{tmp_path}/feed", f"{tmp_path}/history"])
    cli.main(
        [
            "as-of",
            f"{tmp_path}/history",
            "2021-03-01T01:00Z",
            "--output",
            f"{tmp_path}/then",
        ]
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/then").select("id", "year")
    ) == to_multiset([(7, 1)])
