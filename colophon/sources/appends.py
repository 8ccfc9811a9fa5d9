"""Append a batch to multiple non-transactional stores exactly once, even if it is retried.

The batch's files are staged in a journal, committed by publishing that journal version, and then
moved into the stores. A retry of a committed batch skips the write and only moves the remaining
files. The journal must be on the same file system as the stores.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from colophon.sources.filesystem import Location
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.stores import write_store


class Append(NamedTuple):
    rows: DataFrame
    store_format: str = "parquet"


def append_idempotently(
    spark: SparkSession,
    journal_path: str,
    batch_id: int,
    store_paths: Sequence[str],
    build_outputs: Callable[[], Sequence[Append]],
) -> None:
    """Append one output of ``build_outputs`` to each store. Batches must arrive in id order."""
    journal = SnapshotTable(spark, journal_path)
    if journal.current() is None or journal.current().number < batch_id:
        with journal.drafting(number=batch_id) as staging_path:
            for i, (df, store_format) in enumerate(build_outputs()):
                write_store(df, f"{staging_path}/{i}", store_format)
    committed_dir = Location(spark, journal.current().path)
    for i, store_path in enumerate(store_paths):
        store_dir = Location(spark, store_path)
        store_dir.make_folder()
        for file_name in (committed_dir / str(i)).child_names("part-*"):
            (committed_dir / f"{i}/{file_name}").move_to(store_dir / file_name)
