"""Load a dump in size-limited batches, with progress reporting and safe restarts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from colophon.operators.records import (
    bad_rows,
    classify_dump_lines,
    get_valid_records,
    materialize_classified_rows,
)
from colophon.schemas import TABLE_SCHEMA
from colophon.session import temporary_settings
from colophon.sources.appends import Append, append_idempotently
from colophon.sources.dumps import stream_lines
from colophon.sources.filesystem import Location
from colophon.sources.stores import read_store

BATCH_BYTES = 64 * 1024**3

_POLL_SECONDS = 1
_MIN_PART_BYTES = 1024
_MAX_PART_BYTES = 128 * 1024**2

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CommittedBatch:
    """A batch whose records have been committed to the table."""

    number: int
    finished_at: datetime
    n_lines: int


def log_batch(batch: CommittedBatch) -> None:
    logger.info(
        "Batch %d finished at %s: %d lines",
        batch.number,
        batch.finished_at,
        batch.n_lines,
    )


def load_in_batches(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    batch_bytes: int = BATCH_BYTES,
    on_batch: Callable[[CommittedBatch], None] = log_batch,
) -> DataFrame:
    """Incrementally load dump files into ``articles`` under ``output_path`` and return the table.

    Invalid lines go to the sibling ``quarantine`` table. Each batch contains the lines that start
    within at most ``batch_bytes`` of the dump (minimum 1 KiB), regardless of file size, unless the
    files use a non-splittable compression codec. Each batch is parsed once and appended exactly
    once, so a rerun resumes where the last run stopped, even mid-file, and rerunning a completed
    load is a no-op.
    """
    part_bytes = min(max(batch_bytes, _MIN_PART_BYTES), _MAX_PART_BYTES)
    articles_path = f"{output_path}/articles"
    parts_path = f"{output_path}/parts"
    lines = stream_lines(spark, dump_path, BATCH_BYTES)
    _split_dump_files(lines, parts_path, f"{output_path}/checkpoints/parts", part_bytes)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        def build_appends() -> list[Append]:
            classified = materialize_classified_rows(
                classify_dump_lines(batch, TABLE_SCHEMA)
            )
            return [Append(get_valid_records(classified)), Append(bad_rows(classified))]

        target_paths = [articles_path, f"{output_path}/quarantine"]
        append_idempotently(
            spark, f"{output_path}/journal", batch_id, target_paths, build_appends
        )

    Location(spark, articles_path).make_folder()
    query = (
        spark.readStream.schema(lines.schema)
        .option("maxFilesPerTrigger", max(1, batch_bytes // part_bytes))
        .parquet(parts_path)
        .writeStream.foreachBatch(load_batch)
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{output_path}/checkpoints/batches")
    )
    try:
        _monitor_query(query, on_batch)
    finally:
        query.stop()
    return read_store(spark, articles_path, schema=TABLE_SCHEMA)


def _split_dump_files(
    lines: DataFrame, path: str, checkpoint_path: str, part_bytes: int
) -> None:
    """Stage new dump files, unparsed, as one file per input split of ``part_bytes``.

    The file source assigns whole files to a batch, so splitting lets a batch end partway through a
    dump file. The copy also streams to a transactional sink: it needs no shuffle and is resumable.
    """
    split_settings = {"spark.sql.files.maxPartitionBytes": str(part_bytes)}
    with temporary_settings(lines.sparkSession, split_settings):
        writer = lines.writeStream.trigger(availableNow=True)
        writer.start(
            path, "parquet", checkpointLocation=checkpoint_path
        ).awaitTermination()


def _monitor_query(
    query: StreamingQuery, on_batch: Callable[[CommittedBatch], None]
) -> None:
    """Poll the query until it terminates, calling ``on_batch`` for each completed batch."""
    last_reported_id, is_terminated = -1, False
    while not is_terminated:
        is_terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if (
                progress.batchId > last_reported_id
                and "addBatch" in progress.durationMs
            ):
                started_at = datetime.fromisoformat(progress.timestamp)
                finished_at = started_at + timedelta(
                    milliseconds=progress.batchDuration
                )
                on_batch(
                    CommittedBatch(progress.batchId, finished_at, progress.numInputRows)
                )
                last_reported_id = progress.batchId
