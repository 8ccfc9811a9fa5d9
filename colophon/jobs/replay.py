"""Repair quarantined lines from a dump load and append the recovered records to its store.

Quarantine files are never modified. They are read as a stream, so each is replayed once and later
replays process only newly added files. The streaming checkpoint and the unrepaired lines are kept
in the quarantine's ``_replay`` subdirectory, which ordinary readers skip.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from colophon.operators.records import fill_missing_numbers
from colophon.operators.repair import apply_safe_repairs
from colophon.schemas import RECORD_SCHEMA, TABLE_SCHEMA
from colophon.sources.appends import Append, append_idempotently
from colophon.sources.filesystem import Location
from colophon.sources.stores import read_store
from colophon.workspace import write_scratch

_LINES_SCHEMA = "file_name string, line_text string"


def replay_quarantine(
    spark: SparkSession,
    quarantine_path: str,
    store_path: str,
    store_format: str = "json",
) -> DataFrame:
    """Append the records recovered by ``repair.apply_safe_repairs`` and return the whole store.

    Records use the same schema and defaults as the loaders for this store format. Each is appended
    exactly once, even if the replay is interrupted or rerun.
    """
    is_json = store_format == "json"
    schema = RECORD_SCHEMA if is_json else TABLE_SCHEMA
    state_path = f"{quarantine_path}/_replay"

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        def build_appends() -> list[Append]:
            repair_results = write_scratch(apply_safe_repairs(lines, schema), "mended")
            records = repair_results.dropna(subset="record").select("record.*")
            return [
                Append(
                    fill_missing_numbers(records) if is_json else records, store_format
                ),
                Append(repair_results.filter(isnull("record")).drop("record")),
            ]

        target_paths = [store_path, f"{state_path}/remaining"]
        append_idempotently(
            spark, f"{state_path}/journal", batch_id, target_paths, build_appends
        )

    Location(spark, f"{state_path}/remaining").make_folder()
    writer = (
        spark.readStream.schema(_LINES_SCHEMA)
        .parquet(quarantine_path)
        .writeStream.foreachBatch(process_batch)
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{state_path}/checkpoint"
    )
    query.awaitTermination()
    return read_store(spark, store_path, store_format, schema)


def read_unrepaired_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Return (file_name, line_text) for replayed lines that could not be repaired."""
    return read_store(
        spark, f"{quarantine_path}/_replay/remaining", schema=_LINES_SCHEMA
    )
