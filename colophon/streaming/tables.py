"""Parquet tables updated incrementally by streaming micro-batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from colophon.operators.skew import Lookup
from colophon.session import temporary_settings
from colophon.sources.filesystem import Location
from colophon.sources.snapshots import SnapshotTable, Version

Merge = Callable[[DataFrame], DataFrame]

_FULL = "full"
_CHANGES = "changes"
_BUCKET = "key_bucket"
_N_BUCKETS = 4096
# Small Parquet pages limit read amplification when reading one bucket of a sorted file.
_SMALL_PAGES = {"parquet.page.row.count.limit": "1000"}


def sum_by_keys(*keys: str) -> Merge:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [
            F.sum(column).alias(column) for column in df.columns if column not in keys
        ]
        return df.groupBy(*keys).agg(*sums)

    return merge


class MergedTable:
    """A merge-on-read table stored as a full snapshot plus the deltas of later batches.

    ``merge`` reduces rows to one per key and must be associative and commutative. Each batch writes
    only its delta; the table is compacted once the deltas reach the snapshot's size, so the
    amortized cost per row stays constant as it grows. Versions are numbered by batch ID, which
    makes replays idempotent. If ``key`` is set, files are sorted by a hash bucket of that column so
    that ``look_up`` can skip other buckets; ``schema`` must then be a DDL string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Merge = lambda df: df,
        key: str | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._key = key
        self._snapshots = SnapshotTable(spark, path)

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self._merge(self.read_unmerged())

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Return the stored rows unmerged, so that callers can filter them before merging.

        If ``before`` is set, only batches with a lower ID are read.
        """
        return self._scan(self._live(before)).drop(_BUCKET)

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the merged rows for ``keys``, reading only the Parquet pages of their buckets."""
        key_lookup = Lookup.of(keys.select(self._key).distinct())
        buckets = key_lookup.rows.agg(collect_set(self._bucket())).first()[0]
        bucket_filter = f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
        pruned_df = self._scan(self._live(before)).filter(bucket_filter).drop(_BUCKET)
        return self._merge(key_lookup.join_onto(pruned_df, self._key, "left_semi"))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch's rows into the table."""
        versions = self._live(batch_id)
        sizes = [Location(self._spark, version.path).size() for version in versions]
        if not versions or sum(sizes[:-1]) >= sizes[-1]:
            self.replace(
                self._merge(self._scan(versions).drop(_BUCKET).unionByName(df)),
                batch_id,
            )
        else:
            self.append(self._merge(df), batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows without merging them."""
        self._publish(df, _CHANGES, batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df`` as of this batch."""
        self._publish(df, _FULL, batch_id)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._key), lit(_N_BUCKETS)).cast("int")

    def _publish(self, df: DataFrame, label: str, batch_id: int) -> None:
        if self._key:
            df = df.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(_BUCKET)
        with temporary_settings(df.sparkSession, _SMALL_PAGES if self._key else {}):
            self._snapshots.publish(df, label, batch_id)

    def _live(self, before: int | None) -> list[Version]:
        """Return one version per batch, from the newest back to the latest full snapshot."""
        versions_by_batch = {}
        for version in self._snapshots.versions():
            if before is None or version.number < before:
                versions_by_batch.setdefault(version.number, version)
                if version.label == _FULL:
                    break
        return list(versions_by_batch.values())

    def _scan(self, versions: list[Version]) -> DataFrame:
        schema = f"{self._schema}, {_BUCKET} int" if self._key else self._schema
        if not versions:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = [version.path for version in versions]
        return self._spark.read.schema(schema).parquet(*paths)
