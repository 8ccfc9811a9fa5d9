"""Cache a large table for repeated joins on the same key without reshuffling it."""

from pyspark.sql import DataFrame

from colophon.operators.skew import SLICE, HotKeys, Keys, as_list
from colophon.session import shuffle_partitions


class Pinned:
    """A DataFrame cached on the executors, partitioned and sorted by key, with hot keys salted.

    The cache keeps its lineage, so a partition that is lost with its executor is recomputed.
    """

    def __init__(self, df: DataFrame, on: Keys, hot_keys: HotKeys | None = None):
        self._on = on
        self._hot = hot_keys or HotKeys()
        join_keys = self._hot.keys(on)
        self._rows = (
            self._hot.scatter(df, on)
            .repartition(shuffle_partitions(df.sparkSession), *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join the cached table with ``other``, which should have one row per key."""
        replicated = self._hot.replicate(other, self._on).hint("merge")
        return self._rows.join(replicated, self._hot.keys(self._on)).drop(SLICE)

    def lacking(self, other: DataFrame) -> DataFrame:
        """Return the rows of ``other`` whose key is not in the table. ``other`` is read twice."""
        join_keys = as_list(self._on)
        return other.join(
            self.join(other.select(*join_keys)).select(*join_keys),
            join_keys,
            "left_anti",
        )

    def close(self) -> None:
        self._rows.unpersist()
